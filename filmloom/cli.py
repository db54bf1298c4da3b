"""Command-line interface. See `python -m filmloom --help` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import filmloom
from filmloom.jobs import all_jobs
from filmloom.plans.etl import SourceFiles, run_etl_on_files
from filmloom.plans.ratings import ratings_table
from filmloom.session import build_session
from filmloom.sinks.database import URL_SETTING, Database
from filmloom.sources.uploads import stream_uploads
from filmloom.streaming.ratings import batch_report, load_rating_stream


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_job_parameter(text: str) -> tuple[str, Any]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return all_jobs()[args.job](spark, args.data_dir, **dict(args.set))


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = SourceFiles(args.records, args.catalog, args.ratings, args.json_lines)
    database = (
        Database.from_settings(spark) if spark.conf.get(URL_SETTING, None) else None
    )
    return run_etl_on_files(spark, files, args.target, args.run_id, database)


def _run_catch_up_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = ratings_table(spark, args.target)
    load_rating_stream(table, stream_uploads(spark, args.inbox, args.files_per_batch))
    return batch_report(table)


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument("--master", help="Spark master URL, such as local[8]")
    spark_parser.add_argument(
        "--conf", type=_parse_key_value, help="a Spark setting", **repeatable
    )
    spark_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="filmloom", description=filmloom.__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[spark_parser], help="run a job on landed tables"
    )
    run.set_defaults(action=_run_job_command)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'list'"
    )
    run.add_argument("data_dir", help="the folder of the landed tables")
    run.add_argument(
        "--set",
        type=_parse_job_parameter,
        help="a job parameter, JSON or text",
        **repeatable,
    )

    load = commands.add_parser(
        "load", parents=[spark_parser], help="load raw files into tables"
    )
    load.set_defaults(action=_run_load_command)
    load.add_argument("--records", required=True, help="JSON files of scraped records")
    load.add_argument("--catalog", required=True, help="catalog CSV files")
    load.add_argument("--ratings", required=True, help="ratings CSV files")
    load.add_argument(
        "--target", required=True, help="the folder of the published tables"
    )
    load.add_argument(
        "--run-id", required=True, help="names the run; repeat it to resume"
    )
    load.add_argument(
        "--json-lines", action="store_true", help="one record per line, no array"
    )

    catch_up = commands.add_parser(
        "catch-up",
        parents=[spark_parser],
        help="load the rating files that are new in a folder",
    )
    catch_up.set_defaults(action=_run_catch_up_command)
    catch_up.add_argument("inbox", help="the folder in which ratings CSV files arrive")
    catch_up.add_argument(
        "--target", required=True, help="the folder of the published tables"
    )
    catch_up.add_argument("--files-per-batch", type=int, default=1_000)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Print the first rows of the result unless `--output` is set."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job_fn in all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    result_df = args.action(build_session(args.master, dict(args.conf)), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
