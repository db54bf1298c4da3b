"""Streaming deduplication of scraped records."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.jobs import job
from filmloom.operators.dedup import first_per_key
from filmloom.plans.scrape import select_film_records
from filmloom.session import get_unset_defaults
from filmloom.sinks.tables import KeyedTable
from filmloom.sources.tables import repartition_for_parsing, stream_table
from filmloom.streaming.runner import LARGE_STATE_SETTINGS, upsert_streaming_aggregate
from filmloom.workspace import new_folder

FIRST_RECORDS_SCHEMA = "pos bigint, imdb_id string, json_text string, n_records bigint"


@job
def stream_first_film_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `first_film_records` with the first scraped record for each `imdb_id`.

    Records are ordered by scrape position, not arrival time, so a late-arriving record with a lower
    `pos` replaces the stored one. Each call processes only new files and returns the updated table.
    """
    path = f"{target or new_folder(spark, 'scrape')}/first_film_records"
    table = KeyedTable(spark, path, FIRST_RECORDS_SCHEMA, keys=["imdb_id"])
    records_df = stream_table(spark, data_dir, "film_records", files_per_batch)
    films_df = select_film_records(
        repartition_for_parsing(records_df, data_dir, "film_records")
    )
    first_records_df = first_per_key(
        films_df.select("pos", "imdb_id", "json_text"),
        ["imdb_id"],
        ["pos"],
        count_as="n_records",
    )
    upsert_streaming_aggregate(
        table, first_records_df, get_unset_defaults(spark, LARGE_STATE_SETTINGS)
    )
    return table.read()
