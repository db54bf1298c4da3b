"""Film catalog jobs: validation, type conversion and incremental upserts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnotnull, lit, trim, when

from filmloom.functions.conversions import decimal_number, flag, iso_date, whole_number
from filmloom.functions.reuse import built_once
from filmloom.functions.text import is_null_or_not_in
from filmloom.jobs import job
from filmloom.operators.dedup import first_per_key, last_per_key
from filmloom.operators.ordering import sample_rows
from filmloom.operators.profiling import ranked_value_counts
from filmloom.operators.shaping import explode_rows
from filmloom.sinks.ledger import record_merged, unmerged
from filmloom.sinks.quarantine import quarantine
from filmloom.sinks.tables import SnapshotTable
from filmloom.sources.csv_files import split_csv_files
from filmloom.sources.tables import CATALOG_COLUMNS, read_for_parsing, read_table
from filmloom.sources.uploads import accepted_rows, rejected_rows
from filmloom.workspace import cached, new_folder, stage

CONVERSIONS = {
    "budget": whole_number,
    "id": whole_number,
    "popularity": decimal_number,
    "release_date": iso_date,
    "revenue": decimal_number,
    "runtime": decimal_number,
    "vote_average": decimal_number,
    "vote_count": whole_number,
}
# An invalid value in one of these columns rejects the row. In other columns it becomes null.
VALIDATED_COLUMNS = ("budget", "id", "popularity", "release_date")
REQUIRED_COLUMNS = ("budget",)
STORED_COLUMNS = tuple(name for name in CATALOG_COLUMNS if name != "adult")


class InvalidCatalogError(ValueError):
    """Raised when a row fails type conversion during a strict load."""


def is_non_adult() -> Column:
    """Check whether a raw row is flagged as non-adult. Rows with shifted fields also fail this."""
    return col("adult") == "False"


def has_corrupt_flag() -> Column:
    """Check whether a raw row's adult flag is neither 'True' nor 'False'."""
    return is_null_or_not_in(col("adult"), ("True", "False"))


@built_once
def _convert_column(name: str) -> Column:
    return CONVERSIONS[name](trim(name))


@built_once
def _fails_to_convert(name: str) -> Column:
    failed = _convert_column(name).isNull()
    return failed if name in REQUIRED_COLUMNS else isnotnull(name) & failed


def is_invalid() -> Column:
    """Check whether a raw row has an invalid value in any validated column."""
    return reduce(or_, map(_fails_to_convert, VALIDATED_COLUMNS))


def invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the non-adult rows that fail validation, with the failing columns in `bad_columns`."""
    bad_cols = array(
        *(when(_fails_to_convert(name), name) for name in VALIDATED_COLUMNS)
    )
    return raw_df.where(is_non_adult() & is_invalid()).withColumn(
        "bad_columns", array_compact(bad_cols)
    )


def convert_catalog_types(raw_df: DataFrame) -> DataFrame:
    """Cast the valid, non-adult rows of a raw catalog to their types and drop the adult flag."""
    typed_cols = {name: _convert_column(name) for name in CONVERSIONS} | {
        "video": flag(col("video"))
    }
    return (
        raw_df.where(is_non_adult() & ~is_invalid())
        .withColumns(typed_cols)
        .drop("adult")
    )


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial catalog export as raw strings."""
    return read_table(spark, data_dir, "film_catalog")


def read_typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `clean_catalog`, without quarantining the invalid ones."""
    return convert_catalog_types(raw_catalog(spark, data_dir))


def read_catalog_films(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `id` and `columns` from the first clean catalog row for each film ID."""
    films_df = (
        read_typed_catalog(spark, data_dir)
        .where("id IS NOT NULL")
        .select("pos", "id", *columns)
    )
    return first_per_key(films_df, ["id"], ["pos"]).drop("pos")


@job
def clean_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Remove adult and corrupt rows from the catalog and cast the rest to their types.

    Rows whose budget, id, popularity or release date fails conversion are quarantined.
    With `strict`, the first such row fails the job instead.
    """
    raw_df = raw_catalog(spark, data_dir)
    invalid_df = invalid_rows(raw_df)
    if not strict:
        quarantine(invalid_df, "film_catalog", target)
    elif row := invalid_df.select("pos", "bad_columns").orderBy("pos").first():
        raise InvalidCatalogError(
            f"row {row.pos} has a bad {' and '.join(row.bad_columns)}"
        )
    return convert_catalog_types(raw_df)


@job
def corrupt_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with an invalid adult flag, which indicates shifted fields."""
    return raw_catalog(spark, data_dir).where(has_corrupt_flag())


@job
def catalog_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalog value that fails type conversion, and whether it rejects its row."""
    conversion_checks = explode_rows(
        {
            "column_name": name,
            "raw_value": col(name),
            "fatal": name in VALIDATED_COLUMNS,
            "failed": _fails_to_convert(name),
        }
        for name in CONVERSIONS
    )
    non_adult_df = raw_catalog(spark, data_dir).where(is_non_adult())
    return non_adult_df.select("pos", conversion_checks).where("failed").drop("failed")


@job
def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank values by frequency for the adult flag, and for non-adult rows' video flag and language."""
    column_filters = {
        "adult": isnotnull("adult"),
        "video": is_non_adult() & isnotnull("video"),
        "original_language": is_non_adult(),
    }
    return ranked_value_counts(raw_catalog(spark, data_dir), column_filters)


@job
def sample_catalog(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of raw catalog rows for inspection before cleaning."""
    return sample_rows(raw_catalog(spark, data_dir), size, seed, ["pos"])


@job
def read_catalog_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read uploaded catalog CSV files as strings, matching columns by header name.

    Rows with too many fields are quarantined.
    """
    uploads_df = read_for_parsing(spark, data_dir, "catalog_files")
    parsed_df = stage(split_csv_files(uploads_df, CATALOG_COLUMNS), "catalog-rows")
    quarantine(rejected_rows(parsed_df, "file_id", "row_no"), "catalog_files", target)
    return accepted_rows(parsed_df)


def create_catalog_table(table: SnapshotTable, catalog_df: DataFrame) -> None:
    """Create the table from a clean catalog, deduplicating by film ID and keeping the last row."""
    films_df = last_per_key(catalog_df.where("id IS NOT NULL"), ["id"], ["pos"])
    with table.create() as commit:
        commit.write(films_df.select(*STORED_COLUMNS, lit("kept").alias("origin")))


def merge_into_catalog(table: SnapshotTable, uploads_df: DataFrame) -> None:
    """Upsert films from the uploaded CSV files that have not been merged yet.

    Rejected rows are quarantined in the new version's side tables `overlong_rows` and `invalid_rows`.
    """
    new_files_df = unmerged(table, uploads_df)
    if new_files_df.isEmpty():
        return
    with cached(split_csv_files(new_files_df, CATALOG_COLUMNS)) as parsed_df:
        valid_df = convert_catalog_types(accepted_rows(parsed_df)).where(
            "id IS NOT NULL"
        )
        updates_df = last_per_key(valid_df, ["id"], ["file_id", "row_no"])
        combined_df = (
            table.read()
            .select(*STORED_COLUMNS, lit(False).alias("delivered"))
            .unionByName(
                updates_df.select(*STORED_COLUMNS, lit(True).alias("delivered"))
            )
        )
        merged_df = last_per_key(combined_df, ["id"], ["delivered"], count_as="n_sides")
        origin = (
            when(col("n_sides") > 1, "updated")
            .when(col("delivered"), "inserted")
            .otherwise("kept")
        )
        with table.replace("merged") as commit:
            record_merged(table, commit, new_files_df)
            commit.write(merged_df.select(*STORED_COLUMNS, origin.alias("origin")))
            commit.attach(
                "overlong_rows", rejected_rows(parsed_df, "file_id", "row_no")
            )
            commit.attach("invalid_rows", invalid_rows(accepted_rows(parsed_df)))


@job
def upsert_catalog_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the uploaded catalog files into the `catalog` table and return its contents.

    The table is first created from the clean catalog if it does not exist. An incoming row fully
    replaces the existing one, nothing is deleted, and `origin` records each row's merge outcome.
    The table tracks which files it has merged, so later calls process only new files.
    """
    table = SnapshotTable(spark, f"{target or new_folder(spark, 'catalog')}/catalog")
    if not table.commits():
        create_catalog_table(table, read_typed_catalog(spark, data_dir))
    merge_into_catalog(table, read_for_parsing(spark, data_dir, "catalog_files"))
    return table.read()
