"""Audit delivery files before loading and preview the data at each cleaning stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from filmloom.functions.json_values import text_of
from filmloom.jobs import job
from filmloom.operators.joins import find_hot_keys, lookup
from filmloom.operators.ordering import preview_rows
from filmloom.operators.records import picked
from filmloom.operators.shaping import stack
from filmloom.plans.catalog import raw_catalog, read_typed_catalog
from filmloom.plans.scrape import clean_films, select_film_records, read_scraped_records
from filmloom.sources.csv_files import split_csv_files, split_rating_files
from filmloom.sources.json_files import split_record_files
from filmloom.sources.tables import CATALOG_COLUMNS, read_for_parsing, read_table
from filmloom.workspace import stage

_READERS = {
    "record_files": split_record_files,
    "catalog_files": lambda uploads: split_csv_files(uploads, CATALOG_COLUMNS),
    "rating_files": split_rating_files,
}


def _summarize_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Return accepted and rejected row counts and a content hash per file in an upload table."""
    is_unreadable = col("problem").eqNullSafe("unreadable_file")
    parse_stats = (
        _READERS[table_name](read_for_parsing(spark, data_dir, table_name))
        .groupBy("file_id")
        .agg(
            count_if(isnull("problem")).alias("n_accepted"),
            count_if(isnotnull("problem") & ~is_unreadable).alias("n_rejected"),
            bool_or(is_unreadable).alias("unreadable"),
        )
    )
    files = read_table(spark, data_dir, table_name).selectExpr(
        f"'{table_name}' AS table_name",
        "file_id",
        "file_name",
        "octet_length(file_text) AS size",
        "sha2(nullif(file_text, ''), 256) AS digest",
    )
    return files.join(parse_stats, "file_id", "left").fillna(
        0, ["n_accepted", "n_rejected"]
    )


@job
def audit_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads are lost, empty, unreadable or duplicated, or have no usable rows."""
    files = stage(
        stack(*(_summarize_files(spark, data_dir, table) for table in _READERS)),
        "files",
    )
    dedup_keys = ["table_name", "digest"]
    originals = files.groupBy(dedup_keys).agg(F.min("file_id").alias("first_id"))
    status = (
        when(isnull("size"), "lost")
        .when(col("size") == 0, "empty")
        .when(col("unreadable"), "unreadable")
        .when(col("n_accepted") == 0, "no_rows")
        .otherwise("usable")
    )
    salting = find_hot_keys(files, "digest", ["file_id"])
    return lookup(files, originals, dedup_keys, salting=salting).select(
        *(
            "table_name",
            "file_id",
            "file_name",
            status.alias("status"),
            "n_accepted",
            "n_rejected",
        ),
        nullif("first_id", "file_id").alias("copy_of"),
    )


@job
def peek_load_stages(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Preview the first and last rows of the catalog and the scraped films, raw and cleaned."""
    records = read_scraped_records(spark, data_dir)
    as_json = to_json(struct("*"))
    films = select_film_records(records, ["title"]).withColumn(
        "title", text_of(picked("title"))
    )
    stages = {
        "catalog_raw": (raw_catalog(spark, data_dir), as_json),
        "catalog_clean": (read_typed_catalog(spark, data_dir), as_json),
        "records_films": (films, col("json_text")),
        "records_clean": (clean_films(records), as_json),
    }

    def preview_stage(stage_name: str) -> DataFrame:
        df, row_json = stages[stage_name]
        projected = df.select("pos", "imdb_id", "title", row_json.alias("row_json"))
        preview = preview_rows(
            projected, size, positions=stage(df.select("pos"), "positions")
        )
        return preview.select(lit(stage_name).alias("stage"), "*")

    return stack(*map(preview_stage, stages))
