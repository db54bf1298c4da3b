"""Readers for the corpus tables, stored as Parquet in a single data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from filmloom.sources.tables import repartition_for_parsing, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `labels` (doc_id, quality, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), partitioned to use all cores."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "documents"), data_dir, "documents"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `pages` (page_id, url, html), partitioned to use all cores."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "pages"), data_dir, "pages"
    )


def document_key() -> Column:
    """Build a key to join results back to their text, even if `doc_id` is null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )
