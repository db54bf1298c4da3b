"""Uploaded files, represented as one row per file with `file_id`, `file_name` and `file_text`.

The readers in this package split uploads into rows. Each row has a `problem` column, which is null
for valid rows and otherwise holds the reason the row is quarantined.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from filmloom import filesystem
from filmloom.operators.ordering import with_row_number
from filmloom.sources.tables import (
    ROW_GROUP_BYTES,
    UPLOADS_SCHEMA,
    source_bytes,
    stream_table,
)

# Inputs below this on-disk size are cheap enough to process in a single task.
ONE_TASK_BYTES = 2 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class UploadStream(NamedTuple):
    """A stream of `uploads` with `path` and `row` columns, and a batch reader for those paths."""

    uploads: DataFrame
    read: Callable[[Iterable[str]], DataFrame]


def _as_uploads(files_df: DataFrame, file_id: Column, *extra_cols: Column) -> DataFrame:
    text = make_valid_utf8(col("content").cast("string"))
    return files_df.select(
        file_id.alias("file_id"),
        col("path").alias("file_name"),
        text.alias("file_text"),
        *extra_cols
    )


def _to_glob_patterns(uris: Iterable[str]) -> list[str]:
    return [filesystem.escape_glob(unquote(uri)) for uri in uris]


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at `path`, assigning IDs in path order. Each must be under 2 GiB."""
    files_df = spark.read.format("binaryFile").load(path)
    file_ids_df = with_row_number(files_df.select("path"), "file_id", ["path"])
    return _as_uploads(files_df.join(file_ids_df, "path"), col("file_id"))


def stream_uploads(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> UploadStream:
    """Stream UTF-8 files from `input_dir`, using a hash of each path as the file ID."""

    def to_uploads_with_location(files_df: DataFrame) -> DataFrame:
        location_cols = col("_metadata.file_path").alias("path"), lit(0).cast(
            "bigint"
        ).alias("row")
        return _as_uploads(files_df, xxhash64("path"), *location_cols)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return UploadStream(
        to_uploads_with_location(
            reader.option("maxFilesPerTrigger", files_per_batch).load(input_dir)
        ),
        lambda uris: to_uploads_with_location(
            spark.read.format("binaryFile").load(_to_glob_patterns(uris))
        ),
    )


def stream_stored_uploads(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> UploadStream:
    """Stream uploads from the Parquet files of landing table `name`."""

    def add_location_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "_metadata.file_path AS path", "_metadata.row_index AS row"
        )

    return UploadStream(
        add_location_columns(stream_table(spark, data_dir, name, files_per_batch)),
        lambda uris: add_location_columns(
            spark.read.schema(UPLOADS_SCHEMA).parquet(*_to_glob_patterns(uris))
        ),
    )


def split_uploads(
    uploads_df: DataFrame, split_fn: Callable[[DataFrame], DataFrame], position_col: str
) -> DataFrame:
    """Split uploads into rows with `split_fn` in a single scan.

    Files are under 2 GiB, so a single file only causes significant skew in a medium-sized input.
    Those inputs are repartitioned after splitting. Large and tiny ones are parsed without a shuffle.
    """
    task_wave_bytes = (
        uploads_df.sparkSession.sparkContext.defaultParallelism * ROW_GROUP_BYTES
    )
    should_repartition = ONE_TASK_BYTES < source_bytes(uploads_df) < task_wave_bytes
    return (
        split_fn(uploads_df).repartition("file_id", position_col)
        if should_repartition
        else split_fn(uploads_df)
    )


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the `problem` and `rejected_text` columns."""
    return df.where("problem IS NULL").drop("problem", "rejected_text")


def rejected_rows(df: DataFrame, *id_cols: str) -> DataFrame:
    """Return the rows to quarantine, with their `id_cols`, `problem` and `rejected_text`."""
    return df.where("problem IS NOT NULL").select(*id_cols, "problem", "rejected_text")
