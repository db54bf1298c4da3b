"""Streaming ingestion and monitoring of ratings."""

import logging
import math
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, when

from filmloom.functions.conversions import epoch_to_date
from filmloom.jobs import job
from filmloom.operators.shaping import create_small_dataframe
from filmloom.plans.rating_deliveries import (
    DELIVERED_RATINGS_SCHEMA,
    DELIVERY_PREFIX,
    FILE_AUDIT_SCHEMA,
    commit_uploads,
)
from filmloom.plans.ratings import is_usable
from filmloom.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_unset_defaults,
    shuffle_partitions,
)
from filmloom.sinks.tables import AppendTable, KeyedTable
from filmloom.sources.tables import stream_table
from filmloom.sources.uploads import UploadStream, stream_stored_uploads
from filmloom.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StopStream,
    catch_up,
    upsert_streaming_aggregate,
)
from filmloom.workspace import new_folder, stage

log = logging.getLogger(__name__)

DAILY_SCHEMA = "rating_day date, n_rows bigint, n_usable bigint, mean_rating double"

# Each trigger's files are split into a few batches, or more if needed to cap the batch size.
MIN_BATCHES = 3
MAX_BATCH_FILES = 100_000
_UPLOAD_LOCATION_SCHEMA = "file_id bigint, path string, row bigint"


def _small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Cap small state at one partition per core, as every micro-batch commits every partition."""
    n_partitions = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return {SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}


def load_rating_stream(
    table: AppendTable, source: UploadStream, stop_after: int | None = None
) -> None:
    """Append the available rating files from `source`, deduplicated by `file_id`.

    The stream carries only file IDs and locations, and tracks seen IDs in the state store, so the
    cost of a batch does not grow with load history. File contents are read directly from the
    source. If `stop_after` is set, the stream stops once this call has loaded that many batches.
    """
    spark, batch_counter = table.spark, count(1)

    def load_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df, "arrivals")
        batch_size = (
            min(math.ceil(batch_df.count() / MIN_BATCHES), MAX_BATCH_FILES) or 1
        )
        for part, locations in enumerate(
            batched(batch_df.sort("file_id").toLocalIterator(), batch_size)
        ):
            if not table.has(commit_name := f"batch-{batch_id}.{part}"):
                locations_df = broadcast(
                    create_small_dataframe(spark, locations, _UPLOAD_LOCATION_SCHEMA)
                )
                files_df = source.read({location.path for location in locations})
                commit_uploads(
                    table,
                    files_df.join(locations_df, locations_df.columns, "semi"),
                    commit_name,
                    commit_name,
                )
                log.info("%s: %d files are in", commit_name, len(locations))
                if next(batch_counter) == stop_after:
                    raise StopStream

    loaded_files_df = table.attached("audit", FILE_AUDIT_SCHEMA, f"{DELIVERY_PREFIX}*")
    upload_locations_df = source.uploads.select("file_id", "path", "row")
    new_files_df = upload_locations_df.dropDuplicates(["file_id"]).join(
        loaded_files_df, "file_id", "anti"
    )
    settings = get_unset_defaults(spark, LARGE_STATE_SETTINGS) | _small_state_settings(
        spark
    )
    catch_up(new_files_df, f"{table.path}/_stream", load_micro_batch, settings=settings)


def batch_report(table: AppendTable) -> DataFrame:
    """Return file counts, row counts and duration for each batch loaded by `load_rating_stream`."""
    audit_by_batch = table.attached("audit", FILE_AUDIT_SCHEMA).groupBy("load_id")
    return audit_by_batch.agg(
        F.count("*").alias("n_files"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("rows_rejected").alias("rows_rejected"),
        F.max("elapsed_seconds").alias("elapsed_seconds"),
    )


@job
def stream_rating_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load new rating files from the landing table into `ratings` and return that table.

    The stream stops after its first batch to fail fast on an unwritable target, then resumes from
    its checkpoint. Use `batch_report` for per-batch metrics.
    """
    path = f"{target or new_folder(spark, 'ratings')}/ratings"
    table = AppendTable(spark, path, DELIVERED_RATINGS_SCHEMA)
    uploads = stream_stored_uploads(spark, data_dir, "rating_files")
    load_rating_stream(table, uploads, stop_after=1)
    load_rating_stream(table, uploads)
    return table.read()


@job
def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `daily_ratings` with the row count, usable row count and mean rating per UTC day.

    There is no watermark, so late-arriving rows always update their day. State still stays small,
    with one entry per day. Each call processes only new files and returns the updated table.
    """
    path = f"{target or new_folder(spark, 'ratings')}/daily_ratings"
    table = KeyedTable(spark, path, DAILY_SCHEMA, keys=["rating_day"])
    daily_stats_df = (
        stream_table(spark, data_dir, "film_ratings", files_per_batch)
        .withColumn("rating_day", epoch_to_date(col("epoch_seconds")))
        .where("rating_day IS NOT NULL")
        .groupBy("rating_day")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(is_usable()).alias("n_usable"),
            avg(when(is_usable(), col("rating"))).alias("mean_rating"),
        )
    )
    upsert_streaming_aggregate(table, daily_stats_df, _small_state_settings(spark))
    return table.read()
