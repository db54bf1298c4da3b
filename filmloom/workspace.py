"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmloom.session import is_local, get_unset_defaults, temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, AQE neither coalesces small partitions nor splits skewed ones in a cached plan.
_ADAPTIVE_CACHE_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Without this, shuffle files stay on the executors until garbage collection triggers their cleanup.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A default-sized input split holds tens of millions of narrow rows, too many to sort in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "24m"}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="filmloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning. Best for results read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write deletes its shuffle files as soon as it completes."""
    return temporary_settings(spark, get_unset_defaults(spark, _EAGER_SHUFFLE_CLEANUP))


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that keeps input splits of narrow tables small enough to sort in memory."""
    return temporary_settings(spark, get_unset_defaults(spark, _SMALL_SPLITS))


def stage(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and read the result back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. This
    stops size estimates from compounding in loops, and lets Spark broadcast it only if it is small.
    """
    path = new_folder(rows.sparkSession, label)
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across several writes, and unpersist on exit."""
    spark = rows.sparkSession
    with temporary_settings(
        spark, get_unset_defaults(spark, _ADAPTIVE_CACHE_PARTITIONS)
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
