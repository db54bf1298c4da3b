"""Landing tables: raw source rows and uploaded files, stored as Parquet in one data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from filmloom import filesystem

# The columns of a catalog export.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
RATING_COLUMNS = ("user_id", "movie_id", "rating", "epoch_seconds")

RECORDS_SCHEMA = "pos bigint, json_text string"
CATALOG_SCHEMA = ", ".join(
    ["pos bigint", *(f"{name} string" for name in CATALOG_COLUMNS)]
)
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"
UPLOADS_SCHEMA = "file_id bigint, file_name string, file_text string"

SCHEMAS = {
    "film_records": RECORDS_SCHEMA,
    "film_catalog": CATALOG_SCHEMA,
    "film_ratings": RATINGS_SCHEMA,
    "record_files": UPLOADS_SCHEMA,
    "catalog_files": UPLOADS_SCHEMA,
    "rating_files": UPLOADS_SCHEMA,
}

# On-disk size of raw text that justifies a separate parsing task.
TEXT_BYTES_PER_TASK = 128 << 10
# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of a landing table in bytes."""
    return filesystem.get_disk_usage(spark, table_path(data_dir, name)).bytes


def source_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition the raw text of table `name` if its scan would leave cores idle.

    Parsing is far more expensive than reading. The shuffle is skipped when there is already about
    one file or full-sized row group per core, as with any large table.
    """
    disk_usage = filesystem.get_disk_usage(df.sparkSession, table_path(data_dir, name))
    n_scan_tasks = max(disk_usage.files, disk_usage.bytes // ROW_GROUP_BYTES, 1)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, math.ceil(disk_usage.bytes / TEXT_BYTES_PER_TASK))
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions >= 2 * n_scan_tasks
        else df
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table of raw text with enough partitions for parallel parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, name), data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream, by default four files per core per micro-batch."""
    files_per_batch = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    # A file stream source accepts a directory or a glob, and only a glob can match a single file.
    pattern = table_path(filesystem.escape_glob(data_dir), f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern, recursiveFileLookup=True)
