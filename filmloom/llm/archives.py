"""Deduplicated WARC archives that store each payload once, with revisit records for duplicates."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    raise_error,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom import filesystem
from filmloom.llm.kernels import CHUNK_BYTES, ROW_BYTES
from filmloom.llm.tables import read_pages
from filmloom.llm.warc import (
    PAGE_ID_FIELD,
    Capture,
    build_warcinfo_member,
    build_page_member,
    read_records,
)
from filmloom.operators.joins import HOT_KEY_ROWS, lookup, plan_salting
from filmloom.workspace import new_folder, eager_shuffle_cleanup, stage

# Below this size, a revisit record's header overhead exceeds the payload bytes it saves.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    target: str,
    date_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    hot_digest_rows: int = HOT_KEY_ROWS,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to archives in a new directory.

    Among identical payloads of at least `min_revisit_bytes`, the row with the smallest `page_id`
    becomes the response record and the rest become revisit records. Only headers are shuffled to
    select the response. The directory is committed atomically. `date_column` optionally names a
    column of ISO 8601 UTC timestamps; the date defaults to the current time.

    A null `html` is written as an empty payload and a null `url` as 'about:blank'. A null
    `page_id` sorts last, and ties are broken by URL and date. Rows that match on all of these
    fields produce identical records. Other columns are ignored.
    """
    spark = pages.sparkSession
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    if filesystem.exists(spark, target):
        raise FileExistsError(target)
    date = coalesce(date_column, lit(now)) if date_column else lit(now)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        struct(
            col("page_id").cast("bigint").alias("page_id"),
            col("url").cast("string").alias("url"),
            date.alias("date"),
        ).alias("capture"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    first_capture = min_by(
        "capture", struct(col("capture.page_id").isNull(), "capture")
    )
    originals = stage(
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(count("*").alias("n_copies"), first_capture.alias("original"))
        .where("n_copies > 1"),
        "originals",
    )
    salting = plan_salting(
        originals.select("digest", "n_copies"), ["capture"], hot_digest_rows
    )
    is_revisit = col("original") != col("capture")
    records = lookup(captures, originals, ["digest"], salting=salting).select(
        "capture",
        "digest",
        "size",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )
    archives = records.mapInArrow(
        partial(_build_archives, now, archive_bytes), "content binary"
    )
    _write_gzip_files(archives, target)


def _build_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's records into archives, rolling over at `archive_bytes`."""
    archive = bytearray()
    for batch in batches:
        for row in batch.to_pylist():
            original = row["original"] and Capture(**row["original"])
            archive += b"" if archive else build_warcinfo_member(date)
            archive += build_page_member(
                Capture(**row["capture"]),
                row["digest"],
                row["size"],
                row["payload"],
                original,
            )
            if len(archive) >= archive_bytes:
                yield _to_truncated_archive_batch(archive, date)
                archive = bytearray()
    if archive:
        yield _to_truncated_archive_batch(archive, date)


def _to_truncated_archive_batch(archive: bytearray, date: str) -> pa.RecordBatch:
    """Return the archive as a single-row batch, without its trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, which is 0 below
    16 MiB. If that byte is nonzero, a small warcinfo member is appended first.
    """
    if archive[-1]:
        archive += build_warcinfo_member(date)
    return pa.record_batch({"content": [bytes(archive[:-1])]})


def _write_gzip_files(archives: DataFrame, target: str) -> None:
    """Write one file per row, using a NUL line separator to restore the trailing zero byte.

    Spark's writer works on every file system and discards the output of failed task attempts.
    """
    spark = archives.sparkSession
    temp_path = filesystem.make_temp_sibling_path(target)
    writer = archives.select(col("content").cast("string")).write
    with eager_shuffle_cleanup(spark):
        writer.option("maxRecordsPerFile", 1).text(
            temp_path, compression="none", lineSep="\0"
        )

    def rename_to_warc(path: str) -> None:
        filesystem.move_into_place(spark, path, path.removesuffix(".txt") + ".warc.gz")

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename_to_warc, filesystem.glob_paths(spark, f"{temp_path}/part-*.txt")
            )
        )
    filesystem.move_into_place(spark, temp_path, target)


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                yield from _parse_archive(path, memoryview(content.as_buffer()))
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


def _parse_archive(path: str, archive: memoryview) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in read_records(archive):
        get_header = record.fields.get
        if get_header("warc-type") in ("response", "revisit"):
            page_id = get_header(PAGE_ID_FIELD.lower())
            values = (
                path,
                record.offset,
                get_header("warc-type"),
                get_header("warc-record-id"),
                int(page_id) if page_id else None,
                get_header("warc-target-uri"),
                get_header("warc-date"),
                get_header("warc-payload-digest"),
                record.payload,
            )
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            batch_bytes += len(record.block) + ROW_BYTES
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read response and revisit records from `.warc.gz` files, with their paths and offsets.

    Each task holds one compressed file in memory at a time. A corrupt file fails the job with an
    error that includes its path.
    """
    files = spark.read.format("binaryFile").load(
        archive_dir, pathGlobFilter="*.warc.gz"
    )
    return files.select("path", "content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame,
    inherit: tuple[str, ...] = ("payload",),
    hot_digest_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Populate each revisit's `inherit` columns from the response with the same `declared_digest`.

    `refers_to` is that response's `page_id`, or the smallest one if several match. Unmatched
    revisits get nulls. Responses pass through unchanged, and only revisited ones are joined.
    """
    records = stage(records, "records")
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    revisit_counts = stage(revisits.groupBy("declared_digest").count(), "revisited")
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    originals = (
        responses.join(revisit_counts, "declared_digest", "semi")
        .groupBy("declared_digest")
        .agg(min_by(struct(col("page_id").alias("refers_to"), *inherit), sort_key))
        .toDF("declared_digest", "original")
        .select("declared_digest", "original.*")
    )
    salting = plan_salting(revisit_counts, ["record_id"], hot_digest_rows)
    resolved_df = lookup(
        revisits.drop(*inherit), originals, ["declared_digest"], salting=salting
    )
    return responses.unionByName(resolved_df, allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in `source`, e.g. from multiple crawls, with deduplicated payloads.

    All headers are regenerated. A revisit with no matching response fails the job.
    """
    unmatched_error = raise_error(
        concat(lit("no response for the revisit "), "record_id")
    )
    pages = resolve_revisits(read_archives(spark, source))
    write_archives(
        pages.withColumn("html", coalesce("payload", unmatched_error)), target, "date"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated archives and return the stored metadata for each page.

    Sizes and digests are computed from the payloads as read back. Revisits inherit them from
    their response.
    """
    target = target or new_folder(spark, "archives")
    write_archives(read_pages(spark, data_dir), target)
    metadata_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    headers = read_archives(spark, target).withColumns(metadata_columns).drop("payload")
    resolved_df = resolve_revisits(headers, inherit=tuple(metadata_columns))
    return resolved_df.select("page_id", *metadata_columns, "record_type", "refers_to")
