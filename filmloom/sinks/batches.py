"""Resumable loading of a large Parquet table in batches of bounded size.

A batch is a row range within one source file. This requires no key, sort or shuffle, and keeps
batch boundaries deterministic, even after a restart on a cluster of a different size.
"""

import hashlib
import logging
import math
import re
import time
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros, xxhash64

from filmloom import filesystem
from filmloom.session import get_unset_defaults, temporary_settings
from filmloom.sinks.ledger import InputChangedError, fingerprint
from filmloom.sinks.tables import AppendTable

log = logging.getLogger(__name__)

BATCH_ROWS = 1_000_000
PROGRESS_SCHEMA = (
    "load_id string, batch_no bigint, first_row bigint, n_rows bigint, "
    "rows_imported bigint, elapsed_seconds double"
)
# Each task reads its batches sequentially, so the sort before a partitioned write can be skipped.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class SourceFile(NamedTuple):
    """Source file metadata from the file listing and the Parquet footer."""

    path: str
    path_hash: int
    size: int
    modified: int
    n_rows: int


class Batch(NamedTuple):
    """Rows `start` to `stop - 1` of `file`, at row offset `first_row` within the overall load."""

    number: int
    file: SourceFile
    start: int
    stop: int
    first_row: int

    @property
    def rows_imported(self) -> int:
        """The cumulative row count after this batch is committed."""
        return self.first_row + self.stop - self.start


class BatchSource:
    """A plain Parquet scan that caches its row counts and checksums for reuse across loads."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._checksums: dict[int, str] = {}

    @cached_property
    def files(self) -> list[SourceFile]:
        """The non-empty source files, in load order."""
        return _list_source_files(self.rows)

    def checksum(self, batch_size: int) -> str:
        """Return a checksum of all rows, their file names and row indexes, and the batch size."""
        if batch_size not in self._checksums:
            batching_cols = (
                "_metadata.file_name",
                "_metadata.row_index",
                lit(batch_size),
            )
            self._checksums[batch_size] = (
                f"{fingerprint(self.rows.select('*', *batching_cols)):x}"
            )
        return self._checksums[batch_size]


def load_in_batches(
    source: DataFrame | BatchSource,
    table: AppendTable,
    load_id: str,
    batch_size: int = BATCH_ROWS,
    batches_at_once: int | None = None,
    stop_after: int | None = None,
) -> int:
    """Append `source`, a plain Parquet scan, to `table` and return the load's cumulative row count.

    Up to `batches_at_once` batches, by default a few per core, are written in parallel. Each is
    then committed separately, along with its row in the `progress` side table. Rerunning with the
    same `load_id` resumes after the last committed batch, and raises `InputChangedError` if the
    source rows have changed. `stop_after` limits the number of batches loaded by this call.
    """
    source = source if isinstance(source, BatchSource) else BatchSource(source)
    start_time, files = time.monotonic(), source.files
    listing_checksum = hashlib.blake2b(
        repr((batch_size, files)).encode(), digest_size=8
    ).hexdigest()
    rows_imported, previous_listing_checksum, content_checksum = _get_load_state(
        table, load_id
    )
    # Scan the rows to compute their checksum only on the first run or if the file listing changed.
    if listing_checksum != previous_listing_checksum:
        previous_content_checksum = content_checksum
        content_checksum = source.checksum(batch_size)
        if previous_content_checksum not in (None, content_checksum):
            raise InputChangedError(load_id, "source or batch size")

    # A write fully scans every file it touches, so by default a batch group is at least as large
    # as the largest file.
    max_batches_per_file = math.ceil(
        max((file.n_rows for file in files), default=0) / batch_size
    )
    cores = source.rows.sparkSession.sparkContext.defaultParallelism
    pending_batches = islice(
        _split_into_batches(files, batch_size, rows_imported), stop_after
    )
    for batch_group in batched(
        pending_batches, batches_at_once or max(4 * cores, max_batches_per_file)
    ):
        staging_dir = filesystem.make_temp_sibling_path(f"{table.path}/wave")
        _write_batches_in_parallel(source.rows, batch_group, batch_size, staging_dir)
        for batch in batch_group:
            partition_dir = f"{staging_dir}/_file={batch.file.path_hash}"
            rows_imported = batch.rows_imported
            commit_name = (
                f"{load_id}.{listing_checksum}.{content_checksum}.{rows_imported}"
            )
            with table.append(
                commit_name, f"{partition_dir}/_start={batch.start}"
            ) as commit:
                elapsed = time.monotonic() - start_time
                progress = (
                    batch.number,
                    batch.first_row,
                    batch.stop - batch.start,
                    rows_imported,
                )
                commit.attach_rows(
                    "progress", [(load_id, *progress, elapsed)], PROGRESS_SCHEMA
                )
            log.info(
                "%s: rows %d to %d after %.1f s",
                load_id,
                batch.first_row,
                rows_imported,
                elapsed,
            )
    return rows_imported


def _list_source_files(source_df: DataFrame) -> list[SourceFile]:
    """Collect one metadata row per source file. The result is no larger than Spark's file index."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_counts_df = source_df.groupBy(
        *(f"_metadata.{field}" for field in metadata_fields)
    ).count()
    modified_micros = unix_micros("file_modification_time")
    listing_df = file_counts_df.select(
        "file_path", xxhash64("file_path"), "file_size", modified_micros, "count"
    )
    return sorted(map(SourceFile._make, listing_df.collect()))


def _split_into_batches(
    files: Sequence[SourceFile], batch_size: int, skip_rows: int
) -> Iterator[Batch]:
    batch_number = first_row = 0
    for file in files:
        for start in range(0, file.n_rows, batch_size):
            batch = Batch(
                batch_number + 1,
                file,
                start,
                min(start + batch_size, file.n_rows),
                first_row,
            )
            if first_row >= skip_rows:
                yield batch
            batch_number = batch.number
            first_row = batch.rows_imported


def _get_load_state(
    table: AppendTable, load_id: str
) -> tuple[int, str | None, str | None]:
    """Parse a load's row count, listing checksum and content checksum from its commit names."""
    pattern = re.compile(rf"{re.escape(load_id)}\.(\w+)\.(\w+)\.(\d+)")
    matches = filter(None, map(pattern.fullmatch, table.commits()))
    return max(
        ((int(match[3]), match[1], match[2]) for match in matches),
        default=(0, None, None),
    )


def _write_batches_in_parallel(
    source_df: DataFrame, batches: Sequence[Batch], batch_size: int, staging_dir: str
) -> None:
    """Write consecutive batches to one partition directory each. Spark prunes all other files."""
    first, last = batches[0], batches[-1]
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    batches_df = source_df.where(
        file_path.between(first.file.path, last.file.path)
        & ((row_index >= first.start) | (file_path > first.file.path))
        & ((row_index < last.stop) | (file_path < last.file.path))
    )
    partition_cols = {
        "_file": xxhash64(file_path),
        "_start": row_index - row_index % batch_size,
    }
    with temporary_settings(
        batches_df.sparkSession,
        get_unset_defaults(batches_df.sparkSession, _CONCURRENT_WRITER_SETTINGS),
    ):
        batches_df.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(staging_dir)
