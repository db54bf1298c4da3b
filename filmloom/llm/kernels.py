"""Run NumPy kernels in Spark tasks, chunking the input to bound memory usage."""

import ctypes
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.llm.ragged import run_starts

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so empty texts also count toward the chunk limit.
ROW_BYTES = 256


def columns(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels: convert null to empty and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def _call_and_release(kernel: Callable[..., pa.Array], *inputs: object) -> pa.Array:
    """Call `kernel`, then release unused memory so reused workers don't stay at peak usage.

    Arrow has its own memory pool. NumPy memory is returned to the OS only if the C library provides
    `malloc_trim`.
    """
    result = kernel(*inputs)
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
    return result


def chunked(
    kernel: Callable[..., pa.Array], chunk_bytes: int
) -> Callable[..., pa.Array]:
    """Wrap `kernel` so each call gets at most `chunk_bytes` of its first input, plus one row."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        row_sizes = pc.binary_length(arrays[0]).to_numpy().astype(np.int64) + ROW_BYTES
        chunk_starts = run_starts((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)
        chunks = (
            slice(start, stop)
            for start, stop in pairwise([*chunk_starts, len(row_sizes)])
        )
        return pa.concat_arrays(
            [kernel(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return apply_in_chunks


def apply_kernel(
    kernel: Callable[..., pa.Array],
    returns: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to `inputs` as an Arrow UDF with return type `returns`.

    The first input must be a non-null string or binary column. Each call receives at most
    `chunk_bytes` of it, plus one row. Values are never split or truncated, and only `inputs` are
    serialized to Python.
    """
    return arrow_udf(chunked(partial(_call_and_release, kernel), chunk_bytes), returns)(
        *inputs
    )


def map_groups(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], pa.StructArray], returns: str
) -> DataFrame:
    """Apply `kernel` to batches of complete groups, with each group's rows contiguous.

    `rows` must have a bigint `group` column, and the caller must bound the size of each group.
    Unlike a grouped map, this handles thousands of small groups in a single call.
    """
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _align_batches_to_groups(batches):
            yield pa.RecordBatch.from_struct_array(
                _call_and_release(kernel, chunk)
            ).cast(schema)

    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(map_partition, returns)
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_starts(batch["group"].to_numpy())
        rows_per_chunk = CHUNK_BYTES * len(batch) // batch.nbytes + 1
        chunk_starts = group_starts[run_starts(group_starts // rows_per_chunk)]
        yield from (batch[start:stop] for start, stop in pairwise(chunk_starts))
        pending = [batch[chunk_starts[-1] :]]
    yield from pending
