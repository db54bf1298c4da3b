"""Order-dependent operators that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lag,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from filmloom.functions.arrays import count_below
from filmloom.operators.shaping import create_small_dataframe
from filmloom.session import shuffle_partitions
from filmloom.workspace import checkpoint

BLOCK_BITS = 16
# Sampled boundaries produce uneven slices, so use many per task to balance the load.
SLICES_PER_TASK = 64
MIN_SLICE_ROWS = 16


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    Rows are range-partitioned, summed in parallel and then offset by the totals of the preceding
    partitions. The only window over a whole group holds one row per partition.
    The `by` columns must not be null.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    # Range boundaries are sampled, so checkpoint to fix them before two plans rely on them.
    sliced = checkpoint(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_weight": weight, "_all": lit(0)}
        )
    )
    offset_window = (
        Window.partitionBy("_all", *by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy("_all", *by, "_slice")
        .agg(F.sum("_weight").alias("_total"))
        .select(*by, "_slice", F.sum("_total").over(offset_window).alias("_offset"))
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = coalesce("_offset", lit(0)) + F.sum("_weight").over(running_window)
    # The window needs this join's shuffle anyway, so a broadcast would save nothing.
    with_offsets = sliced.join(offsets.hint("shuffle_hash"), [*by, "_slice"])
    return with_offsets.select(*df.columns, total.alias(output_col))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return with_running_total(df, output_col, lit(1), order_by, by)


def with_row_index(
    df: DataFrame, output_col: str, source_col: str, pos_col: str
) -> DataFrame:
    """Add a global 0-based row index, ordered by `source_col` and then `pos_col`.

    Positions must be integers that are unique within a source. They are grouped into blocks of
    bounded size, so only the blocks' row counts are sorted and checkpointed, not the rows.
    """
    keys = [source_col, "_block"]
    with_block = df.withColumn("_block", shiftright(pos_col, BLOCK_BITS))
    ends = with_running_total(
        with_block.groupBy(*keys).count(), "_end", col("count"), keys
    )
    starts = ends.select(*keys, (col("_end") - col("count")).alias("_start"))
    index = (
        col("_start")
        + row_number().over(Window.partitionBy(*keys).orderBy(pos_col))
        - 1
    )
    return with_block.join(starts.hint("shuffle_hash"), keys).select(
        index.alias(output_col), *df.columns
    )


def with_previous_row(
    df: DataFrame,
    output_col: str,
    pos_col: str,
    columns: Sequence[str],
    wrap: bool = False,
) -> DataFrame:
    """Add a struct of `columns` from the previous row, ordered by the integer column `pos_col`.

    The first row gets null, or the last row if `wrap` is set. Rows are split into slices at sampled
    positions, and the last row of each slice is copied into the next, so one shuffle is enough.
    """
    pos = col(pos_col)
    n_rows, max_pos = df.agg(count("*"), F.max(pos)).first()
    stride = (
        n_rows // (SLICES_PER_TASK * shuffle_partitions(df.sparkSession))
        + MIN_SLICE_ROWS
    )
    sampled = df.select(pos).dropna().where(xxhash64(pos) % stride == 0).distinct()
    bounds = sorted({row[0] for row in sampled.collect()} | {max_pos or 0})

    # A string literal takes one JVM call, whereas a list literal takes one per element.
    bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    slice_id = col("_own")
    next_slice_id = (slice_id + 1) % len(bounds) if wrap else slice_id + 1
    copy_flags = when(get(bounds_array, slice_id) == pos, lit([False, True])).otherwise(
        lit([False])
    )
    sliced = (
        df.withColumn("_own", count_below(bounds_array, pos))
        .withColumn("_lent", explode(copy_flags))
        .withColumn("_slice", when(col("_lent"), next_slice_id).otherwise(slice_id))
    )
    window = Window.partitionBy("_slice").orderBy(desc("_lent"), pos)
    lagged = sliced.withColumn(output_col, lag(struct(*columns)).over(window))
    return lagged.where("NOT _lent").drop("_own", "_lent", "_slice")


def positions_between(
    df: DataFrame, pos_col: str, start: int, stop: int, from_end: bool = False
) -> list[int]:
    """Return the sorted `pos_col` values at indices [`start`, `stop`), descending if `from_end`."""
    # Every task sends its first `stop` values to one merge, so use no more tasks than cores.
    positions = df.select(pos_col).coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    ordered = positions.orderBy(pos_col, ascending=not from_end)
    return [row[0] for row in ordered.offset(start).limit(stop - start).collect()]


def preview_rows(
    df: DataFrame,
    size: int,
    mid_start: int | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Return the first and last `size` rows by `pos`, plus `size` from index `mid_start`, if set.

    Pass materialised `positions` so that an expensive `df` is evaluated only once.
    """
    positions = df if positions is None else positions
    last_index = positions.count() - 1
    head = positions_between(positions, "pos", 0, size)
    middle = (
        []
        if mid_start is None
        else positions_between(positions, "pos", mid_start, mid_start + size)
    )
    tail = positions_between(positions, "pos", 0, size, from_end=True)
    index_rows = [
        *(("head", index, pos) for index, pos in enumerate(head)),
        *(("middle", index, pos) for index, pos in enumerate(middle, mid_start or 0)),
        *(("tail", last_index - offset, pos) for offset, pos in enumerate(tail)),
    ]
    index_df = create_small_dataframe(
        df.sparkSession, index_rows, "section string, row_index bigint, pos bigint"
    )
    selected = df.where(col("pos").isin(head + middle + tail))
    return selected.join(broadcast(index_df), "pos").select(
        "section", "row_index", *df.columns
    )


def sample_rows(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Sample `n` rows uniformly without replacement. `key_cols` must uniquely identify each row.

    Rows are chosen by a hash of the seed and key, so partitioning and retries do not affect the
    sample.
    """
    return df.orderBy(xxhash64(lit(seed), *key_cols)).limit(n)
