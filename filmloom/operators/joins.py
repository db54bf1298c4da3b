"""Skew-tolerant joins for data where one key holds a large share of the rows."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
)

from filmloom.operators.sketches import frequent_values
from filmloom.session import heap_per_task, shuffle_partitions, temporary_settings
from filmloom.workspace import checkpoint

HOT_KEY_ROWS = 20_000
# Salts can hash to the same task, so use several salts per task.
SALTS_PER_TASK = 4
# Bounds the size of the key sketch. Less frequent keys are left to adaptive query execution (AQE).
MIN_SKETCHED_SHARE = 0.001
MIN_ROWS_PER_CACHED_PART = 140_000
# A task keeps a hash table of its partition's keys, which cannot spill. A key with twenty numeric
# values takes about 300 bytes, and Spark gives such tables a little over half of the heap.
HEAP_BYTES_PER_KEY = 600
TILE_SIDE = 1_000
# Avoids a shuffle when both sides are co-partitioned on just one of their join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Uses sort aggregation instead of a hash table when rows are already sorted by the grouping keys.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Aggregates a DataFrame to one row per distinct value of the given key columns.
Aggregate = Callable[[DataFrame, list[str]], DataFrame]


class Salting(NamedTuple):
    """A salting plan: `parts` maps each hot value of `key` to its number of salt buckets.

    Rows are assigned to buckets by a hash of the `spread_by` columns.
    """

    key: str
    parts: Mapping[Any, int]
    spread_by: Sequence[str]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a `_salt` column that assigns each row to a salt bucket."""
        return rows.withColumn("_salt", pmod(F.hash(*self.spread_by), self._n_parts()))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of `lookup_df` once for every `_salt` of its key."""
        return lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._n_parts() - 1))
        )

    def _n_parts(self) -> Column:
        key = col(self.key)
        n_buckets = when(key.isNull(), self.parts.get(None, 1))
        if hot_keys := [value for value in self.parts if value is not None]:
            bucket_counts = map_from_arrays(
                lit(hot_keys), lit([self.parts[v] for v in hot_keys])
            )
            n_buckets = n_buckets.when(key.isin(hot_keys), bucket_counts[key])
        return n_buckets.otherwise(1)


def plan_salting(
    counts: DataFrame, salt_cols: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> Salting:
    """Build a salting plan from (key, row count) pairs, splitting keys above `min_rows` by size.

    No salt bucket is larger than a fraction of a task's fair share. Only a few keys per task can
    exceed that size, so only those are collected to the driver.
    """
    key, count_col = counts.columns
    n_salts = SALTS_PER_TASK * shuffle_partitions(counts.sparkSession)
    hot_counts = dict(
        counts.where(col(count_col) > min_rows).orderBy(desc(count_col)).take(n_salts)
    )
    bucket_size = sum(hot_counts.values()) / n_salts
    bucket_counts = {
        value: math.ceil(n / bucket_size)
        for value, n in hot_counts.items()
        if n > bucket_size
    }
    return Salting(key, bucket_counts, salt_cols)


def find_hot_keys(
    rows: DataFrame, key: str, salt_cols: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> Salting:
    """Count the rows per `key` and build a salting plan with `plan_salting`."""
    return plan_salting(rows.groupBy(key).count(), salt_cols, min_rows)


def sketch_hot_keys(
    rows: DataFrame, key: str, salt_cols: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> Salting:
    """Approximate `find_hot_keys` for high-cardinality string or numeric keys.

    Only the sketches are shuffled.
    """
    min_share = max(
        1 / (SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)), MIN_SKETCHED_SHARE
    )
    # The sketch skips nulls, so encode null as '' and prefix every other key with '='.
    encoded = rows.selectExpr(f"coalesce('=' || string(`{key}`), '') AS written")
    counts = frequent_values(encoded, "written", min_share, min_share / 2).selectExpr(
        f"CAST(substr(nullif(value, ''), 2) AS {dict(rows.dtypes)[key]}) AS `{key}`",
        "estimate",
    )
    return plan_salting(counts, salt_cols, min_rows)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salting: Salting | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup_df` with few rows per key. Null keys match only with `null_safe`.

    With `salting`, the rows of hot keys are spread over many tasks, and the matching lookup rows
    are replicated to each.

    AQE splits any other skewed partition, but only when both sides come straight from a shuffle.
    A lookup table just aggregated by the join key is already partitioned by it, which would disable
    that optimisation. Null-safe equality hashes differently, so it forces a reshuffle of the table.
    """
    has_key = (
        "true" if null_safe else " AND ".join(f"`{key}` IS NOT NULL" for key in on)
    )
    lookup_df = lookup_df.where(has_key)
    if how == "inner":
        rows = rows.where(has_key)
    if salting and salting.parts:
        rows, lookup_df, on = (
            salting.deal(rows),
            salting.copy(lookup_df),
            [*on, "_salt"],
        )
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = rows.join(lookup_df.withColumnsRenamed(aliases), condition, how)
    return joined.drop(*aliases.values(), "_salt")


class PlacedRows(NamedTuple):
    """Rows partitioned by a salted key into `_part`, for repeated joins without reshuffling."""

    rows: DataFrame
    salting: Salting
    n_parts: int

    def where(self, condition: Column) -> "PlacedRows":
        """Filter the rows, preserving their partitioning."""
        return self._replace(rows=self.rows.where(condition))

    def lookup(
        self, lookup_df: DataFrame, hot_df: DataFrame | None = None
    ) -> DataFrame:
        """Inner join on the key, shuffling only `lookup_df`, and only if it has no `_part` column.

        The few lookup rows for hot keys may be passed separately as `hot_df`, as returned by
        `per_key`. Row order is preserved.
        """
        key = self.salting.key
        if "_part" not in lookup_df.columns:
            lookup_df = _repartition_salted(
                self.salting.copy(lookup_df), key, self.n_parts
            ).distinct()
        if hot_df is None:
            return self.rows.join(lookup_df.hint("shuffle_hash"), ["_part", key]).drop(
                "_part"
            )
        values = struct(*hot_df.drop(key).columns)
        lookup_df = lookup_df.select("_part", key, values.alias("_usual")).hint(
            "shuffle_hash"
        )
        return (
            self.rows.join(lookup_df, ["_part", key], "left")
            .join(broadcast(hot_df.select(key, values.alias("_hot"))), key, "left")
            .withColumn("_found", coalesce("_usual", "_hot"))
            .where("_found IS NOT NULL")
            .select(*self.rows.drop("_part").columns, "_found.*")
        )

    def routes(self, join_key: str) -> DataFrame:
        """Build a routing table of the partitions (`_parts`) containing each `join_key` value."""
        key_parts = self.rows.select(join_key, "_part").distinct().repartition(join_key)
        return checkpoint(
            key_parts.groupBy(join_key).agg(collect_list("_part").alias("_parts"))
        )

    def lookup_along(self, routes: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner join on the `routes` key, sending a lookup row once to each partition using it.

        Rows already sorted by that key are merge-joined without another shuffle or sort.
        """
        join_key = routes.columns[0]
        routed = routes.join(lookup_df.hint("merge"), join_key)
        replicated = routed.select(*lookup_df.columns, explode("_parts").alias("_part"))
        replicated = replicated.repartitionById(self.n_parts, "_part")
        return self.rows.join(replicated.hint("merge"), [join_key, "_part"])

    def per_key(self, rows: DataFrame, aggregate: Aggregate) -> list[DataFrame]:
        """Aggregate `rows` by key, shuffling only the partial aggregates of hot keys.

        `rows` must still have this partitioning and must not contain null keys.
        """
        key = self.salting.key
        hot_keys = list(self.salting.parts)
        local_agg = aggregate(rows.where(~col(key).isin(hot_keys)), ["_part", key])
        return (
            [local_agg, aggregate(rows.where(col(key).isin(hot_keys)), [key])]
            if hot_keys
            else [local_agg]
        )


def _repartition_salted(salted: DataFrame, key: str, n_partitions: int) -> DataFrame:
    with_partition_id = salted.withColumn(
        "_part", pmod(F.hash(key, "_salt"), n_partitions)
    ).drop("_salt")
    return with_partition_id.repartitionById(n_partitions, "_part")


def _choose_num_partitions(rows: DataFrame, n_rows: int, key: str) -> int:
    """Use at most one partition per core, or a multiple of the cores if the keys would not fit."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, n_rows // MIN_ROWS_PER_CACHED_PART + 1)
    keys_per_partition = heap_per_task(rows.sparkSession) // HEAP_BYTES_PER_KEY
    if n_rows > n_partitions * keys_per_partition:
        (n_keys,) = rows.agg(approx_count_distinct(key)).first()
        return cores * max(math.ceil(n_keys / (cores * keys_per_partition)), 1)
    return n_partitions


@contextmanager
def placed_for_lookups(
    rows: DataFrame,
    n_rows: int,
    salting: Salting,
    columns: Sequence[str],
    order_by: str | None = None,
    reduce: Aggregate | None = None,
) -> Iterator[PlacedRows]:
    """Repartition `columns` of `rows` once and cache them until the context exits.

    Joining or aggregating on another column shuffles one row per value and partition, so there is
    at most one partition per core unless the keys would not fit in memory. Joins and aggregations
    on the `order_by` column need no hash table.

    `reduce` merges rows with the same key and `order_by` within each partition, without an extra
    shuffle. All such rows are co-located if `salting` hashes only these two columns.
    """
    spark = rows.sparkSession
    n_partitions = _choose_num_partitions(rows, n_rows, salting.key)
    partitioned = _repartition_salted(
        salting.deal(rows).select(*columns, "_salt"), salting.key, n_partitions
    )
    sort_cols = [order_by, "_part"] if order_by else ["_part"]
    if reduce:
        partitioned = reduce(partitioned, [*sort_cols, salting.key])
    if order_by:
        partitioned = partitioned.sortWithinPartitions(*sort_cols)
    # Partitions are only scanned sequentially, so cache on disk and leave memory for the joins.
    partitioned.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only uses a cache's partitioning once the cache is materialised.
        partitioned.count()
        with temporary_settings(spark, _COPARTITIONED_JOIN_CONF | _SORT_AGGREGATE_CONF):
            yield PlacedRows(partitioned, salting, n_partitions)
    finally:
        partitioned.unpersist()


def band_join(
    left: DataFrame, right: DataFrame, width: int, tile_size: int = TILE_SIDE
) -> DataFrame:
    """Join rows with the same `key` whose integer `level` differs by at most `width`.

    Both sides have the columns `id`, `key` and `level`, where `level` has a small domain, such as
    years. The result has `key` and, prefixed with `left_` and `right_`, each row's `id`, `level`
    and match count (`partners`).

    The cross product of two levels of a key is split into tiles of about `tile_size` rows per side,
    so a hot key is joined by many tasks. Match counts are computed without generating the pairs.
    """
    combined = checkpoint(
        left.selectExpr("id", "key", "level", "true AS is_left").unionByName(
            right.selectExpr("id", "key", "level", "false AS is_left")
        )
    )
    counts = _band_row_counts(combined, width)
    with_counts = lookup(
        combined,
        counts,
        ["key", "level"],
        "inner",
        find_hot_keys(combined, "key", ["id"]),
    )
    left_tiles = _replicate_to_tiles(
        with_counts.where("is_left"), "left", "right", tile_size
    )
    right_tiles = _replicate_to_tiles(
        with_counts.where("NOT is_left"), "right", "left", tile_size
    )

    # Fix the partition count, or AQE would coalesce the join's small input into a few tasks.
    n_partitions = shuffle_partitions(combined.sparkSession)
    join_keys = ["key", "left_level", "right_level", "left_tile", "right_tile"]
    left_tiles = left_tiles.repartition(n_partitions, *join_keys)
    right_tiles = right_tiles.repartition(n_partitions, *join_keys)
    return left_tiles.join(right_tiles.hint("merge"), join_keys).drop(
        "left_tile", "right_tile"
    )


def _band_row_counts(combined: DataFrame, width: int) -> DataFrame:
    """Count each side's rows per key and level, and for the few levels in its band (`in_reach`)."""
    counts = combined.groupBy("key", "level").agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
    band_window = Window.partitionBy("key").orderBy("level").rangeBetween(-width, width)
    return counts.withColumns(
        {
            "in_reach": collect_list(struct("level", "n_left", "n_right")).over(
                band_window
            ),
            "left_partners": F.sum("n_right").over(band_window),
            "right_partners": F.sum("n_left").over(band_window),
        }
    ).where("left_partners > 0 AND right_partners > 0")


def _replicate_to_tiles(
    rows: DataFrame, side: str, other: str, tile_size: int
) -> DataFrame:
    """Hash each row to a tile index on its `side` and replicate it across the `other` side's tiles.

    This is repeated for every matching level.
    """
    exploded = rows.withColumn("facing", explode("in_reach")).where(
        f"facing.n_{other} > 0"
    )
    return exploded.selectExpr(
        "key",
        f"id AS {side}_id",
        f"{side}_partners",
        f"level AS {side}_level",
        f"facing.level AS {other}_level",
        f"pmod(xxhash64(id), ceil(n_{side} / {tile_size})) AS {side}_tile",
        f"explode(sequence(0L, ceil(facing.n_{other} / {tile_size}) - 1)) AS {other}_tile",
    )
