"""Pairwise set intersection sizes, for skewed data where a member may belong to very many sets.

Sets are partitioned into blocks, and each pair of blocks forms a tile, processed by one task. A
tile receives every member its sets share, so it computes their final overlap counts locally. The
many pairs below the overlap threshold are never materialized as rows.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from filmloom.operators.joins import lookup, plan_salting
from filmloom.operators.ordering import with_row_number
from filmloom.workspace import stage

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target memberships per block (one side of a tile). A task uses about 20 bytes per membership.
BLOCK_MEMBERSHIPS = 20_000_000
MIN_BLOCK_MEMBERSHIPS = 150_000
TILES_PER_CORE = 2
# Number of pairs a task sorts at once. A chunk may exceed this by the pairs of one set.
CHUNK_PAIRS = 500_000
_MAX_BITMASK_MEMBERS = 62


def set_overlaps(
    memberships: DataFrame,
    min_shared: int,
    block_size: int = BLOCK_MEMBERSHIPS,
    best: int | None = None,
) -> DataFrame:
    """Return the pairs of sets `a` < `b` that share at least `min_shared` members.

    The input must contain distinct (`set`, `member`) rows. The result has the intersection size
    `n_shared` and the union size `n_either`. The `min_shared` - 1 most frequent members cannot meet
    the threshold alone, so they skip pair generation and are counted from a per-set bitmask.
    A block has up to about `block_size` memberships; this does not affect the counts.

    If `best` is set, each tile prunes pairs that are outside the top `best` of both sets, ranked by
    Jaccard similarity (`n_shared` / `n_either`), then by `n_shared`, then by lowest neighbor ID.
    """
    memberships = stage(memberships, "memberships")
    non_null_df = memberships.where("member IS NOT NULL")
    member_counts = non_null_df.groupBy("member").agg(count("*").alias("n_sets"))
    n_hot = min(min_shared - 1, _MAX_BITMASK_MEMBERS)
    hot_members = [
        row.member
        for row in member_counts.orderBy(desc("n_sets"), "member").take(n_hot)
    ]
    bits = (
        when(col("member") == member, 1 << bit)
        for bit, member in enumerate(hot_members)
    )
    sets_df = memberships.groupBy("set").agg(
        count("*").alias("size"), bit_or(coalesce(*bits, lit(0))).alias("marks")
    )
    sets_df = sets_df.where(isnotnull("set") & (col("size") >= min_shared))
    # Assign sets round-robin in order of size to balance the blocks.
    sets_df = stage(with_row_number(sets_df, "number", [desc("size"), "set"]), "sets")
    salting_plan = plan_salting(sets_df.select("set", "size"), ["member"])

    n_blocks = _choose_num_blocks(sets_df, block_size)
    sets_df = sets_df.selectExpr(
        *("set", "size", "marks"),
        f"int((number - 1) % {n_blocks}) AS block",
        f"int((number - 1) div {n_blocks}) AS slot",
        "number - 1 AS number",
    )
    non_hot_df = non_null_df.where(~col("member").isin(hot_members))
    indexed_df = lookup(
        non_hot_df, sets_df.select("set", "number"), ["set"], "inner", salting_plan
    )
    tiles_df = _members_by_tile(indexed_df, n_blocks).unionByName(
        _sets_by_tile(sets_df, n_blocks), allowMissingColumns=True
    )
    schema_df = sets_df.selectExpr(
        "set AS one", "set AS other", "size AS n_shared", "size AS n_either"
    )
    pairs_df = tiles_df.repartitionById(math.comb(n_blocks + 1, 2), "tile").mapInArrow(
        partial(_count_tile_overlaps, min_shared, best, CHUNK_PAIRS), schema_df.schema
    )
    return pairs_df.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "n_shared", "n_either"
    )


def _choose_num_blocks(sets_df: DataFrame, block_size: int) -> int:
    """Return the fewest blocks that fit in task memory and keep all cores busy.

    Each additional block replicates the input once more.
    """
    n_sets, n_rows = sets_df.agg(count("*"), ifnull(F.sum("size"), lit(0))).first()
    n_tiles = TILES_PER_CORE * sets_df.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(math.sqrt(2 * n_tiles), n_rows / MIN_BLOCK_MEMBERSHIPS)
    return max(
        1, min(n_sets, math.ceil(max(blocks_for_parallelism, n_rows / block_size)))
    )


def _tile_id(block_col: str, other_block_col: str) -> Column:
    low = least(block_col, other_block_col)
    high = greatest(block_col, other_block_col)
    return (shiftright(high * (high + 1), 1) + low).cast("int").alias("tile")


def _members_by_tile(memberships: DataFrame, n_blocks: int) -> DataFrame:
    """Return the slots of each member's sets, for every tile where the member produces a pair.

    `lefts` holds the slots in the lower block and `rights` those in the higher block. `rights` is
    null for diagonal tiles, where a block is paired with itself.
    """
    # Repartition first: map-side aggregation would not reduce the shuffle size for collect_list.
    grouped = (
        memberships.select("member", "number").repartition("member").groupBy("member")
    )
    inverted_index = grouped.agg(collect_list("number").alias("numbers")).where(
        "size(numbers) > 1"
    )
    slots_by_block_sql = f"""transform(
        array_distinct(transform(numbers, n -> n % {n_blocks})),
        b -> named_struct(
            'block', b,
            'slots', transform(filter(numbers, n -> n % {n_blocks} = b), n -> int(n div {n_blocks}))
        )
    )"""
    return (
        inverted_index.selectExpr(f"explode(array({slots_by_block_sql})) AS pieces")
        .selectExpr("explode_outer(pieces) AS low", "pieces")
        .selectExpr("low", "explode_outer(pieces) AS high")
        .where(
            "low.block < high.block OR (low.block = high.block AND size(low.slots) > 1)"
        )
        .select(
            _tile_id("low.block", "high.block"),
            col("low.slots").alias("lefts"),
            expr("IF(low.block < high.block, high.slots, NULL) AS rights"),
        )
    )


def _sets_by_tile(sets_df: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each set's metadata (`facts`) to every tile that includes its block."""
    replicated_df = sets_df.withColumn(
        "facing", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    metadata = struct("set", "size", "marks", "block", "slot")
    return replicated_df.select(_tile_id("block", "facing"), metadata.alias("facts"))


def _count_tile_overlaps(
    min_shared: int,
    best: int | None,
    chunk_pairs: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in one tile whose overlap, including bitmask members, meets `min_shared`."""
    metadata, left_entries, right_slots, lengths, n_members = [], [], [], [], 0
    for batch in batches:
        metadata.append(batch["facts"].drop_null())
        left_lists = batch["lefts"].drop_null()
        right_lists = batch["rights"].drop_null()
        right_lists = right_lists if len(right_lists) else left_lists
        members = n_members + np.repeat(
            np.arange(len(left_lists)), left_lists.value_lengths().to_numpy()
        )
        left_entries.append(
            left_lists.flatten().to_numpy().astype(np.int64) << 32 | members
        )
        right_slots.append(right_lists.flatten().to_numpy().copy())
        lengths.append(right_lists.value_lengths().to_numpy())
        n_members += len(left_lists)
    if not n_members:
        return
    left_entries = np.concatenate(left_entries)
    right_slots, lengths = np.concatenate(right_slots), np.concatenate(lengths)

    metadata = pa.concat_arrays(metadata)
    blocks, slots = (metadata.field(name).to_numpy() for name in ("block", "slot"))
    metadata = metadata.take(np.lexsort((slots, blocks)))
    right_offset = np.count_nonzero(blocks < blocks.max())
    set_ids, sizes, bitmasks = (
        metadata.field(name) for name in ("set", "size", "marks")
    )
    finalize_counts = partial(
        _add_bitmask_overlaps, min_shared, sizes.to_numpy(), bitmasks.to_numpy()
    )
    chunks = (
        finalize_counts(pairs >> 32, (pairs & 0xFFFFFFFF) + right_offset, counts)
        for pairs, counts in _count_pairs(
            left_entries, right_slots, lengths, chunk_pairs
        )
    )
    for left, right, *counts in (
        chunks if best is None else _top_k_across_chunks(chunks, best, chunk_pairs)
    ):
        columns = [set_ids.take(left), set_ids.take(right), *counts]
        yield pa.record_batch(columns, ["one", "other", "n_shared", "n_either"])


def _count_pairs(
    left_entries: np.ndarray,
    right_slots: np.ndarray,
    lengths: np.ndarray,
    chunk_pairs: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of distinct pairs, packed as left slot << 32 | right slot, with their counts.

    A left set is never split across chunks. `left_entries` is packed as slot << 32 | member.
    `right_slots` concatenates the members' slot lists, whose sizes are given by `lengths`.
    """
    left_entries.sort()
    offsets = np.cumsum(lengths) - lengths
    set_starts = np.flatnonzero(
        np.diff((left_entries >> 32).astype(np.int32), prepend=np.int32(-1))
    )
    n_pairs = np.add.reduceat(
        lengths[left_entries.astype(np.uint32)], set_starts, dtype=np.int32
    )
    _, chunk_starts = np.unique(
        (np.cumsum(n_pairs) - n_pairs) // chunk_pairs, return_index=True
    )
    for start, stop in pairwise([*set_starts[chunk_starts], len(left_entries)]):
        members = left_entries[start:stop] & 0xFFFFFFFF
        counts = lengths[members]
        indices = np.repeat(offsets[members] - (np.cumsum(counts) - counts), counts)
        indices += np.arange(len(indices))
        pairs = (
            np.repeat(left_entries[start:stop] - members, counts) | right_slots[indices]
        )
        yield np.unique(pairs, return_counts=True)


def _add_bitmask_overlaps(
    min_shared: int,
    sizes: np.ndarray,
    marks: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    n_shared: np.ndarray,
) -> np.ndarray:
    """Add the overlap of the `marks` bitmasks to `n_shared` and keep pairs meeting `min_shared`.

    The result is an array with four rows: `one`, `other`, `n_shared` and `n_either`.
    """
    indices = np.flatnonzero(marks[one])
    shared_bits = marks[one[indices]] & marks[other[indices]]
    while shared_bits.any():
        indices = indices[shared_bits != 0]
        shared_bits = shared_bits[shared_bits != 0]
        n_shared[indices] += 1
        shared_bits &= shared_bits - 1
    keep_mask = (n_shared >= min_shared) & (one < other)
    one = one[keep_mask]
    other = other[keep_mask]
    n_shared = n_shared[keep_mask]
    return np.stack([one, other, n_shared, sizes[one] + sizes[other] - n_shared])


def _top_k_across_chunks(
    chunks: Iterator[np.ndarray], best: int, chunk_pairs: int
) -> Iterator[np.ndarray]:
    """Apply `_keep_top_k` across all `chunks`, pruning the buffer whenever it doubles in size."""
    buffer, remaining_capacity = [], chunk_pairs
    for chunk in chunks:
        buffer.append(chunk)
        remaining_capacity -= chunk.shape[1]
        if remaining_capacity < 0:
            buffer = [_keep_top_k(np.hstack(buffer), best)]
            remaining_capacity = max(chunk_pairs, buffer[0].shape[1])
    pairs = _keep_top_k(np.hstack(buffer), best)
    yield from np.array_split(pairs, pairs.shape[1] // chunk_pairs + 1, axis=1)


def _keep_top_k(pairs: np.ndarray, best: int) -> np.ndarray:
    """Keep the pairs that rank in the top `best` of either set.

    `pairs` must be sorted by left index, then right index. Tied neighbors have the same size, so
    their slots are ordered by set ID. The sort is stable, so it breaks ties in that order.
    """
    left, right, n_shared, n_either = pairs
    set_indices = np.concatenate([right, left])
    order = np.lexsort(
        (np.tile(-n_shared, 2), np.tile(-n_shared / n_either, 2), set_indices)
    )
    sorted_sets = set_indices[order]
    ranks = np.arange(len(sorted_sets)) - np.searchsorted(sorted_sets, sorted_sets)
    keep_mask = np.zeros(len(set_indices), bool)
    keep_mask[order[ranks < best]] = True
    return pairs[:, keep_mask[: len(left)] | keep_mask[len(left) :]]
