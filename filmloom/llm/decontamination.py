"""Detect benchmark passages in training documents, allowing for a few word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents are joined to the benchmark on these seeds, and
each candidate match is verified by comparing the surrounding words.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from filmloom.llm.kernels import apply_kernel, columns, sanitize_text
from filmloom.llm.ragged import Ragged
from filmloom.llm.tables import document_key, read_documents, read_table
from filmloom.llm.words import odd_multipliers, split_normalized_words
from filmloom.operators.joins import HOT_KEY_ROWS, find_hot_keys, lookup
from filmloom.workspace import stage

# The Bloom filter has at least one 64-bit word per benchmark seed, up to a cap of 32 MB.
MAX_SIEVE_WORDS = 1 << 22
# Offsets of the 6-bit fields in a seed that select its four bits within that word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

_SEEDS_SCHEMA = (
    "array<struct<seed: bigint, position: int, n_words: int, around: array<int>>>"
)


class OverlapRule(NamedTuple):
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches.

    Benchmark items shorter than the window must match exactly and in full. Items with fewer than
    `min_item_words` words are too generic and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))

    def check(self) -> None:
        """Raise ValueError if the masks could miss an overlap."""
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask fits between substitutions at {mismatches}")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )


def _extract_seeds(
    rule: OverlapRule, choose: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> pa.Array:
    """Extract each text's seeds at the indices returned by `choose`, with context word hashes."""
    words = split_normalized_words(texts).hashes()
    padded = np.append(words.values, np.zeros(rule.window, np.uint64))
    seeds_per_mask = []
    for mask in rule.masks:
        seeds = np.zeros(len(words.values), np.uint64)
        for offset, multiplier in enumerate(odd_multipliers(mask, len(mask))):
            if mask[offset] == "1":
                seeds += padded[offset : offset + len(seeds)] * multiplier
        starts = choose(seeds)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + len(mask) <= text_ends]
        seeds_per_mask.append((starts, seeds[starts]))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    order = np.argsort(starts, kind="stable")
    starts, seeds = starts[order], seeds[order]

    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    context_offsets = np.arange(-rule.reach, rule.window)
    context = padded.astype(np.int32)[starts[:, None] + context_offsets]
    fields = columns(
        seed=seeds.view(np.int64),
        position=(starts - words.offsets[row_indices]).astype(np.int32),
        n_words=words.lengths[row_indices].astype(np.int32),
        around=Ragged.of_lengths(
            context.ravel(), np.full(len(starts), len(context_offsets))
        ).to_lists(),
    )
    return Ragged.of_rows(fields, row_indices, len(texts)).to_lists()


def _all_indices(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter of benchmark seeds. Saturation only adds false positives."""
    n_words = min(1 << (2 * item_seeds.count()).bit_length(), MAX_SIEVE_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("seed").bitwiseAND(n_words - 1).alias("word")
    bitmasks = (
        item_seeds.groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(sieve: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    words = sieve[seeds.view(np.int64) & (len(sieve) - 1)]
    for shift in _BLOOM_FILTER_SHIFTS:
        hits = np.flatnonzero((words >> ((seeds >> shift) & 63)) & 1)
        indices = indices[hits]
        words = words[hits]
        seeds = seeds[hits]
    return indices


def _verified_starts(rule: OverlapRule) -> Column:
    """Return the start offsets, relative to a seed hit, of enclosing windows that meet `rule`."""
    is_short = col("item_words") < rule.window
    max_mismatches = when(is_short, 0).otherwise(rule.substitutions)

    def is_overlap(start: Column) -> Column:
        mask = call_function(
            "shiftleft", expr("shiftleft(1L, size) - 1"), start + rule.reach
        )
        return (
            (col("position") + start).between(0, col("n_words") - col("size"))
            & (col("item_position") + start).between(0, col("item_words") - col("size"))
            & (bit_count(col("differing").bitwiseAND(mask)) <= max_mismatches)
        )

    return F.filter(lit(list(range(-rule.reach, 1))), is_overlap)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, hot_seed_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `doc` key of every row in `docs` and their overlaps, scanning the text once."""
    rule.check()
    if rule.reach + rule.window > 63:
        raise ValueError("the words around a hit must fit into 63 bits")
    all_seeds = apply_kernel(
        partial(_extract_seeds, rule, _all_indices), _SEEDS_SCHEMA, sanitize_text()
    )
    items = benchmark.select("item_id", inline(all_seeds))
    items = items.toDF("item_id", "seed", "item_position", "item_words", "item_around")
    items = stage(
        items.where(col("item_words") >= rule.min_item_words), "benchmark-seeds"
    )

    extract_candidates = partial(
        _extract_seeds, rule, partial(_probe_bloom_filter, _build_bloom_filter(items))
    )
    candidate_seeds = apply_kernel(
        extract_candidates, _SEEDS_SCHEMA, sanitize_text()
    ).alias("seeds")
    doc_seeds = stage(
        docs.select(document_key().alias("doc"), candidate_seeds), "document-seeds"
    )
    seeds = doc_seeds.select("doc", inline("seeds"))
    salting = find_hot_keys(seeds, "seed", ["doc", "position"], hot_seed_rows)

    mismatch_sql = "if(around[{0}] = item_around[{0}], 0L, shiftleft(1L, {0}))"
    mismatch_mask = reduce(
        add, (expr(mismatch_sql.format(i)) for i in range(rule.reach + rule.window))
    )
    windows = (
        lookup(seeds, items, ["seed"], "inner", salting)
        .withColumns(
            {"differing": mismatch_mask, "size": least("item_words", lit(rule.window))}
        )
        .withColumn("start", explode(_verified_starts(rule)))
    )
    start = col("position") + col("start")
    overlaps = windows.groupBy(
        "doc", "item_id", (col("position") - col("item_position")).alias("item_start")
    ).agg(
        F.min(start).alias("first_word"),
        F.max(start + col("size") - 1).alias("last_word"),
    )
    return doc_seeds.select("doc"), overlaps


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    hot_seed_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Flag each row of `docs` whose `text` overlaps a benchmark item (`item_id`, `text`).

    Words are runs of letters and digits; matching ignores case, punctuation and whitespace. Returns
    `doc_id`, `contaminated` and a sorted `overlaps` array with one entry per item and alignment.
    Each entry holds the word positions in the document where the item would start and where the
    overlap starts and ends.

    Null or empty text never matches on either side, and an empty benchmark flags no documents. Rows
    with a null or duplicate `doc_id` are each evaluated on their own text. Duplicate items are
    reported once, and a null `item_id` is reported as null. Other columns are ignored.
    """
    doc_keys, overlaps = _find_overlaps(docs, benchmark, rule, hot_seed_rows)
    overlap = struct("item_id", "item_start", "first_word", "last_word")
    matches = overlaps.groupBy("doc").agg(
        sort_array(collect_list(overlap)).alias("overlaps")
    )
    return lookup(doc_keys, matches, ["doc"]).select(
        "doc.doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    _, overlaps = _find_overlaps(docs, benchmark, rule, HOT_KEY_ROWS)
    contaminated_keys = stage(overlaps.select("doc").distinct(), "contaminated")
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["doc"], "anti"
    )


def flag_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the overlap positions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)
