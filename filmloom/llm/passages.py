"""Detect repeated passages with a minimum word count, regardless of their length in bytes.

Applies the minimizer sampling from `suffixes` to words. An *n-gram* is `min_words` consecutive
words, and its *seed* (minimizer) is the smallest hash of a shorter phrase within it, so identical
n-grams have identical seeds. Consecutive n-grams whose seed is at the same position form a *segment*
(stored in `stretches`). Segments are compared as a whole, and individual n-grams are compared only
when segments with the same seed differ.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    greatest,
    inline,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from filmloom.llm.kernels import apply_kernel, columns, sanitize_text
from filmloom.llm.ragged import Ragged, ranges, run_starts
from filmloom.llm.tables import document_key
from filmloom.llm.words import split_words
from filmloom.operators.joins import lookup, plan_salting
from filmloom.workspace import stage

MIN_WORDS = 51

_HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENTS_SCHEMA = (
    "array<struct<seed: bigint, content: bigint, start: bigint, stop: bigint>>"
)
_NGRAMS_SCHEMA = "array<struct<content: bigint, start: bigint>>"


def count_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return `doc` and `n_repeated_words` for each `document_key` with a repeated passage.

    A word is counted if it is part of an n-gram of `min_words` words that also occurs elsewhere,
    including in the same text. Words are compared verbatim, ignoring the ASCII whitespace between
    them. There are no false negatives, and a false positive requires a 64-bit hash collision.

    Null texts are treated as empty, and duplicate rows count as repeated occurrences.
    """
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    segments = apply_kernel(
        partial(_extract_segments, min_words), _SEGMENTS_SCHEMA, col("text")
    )
    candidates = _find_shared_seed_segments(
        stage(texts.select("doc", inline(segments)), "stretches")
    )
    joined = lookup(
        candidates, _find_unique_ngrams(texts, candidates, min_words), ["doc"]
    )
    n_covered = _count_covered_words(
        col("stretches"), coalesce("unique", array()), min_words
    )
    counts = stage(
        joined.select("doc", n_covered.alias("n_repeated_words")), "repeated-words"
    )
    return counts.where("n_repeated_words > 0")


def _find_shared_seed_segments(stretches: DataFrame) -> DataFrame:
    """Collect segments with a repeated seed per `doc`; `mixed` flags seeds with varying content."""
    is_mixed = (F.min("content") != F.max("content")).alias("mixed")
    seeds = stretches.groupBy("seed").agg(count("*").alias("n"), is_mixed)
    seeds = stage(seeds.where("n > 1"), "seeds")
    salting = plan_salting(seeds.select("seed", "n"), ["doc", "start"])
    candidates = lookup(stretches, seeds.drop("n"), ["seed"], "inner", salting)
    doc_segments = collect_set(struct("start", "stop", "mixed")).alias("stretches")
    return stage(candidates.groupBy("doc").agg(doc_segments), "shared-stretches")


def _find_unique_ngrams(
    texts: DataFrame, candidates: DataFrame, min_words: int
) -> DataFrame:
    """For each `doc`, collect the offsets of n-grams in its mixed segments that occur only once."""
    mixed = candidates.withColumn(
        "stretches", F.filter("stretches", lambda segment: segment["mixed"])
    )
    mixed_docs = texts.join(mixed.where(size("stretches") > 0), "doc")
    ngrams_col = apply_kernel(
        partial(_extract_ngrams, min_words),
        _NGRAMS_SCHEMA,
        col("text"),
        col("stretches"),
    )
    ngrams = mixed_docs.select("doc.*", inline(ngrams_col))
    # A per-column max is safe because the location is only used for n-grams that occur once.
    location_aggs = (
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start")
    )
    unique = (
        ngrams.groupBy("content")
        .agg(count("*").alias("n"), *location_aggs)
        .where("n = 1")
    )
    doc_key = struct("doc_id", "text_hash").alias("doc")
    return unique.groupBy(doc_key).agg(collect_list("start").alias("unique"))


def _count_covered_words(
    stretches: Column, unique_starts: Column, min_words: int
) -> Column:
    """Count the words covered by the n-grams in `stretches`, excluding those at `unique_starts`."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = span["stop"] + min_words - 1
        n_new = end - greatest(span["start"], acc["end"])
        return struct((acc["n"] + n_new).alias("n"), end.alias("end"))

    # Each unique n-gram splits its segment into the spans before and after it.
    starts = sort_array(
        concat(stretches["start"], transform(unique_starts, lambda x: x + 1))
    )
    stops = sort_array(concat(stretches["stop"], unique_starts))
    spans = zip_with(
        starts, stops, lambda a, b: struct(a.alias("start"), b.alias("stop"))
    )
    non_empty_spans = F.filter(spans, lambda span: span["start"] < span["stop"])
    return aggregate(non_empty_spans, expr("struct(0L AS n, 0L AS end)"), merge_span)[
        "n"
    ]


def _make_phrase_hasher(
    words: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes position-independent rolling hashes of word ranges."""
    powers, inverses = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return lambda start, end: (
        (prefix_sums[end] - prefix_sums[start]) * inverses[start]
    ).view(np.int64)


def _extract_segments(min_words: int, texts: pa.Array) -> pa.Array:
    """Extract each text's segments, whose n-grams begin at word offsets in [`start`, `stop`)."""
    words = split_words(texts).hashes()
    seed_words = (min_words + 2) // 3
    hash_phrases = _make_phrase_hasher(words.values)
    positions = np.arange(len(words.values) - seed_words + 1)
    seeds = hash_phrases(positions, positions + seed_words)
    minimizers = seeds >> 32 << 32 | positions
    width = 1
    while step := min(width, min_words - seed_words + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    ngram_starts = ranges(
        words.offsets[:-1], np.maximum(words.lengths - min_words + 1, 0)
    )
    boundaries = run_starts(minimizers[ngram_starts])
    start = ngram_starts[boundaries]
    stop = start + np.diff(boundaries, append=len(ngram_starts))
    doc_idx = np.searchsorted(words.offsets, start, "right") - 1
    fields = columns(
        seed=seeds[minimizers[start].astype(np.uint32)],
        content=hash_phrases(start, stop + min_words - 1),
        start=start - words.offsets[doc_idx],
        stop=stop - words.offsets[doc_idx],
    )
    return Ragged.of_rows(fields, doc_idx, len(texts)).to_lists()


def _extract_ngrams(min_words: int, texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Return the hash and start offset of every n-gram in each text's segments (`stretches`)."""
    words = split_words(texts).hashes()
    segments = stretches.flatten()
    first = segments.field("start").to_numpy()
    stop = segments.field("stop").to_numpy()
    doc_idx = (
        np.arange(len(texts))
        .repeat(stretches.value_lengths().to_numpy())
        .repeat(stop - first)
    )
    start = ranges(first, stop - first)
    positions = words.offsets[doc_idx] + start
    fields = columns(
        content=_make_phrase_hasher(words.values)(positions, positions + min_words),
        start=start,
    )
    return Ragged.of_rows(fields, doc_idx, len(texts)).to_lists()
