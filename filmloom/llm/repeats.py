"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

The suffix index finds candidate positions with a common prefix. This module compares their contexts
to find exactly which bytes belong to a repeated substring of the minimum length. All copies are
removed, as in Lee et al., "Deduplicating training data makes language models better" (2022).
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from filmloom.llm.kernels import apply_kernel, columns, map_groups, text_bytes
from filmloom.llm.passages import count_repeated_words
from filmloom.llm.ragged import Ragged
from filmloom.llm.suffix_index import SuffixIndex
from filmloom.llm.suffixes import Anchoring
from filmloom.llm.tables import document_key, read_documents
from filmloom.operators.joins import lookup, plan_salting
from filmloom.operators.shaping import stack
from filmloom.workspace import new_folder, stage

N_BATCHES = 4
# Maximum number of positions compared with each other in one task. Larger groups are split first.
GROUP_ROWS = 1_024

_CONTEXTS_SCHEMA = (
    "array<struct<group: bigint, position: bigint, left: binary, right: binary>>"
)
_SPANS_SCHEMA = (
    "doc struct<doc_id: bigint, text_hash: bigint>, start bigint, end bigint"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SPAN_REMOVAL_SCHEMA = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def remove_repeats(
    docs: DataFrame,
    anchoring: Anchoring = Anchoring(),
    n_batches: int = N_BATCHES,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Index `docs` in batches under the shared folder, then run `remove_indexed_repeats`.

    The number of batches does not change the result.
    """
    spark = docs.sparkSession
    index = SuffixIndex.create(spark, new_folder(spark, "suffix-index"), anchoring)
    batch = pmod(xxhash64("doc_id", "text_hash"), n_batches).cast("int")
    suffixes = stage(
        index.suffixes_of(docs).withColumn("batch", batch), "suffixes", "batch"
    )
    for batch_id in range(n_batches):
        index.add_suffixes(suffixes.where(col("batch") == batch_id).drop("batch"))
    return remove_indexed_repeats(docs, index, group_rows=group_rows)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, since: int = 0, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove repeated substrings from `docs` using an existing suffix index.

    `docs` must be all the rows added to `index`. A byte is removed if it is covered by a substring
    of the minimum length that also occurs elsewhere, even in the same text or overlapping itself.
    A span boundary can split a multi-byte character. With `since`, removal is only guaranteed for
    repeats involving that batch or a later one, which avoids comparing earlier matches again.

    Null text is treated as empty. Each row is a separate document, even if its `doc_id` is null or
    duplicated, so duplicate rows count as repeats. Other columns are ignored.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal repeated spans), `kept`
    (the remaining bytes) and `doc` (the row's `document_key`).
    """
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("bytes"))
    matches = index.matches(since)
    places = collect_set(struct("seed", "position", "start", "end")).alias("places")
    matched = texts.join(
        matches.where("seed IS NOT NULL").groupBy("doc").agg(places), "doc"
    )
    context_array = apply_kernel(
        _extract_contexts, _CONTEXTS_SCHEMA, col("bytes"), col("places")
    )
    contexts = matched.select("doc", inline(context_array))
    small_groups, spans = _split_oversized_groups(contexts, index.anchoring, group_rows)
    spans += [
        map_groups(small_groups, index.anchoring.extend_matches, _SPANS_SCHEMA),
        matches.where("seed IS NULL").select("doc", "start", "end"),
    ]
    distinct_spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_doc = stack(*spans).groupBy("doc").agg(distinct_spans)

    # Avoid sending texts without repeats to the Python worker.
    has_repeats = col("spans").isNotNull()
    input_bytes = when(has_repeats, col("bytes")).otherwise(lit(b""))
    deduplicated = lookup(texts, stage(spans_by_doc, "spans"), ["doc"]).withColumn(
        "cut",
        apply_kernel(
            _remove_spans,
            _SPAN_REMOVAL_SCHEMA,
            input_bytes,
            sort_array(coalesce("spans", array())),
        ),
    )
    return deduplicated.select(
        "doc.doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        col("cut.spans"),
        when(has_repeats, col("cut.kept")).otherwise(col("bytes")).alias("kept"),
        "doc",
    )


def _extract_contexts(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Extract each anchor's left (reversed) and right context, up to the bounds of its windows."""
    counts = places.value_lengths().to_numpy()
    data = texts.to_numpy(zero_copy_only=False)
    seed, position, start, end = (
        field.to_numpy() for field in places.flatten().flatten()
    )
    slices = list(
        zip(data.repeat(counts), start.tolist(), position.tolist(), end.tolist())
    )
    fields = columns(
        group=seed,
        position=position,
        left=[text[low:anchor][::-1] for text, low, anchor, _ in slices],
        right=[text[anchor:high] for text, _, anchor, high in slices],
    )
    return Ragged.of_lengths(fields, counts).to_lists()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted `spans` and return the merged spans and the remaining bytes."""
    split_by_text = partial(Ragged.of_lengths, lengths=spans.value_lengths().to_numpy())
    starts, ends = (
        split_by_text(field.to_numpy()) for field in spans.flatten().flatten()
    )
    merged_spans, cleaned_texts = [], []
    for text, span_starts, span_ends in zip(texts.to_pylist(), starts, ends):
        merged = []
        for start, end in zip(span_starts.tolist(), span_ends.tolist()):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        bounds = [0, *(bound for span in merged for bound in span), len(text)]
        cleaned_texts.append(
            b"".join(text[low:high] for low, high in zip(bounds[::2], bounds[1::2]))
        )
        merged_spans.append(merged)
    return columns(
        spans=pa.array(merged_spans, pa.list_(_SPAN_TYPE)), kept=cleaned_texts
    )


def _split_oversized_groups(
    contexts: DataFrame, anchoring: Anchoring, group_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split groups until none exceeds `group_rows`. Return the groups and the spans found so far.

    This is the partitioning step of a string quicksort. A window that matches the group's random
    pivot is a repeat. Any other window can only match those that diverge from the pivot at the same
    offset with the same byte, so these form a new group. Expected group size shrinks geometrically.
    """
    small_groups, spans = [], []
    while True:
        # Row IDs distinguish duplicate rows. Materialize them before use so they stay stable.
        contexts = stage(
            contexts.withColumn("row", monotonically_increasing_id()), "contexts"
        )
        sizes = contexts.groupBy("group").agg(
            count("*"), min_by("row", xxhash64("row"))
        )
        oversized = stage(
            sizes.toDF("group", "size", "row").where(f"size > {group_rows}"), "crowds"
        )
        if oversized.isEmpty():
            return stack(contexts, *small_groups).drop("row"), spans

        pivots = contexts.join(oversized, "row", "semi").select(
            "group", struct("*").alias("pivot")
        )
        salting = plan_salting(oversized.select("group", "size"), ["row"])
        compared = lookup(contexts, stage(pivots, "pivots"), ["group"], salting=salting)
        match_lengths = {
            f"{side}_reach": _common_prefix_length(
                col(side), col(f"pivot.{side}"), anchoring
            )
            for side in ("left", "right")
        }
        compared = compared.withColumns(
            match_lengths | {"in_crowd": col("pivot").isNotNull()}
        )
        compared = compared.withColumn(
            "pivot", col("pivot").dropFields("left", "right")
        )
        compared = stage(compared, "compared", partition_by="in_crowd")
        small_groups.append(compared.where("NOT in_crowd").select(contexts.columns))
        spans.append(
            _find_pivot_matches(compared.where("in_crowd"), anchoring.min_length)
        )
        contexts = _find_pivot_mismatches(
            compared.where("in_crowd"), anchoring.min_length
        )


def _common_prefix_length(
    context: Column, pivot: Column, anchoring: Anchoring
) -> Column:
    """Compute the common prefix length of two binary columns using binary search."""

    def extend_prefix(length: Column, step: Column) -> Column:
        in_bounds = length + step <= least(F.length(context), F.length(pivot))
        is_match = substring(context, length + 1, step) == substring(
            pivot, length + 1, step
        )
        return when(in_bounds & is_match, length + step).otherwise(length)

    steps = [1 << bit for bit in reversed(range(anchoring.min_length.bit_length()))]
    return when(pivot.isNotNull(), aggregate(lit(steps), lit(0), extend_prefix))


def _find_pivot_matches(compared: DataFrame, min_length: int) -> DataFrame:
    match_pair = array(struct("doc", "position"), struct("pivot.doc", "pivot.position"))
    return (
        compared.where(f"row != pivot.row AND left_reach + right_reach >= {min_length}")
        .select(inline(match_pair), "left_reach", "right_reach")
        .selectExpr(
            "doc", "position - left_reach AS start", "position + right_reach AS end"
        )
    )


def _find_pivot_mismatches(compared: DataFrame, min_length: int) -> DataFrame:
    """Regroup the windows that differ from the pivot, either on the right or only on the left."""
    left, right = col("left"), col("right")
    left_match_length = col("left_reach")
    right_match_length = col("right_reach")

    def build_subgroup(
        side: str, left_context: Column, right_context: Column
    ) -> Column:
        match_length = col(f"{side}_reach")
        group = xxhash64(
            "group", lit(side), match_length, substring(side, match_length + 1, 1)
        )
        return struct(
            group.alias("group"),
            left_context.alias("left"),
            right_context.alias("right"),
        )

    trimmed_left = substring(left, 1, min_length - right_match_length - 1)
    trimmed_right = substring(
        right, 1, least(right_match_length, min_length - left_match_length - 1)
    )
    subgroups = array(
        build_subgroup("right", trimmed_left, right),
        build_subgroup("left", left, trimmed_right),
    )
    has_mismatch = array(
        F.length(right) > right_match_length, F.length(left) > left_match_length
    )
    return compared.select(
        "doc", "position", inline(F.filter(subgroups, lambda _, i: has_mismatch[i]))
    ).where(F.length(left) + F.length(right) >= min_length)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and return per-document statistics.

    `n_repeated_words` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = read_documents(spark, data_dir)
    repeated_words = count_repeated_words(docs)
    report = remove_repeats(docs).select(
        "doc",
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        lookup(report, repeated_words, ["doc"])
        .drop("doc")
        .fillna({"n_repeated_words": 0})
    )
