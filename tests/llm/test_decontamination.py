"""Tests for benchmark decontamination, checked against a brute-force alignment search."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from filmloom.llm import decontamination
from filmloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
    flag_benchmark_overlaps,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    read_stored_rows,
    table,
)

# The benchmark items in this module are synthetic.
BENCHMARK_ITEM = " ".join(f"item{i}" for i in range(13))


def find_contamination_brute_force(docs, items):
    """Return (doc_id, item_id) pairs with at least 11 matches in an aligned 13-word window."""
    inverted_index = {}
    for item_id, text in items:
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        for item_pos, word in enumerate(words):
            inverted_index.setdefault(word, []).append((item_id, len(words), item_pos))
    pairs = set()
    for doc_id, text in docs:
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        alignments = {}
        for doc_pos, word in enumerate(words):
            for item_id, item_len, item_pos in inverted_index.get(word, ()):
                alignments.setdefault(
                    (item_id, item_len, doc_pos - item_pos), []
                ).append(doc_pos)
        for (item_id, item_len, offset), matches in alignments.items():
            if len(matches) >= 11:
                starts = range(max(offset, 0), min(len(words), offset + item_len) - 12)
                if any(
                    np.isin(matches, range(start, start + 13)).sum() >= 11
                    for start in starts
                ):
                    pairs.add((doc_id, item_id))
    return pairs


def collect_contamination(spark, texts, items, **options):
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, "benchmark", items)
    return find_contamination(docs, benchmark, **options).orderBy("doc_id").collect()


def test_stored_documents_match_brute_force(spark, data_dir):
    result = flag_benchmark_overlaps(spark, data_dir).collect()
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = find_contamination_brute_force(
        docs, read_stored_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert {
        (row.doc_id, overlap.item_id) for row in result for overlap in row.overlaps
    } == expected
    assert len(result) == len(docs) and expected


def test_detects_overlap_with_up_to_two_substitutions_but_not_three(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(1, 20)} {replace_words(BENCHMARK_ITEM, positions)} {generate_text(2, 20)}"
        for positions in edits
    ]
    result = collect_contamination(
        spark, texts, [(7, BENCHMARK_ITEM)], hot_seed_rows=10
    )
    expected = [[(7, 20, 20, 32)] if len(positions) <= 2 else [] for positions in edits]
    assert [row.overlaps for row in result] == expected


def test_handles_formatting_and_short_items_with_saturated_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_WORDS", 1)
    eight_words = "a b c d e f g h"
    seven_words = "s t u v w x y"
    long_text = generate_text(3, 200)
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, eight_words),
        (3, seven_words),
        (None, long_text),
        (5, None),
        (6, ""),
    ]
    cases = [
        (f"({BENCHMARK_ITEM.upper().replace(' ', ',\n')})", [1]),
        (f"{eight_words} more", [2]),
        (replace_words(eight_words, [7]), []),
        (seven_words, []),
        (" ".join(long_text.split()[100:115]), [None]),
        (" ".join(BENCHMARK_ITEM.split()[:7]), []),
        (" ".join(BENCHMARK_ITEM.split()[7:]), []),
    ]
    result = collect_contamination(spark, [text for text, _ in cases], items)
    assert [[overlap.item_id for overlap in row.overlaps] for row in result] == [
        ids for _, ids in cases
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, BENCHMARK_ITEM),
            (9_007, f"{generate_text(7, 50_000)} {BENCHMARK_ITEM}"),
        ],
    )
    benchmark = table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    clean_docs = documents(spark, EDGE_CASE_ROWS)
    assert Counter(drop_contaminated(docs, benchmark).collect()) == Counter(
        clean_docs.collect()
    )
    result = find_contamination(docs, benchmark.limit(0)).collect()
    assert [row.contaminated for row in result] == [False] * (len(EDGE_CASE_ROWS) + 2)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=("1111111",)).check()
