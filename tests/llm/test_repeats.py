"""Tests for exact substring deduplication, checked against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmloom.llm import suffix_index
from filmloom.llm.passages import count_repeated_words
from filmloom.llm.repeats import (
    remove_indexed_repeats,
    remove_repeated_passages,
    remove_repeats,
)
from filmloom.llm.suffix_index import SuffixIndex
from filmloom.llm.suffixes import Anchoring
from filmloom.llm.tables import document_key
from tests.crashes import crash_at_commit
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.physical import count_operators, get_executed_operators

SHORT_ANCHORING = Anchoring(min_length=40, depth=16)


def remove_repeats_brute_force(rows, length):
    """Return a Counter of each row's (doc_id, byte length, removed spans, remaining bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for hashes in windows for window in hashes)
    results = Counter()
    for (doc_id, _), text, hashes in zip(rows, texts, windows):
        removed = np.zeros(len(text), bool)
        for start in (i for i, window in enumerate(hashes) if counts[window] > 1):
            removed[start : start + length] = True
        spans = tuple(run.span() for run in re.finditer(b"\x01+", removed.tobytes()))
        results[
            doc_id, len(text), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()
        ] += 1
    return results


def repeated_words(rows, length=51):
    """Count the words in each row that are covered by a repeated n-gram of `length` words."""
    texts = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        [hash(tuple(t[i : i + length])) for i in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(ngram for hashes in ngrams for ngram in hashes)
    starts = (
        [i for i, ngram in enumerate(hashes) if counts[ngram] > 1] for hashes in ngrams
    )
    return [
        len({pos for i in doc_starts for pos in range(i, i + length)})
        for doc_starts in starts
    ]


def as_counter(df):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in df.collect()
    )


def test_stored_documents_match_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    results = zip(
        remove_repeats_brute_force(rows, 400), repeated_words(rows), strict=True
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n_words,
        )
        for (doc_id, size, spans, remaining), n_words in results
    ]
    assert sorted(remove_repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )


def test_reports_passage_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    passage = [f"a{i}" for i in range(51)]
    shorter = [f"b{i}" for i in range(50)]
    shared = [
        " ".join(passage),
        "\n".join(passage),
        " ".join(shorter),
        " ".join(shorter),
        "",
    ]
    rows = [(i, f"before{i} {text} after{i}") for i, text in enumerate(shared)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(remove_repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in result] == [0, 0, 0, 0, 0]
    assert [row.n_repeated_words for row in result] == [51, 51, 0, 0, 0]


def test_counts_repeated_words_in_edge_cases_large_groups_and_within_documents(spark):
    passage = generate_text(1, 80).split()
    texts = [
        *(
            f"own{i} {' '.join(passage[i % 20 : 45 + i % 30])} own{i}"
            for i in range(60)
        ),
        *[generate_text(2, 60)] * 40,
        f"{generate_text(3, 55)} - {generate_text(3, 55)}",
        "y " * 51,
        "é " * 52,
        f"{generate_text(4, 20)} {'a b c ' * 100}{generate_text(5, 20)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text(6, 70))] * 2]
    docs = documents(spark, rows).withColumn("doc", document_key())
    result = docs.join(count_repeated_words(docs), "doc", "left").collect()
    expected = Counter(
        (*row, n_words) for row, n_words in zip(rows, repeated_words(rows))
    )
    assert (
        Counter((r.doc_id, r.text, r.n_repeated_words or 0) for r in result) == expected
    )


def test_empty_or_short_texts_have_no_repeated_words(spark):
    for rows in (
        [],
        [(1, None)],
        [(1, "a b"), (2, "a b"), (3, "c " * 30), (4, "c " * 30)],
    ):
        assert count_repeated_words(documents(spark, rows)).collect() == []


def test_handles_edge_case_rows_boundary_lengths_and_repeats_within_documents(spark):
    long_text = generate_text(1, 400)
    texts = [
        *(f"{marker}{long_text[:399]}{marker}" for marker in "12"),
        *(f"{marker}{long_text[500:900]}{marker}" for marker in "34"),
        *(f"{letter}{long_text[1000:1399]}{letter}" for letter in "éê"),
        f"{generate_text(2, 90)} - {generate_text(2, 90)}",
        "y" * 400,
        "z" * 401,
        f"{generate_text(3, 50)}{'ab, ' * 300}{generate_text(4, 50)}",
        generate_text(5, 20) * 9,
        long_text[1500:1800],
        long_text[1800:2100],
        long_text[1500:2100],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert as_counter(
        remove_repeats(documents(spark, rows), n_batches=2)
    ) == remove_repeats_brute_force(rows, 400)


def test_empty_input_produces_no_rows(spark):
    assert remove_repeats(documents(spark, []), n_batches=2).collect() == []


def test_splitting_skewed_groups_preserves_exact_results(spark):
    rng = random.Random(0)
    passage = generate_text(1, 9)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + passage[: rng.randint(25, 45)] + generate_noise()
        for _ in range(300)
    ]
    rows = list(enumerate([*texts, *[generate_text(2, 12)] * 100]))
    rows += [(-1, generate_text(3, 12))] * 100
    result = remove_repeats(
        documents(spark, rows), SHORT_ANCHORING, n_batches=1, group_rows=30
    )
    assert as_counter(result) == remove_repeats_brute_force(rows, 40)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.tuples(st.text("abc", max_size=11), st.integers(1, 25)), max_size=4)
    )
)
def test_anchor_sampling_and_extension_match_brute_force_on_periodic_texts(text_specs):
    texts = [
        "".join(pattern * count for pattern, count in spec).encode()
        for spec in text_specs
    ]
    removed = [np.zeros(len(text), bool) for text in texts]
    contexts = []
    for doc, anchors in enumerate(
        SHORT_ANCHORING.sample_suffixes(pa.array(texts, pa.binary())).to_pylist()
    ):
        for prefix, pos, start, end in (anchor.values() for anchor in anchors):
            if prefix is None:
                removed[doc][start:end] = True
            else:
                context = {
                    "left": texts[doc][start:pos][::-1],
                    "right": texts[doc][pos:end],
                }
                contexts.append(
                    {"group": hash(prefix), "doc": doc, "position": pos, **context}
                )
    if contexts:
        for span in SHORT_ANCHORING.extend_matches(
            pa.RecordBatch.from_pylist(contexts)
        ).to_pylist():
            removed[span["doc"]][span["start"] : span["end"]] = True
    expected = remove_repeats_brute_force(
        [(doc, text.decode()) for doc, text in enumerate(texts)], 40
    )
    for doc, _, spans, _ in expected:
        assert (
            tuple(run.span() for run in re.finditer(b"\x01+", removed[doc].tobytes()))
            == spans
        )


def test_index_stays_sparse_on_repetitive_text():
    repetitive_text = " ".join(
        f"{word} " * 30 for word in generate_text(1, 400).split()
    )
    for text in (generate_text(2, 20_000), repetitive_text, "x" * 500_000):
        anchors = Anchoring().sample_suffixes(pa.array([text.encode()])).flatten()
        assert len(anchors) < len(text) / 100


def test_incremental_index_recovers_from_crash_and_compacts_levels(
    spark, tmp_path, monkeypatch
):
    batches = [
        [
            (
                100 * n + i,
                f"{generate_text(100 * n + i, 400)} {generate_text(n + i, 12)}",
            )
            for i in range(20)
        ]
        for n in range(5)
    ]
    index_dir = str(tmp_path / "the index")
    plans = []
    original_stage = suffix_index.stage

    def stage_spy(df, label):
        if label == "met":
            plans.append(get_executed_operators(df))
        return original_stage(df, label)

    monkeypatch.setattr(suffix_index, "stage", stage_spy)
    SuffixIndex.create(spark, index_dir, SHORT_ANCHORING, n_buckets=2)
    for batch_id, batch in enumerate(batches):
        if batch_id == 2:
            with crash_at_commit(2):
                SuffixIndex.open(spark, index_dir).add(documents(spark, batch))
        index = SuffixIndex.open(spark, index_dir)
        assert index.add(documents(spark, batch)) == batch_id
    assert index.levels() == [(0, 3), (4, 4)]
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []
    for operators in plans:
        assert count_operators(operators, "SortMergeJoin") >= 1
        assert (
            count_operators(operators, "Exchange")
            == count_operators(operators, "Sort [")
            == 0
        )

    rows = [row for batch in batches for row in batch]
    docs = documents(spark, rows)
    expected = remove_repeats_brute_force(rows, 40)
    assert as_counter(remove_indexed_repeats(docs, index)) == expected
    incremental = as_counter(
        remove_indexed_repeats(docs, index, since=4).where("doc_id >= 400")
    )
    assert incremental == {
        row: count for row, count in expected.items() if row[0] >= 400
    }
