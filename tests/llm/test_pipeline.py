"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter

import numpy as np

import corpus_pipeline
from filmloom.llm.tokenizing import load_tokenizer
from filmloom.workspace import stage
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    write_corpus,
)

# The benchmark item and the footer are synthetic.
ITEM = generate_text(500, 30)
FOOTER = "baba dede fifi"


def test_every_stage_produces_expected_output_despite_executor_loss(spark, tmp_path):
    rows = [(i, f"{generate_text(i, 120)}\n{FOOTER}", "en", "site") for i in range(40)]
    rows += [
        (50, replace_words(generate_text(3, 120), [60]), "en", "mirror"),
        (51, generate_text(4, 120), None, None),
        (52, f"{generate_text(52, 100)} {replace_words(ITEM, [9, 20])}", "en", "site"),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir, docs = write_corpus(tmp_path, benchmark=[(1, ITEM)]), documents(
        spark, rows
    )
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result = transform(spark, docs, corpus_dir)
        simulate_executor_loss(spark)
        result = stage(result, name)
        assert result.dtypes == docs.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs, result)
        )
        dropped_ids[name], docs = set(before - after), result
    assert dropped_ids == {
        "language_id": {9_001, 9_002, 9_003, 9_004, None},
        "line_dedup": set(),
        "near_dedup": {50, 51, 9_006, 9_007},
        "decontamination": {52},
    }
    assert docs.where("n_chars != length(text)").isEmpty()

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in packed} == {row.doc_id for row in docs.collect()}
    (piece,) = (row for row in packed if row.doc_id == 0)
    expected = (
        load_tokenizer().encode(generate_text(0, 120), add_special_tokens=False).ids
    )
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 1]


def test_keeps_one_intact_copy_of_heavily_duplicated_page(spark, tmp_path):
    page_text = f"{generate_text(100, 60)}\n{generate_text(101, 60)}"
    rows = [(i, f"{generate_text(i, 120)}\n{FOOTER}", "en", "site") for i in range(20)]
    rows += [(i, f"{page_text}\n{FOOTER}", "en", "site") for i in range(20, 30)]
    docs = documents(spark, [*rows, (30, FOOTER, "en", "site")])
    for transform in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.keep_one_of_each_copy,
    ):
        docs = stage(transform(spark, docs, str(tmp_path)), "stage")
    expected = {i: generate_text(i, 120) for i in range(20)} | {20: page_text}
    assert dict(docs.select("doc_id", "text").collect()) == expected


def test_heavily_duplicated_page_with_variant_is_not_treated_as_boilerplate(
    spark, tmp_path
):
    page_text = f"{generate_text(100, 60)}\n{generate_text(101, 60)}"
    texts = {i: generate_text(i, 120) for i in range(20)} | dict.fromkeys(
        range(20, 30), page_text
    )
    texts[30] = f"{page_text}\n{generate_text(102, 3)}"
    docs = documents(
        spark, [(i, f"{text}\n{FOOTER}", "en", "site") for i, text in texts.items()]
    )
    stripped = corpus_pipeline.remove_boilerplate(spark, docs, str(tmp_path))
    assert dict(stripped.select("doc_id", "text").collect()) == texts


def test_pipeline_retains_most_stored_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert 850 < packed.select("doc_id").distinct().count() < 930


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
