"""Tests for the language, toxicity and quality classifiers, evaluated on held-out documents."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from filmloom.llm.cotraining import CoTrainingConfig, predict_quality, score_quality
from filmloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from filmloom.llm.tables import read_documents, read_table
from filmloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_rows,
    table,
    words,
    write_corpus,
)

# Synthetic languages, not modeled on real ones. Related languages share all but one syllable.
LANGUAGES = {
    "da": [*SYLLABLES[:8], "øj"],
    "nb": [*SYLLABLES[:8], "øy"],
    "sv": [*SYLLABLES[:8], "öj"],
    "es": [*SYLLABLES[8:], "ño"],
    "pt": [*SYLLABLES[8:], "ão"],
    "xx": ["жа", "ло", "ми"],
}
# Synthetic placeholders for insults.
INSULTS = ["grexnik", "zorbwit", "quaffox", "snibbler"]


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def compute_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_toxic_text(seed, count):
    tokens = words(seed, count)
    for i, position in enumerate(range(seed % 7, count, 25)):
        tokens[position] = INSULTS[(seed + i) % 4]
    return " ".join(tokens)


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    result = identify_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        i: compute_fold(i, 5) == 0 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_distinguishes_languages_within_same_family(spark):
    codes = list(LANGUAGES) * 80
    docs = documents(
        spark, [(i, generate_text(i, 60, LANGUAGES[c]), c) for i, c in enumerate(codes)]
    )
    model = train_language_model(docs.where("doc_id < 360"), max_examples=300)
    assert [family.languages for family in model.families] == [
        ["da", "nb", "sv"],
        ["es", "pt"],
        ["xx"],
    ]
    held_out = docs.where("doc_id >= 360")
    assert held_out.where(model.predict()["lang_pred"] == col("lang")).count() >= 118

    mixed_text = f"{generate_text(1, 500, LANGUAGES['da'])} {generate_text(2, 20_000, LANGUAGES['xx'])}"
    edge_cases = documents(
        spark, [*EDGE_CASE_ROWS[:4], (None, mixed_text), (None, mixed_text)]
    )
    lang_counts = Counter(
        row[0].lang_pred for row in edge_cases.select(model.predict()).collect()
    )
    assert lang_counts == {"und": 4, "xx": 2}
    assert (
        filter_by_language_score(edge_cases, model).collect()
        == edge_cases.where("doc_id IS NULL").collect()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, generate_text(i, 30), "secret" if compute_fold(i, 5) == 0 else "en")
        for i in range(60)
    ]
    labels = [(i, None, 1) for i in range(60) if compute_fold(i, 3) == 1]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    assert {
        row.lang_pred for row in identify_languages(spark, corpus_dir).collect()
    } == {"en"}
    assert {row.score for row in score_toxicity(spark, corpus_dir).collect()} == {0.5}


@pytest.mark.parametrize("job", [identify_languages, score_toxicity, score_quality])
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_every_row_when_labels_are_missing(spark, tmp_path, job, rows):
    result = job(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 0.5 for row in result)
    assert all(row.score == 0 for row in result if row.doc_id in (9_001, 9_002, 9_003))


def test_toxicity_recall_and_precision_on_held_out_documents(spark, larger_dir):
    labels = dict(read_stored_rows(larger_dir, "labels", "doc_id", "toxic"))
    result = score_toxicity(spark, larger_dir).collect()
    assert all(row.held_out == (compute_fold(row.doc_id, 3) == 1) for row in result)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.85
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.97


def test_detects_toxicity_at_end_of_long_text(spark):
    rows = [
        (i, generate_toxic_text(i, 80) if i % 3 == 0 else generate_text(i, 80))
        for i in range(300)
    ]
    labels = [(i, None, int(i % 3 == 0)) for i in range(300)]
    labels += [
        (9_001, None, 1),
        (9_006, None, 0),
        (9_006, None, 0),
        (9_007, 1, None),
        (None, 1, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), table(spark, "labels", labels)
    )
    non_toxic, toxic = model.dictionaries
    assert all(
        word.encode() in toxic and word.encode() not in non_toxic for word in INSULTS
    )

    long_text = generate_text(500, 5_000)
    toxic_texts = [
        generate_toxic_text(501, 80).upper(),
        f"{long_text} {generate_toxic_text(502, 200)}",
    ]
    texts = [*toxic_texts, generate_text(503, 80), long_text]
    scores = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(model.score())
        .collect()
    )
    assert [row[0] >= 0.7 for row in scores] == [True, True, False, False]


def test_quality_keep_rates_on_held_out_documents(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels")
    scored = predict_quality(
        read_documents(spark, larger_dir), labels.where("doc_id % 4 = 0")
    )
    held_out = scored.join(labels.where("doc_id % 4 != 0"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_text_view_learns_unlabeled_spam_from_page_view_pseudo_labels(spark):
    def make_row(doc_id):
        if doc_id % 2:
            return doc_id, generate_text(doc_id, 60), "en", "library"
        if doc_id < 200:
            return doc_id, generate_text(doc_id, 60)[::-1], "en", "farm"
        return (
            doc_id,
            f"{generate_text(doc_id, 55)} buy cheap pills now today",
            "en",
            "farm",
        )

    docs = documents(spark, [*map(make_row, range(600)), *EDGE_CASE_ROWS])
    labels = table(
        spark, "labels", [*((i, i % 2) for i in range(200)), (9_001, 1), (300, None)]
    )

    def count_detected_spam(exchanges):
        scored = predict_quality(
            docs, labels, CoTrainingConfig(exchanges=exchanges, confidence=0.6)
        )
        unlabeled_spam = scored.where("doc_id BETWEEN 200 AND 599 AND doc_id % 2 = 0")
        return unlabeled_spam.where("content_score < 0.5").count()

    assert (
        count_detected_spam(exchanges=0) < 20 and count_detected_spam(exchanges=1) > 180
    )
