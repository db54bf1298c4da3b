"""Tests for the helpers shared by all operators."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, floor, lit, repeat, sqrt

from filmloom.llm.examples import sample_examples
from filmloom.llm.kernels import apply_kernel, columns, map_groups
from filmloom.llm.linear import calibrate, sigmoid
from filmloom.llm.minhash import MinHash
from filmloom.llm.ragged import Ragged
from filmloom.llm.words import split_normalized_words, split_words


def decode_words(words):
    return [words.vocabulary.take(row).to_pylist() for row in words.codes]


@settings(max_examples=100)
@given(st.lists(st.text("ab É\t\n\x0b\x1c\xa0,", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    assert decode_words(split_words(pa.array(texts, pa.string()))) == expected


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["It's—ÉTÉ,42!", "", "..."])
    assert decode_words(split_normalized_words(texts)) == [
        ["it", "s", "été", "42"],
        [],
        [],
    ]


def test_sliced_binary_array_round_trips():
    binary_array = pa.array([b"skip", b"", b"12345678", b"abcd"])[1:]
    assert Ragged.of_bytes(binary_array, np.uint32).to_bytes() == binary_array


def test_apply_kernel_limits_chunk_size_without_splitting_texts(spark):
    df = spark.range(0, 50, 1, 1).select(repeat(lit("x"), 1_000).alias("text"))

    def count_rows(chunk):
        return pa.array([len(chunk)] * len(chunk))

    chunk_size_col = apply_kernel(count_rows, "bigint", col("text"), chunk_bytes=5_000)
    sizes = [row[0] for row in df.select(chunk_size_col).collect()]
    assert len(sizes) == 50 and max(sizes) <= 5


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_by_group(chunk):
        groups, sizes = np.unique(chunk["group"].to_numpy(), return_counts=True)
        return columns(group=groups, size=sizes)

    df = spark.range(400).select(floor(sqrt("id")).alias("group"))
    group_counts = map_groups(df, count_by_group, "group bigint, size bigint")
    assert sorted(group_counts.collect()) == [
        (group, 2 * group + 1) for group in range(20)
    ]


def test_pickled_kernel_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['filmloom'] = None;"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c d e f'])).field(0)[0])"
    )
    kernel = cloudpickle.dumps(MinHash().sketch)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=kernel, cwd=tmp_path
    )
    assert output.strip() == b"2"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled = spark.range(20_000).selectExpr("id AS doc_id", "id % 50 = 0 AS label")
    sample = sample_examples(labelled, 400, balanced=True).collect()
    assert 300 < len(sample) <= 400
    assert 0.4 < np.mean([row.label for row in sample]) < 0.6
    assert {(row.label, row.weight) for row in sample} == {(True, 2.0), (False, 98.0)}
    assert (
        sample == sample_examples(labelled.repartition(5), 400, balanced=True).collect()
    )


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    curve = calibrate(scores, rng.random(20_000) < sigmoid(2 * scores[:, 0] - 1))
    assert np.allclose([*curve.slopes, curve.intercept], [2, -1], atol=0.1)
