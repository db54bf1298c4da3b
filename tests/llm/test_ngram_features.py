"""Tests for byte n-gram feature values and the memory used to compute them."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm.language import CHUNK_BYTES, NGRAM_BYTES, ngram_features
from filmloom.llm.linear import count_features
from filmloom.llm.ragged import Ragged
from tests.llm.corpus import generate_text

# Synthetic texts, including deliberate edge cases.
TEXTS = [
    "",
    "12 ...",
    "a",
    "Été, ÉTÉ",
    generate_text(1, 300),
    "",
    "жало " * 50,
    "a",
    " ",
]


def compute_reference_features(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}    ".encode())
    counts = Counter(
        int.from_bytes(normalized[start : start + size], "little")
        * 2_654_435_761
        % 2**32
        >> 16
        for start in range(len(normalized) - 3)
        if normalized[start : start + 2] != b"  "
        for size in NGRAM_BYTES
    )
    total = counts.total()
    return [
        (col, float(np.float16(math.sqrt(n / total))))
        for col, n in sorted(counts.items())
    ]


@pytest.mark.parametrize("block_items", [7, 1 << 20])
@pytest.mark.parametrize("texts", [TEXTS, ["", "?"]], ids=["mixed", "no_letters"])
def test_features_match_reference_implementation(monkeypatch, texts, block_items):
    monkeypatch.setattr("filmloom.llm.linear._BLOCK_ITEMS", block_items)
    actual = [row.tolist() for row in ngram_features(pa.array(texts))]
    assert actual == [compute_reference_features(text) for text in texts]


def test_count_features_does_not_mutate_input():
    hashes = np.array([9, 65_536 + 2, 9, 9], np.uint32)
    features = count_features(Ragged.of_lengths(hashes, np.array([0, 4])))
    assert [row["column"].tolist() for row in features] == [[], [2, 9]]
    assert hashes.tolist() == [9, 65_536 + 2, 9, 9]


def test_ngram_counting_avoids_extra_copies():
    text = generate_text(3, 1_000)
    texts = pa.array([text] * (CHUNK_BYTES // len(text)))
    tracemalloc.start()
    try:
        ngram_features(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    bytes_per_copy = 4 * len(NGRAM_BYTES) * texts.nbytes
    assert peak_bytes < 3 * bytes_per_copy
