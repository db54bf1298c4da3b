"""Tests for tokenization into pieces and genetic-algorithm sequence packing."""

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmloom.llm.evolution import Island
from filmloom.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from filmloom.llm.tokenizing import load_tokenizer, tokenize_into_pieces
from filmloom.operators.shaping import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_stored_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint, offset string, key string"
FRAGMENTS = [
    *"aZé.,'!<| \n\xa0\x1ćΣ7İ",
    "'s",
    "'LL",
    "J̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_pieces(rows, tokenizer, capacity=4_096):
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            tokens = np.array(token_ids[start : start + capacity], "<u4")
            pieces.append(
                (doc_id, start // capacity, start, len(tokens), tokens.tobytes())
            )
    return pieces


def count_sequences(packed, capacity):
    """Return the number of sequences, asserting that each is contiguous and within `capacity`."""
    ordered = sorted(packed, key=attrgetter("sequence_id", "offset"))
    sequences = [
        list(pieces) for _, pieces in groupby(ordered, attrgetter("sequence_id"))
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def generate_triplet_lengths(n_bins):
    """Generate lengths that exactly fill `n_bins` bins of 1,000 but are hard to pack greedily."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(251, (1_000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1_000 - first - second]))[::-1]


def test_packing_stored_documents_is_lossless_and_near_optimal(spark, data_dir):
    packed = pack_documents(spark, data_dir).collect()
    pieces = expected_pieces(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), load_tokenizer()
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        count_sequences(packed, 4_096) <= sum(row.length for row in packed) // 4_096 + 2
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=150
    )
)
def test_token_ids_match_full_text_encoding(spark, file, texts):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rows = list(enumerate(texts))
    pieces = tokenize_into_pieces(documents(spark, rows), tokenizer, capacity=5)
    assert sorted(pieces.collect()) == expected_pieces(rows, tokenizer, capacity=5)


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *((size, "a " * size) for size in (4_094, 4_095, 4_096))]
    packed = pack_pieces(tokenize_into_pieces(documents(spark, rows), load_tokenizer()))
    expected = expected_pieces(rows, load_tokenizer())
    assert Counter(row[:5] for row in packed.collect()) == Counter(expected)

    unpacked = Counter()
    for sequence in assemble_sequences(packed).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(zip(sequence.doc_ids, (part.tobytes() for part in parts)))
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(60)
    n_greedy_bins = (
        Island(lengths, 1_000, np.random.default_rng(0)).best_fit_decreasing().max() + 1
    )
    rows = [
        (doc_id, 0, int(length), "old", "mine") for doc_id, length in enumerate(lengths)
    ]
    pieces = create_small_dataframe(spark, rows, PIECES_SCHEMA)
    packed = pack_pieces(pieces, 1_000, SearchConfig(pool_pieces=90)).collect()
    assert count_sequences(packed, 1_000) <= n_greedy_bins - 3
    assert {row.key for row in packed} == {"mine"}
    repacked = pack_pieces(pieces.repartition(5), 1_000, SearchConfig(pool_pieces=90))
    assert sorted(repacked.collect()) == sorted(packed)


def test_offspring_are_valid_packings_and_elite_migrant_is_retained():
    island = Island(generate_triplet_lengths(30), 1_000, np.random.default_rng(1))
    elite = island.evolve([], 6, 300)[0]
    child = island.best_fit_decreasing()
    assert island.cost(island.evolve([child, elite], 2, 0)[0]) <= island.cost(elite)
    for _ in range(200):
        child = island.breed(child, elite)
        bin_loads = np.bincount(child, island.lengths)
        assert bin_loads.min() > 0 and bin_loads.max() <= 1_000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(
            create_small_dataframe(spark, [(1, 0, length, None, None)], PIECES_SCHEMA),
            capacity=10,
        )
