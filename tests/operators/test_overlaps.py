"""Tests for set overlaps against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from filmloom.operators.overlaps import set_overlaps
from filmloom.operators.shaping import create_small_dataframe
from tests.physical import get_shuffle_write_bytes


@pytest.mark.parametrize("min_shared", [1, 5])
def test_overlaps_across_tiles(spark, min_shared):
    rng = random.Random(2)
    sets = [{m for m in range(30) if rng.random() < 4 / (m + 4)} for _ in range(40)]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    overlaps_df = set_overlaps(
        create_small_dataframe(spark, rows, "set bigint, member bigint"), min_shared, 4
    )
    assert sorted(overlaps_df.collect()) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(40), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]


def test_pairs_below_overlap_threshold_are_not_shuffled(spark):
    rng = random.Random(5)
    rows = [(set_id, m) for m in range(200) for set_id in rng.sample(range(5_000), 200)]
    memberships_df = create_small_dataframe(spark, rows, "set bigint, member bigint")
    bytes_before = get_shuffle_write_bytes(spark)
    assert set_overlaps(memberships_df, 5).collect()
    n_pairs = 200 * (200 * 199 // 2)
    assert get_shuffle_write_bytes(spark) - bytes_before < n_pairs


@pytest.mark.parametrize("tile_side", [150, 10_000], ids=["many_tiles", "one_tile"])
def test_top_k_matches_are_preserved_across_ties_chunks_and_tiles(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr("filmloom.operators.overlaps.CHUNK_PAIRS", 50)
    rng = random.Random(7)
    sets = {
        rng.randrange(-(2**60), 2**60): set(rng.sample(range(8), rng.randint(2, 8)))
        for _ in range(90)
    }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships_df = create_small_dataframe(spark, rows, "set bigint, member bigint")
    actual_pairs = set_overlaps(memberships_df, 3, tile_side, best=2).collect()
    reference_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 3
    ]

    def get_top_two_matches(set_id, pairs):
        sort_keys = (
            (-n_shared / n_union, -n_shared, a + b - set_id)
            for a, b, n_shared, n_union in pairs
            if set_id in (a, b)
        )
        return sorted(sort_keys)[:2]

    assert set(actual_pairs) < set(reference_pairs)
    assert all(
        get_top_two_matches(set_id, actual_pairs)
        == get_top_two_matches(set_id, reference_pairs)
        for set_id in sets
    )
