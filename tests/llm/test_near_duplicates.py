"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm import near_duplicates
from filmloom.llm.minhash import MinHash
from filmloom.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_groups,
)
from filmloom.llm.strays import build_outlier_tiles
from filmloom.operators.joins import Salting
from filmloom.operators.shaping import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    read_stored_rows,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_near_duplicates_brute_force(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                low, high = sorted((component[a], component[b]))
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return sorted(
        (i, len(shingle_sets[i]), component[i], component[i] == i) for i in shingle_sets
    )


def test_stored_documents_match_brute_force(spark, data_dir):
    expected = find_near_duplicates_brute_force(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 85
    )
    assert sorted(group_near_duplicates(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("block_shingles", [200_000, 4_000])
def test_handles_transitive_matches_borderline_clusters_and_exact_thresholds(
    spark, block_shingles
):
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    chain_text = generate_text(2, 300)
    texts = [
        replace_words(base_text, rng.sample(range(200), 1 + i % 4), f"w{i}x")
        for i in range(120)
    ]
    texts += [replace_words(chain_text, range(0, 10 * step, 5)) for step in range(25)]
    texts += [
        generate_text(3, 104),
        generate_text(3, 89),
        generate_text(4, 104),
        generate_text(4, 88),
    ]
    texts += ["Short  ONE", "short\tone", "short one two", "ÄB", "äb", "", "", None]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHash(0.85), block_shingles
    )
    assert sorted(result.collect()) == find_near_duplicates_brute_force(rows, 85)


@pytest.fixture
def verified(monkeypatch):
    """Capture the `group` and `doc_id` of every document sent for pairwise verification."""
    rows = []
    original_map_groups = near_duplicates.map_groups

    def map_groups_spy(tiles, *args):
        rows.extend(tiles.select("group", "doc_id").collect())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    return rows


def test_splits_large_clusters_and_skips_documents_sharing_only_a_passage(
    spark, verified
):
    base_text = generate_text(1, 400)
    passage = generate_text(2, 60)
    rows = [(i, replace_words(base_text, [i % 400], f"w{i}x")) for i in range(600)]
    rows += [(i, f"{passage} {generate_text(i, 90)}") for i in range(600, 1_800)]
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHash(0.85), block_shingles=30_000
    )
    assert sorted(row.doc_id for row in result.where("kept").collect()) == [
        0,
        *range(600, 1_800),
    ]
    assert max(Counter(row.group for row in verified).values()) < 100
    assert len(verified) < 5 * 600 and all(row.doc_id < 600 for row in verified)


def test_avoids_all_pairs_comparison_for_variants_below_threshold(spark, verified):
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    edits = [rng.sample(range(5, 195, 5), 1 if i < 300 else 4) for i in range(2_000)]
    rows = [
        (i, replace_words(base_text, positions, f"w{i}x"))
        for i, positions in enumerate(edits)
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHash(0.85), block_shingles=10_000
    )
    assert sorted(row.doc_id for row in result.where("kept").collect()) == [
        0,
        *range(300, 2_000),
    ]
    assert len(verified) < 10 * len(rows)


def test_outlier_shares_a_tile_with_each_of_its_near_duplicates(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 130)
    variants = (
        replace_words(
            base_text, rng.sample(range(130), i % 4), rng.choice(["same", f"w{i}x"])
        ).split()
        for i in range(300)
    )
    texts = [" ".join(words[: rng.randint(100, 130)]) for words in variants]
    # This pair shares exactly 85 of 100 shingles; the remaining 15 occur in no other document.
    texts += [generate_text(3, 104), generate_text(3, 89)]
    is_outlier = [i % 3 > 0 or i >= 300 for i in range(len(texts))]
    rows = [(0, i, 400, is_outlier[i], text) for i, text in enumerate(texts)]
    schema = "home bigint, doc_id bigint, weight bigint, is_stray boolean, text string"
    members = create_small_dataframe(spark, rows, schema).selectExpr(
        "*", "xxhash64(doc_id) AS member"
    )
    tiles = build_outlier_tiles(
        members.drop("text"),
        members.select("home", "member", "text"),
        MinHash(0.85),
        Salting("home", {0: 3}, ["doc_id"]),
        block_shingles=2_000,
    )
    probe_tiles = defaultdict(set)
    build_tiles = defaultdict(set)
    for group, doc_id, is_probe in tiles.select(
        "group", "doc_id", "is_probe"
    ).collect():
        (probe_tiles if is_probe else build_tiles)[doc_id].add(group)

    pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(map(shingles, texts)), 2)
        if (is_outlier[a] or is_outlier[b])
        and 100 * len(left & right) >= 85 * len(left | right)
    ]
    assert len(pairs) > 1_000 and (300, 301) in pairs
    assert all(
        probe_tiles[a] & build_tiles[b] or probe_tiles[b] & build_tiles[a]
        for a, b in pairs
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, generate_text(901, 90)), (2, generate_text(905, 59_000))],
    )
    groups = find_near_duplicate_groups(docs).collect()
    assert len(groups) == len(EDGE_CASE_ROWS) + 2
    assert [(row.doc_id, row.component_id) for row in groups if not row.kept] == [
        (2, -(2**63))
    ]

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = Counter({*(doc_id for doc_id, _ in EDGE_CASE_ROWS), 1}) + Counter([None])
    assert Counter(row.doc_id for row in deduplicated.collect()) == expected


def test_lsh_band_collision_rate_matches_theory():
    minhash = MinHash()
    texts = pa.array(
        [generate_text(seed, size) for seed in range(300) for size in (104, 84)]
    )
    buckets = np.array(minhash.sketch(texts).field("buckets").to_pylist())
    collisions = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8**4, abs=0.8)
    assert collisions.var() == pytest.approx(64 * 0.8**4 * (1 - 0.8**4), rel=0.25)


def test_sequential_test_prunes_dissimilar_pairs_and_respects_miss_probability():
    def estimate_pass_rate(minhash, similarity):
        signatures = np.random.default_rng(0).random((20_001, 256)) > similarity
        signatures[0] = False
        return len(minhash.survivors(signatures, 0, np.arange(1, 20_001))) / 20_000

    assert (
        estimate_pass_rate(MinHash(), 0.8) == 1
        and estimate_pass_rate(MinHash(), 0.5) == 0
    )
    lossy_minhash = MinHash(miss_probability=0.01)
    assert (
        0.92 < estimate_pass_rate(lossy_minhash, 0.8) < 1
        and estimate_pass_rate(lossy_minhash, 0.65) < 0.01
    )


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="bands"):
        MinHash(threshold=0.3)
