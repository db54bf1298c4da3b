"""Task-level near-duplicate detection: MinHash signatures, candidate pruning and exact verification.

The sequential pruning test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian locality
sensitive hashing for fast similarity search" (2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from filmloom.llm.kernels import columns
from filmloom.llm.ragged import Ragged, ranges, run_starts
from filmloom.llm.words import Words, odd_multipliers, split_words

# Sized so that a batch's hash matrix (shingles x hash functions) fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= `alpha`, where X ~ Binomial(`trials`, `p`)."""
    pmf = (
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. There are no false positives. LSH banding misses
    a true match with probability at most `miss_probability`, and a pair is pruned only when its
    posterior probability of reaching the threshold is below that value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-7
    n_bands: int = 64
    band_size: int = 4
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.min_shared_bands < 1:
            raise ValueError(
                "this threshold and miss probability need more or shorter bands"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as an integer ratio, so rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def min_shared_bands(self) -> int:
        """The minimum number of bands that matching texts share, except with `miss_probability`."""
        return binomial_lower_bound(
            self.n_bands, self.threshold**self.band_size, self.miss_probability
        )

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """The hash matches a pair needs to remain a candidate, keyed by number of hashes compared.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above t equals P(X <= m), where X ~ Binomial(n + 1, t).
        """
        hash_counts = range(
            self.batch_size, self.n_bands * self.band_size + 1, self.batch_size
        )
        return {
            n: binomial_lower_bound(n + 1, self.threshold, self.miss_probability)
            for n in hash_counts
        }

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's `n_shingles`, shingle set `digest` and per-band LSH `buckets`."""
        sets = self._hashed_sets(split_words(pc.ascii_lower(texts)))
        buckets = self._buckets(self._signatures(sets))
        return columns(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=[xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets],
            buckets=Ragged.of_lengths(
                buckets.ravel(), np.full(len(sets), self.n_bands)
            ).to_lists(),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        sets = self._hashed_sets(split_words(pc.ascii_lower(texts)))
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    def link(self, tiles: pa.RecordBatch) -> pa.StructArray:
        """Return edges (`a`, `b`) forming a spanning forest of each tile's probe-target matches.

        Expects the columns `group` (the tile ID), `doc_id`, `text`, `is_probe` and `is_target`.
        """
        words = split_words(pc.ascii_lower(tiles["text"]))
        signatures = self._signatures(self._hashed_sets(words))
        sets = self._exact_sets(words)
        is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
        is_target = tiles["is_target"].to_numpy(zero_copy_only=False)
        edges = []
        for start, stop in pairwise(
            [*run_starts(tiles["group"].to_numpy()), len(tiles)]
        ):
            tile = slice(start, stop)
            tile_edges = self._spanning_links(
                signatures[tile], sets[tile], is_probe[tile], is_target[tile]
            )
            edges += [(start + src, start + dst) for src, dst in tile_edges]
        endpoints = tiles["doc_id"].to_numpy()[np.array(edges, np.intp).reshape(-1, 2)]
        return columns(a=endpoints[:, 0], b=endpoints[:, 1])

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that pass the sequential test against `signatures[probe]`."""
        matches = np.zeros(len(candidates), np.intp)
        for n_compared, n_required in self.min_matches.items():
            batch = slice(n_compared - self.batch_size, n_compared)
            matches += (signatures[candidates, batch] == signatures[probe, batch]).sum(
                axis=1
            )
            passed = matches >= min(n_required, n_compared)
            candidates = candidates[passed]
            matches = matches[passed]
            if not len(candidates):
                break
        return candidates

    def _spanning_links(
        self,
        signatures: np.ndarray,
        sets: list[np.ndarray],
        is_probe: np.ndarray,
        is_target: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield edges, skipping already connected rows so n near-duplicates take n - 1 checks."""
        buckets = self._buckets(signatures)
        component = np.arange(len(sets))
        pending = is_target.copy()
        for probe in np.flatnonzero(is_probe):
            pending[probe] = False
            targets = np.flatnonzero(pending & (component != component[probe]))
            if not len(targets):
                continue
            passes_lsh = (buckets[targets] == buckets[probe]).sum(
                axis=1
            ) >= self.min_shared_bands
            targets = self.survivors(signatures, probe, targets[passes_lsh])
            for target in targets[
                self._reach_threshold(sets[probe], [sets[i] for i in targets])
            ]:
                if component[target] != component[probe]:
                    component[component == component[target]] = component[probe]
                    yield probe, target

    def _reach_threshold(
        self, probe_set: np.ndarray, target_sets: list[np.ndarray]
    ) -> np.ndarray:
        if not target_sets:
            return np.zeros(0, bool)
        sizes = np.array([len(target_set) for target_set in target_sets])
        in_probe = np.isin(np.concatenate(target_sets), probe_set, kind="table")
        overlap = Ragged.of_lengths(in_probe, sizes).sums().astype(np.int64)
        threshold = self.exact_threshold
        return (
            overlap * threshold.denominator
            >= (len(probe_set) + sizes - overlap) * threshold.numerator
        )

    def _shingles(self, words: Ragged, filler: int) -> Ragged:
        """Build a matrix per text with one shingle per row, padding short texts to one shingle."""
        lengths, width = words.lengths, self.shingle_words
        pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        pad_idx = np.append(
            np.repeat(words.offsets[1:], pad_lengths), [len(words.values)] * width
        )
        padded = Ragged.of_lengths(
            np.insert(words.values, pad_idx, filler), lengths + pad_lengths
        )
        counts = np.maximum(padded.lengths - width + 1, 0)
        windows = sliding_window_view(padded.values, width)[
            ranges(padded.offsets[:-1], counts)
        ]
        return Ragged.of_lengths(windows, counts)

    def _hashed_sets(self, words: Words) -> list[np.ndarray]:
        shingles = self._shingles(words.hashes(), filler=0)
        hashes = shingles.values @ odd_multipliers("shingle", self.shingle_words)
        return [_distinct(row) for row in shingles.with_values(hashes)]

    def _exact_sets(self, words: Words) -> list[np.ndarray]:
        """Dictionary-encode shingles by their words, so hash collisions cannot cause a match."""
        shingles = self._shingles(words.codes, filler=-1)
        widths = np.full(len(shingles.values), self.shingle_words)
        serialized = Ragged.of_lengths(shingles.values.ravel(), widths).to_bytes()
        shingle_ids = serialized.dictionary_encode().indices.to_numpy()
        return [_distinct(row) for row in shingles.with_values(shingle_ids)]

    def _signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        factors = odd_multipliers("signature", self.n_bands * self.band_size).astype(
            np.uint32
        )
        signatures = np.full(
            (len(sets), len(factors)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            high_bits = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
                hashes = high_bits[start : start + _SHINGLE_BATCH_SIZE, None] * factors
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return signatures

    @cached_property
    def _band_factors(self) -> np.ndarray:
        return odd_multipliers("band", self.n_bands * self.band_size)

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        terms = (signatures * self._band_factors).reshape(
            -1, self.band_size, self.n_bands
        )
        return terms.sum(axis=1).view(np.int64)
