"""Executor-side kernels for suffix-array deduplication: suffix sampling and match extension.

A *window* is a substring of the minimum match length. Each window has an *anchor*, a position in it
determined only by its content, so equal windows are anchored at the same offset. Indexing only the
suffixes that start at anchors therefore misses no matches (Grabowski and Raniszewski, "Sampling
the suffix array with minimizers", 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from filmloom.llm.kernels import columns
from filmloom.llm.ragged import Ragged, ranges, run_starts

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows anchored per block, regardless of text length.
_BLOCK_WINDOWS = 1 << 16


@dataclass(frozen=True)
class Anchoring:
    """Minimizer-based suffix sampling and match extension.

    Matches have at least `min_length` bytes; suffixes are sorted by their first `depth` bytes.
    """

    min_length: int = 400
    depth: int = 64

    def __post_init__(self) -> None:
        if not 2 * _GRAM_BYTES <= self.depth <= self.min_length:
            raise ValueError(f"depth must be from {2 * _GRAM_BYTES} to min_length")

    @property
    def n_offsets(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.min_length - self.depth + 1

    def sample_suffixes(self, texts: pa.Array) -> pa.Array:
        """Return the `prefix`, `position` and window bounds of each text's anchors.

        An anchor's windows cover the bytes from `start` to `end`. A span that repeats with a short
        period does not need indexing and is returned with a null prefix.
        """
        data = Ragged.of_bytes(texts)
        block_starts = range(0, len(data.values) - self.min_length + 1, _BLOCK_WINDOWS)
        blocks = [
            self._without_periods(data, self._anchors(data, offset))
            for offset in block_starts
        ]
        doc, position, start, end, is_periodic = np.hstack(
            [np.empty((5, 0), np.int64), *blocks]
        )
        depths = np.full(len(position), self.depth)
        prefixes = Ragged.of_lengths(
            data.values[ranges(position, depths)], depths
        ).to_bytes()
        fields = columns(
            prefix=pc.if_else(is_periodic == 0, prefixes, None),
            position=position - data.offsets[doc],
            start=start - data.offsets[doc],
            end=end - data.offsets[doc],
        )
        return Ragged.of_rows(fields, doc, len(texts)).to_lists()

    def _anchors(self, data: Ragged, first_window: int) -> np.ndarray:
        """Return the text index, position, start and end of each anchor in a block of windows."""
        block = data.values[
            first_window : first_window + _BLOCK_WINDOWS + self.min_length - 1
        ]
        ngrams = np.ndarray(len(block) - _GRAM_BYTES + 1, "<u8", block, strides=(1,))
        hashes = ((ngrams * _HASH_MULTIPLIER) >> 33).astype(np.uint32)
        n_positions = len(block) - self.depth + 1
        # Deprioritize n-grams that recur nearby; otherwise every repetition would be an anchor.
        recurs = np.zeros(n_positions, bool)
        for period in range(1, self.depth - _GRAM_BYTES + 1):
            recurs |= hashes[period : period + n_positions] == hashes[:n_positions]
        priority = hashes[:n_positions] | recurs.astype(np.uint32) << 31
        minimizers = priority.astype(np.uint64) << 32 | np.arange(
            n_positions, dtype=np.uint64
        )
        width = 1
        while step := min(width, self.n_offsets - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        run_offsets = run_starts(minimizers)
        position = first_window + minimizers[run_offsets].astype(np.uint32).astype(
            np.int64
        )
        doc = np.searchsorted(data.offsets, position, "right") - 1
        start = np.maximum(first_window + run_offsets, data.offsets[doc])
        last_window = first_window + np.append(run_offsets[1:], len(minimizers)) - 1
        end = np.minimum(last_window + self.min_length, data.offsets[doc + 1])
        return np.stack([doc, position, start, end])[:, end - start >= self.min_length]

    def _without_periods(self, data: Ragged, anchors: np.ndarray) -> np.ndarray:
        """Collapse anchors whose windows all occur one period earlier into the span they cover."""
        doc, position, start, end = anchors
        period = np.diff(position, prepend=position[:1])
        is_candidate = (period == end - start - self.min_length + 1) & (
            period < self.depth
        )
        is_candidate &= start - period >= data.offsets[doc]
        is_periodic = np.zeros(len(doc), bool)
        for shift in np.unique(period[is_candidate]):
            rows = np.flatnonzero(is_candidate & (period == shift))
            low, high = start[rows[0]], end[rows[-1]]
            is_mismatch = (
                data.values[low:high] != data.values[low - shift : high - shift]
            )
            mismatch_counts = np.append(0, np.cumsum(is_mismatch))
            is_periodic[rows] = (
                mismatch_counts[end[rows] - low] == mismatch_counts[start[rows] - low]
            )

        run_offsets = run_starts(np.where(is_periodic, -1 - doc, np.arange(len(doc))))
        start = np.minimum.reduceat(start - period * is_periodic, run_offsets)
        end = np.maximum.reduceat(end, run_offsets)
        return np.stack(
            [
                doc[run_offsets],
                position[run_offsets],
                start,
                end,
                is_periodic[run_offsets],
            ]
        )

    def extend_matches(self, contexts: pa.RecordBatch) -> pa.StructArray:
        """Return the byte spans (`doc`, `start`, `end`) covered by repeated windows.

        Each input row is an anchor at `position`, with its `left` (reversed) and `right` context.
        Two rows share the window at an offset if that many bytes match on the left and the rest
        match on the right. The comparison is exact and uses no hashing.
        """
        offsets = np.arange(self.n_offsets)
        window_ids = self._agreement(contexts, "left", offsets) * len(contexts)
        window_ids += self._agreement(contexts, "right", self.min_length - offsets)

        order = np.argsort(window_ids, axis=1)
        sorted_ids = np.take_along_axis(window_ids, order, axis=1)
        equals_previous = np.diff(sorted_ids, axis=1, prepend=-1, append=-1) == 0
        is_repeated = np.empty(window_ids.shape, bool)
        np.put_along_axis(
            is_repeated, order, equals_previous[:, :-1] | equals_previous[:, 1:], axis=1
        )

        rows = np.flatnonzero(is_repeated.any(axis=0))
        position = contexts["position"].to_numpy()[rows]
        is_repeated = is_repeated[:, rows]
        return columns(
            doc=contexts["doc"].take(rows),
            start=position - (self.n_offsets - 1 - is_repeated[::-1].argmax(axis=0)),
            end=position - is_repeated.argmax(axis=0) + self.min_length,
        )

    def _agreement(
        self, contexts: pa.RecordBatch, side: str, depths: np.ndarray
    ) -> np.ndarray:
        """For each depth, assign one ID to rows of a group whose `side` matches to that depth."""
        order = pc.sort_indices(
            contexts, [("group", "ascending"), (side, "ascending")]
        ).to_numpy()
        strings = Ragged.of_bytes(contexts[side].take(order))
        padded = np.append(strings.values, np.zeros(self.min_length + 1, np.uint8))
        byte_matrix = sliding_window_view(padded, self.min_length + 1)[
            strings.offsets[:-1]
        ]
        is_mismatch = byte_matrix[1:] != byte_matrix[:-1]
        shorter_lengths = np.minimum(strings.lengths[1:], strings.lengths[:-1])
        is_mismatch[np.arange(len(is_mismatch)), shorter_lengths] = True
        common_prefix = np.append(-1, is_mismatch.argmax(axis=1))
        common_prefix[run_starts(contexts["group"].to_numpy()[order])] = -1
        return np.cumsum(common_prefix < depths[:, None], axis=1)[:, np.argsort(order)]
