"""Ragged arrays backed by a flat NumPy array, for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split `values` into rows of the given `lengths`."""
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def of_rows(cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> Self:
        """Split `values` by each value's row index; `row_indices` must be non-decreasing."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """View an Arrow string or binary array as rows of `dtype`. It must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: list[Self]) -> Self:
        """Concatenate the rows of a non-empty list of ragged arrays."""
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and new `values`."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        return self.of_lengths(
            self.values[ranges(self.offsets[row_indices], lengths)], lengths
        )

    def expand(self, table: Self) -> Self:
        """Replace each value with the contents of the `table` row at that index."""
        parts = table.take(self.values)
        return type(self)(parts.values, parts.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Sum each row independently, so other rows cannot affect its floating-point rounding."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per row."""
        buffers = [self.offsets * self.values.itemsize, self.values.view(np.uint8)]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        return large_binary.cast(pa.binary())
