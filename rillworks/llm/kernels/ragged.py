"""Ragged arrays: variable-length rows in one flat array, stored in Spark as binary values."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 2**18


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a column on row boundaries into one or more slices of about `target_bytes`."""
    texts = to_contiguous(texts)
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // target_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View a string or binary column as rows of `dtype`. Nulls become empty rows."""
        array = to_contiguous(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: list["Ragged"]) -> "Ragged":
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    @classmethod
    def cut_from(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> "Ragged":
        """Copy possibly overlapping spans of an array into rows."""
        return cls(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.Array:
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [
            None,
            offsets_buffer,
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping each in its original row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        return Ragged.cut_from(self.values, starts, self.offsets[rows + 1] - starts)

    def sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, len(self))

    def sorted(self) -> "Ragged":
        result = self.with_values(self.values.copy())
        for row in result:
            row.sort()
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order and their counts in that row."""
        values = self.sorted().values
        is_run_start = changes(values)
        is_run_start[self.offsets[self.offsets < len(values)]] = True
        starts, counts = find_runs(is_run_start)
        return Ragged(values[starts], np.searchsorted(starts, self.offsets)), counts
