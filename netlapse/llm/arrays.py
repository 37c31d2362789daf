"""Batches of variable-length rows as flat NumPy arrays, with conversion to and from Arrow."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """Build from a string or binary column without nulls, viewing its bytes as `dtype`."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_each_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, weights: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        return np.diff(prefix_sums(weights, dtype)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.with_lengths(self.values[mask], self.sums(mask))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def prefix_sums(values: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_covering_intervals(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position below `size`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in `sorted_keys`, and their indices in `sorted_keys`."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.empty(0, np.int64)
    indices = np.searchsorted(sorted_keys, keys)
    found = sorted_keys.take(indices, mode="clip") == keys
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all the bytes in each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[offsets]
            & _LOW_BYTE_MASKS.take(span_ends - offsets, mode="clip")
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, ends) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    chunk_idx = concat_ranges(1, tail_counts)
    tail_hashes = (
        hash_chunks(starts[span_idx] + 8 * chunk_idx, ends[span_idx])
        + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64
    )
    np.add.at(hashes, span_idx, mix64(tail_hashes))
    return mix64(hashes)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `max_bytes` of `column` each, bounding the size of derived arrays.

    A value larger than `max_bytes` gets its own batch.
    """
    for batch in batches:
        offsets = Ragged.of(batch[column]).offsets
        start = 0
        while start < len(batch):
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = max(int(end_within_limit), start + 1)
            yield batch.slice(start, end - start)
            start = end


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
