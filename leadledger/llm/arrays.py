"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets.

Segment ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into hashes. The result depends on argument order."""
    combined = mix64(parts[0])
    for part in parts[1:]:
        combined = mix64(combined + part.astype(np.uint64))
    return combined


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any slice in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_64_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Sums of hashes wrap around on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def segmented_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted unique values, with their offsets and occurrence counts."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``strings_to_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
