"""NumPy helpers for ragged arrays, stored as contiguous groups in a flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = offsets_of(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in ``sorted_keys`` and, for those found, the index of the first match."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    indices = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return sorted_keys[indices] == values, indices


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, computed by repeatedly doubling the window size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total size below ``limit`` when its last item is excluded."""
    offsets = run_offsets(offsets_of(sizes)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def to_list_array(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, num_groups: int
) -> pa.ListArray:
    """Build a list array with one list per group. The inputs must be sorted by ``group_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )
