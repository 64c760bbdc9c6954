"""NumPy and Arrow helpers for ragged arrays, stored as consecutive variable-length runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets for the given run lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + count - 1``."""
    offsets = run_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive ``offsets``; an empty run sums to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(np.insert(prefix_sums, 0, 0)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or the array's length if not found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, len(sorted_values))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``, or one oversized element."""
    offsets, start = run_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(run_offsets(counts).astype(np.int32), values)


def struct_fields(structs: pa.StructArray) -> list[np.ndarray]:
    """Return each field of a flat struct array as a NumPy array."""
    return [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]
