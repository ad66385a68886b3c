"""NumPy helpers for hashing and variable-length segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The two odd multipliers of the SplitMix64 generator.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(
    hashes: np.ndarray, segment_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram that lies within a single segment."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= _FIRST
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(segment_ids[:count] == segment_ids[n - 1 : n - 1 + count])
    return mix64(combined[starts]), starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    return np.repeat(np.arange(len(lengths)), lengths), concat_ranges(
        np.zeros(len(lengths), np.int64), lengths
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~is_group_start(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[repeat_positions]] = mask[order[repeat_positions - 1]] = True
    return mask


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert log scores to probabilities along the last axis."""
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)
