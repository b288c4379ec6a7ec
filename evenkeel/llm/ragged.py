"""Ragged arrays: variable-length rows stored as a flat values array and an array of row lengths."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    non_empty = lengths > 0
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def unnest(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and lengths. Null lists count as empty."""
    lengths = pc.list_value_length(rows).fill_null(0)
    return pc.list_flatten(rows).to_numpy(), lengths.to_numpy().astype(np.int64)


def nest(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and lengths. Inverse of `unnest`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def batch_slices(row_sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice rows into batches whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_sizes)]))


def window_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each sliding window of ``width`` values, and per-row window counts.

    A row shorter than ``width`` produces a single window, and an empty row produces none.
    """
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = values
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[offset : offset - width]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = rolling_hashes[concat_ranges(starts[:-1], counts)]
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    return hashes ^ hashes >> 32, counts
