"""NumPy helpers for ragged arrays, stored as one flat array plus the `offsets` of each row's segment."""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into an order-dependent hash."""
    return reduce(lambda acc, x: acc * GOLDEN_GAMMA + x, hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges that begin at `starts` and have lengths `counts`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows in two matrices."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > end[:-1]
    return start[is_new_span], end[np.roll(is_new_span, -1)]


def span_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([start, end]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
