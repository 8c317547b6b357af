"""Deduplicates long word sequences using prefix-partitioned suffix trees, keeping the first occurrence.

The suffix tree of a corpus is too large for one machine, but its subtrees are independent (Mansour et
al., "ERA", 2011). `repeats` partitions the suffixes by variable-length prefixes so that each group fits
in one task. This module builds each group's subtree. An internal node is the longest common prefix of
its leaves; extending it over their common left context gives a maximal repeat.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from idloom.llm.arrays import (
    counts_to_offsets,
    common_prefix_lengths,
    concat_ranges,
    run_start_mask,
)
from idloom.llm.batches import Columns
from idloom.llm.repeats import WindowConfig, remove_repeats
from idloom.llm.units import SPANS_TYPE, Words


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shortest_prefix: int = 8,
    group_bytes: int = 2**19,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by integer document ID, then by position in the document. Words are split
    on ASCII whitespace and compared exactly, and windows are matched against the original input.
    `shortest_prefix` and `group_bytes` only affect performance, not the result.

    Adds or overwrites these columns: `n_words`, `n_removed`, `removed` (maximal spans as zero-based
    word offsets, end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    Null or blank text has no words and yields "". Long text is never truncated. Rows with the same ID
    are treated as one document (see `deduplicate_by_id`); rows with a null ID are excluded from
    matching and keep all their words. Empty input produces an empty result.
    """
    config = WindowConfig(Words, window, min(shortest_prefix, window))
    find_repeats = partial(_find_later_occurrences, window)
    schema = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
    return remove_repeats(
        docs, id_column, text_column, config, group_bytes, find_repeats, schema
    )


class Subtrees(NamedTuple):
    """Compacted tries: sorted suffix indices in `leaves`, and each internal node's string depth and leaf range."""

    leaves: np.ndarray
    depth: np.ndarray
    first_leaf: np.ndarray
    n_leaves: np.ndarray


def build_subtrees(group_ids: np.ndarray, suffixes: np.ndarray) -> Subtrees:
    """Build each group's subtree from a matrix of word IDs with one suffix per row."""
    leaves = np.lexsort([*suffixes.T[::-1], group_ids])
    # Longest common prefix (LCP) array: the string depth at which each leaf diverges from the previous one.
    lcp = np.append(
        0, common_prefix_lengths(suffixes[leaves[1:]], suffixes[leaves[:-1]])
    )
    lcp[run_start_mask(group_ids[leaves])] = 0
    nodes = [np.empty((3, 0), np.int64)]
    for depth in np.unique(lcp[lcp > 0]):
        bounds = np.append(np.flatnonzero(lcp < depth), len(leaves))
        intervals = np.unique(np.searchsorted(bounds, np.flatnonzero(lcp == depth)) - 1)
        nodes.append(
            np.stack(
                [
                    np.full(len(intervals), depth),
                    bounds[intervals],
                    bounds[intervals + 1] - bounds[intervals],
                ]
            )
        )
    return Subtrees(leaves, *np.concatenate(nodes, axis=1))


def _find_later_occurrences(window: int, pieces: pa.RecordBatch) -> Columns:
    """Find all but the first occurrence of each maximal repeat of at least `window` words."""
    key, doc_id, start, lead = (
        pieces[name].to_numpy() for name in ("key", "doc_id", "start", "lead")
    )
    word_lists = pc.split_pattern(pieces["content"], b" ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    bounds = counts_to_offsets(word_lists.value_lengths().to_numpy())

    def gather_word_ids(offsets: np.ndarray) -> np.ndarray:
        """Return the word IDs at `offsets` from each suffix start, or a per-piece sentinel if out of bounds."""
        indices = (bounds[:-1] + lead)[:, None] + offsets
        in_bounds = (indices >= bounds[:-1, None]) & (indices < bounds[1:, None])
        return np.where(
            in_bounds,
            word_ids.take(indices, mode="clip"),
            ~np.arange(len(pieces), dtype=np.int32)[:, None],
        )

    trees = build_subtrees(key, gather_word_ids(np.arange(window)))
    nodes = np.repeat(np.arange(len(trees.depth)), trees.n_leaves)
    leaves = trees.leaves[concat_ranges(trees.first_leaf, trees.n_leaves)]
    candidates = np.flatnonzero(trees.depth[nodes] + lead[leaves] >= window)
    position = start + lead
    candidates = candidates[
        np.lexsort(
            [
                position[leaves[candidates]],
                doc_id[leaves[candidates]],
                nodes[candidates],
            ]
        )
    ]
    nodes = nodes[candidates]
    leaves = leaves[candidates]

    left_extension = _longest_shared_left_context(
        nodes, gather_word_ids(-1 - np.arange(lead.max()))[leaves]
    )
    depth = trees.depth[nodes]
    is_repeat = left_extension + depth >= window
    return (
        doc_id[leaves][is_repeat],
        (position[leaves] - left_extension)[is_repeat],
        (position[leaves] + depth)[is_repeat],
    )


def _longest_shared_left_context(
    nodes: np.ndarray, left_context: np.ndarray
) -> np.ndarray:
    """Return each leaf's longest left-context match with an earlier leaf of its node, in words; -1 for the first leaf."""
    match_lengths = np.full(len(nodes), -1)
    rows = np.arange(len(nodes))
    is_run_start = run_start_mask(nodes)
    for n_words in range(left_context.shape[1]):
        match_lengths[rows[~is_run_start]] = n_words
        has_match = ~(is_run_start & np.roll(is_run_start, -1))
        rows = rows[has_match]
        run_ids = np.cumsum(is_run_start)[has_match]
        word_ids = left_context[rows, n_words]
        order = np.lexsort([word_ids, run_ids])
        rows = rows[order]
        is_run_start = run_start_mask(run_ids[order], word_ids[order])
    match_lengths[rows[~is_run_start]] = left_context.shape[1]
    return match_lengths
