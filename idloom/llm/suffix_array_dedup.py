"""Removes all occurrences of long repeated byte or word sequences using suffix arrays.

`repeats` partitions the corpus so that identical substrings land in the same shard. A shard's pieces are
concatenated into a text whose symbols are blocks of units (bytes or words), aligned so that identical
substrings share block boundaries. Its suffix array is built in linear time by grouping (Baier,
"Linear-time suffix sorting: a new approach for suffix array construction", 2016), and repeats are
found at unit granularity by comparing adjacent suffixes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from idloom.llm.arrays import (
    counts_to_offsets,
    common_prefix_lengths,
    run_offsets,
    run_start_mask,
    span_mask,
)
from idloom.llm.batches import Columns
from idloom.llm.repeats import WindowConfig, remove_repeats
from idloom.llm.units import SPANS_TYPE, Bytes, Words


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 32,
    group_bytes: int = 2**19,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap, but never span documents. All are removed,
    including the first, and substrings are matched against the original input. `block_bytes` and
    `group_bytes` only affect performance, not the result.

    Adds or overwrites these columns: `n_bytes`, `n_removed`, `removed` (maximal spans as zero-based
    byte offsets, end exclusive), `kept_bytes`, and `kept_text`, in which partially removed characters
    are replaced by U+FFFD.

    Null text is treated as empty, and long text is never truncated. Rows with the same ID are treated
    as one document (see `deduplicate_by_id`); rows with a null ID are excluded from matching and keep
    all their bytes. Empty input produces an empty result.
    """
    config = WindowConfig(Bytes, length, ceil(length / 3))
    find_repeats = partial(
        _find_repeated_runs, _encode_bytes, length, min(block_bytes, length)
    )
    schema = f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary"
    deduplicated = remove_repeats(
        docs, id_column, text_column, config, group_bytes, find_repeats, schema
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def remove_repeated_words(
    docs: DataFrame,
    length: int = 51,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_words: int = 8,
    group_bytes: int = 2**19,
) -> DataFrame:
    """Remove every sequence of `length` consecutive words that occurs more than once in the corpus.

    Word-level version of `remove_repeated_bytes`. Words are split on ASCII whitespace and compared
    exactly, so this also detects passages with short words or different line wrapping.

    Adds or overwrites these columns: `n_words`, `n_removed`, `removed` (maximal spans as zero-based
    word offsets, end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    Null text, duplicate or null IDs and empty input are handled as in `remove_repeated_bytes`.
    """
    config = WindowConfig(Words, length, ceil(length / 3))
    find_repeats = partial(
        _find_repeated_runs, _encode_words, length, min(block_words, length)
    )
    schema = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
    return remove_repeats(
        docs, id_column, text_column, config, group_bytes, find_repeats, schema
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-negative integer sequence, in lexicographic order."""
    group, previous_smaller = _group_by_lyndon_prefix(np.append(symbols, -1))
    # Within a group, suffixes sort by the remainder after their Lyndon prefix, which is itself a
    # smaller suffix. A single ascending pass therefore fills each slot before reading it.
    suffix_array = [len(symbols)] * len(group)
    free_slot = list(range(len(group)))
    for suffix in suffix_array:
        pos = suffix - 1
        while pos >= 0 and (head := group[pos]):
            suffix_array[free_slot[head]] = pos
            free_slot[head] += 1
            group[pos] = 0
            pos = previous_smaller[pos]
    return np.array(suffix_array[1:], np.int64)


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID (the group's first suffix array slot) and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A processed
    group's prefix is final. It is appended to the prefixes of the previous smaller suffixes, which then
    move to higher groups.
    """
    by_symbol = np.argsort(text, kind="stable")
    bounds = run_offsets(text[by_symbol])
    heads = np.empty(len(text), np.int64)
    heads[by_symbol] = np.repeat(bounds[:-1], np.diff(bounds))
    group, size, by_symbol = (
        heads.tolist(),
        np.bincount(heads, minlength=len(text)).tolist(),
        by_symbol.tolist(),
    )
    members = {head: by_symbol[head:end] for head, end in pairwise(bounds.tolist())}
    previous_smaller = [-1] * len(text)

    for head in range(len(text) - 1, 0, -1):
        n_children: dict[int, int] = {}
        for suffix in members.pop(head, ()):
            if group[suffix] == head:
                parent = suffix - 1
                while group[parent] >= head:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                if size[group[parent]] > 1:
                    n_children[parent] = n_children.get(parent, 0) + 1
        if not n_children:
            continue
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, n in n_children.items():
            subgroups.setdefault((n, group[parent]), []).append(parent)
        # Parents with more copies of the prefix appended move to higher groups.
        for (_, old_head), parents in sorted(subgroups.items(), reverse=True):
            size[old_head] -= len(parents)
            new_head = old_head + size[old_head]
            size[new_head], members[new_head] = len(parents), parents
            for parent in parents:
                group[parent] = new_head
    return group, previous_smaller


def _encode_bytes(contents: pa.Array) -> np.ndarray:
    return np.frombuffer(Bytes(contents).raw, np.uint8)


def _encode_words(contents: pa.Array) -> np.ndarray:
    return (
        pc.split_pattern(contents, b" ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_repeated_runs(
    as_numbers: Callable[[pa.Array], np.ndarray],
    length: int,
    block: int,
    pieces: pa.RecordBatch,
) -> Columns:
    """Find the spans covered by substrings that occur more than once in a shard."""
    column_names = "doc_id", "start", "lead", "n_windows", "n_copies"
    doc_id, start, lead, n_windows, n_copies = (
        pieces[name].to_numpy() for name in column_names
    )
    units = as_numbers(pieces["content"])
    n_units = n_windows + length - 1
    padding = -lead % block
    padded_offsets = counts_to_offsets(-(-(padding + n_units) // block) * block)
    piece_starts = padded_offsets[:-1] + padding
    size = padded_offsets[-1]
    text = np.zeros(size, units.dtype)
    text[span_mask(piece_starts, piece_starts + n_units, size)] = units

    is_repeat = span_mask(
        piece_starts[n_copies > 1], (piece_starts + n_windows)[n_copies > 1], size
    )
    for starts in _find_repeated_starts(
        text.reshape(-1, block),
        span_mask(piece_starts, piece_starts + n_windows, size),
        length,
    ):
        is_repeat[starts] = True
    # Split runs of start positions at piece boundaries, even when the pieces are contiguous.
    is_boundary = np.diff(is_repeat, prepend=False, append=False)
    is_boundary[padded_offsets] = True
    run_first = np.flatnonzero(is_boundary[:-1] & is_repeat)
    run_last = np.flatnonzero(is_boundary[1:] & is_repeat)
    piece_idx = np.searchsorted(piece_starts, run_first, "right") - 1
    shift = (start - piece_starts)[piece_idx]
    return doc_id[piece_idx], run_first + shift, run_last + shift + length


def _find_repeated_starts(
    blocks: np.ndarray, start_mask: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the positions in `start_mask` whose substring of `length` units also starts at another such position."""
    block_size = blocks.shape[1]
    symbols = np.unique(_as_byte_strings(blocks), return_inverse=True)[1]
    suffixes = build_suffix_array(symbols)
    lcp = np.append(
        0,
        _count_common_prefix_units(
            blocks, symbols, suffixes[:-1], suffixes[1:], length
        ),
    )
    is_candidate = np.maximum(lcp, np.roll(lcp, -1)) > length - block_size
    suffixes = suffixes[is_candidate]
    lcp = lcp[is_candidate]
    if not len(suffixes):
        return

    # A substring starting `offset` units before a block is repeated if the suffix at that block shares
    # the remaining units with a neighbouring suffix that is preceded by the same `offset` units.
    left_context = np.ascontiguousarray(blocks[suffixes - 1, ::-1])
    left_order = np.argsort(_as_byte_strings(left_context))
    left_lcp = np.append(
        0,
        common_prefix_lengths(
            left_context[left_order[:-1]], left_context[left_order[1:]]
        ),
    )
    for offset in range(block_size):
        group_keys = np.cumsum(lcp < length - offset)[left_order] * (
            len(suffixes) + 1
        ) + np.cumsum(left_lcp < offset)
        starts = suffixes[left_order] * block_size - offset
        valid_idx = np.flatnonzero((starts >= 0) & start_mask[starts])
        valid_idx = valid_idx[np.argsort(group_keys[valid_idx])]
        is_run_start = run_start_mask(group_keys[valid_idx])
        yield starts[valid_idx[~(is_run_start & np.roll(is_run_start, -1))]]


def _count_common_prefix_units(
    blocks: np.ndarray,
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return each suffix pair's common prefix length in units, stopping after the block that reaches `limit`."""
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for step in range(ceil(limit / blocks.shape[1])):
        active_pairs = active_pairs[
            np.maximum(left[active_pairs], right[active_pairs]) + step < len(symbols)
        ]
        a = left[active_pairs] + step
        b = right[active_pairs] + step
        is_equal = symbols[a] == symbols[b]
        lcp[active_pairs[~is_equal]] += common_prefix_lengths(
            blocks[a[~is_equal]], blocks[b[~is_equal]]
        )
        active_pairs = active_pairs[is_equal]
        lcp[active_pairs] += blocks.shape[1]
    return lcp


def _as_byte_strings(blocks: np.ndarray) -> np.ndarray:
    return blocks.view(f"S{blocks.shape[1] * blocks.itemsize}").ravel()
