"""Partition a corpus into task-sized groups, co-locating all spans that could contain the same window.

A *window* is a fixed number of consecutive units (words or bytes). Shuffling every window would
multiply the data volume, so each window is represented by one suffix that starts inside it, selected by
content alone (winnowing; Schleimer et al., 2003). Identical windows select suffixes with the same
*prefix*. Adjacent windows usually select the same suffix, so they are shuffled together as one *piece*.

1. Drop pieces whose prefix occurs only once in the corpus. This step shuffles hashes, not content.
2. Deduplicate identical pieces to their first occurrence, using map-side partial aggregation.
3. Group the remaining pieces by prefix. While a group is too large for a task, split its pieces into
   shorter runs of windows, which share a longer prefix, and repeat steps 2 and 3.

Hashes are only used for grouping. Window equality is checked on the actual content.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from idloom.functions.frames import aggregate, with_sql_columns, union_by_name
from idloom.llm.arrays import run_start_mask, span_mask
from idloom.llm.batches import (
    Columns,
    with_arrow_columns,
    flat_map_batches,
    map_groups,
    unique_column_name,
)
from idloom.llm.corpus import as_text, left_join_by_id, deduplicate_by_id
from idloom.llm.units import Units, merged_spans, to_span_lists
from idloom.operators.skew import salted_join
from idloom.sources.workspace import (
    freeing_scratch,
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

# Number of window runs that each piece in an oversized group is split into.
_FANOUT = 8
# Batch sizes for suffix selection (in windows) and content extraction (in pieces).
_BLOCK_WINDOWS = 2**15
_BLOCK_PIECES = 2**13
_POSITION_MASK = np.uint64(2**32 - 1)

# Takes complete groups of pieces and returns the `doc_id`, `start` and `end` of the spans to remove.
RepeatSearchFn = Callable[[pa.RecordBatch], Columns]


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of `length` units, grouped by prefixes of at least `prefix` units."""

    units: type[Units]
    length: int
    prefix: int

    def __post_init__(self) -> None:
        if not 1 <= self.prefix <= self.length:
            raise ValueError(
                f"A prefix of {self.prefix} units does not fit a window of {self.length}"
            )

    @property
    def reach(self) -> int:
        """Number of possible suffix start positions within a window."""
        return self.length - self.prefix + 1


class Partitioning(NamedTuple):
    """`groups` holds the first occurrence of each distinct piece, and `copies` holds the spans of its duplicates.

    Each piece has a group `key`, `doc_id`, `start`, `content` covering `n_windows` windows,
    `lead` (the number of units before its suffix) and `n_copies` (its occurrence count).
    """

    groups: DataFrame
    copies: DataFrame


def remove_repeats(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    windows: WindowConfig,
    group_bytes: int,
    search: RepeatSearchFn,
    schema: str,
) -> DataFrame:
    """Remove all but the first occurrence of each piece, plus the spans `search` finds in the groups of distinct pieces.

    Adds the four columns in `schema`: total unit count, removed unit count, merged removed spans and retained content.
    """

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> Columns:
        units = windows.units(texts)
        text_index, start, end = merged_spans(span_lists, units.bounds)
        n_units = np.diff(units.bounds)
        n_removed = np.bincount(text_index, end - start, len(texts)).astype(np.int64)
        retained = units.keep(
            ~span_mask(start, end, units.bounds[-1]), n_units - n_removed
        )
        return (
            n_units,
            n_removed,
            to_span_lists(text_index, start, end, units.bounds),
            retained,
        )

    docs, spans_column = deduplicate_by_id(
        docs, id_column, text_column
    ), unique_column_name(docs, "spans")
    texts = docs.select(
        as_text(text_column).alias("text"), col(id_column).cast("long").alias("doc_id")
    )
    with releasing_shuffles(docs.sparkSession):
        spans = _find_repeated_spans(texts.dropna(), windows, group_bytes, search).toDF(
            "id", spans_column
        )
    return with_arrow_columns(
        left_join_by_id(docs, id_column, spans),
        remove_spans,
        schema,
        as_text(text_column),
        spans_column,
    ).drop(spans_column)


def partition_by_prefix(
    texts: DataFrame, windows: WindowConfig, group_bytes: int
) -> Partitioning:
    """Split (`text`, `doc_id`) rows into pieces and group them by prefix, limiting multi-piece groups to `group_bytes`."""
    groups, duplicate_spans = [], []
    pieces = with_sql_columns(
        materialize(_find_shared_prefix_pieces(texts, windows), "zstd"), n_copies="1L"
    )
    while True:
        distinct = materialize(_get_first_occurrences(pieces), "zstd")
        duplicates = pieces.join(distinct, ["doc_id", "start"], "left_anti")
        duplicate_spans.append(
            duplicates.selectExpr(
                "doc_id", "start", f"start + n_windows + {windows.length - 1} AS end"
            )
        )
        group_sizes = aggregate(
            distinct, ["key"], n_pieces="count(*)", n_bytes="sum(n_bytes)"
        )
        is_oversized = (
            f"n_pieces > 1 AND n_bytes > {group_bytes} AND {windows.reach} > 1"
        )
        oversized_keys, n_oversized = materialize_with_count(
            group_sizes.filter(is_oversized).select("key")
        )
        if not n_oversized:
            return Partitioning(
                union_by_name(*groups, distinct), union_by_name(*duplicate_spans)
            )
        groups.append(salted_join(distinct, oversized_keys, ["key"], "left_anti"))
        windows = WindowConfig(
            windows.units,
            windows.length,
            windows.length - ceil(windows.reach / _FANOUT) + 1,
        )
        pieces = _lengthen_prefixes(
            salted_join(distinct, oversized_keys, ["key"], "left_semi"), windows
        )


@freeing_scratch
def _find_repeated_spans(
    texts: DataFrame, windows: WindowConfig, group_bytes: int, search: RepeatSearchFn
) -> DataFrame:
    groups, duplicate_spans = partition_by_prefix(texts, windows, group_bytes)
    matched_spans = map_groups(
        groups, ["key"], search, "doc_id long, start long, end long"
    )
    return aggregate(
        union_by_name(matched_spans, duplicate_spans),
        ["doc_id"],
        spans="collect_list(struct(start, end))",
    )


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows that select the same suffix. Positions are offsets into the whole batch of texts."""

    text: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    suffix: np.ndarray


def _find_shared_prefix_pieces(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the pieces that share their prefix with at least one other piece."""

    def hash_prefixes(texts: pa.Array, ids: pa.Array) -> Iterator[Columns]:
        units = windows.units(texts)
        runs = _select_minimizers(units, windows)
        keys = units.fingerprints(runs.suffix, windows.prefix).view(np.int64)
        yield keys, ids.take(runs.text), runs.first - units.bounds[runs.text]

    def extract_pieces(
        texts: pa.Array, ids: pa.Array, singleton_starts: pa.Array
    ) -> Iterator[Columns]:
        units = windows.units(texts)
        runs = _select_minimizers(units, windows)
        n_singletons = singleton_starts.value_lengths().fill_null(0).to_numpy()
        singleton_offsets = (
            np.repeat(units.bounds[:-1], n_singletons)
            + singleton_starts.flatten().to_numpy()
        )
        shared_indices = np.flatnonzero(
            ~np.isin(runs.first, singleton_offsets, kind="table")
        )
        for offset in range(0, len(shared_indices), _BLOCK_PIECES):
            text_index, start, n_windows, suffix = (
                column[shared_indices[offset : offset + _BLOCK_PIECES]]
                for column in runs
            )
            keys = units.fingerprints(suffix, windows.prefix).view(np.int64)
            content = units.cut(start, n_windows + windows.length - 1)
            yield keys, ids.take(text_index), start - units.bounds[
                text_index
            ], n_windows, suffix - start, content

    # Finding singleton prefixes takes one aggregation, whereas finding shared ones would require a join on hot keys.
    occurrences = flat_map_batches(
        texts, hash_prefixes, "key long, doc_id long, start int"
    )
    singletons = aggregate(
        occurrences, ["key"], n="count(*)", doc_id="min(doc_id)", start="min(start)"
    ).filter("n = 1")
    singleton_starts = aggregate(
        singletons.repartition("doc_id"), ["doc_id"], lone_starts="collect_list(start)"
    )
    with_singletons = texts.join(singleton_starts, "doc_id", "left").select(
        "text", "doc_id", "lone_starts"
    )
    return flat_map_batches(
        with_singletons,
        extract_pieces,
        "key long, doc_id long, start long, n_windows int, lead int, content binary",
    )


def _select_minimizers(units: Units, windows: WindowConfig) -> _WindowRuns:
    """Select the lowest-ranked of each window's first `reach` positions, taking the leftmost on ties."""
    n_windows = max(units.bounds[-1] - windows.length + 1, 0)
    starts = [np.empty(0, np.int64)]
    suffixes = [np.empty(0, np.int64)]
    for offset in range(0, n_windows, _BLOCK_WINDOWS):
        ranks = units.ranks(
            offset,
            min(offset + _BLOCK_WINDOWS, n_windows) + windows.reach - 1,
            windows.prefix,
        )
        rolling_min = (ranks & ~_POSITION_MASK) | np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while step := min(width, windows.reach - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        run_starts = np.flatnonzero(run_start_mask(rolling_min))
        starts.append(offset + run_starts)
        suffixes.append(
            offset + (rolling_min[run_starts] & _POSITION_MASK).astype(np.int64)
        )
    suffix = np.concatenate(suffixes)
    start, suffix = (
        np.concatenate(starts)[run_start_mask(suffix)],
        suffix[run_start_mask(suffix)],
    )
    # Trim the runs to exclude windows that cross a text boundary.
    text_index = np.searchsorted(units.bounds, suffix, "right") - 1
    end = np.minimum(
        np.append(start, n_windows)[1:],
        units.bounds[text_index + 1] - windows.length + 1,
    )
    start = np.maximum(start, units.bounds[text_index])
    return _WindowRuns(
        *(column[start < end] for column in (text_index, start, end - start, suffix))
    )


def _get_first_occurrences(pieces: DataFrame) -> DataFrame:
    dedup_keys = ["key", "lead", "n_windows", "content"]
    deduplicated = aggregate(
        pieces, dedup_keys, place="min(struct(doc_id, start))", n_copies="sum(n_copies)"
    )
    return deduplicated.selectExpr(
        *dedup_keys, "place.*", "n_copies", "octet_length(content) AS n_bytes"
    )


def _lengthen_prefixes(pieces: DataFrame, windows: WindowConfig) -> DataFrame:
    """Split pieces so that the windows in each part share a longer prefix of `windows.prefix` units.

    Windows are assigned by their distance from the previous suffix, so identical windows get the same group key.
    """
    reach = windows.reach
    slice_column = windows.units.cut_column
    parts = with_sql_columns(
        pieces,
        part=f"explode(sequence((lead - n_windows + 1) div {reach}, lead div {reach}))",
    )
    parts = with_sql_columns(
        parts,
        nearest=f"int(greatest(part * {reach}, lead - n_windows + 1))",
        farthest=f"int(least(part * {reach} + {reach - 1}, lead))",
    )
    offset = expr("lead - farthest")
    n_windows = expr("farthest - nearest + 1")
    prefix = slice_column(
        col("content"), expr(f"int(lead - part * {reach})"), lit(windows.prefix)
    )
    return parts.select(
        xxhash64("key", "part", prefix).alias("key"),
        "doc_id",
        (col("start") + offset).alias("start"),
        n_windows.alias("n_windows"),
        expr(f"int(farthest - part * {reach}) AS lead"),
        slice_column(col("content"), offset, n_windows + (windows.length - 1)).alias(
            "content"
        ),
        "n_copies",
    )
