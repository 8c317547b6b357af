"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed by word in a generalised suffix automaton (Blumer et al., 1987), which
recognises every n-gram of every item in linear space. Documents stream through it word by word,
giving the longest match that ends at each position. Documents are never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from idloom.llm.arrays import span_mask
from idloom.llm.batches import Columns, WorkerCachedBroadcast, with_arrow_columns
from idloom.llm.corpus import as_text
from idloom.llm.units import (
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    merged_spans,
    to_span_lists,
)
from idloom.sources.workspace import checkpoint

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>, longest_match long, clean_text string"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    automaton_bytes: int = 2**21,
) -> DataFrame:
    """Flag passages matching `window` consecutive words of an item, or a `coverage` fraction of it if shorter.

    By default, an item with fewer than ten words must therefore match in full. Text is split into
    words on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.

    Adds or replaces these columns: `n_words`, `n_hit` (number of matched words), `hits` (merged match
    spans as zero-based word offsets, end exclusive), `item_ids` (matched item IDs as sorted strings),
    `longest_match` (length in words of the longest match against a single item, or 0) and
    `clean_text` (the text with matched spans removed).

    Only about `automaton_bytes` of item text is collected and broadcast at a time. Larger benchmarks
    are sharded, with one pass over the documents per shard. Sharding does not affect the result.

    Each row is scanned independently and in full, regardless of its other columns, so duplicate rows
    get identical results. Null text has no words and stays null. Items without words match nothing.
    Items with a null ID still match but are omitted from `item_ids`, which is deduplicated. Either
    input may be empty.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "The window must have a word, and the coverage must be above 0 and at most 1"
        )
    items_df = items_df.select(
        as_text(item_id_column).alias("id"), as_text(item_text_column).alias("text")
    ).distinct()
    n_shards = max(
        1,
        ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / automaton_bytes
        ),
    )
    prior_results = lit([]).cast(SPANS_TYPE), lit([]).cast("array<string>"), lit(0)
    for shard in range(n_shards):
        if shard:
            docs_df = checkpoint(docs_df.drop("clean_text"))
            prior_results = ("hits", "item_ids", "longest_match")
        shard_items = items_df.filter(
            f"text <> '' AND pmod(xxhash64(id, text), {n_shards}) = {shard}"
        ).toArrow()
        automaton = ItemAutomaton(
            shard_items["id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            window,
            coverage,
        )
        scan = partial(_scan, WorkerCachedBroadcast(docs_df.sparkSession, automaton))
        docs_df = with_arrow_columns(
            docs_df, scan, _CONTAMINATION_SCHEMA, as_text(text_column), *prior_results
        )
    return docs_df


class ItemAutomaton:
    """Generalised suffix automaton over benchmark items, with a marked state wherever a match window ends."""

    def __init__(
        self, ids: Sequence[str | None], texts: pa.Array, window: int, coverage: float
    ) -> None:
        words = _normalised_words(texts)
        encoded = words.spelled(np.arange(words.bounds[-1])).dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_pylist()
        items = [symbols[start:end] for start, end in pairwise(words.bounds)]

        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = 0
            for symbol in item:
                state = self._extend(state, symbol)

        # A (state, length) pair identifies one n-gram. Map it to the IDs of the items that have it as a window.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, item in zip(ids, items):
            self._mark_windows(item_id, item, min(window, ceil(coverage * len(item))))
        self.shortest_window = min(
            (min(lengths) for lengths in self._windows.values()), default=window
        )
        self._marked_suffix = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked_suffix[state] = (
                state
                if state in self._windows
                else self._marked_suffix[self._link[state]]
            )

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end, state, length, longest match ending there) per matched window. Symbols must be in vocabulary."""
        transitions = self._next
        link = self._link
        longest = self._longest
        marked_suffix = self._marked_suffix
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while symbol not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            state = transitions[state][symbol]
            match_length = match_length + 1
            marked_state = marked_suffix[state]
            while marked_state:
                for length in self._windows[marked_state]:
                    if length <= match_length:
                        yield end, marked_state, length, match_length
                marked_state = marked_suffix[link[marked_state]]

    def items_with(self, windows: Iterable[tuple[int, int]]) -> set[str]:
        """Return the non-null IDs of the items that have any of the given (state, length) windows."""
        return set().union(
            *(self._windows[state][length] for state, length in windows)
        ) - {None}

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._next[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state(self._longest[last] + 1, 0, {})
        while last >= 0 and symbol not in self._next[last]:
            self._next[last][symbol] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `symbol`, cloning the target if needed."""
        target = self._next[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add_state(self, longest: int, link: int, transitions: dict[int, int]) -> int:
        self._longest.append(longest)
        self._link.append(link)
        self._next.append(transitions)
        return len(self._link) - 1

    def _mark_windows(self, item_id: str | None, item: list[int], length: int) -> None:
        state = 0
        for end, symbol in enumerate(item, 1):
            state = self._next[state][symbol]
            if end >= length:
                while self._longest[self._link[state]] >= length:
                    state = self._link[state]
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )


def _normalised_words(texts: pa.Array) -> Words:
    return Words(texts, NON_ALPHANUMERIC, lower=True)


def _scan(
    shared: WorkerCachedBroadcast,
    texts: pa.Array,
    hits: pa.Array,
    item_ids: pa.Array,
    longest: pa.Array,
) -> Columns:
    """Scan a batch with one shard's automaton and merge the matches with those from earlier shards."""
    automaton: ItemAutomaton = shared.get()
    words = _normalised_words(texts)
    symbols = (
        pc.index_in(words.spelled(np.arange(words.bounds[-1])), automaton.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    hits = hits.to_pylist()
    item_ids = item_ids.to_pylist()
    longest = longest.to_pylist()
    windows_by_doc: dict[int, set[tuple[int, int]]] = {}
    for doc_idx, run_start, run_end in _iter_in_vocabulary_spans(
        symbols >= 0, words.bounds, automaton.shortest_window
    ):
        offset = run_start - int(words.bounds[doc_idx])
        spans = hits[doc_idx]
        for end, state, length, match_length in automaton.matches(
            symbols[run_start:run_end].tolist()
        ):
            start, end = offset + end - length, offset + end
            if spans and spans[-1]["start"] <= start <= spans[-1]["end"] <= end:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
            windows_by_doc.setdefault(doc_idx, set()).add((state, length))
            longest[doc_idx] = max(longest[doc_idx], match_length)
    for doc_idx, matched_windows in windows_by_doc.items():
        item_ids[doc_idx] = sorted(
            automaton.items_with(matched_windows).union(item_ids[doc_idx])
        )

    doc_idx, start, end = merged_spans(pa.array(hits, _SPAN_LIST_TYPE), words.bounds)
    n_hit = np.bincount(doc_idx, end - start, len(texts)).astype(np.int64)
    source = words.source
    byte_start = words.begin[start]
    byte_end = words.end[end - 1]
    n_kept = np.diff(source.bounds) - np.bincount(
        doc_idx, byte_end - byte_start, len(texts)
    ).astype(np.int64)
    clean_texts = pc.if_else(
        texts.is_valid(),
        source.keep(~span_mask(byte_start, byte_end, source.bounds[-1]), n_kept),
        None,
    )
    return (
        np.diff(words.bounds),
        n_hit,
        to_span_lists(doc_idx, start, end, words.bounds),
        item_ids,
        longest,
        clean_texts,
    )


def _iter_in_vocabulary_spans(
    in_vocab: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return (document index, start, end) for each run of at least `min_length` in-vocabulary words.

    An out-of-vocabulary word resets the automaton, so only these runs need to be scanned.
    """
    padded_mask = np.concatenate([[False], in_vocab, [False]])
    is_boundary = padded_mask[1:] != padded_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & padded_mask[1:])
    ends = np.flatnonzero(is_boundary & padded_mask[:-1])
    starts, ends = (
        starts[ends - starts >= min_length],
        ends[ends - starts >= min_length],
    )
    return zip(
        (np.searchsorted(offsets, starts, "right") - 1).tolist(),
        starts.tolist(),
        ends.tolist(),
    )
