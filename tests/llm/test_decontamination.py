"""Tests the decontamination automaton against a brute-force n-gram lookup."""

import re
from math import ceil

import pytest

from idloom.functions.frames import create_local_df
from idloom.llm import jobs
from idloom.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    make_documents_df,
    generate_overlapping_texts,
    read_sample_column,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlaps(texts, items, window=10, coverage=1.0):
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := split_words(text):
            size = min(window, ceil(coverage * len(words)))
            for start in range(len(words) - size + 1):
                item_ids_by_ngram.setdefault(
                    tuple(words[start : start + size]), set()
                ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
    return result


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "window, coverage, automaton_bytes",
    [(10, 1.0, 2**21), (10, 1.0, 1500), (14, 0.6, 2**21)],
)
def test_overlaps_match_brute_force(spark, window, coverage, automaton_bytes):
    corpus = generate_overlapping_texts(3, 130, ["a", "A", "b", "É", "é", "c9"], ", ")
    short_items = [(100 + i, text[: 9 + i]) for i, text in enumerate(corpus[30:50])]
    items = [
        *enumerate(corpus[:30]),
        *short_items,
        (3, corpus[3]),
        (3, corpus[60]),
        (None, corpus[70]),
        (98, None),
        (99, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *corpus[20:]]
    result = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window,
        coverage,
        automaton_bytes=automaton_bytes,
    )
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_id(result).items()
    }
    assert actual == compute_expected_overlaps(
        dict(enumerate(texts)), items, window, coverage
    )


def test_removes_matched_spans_from_original_text(spark):
    docs = make_documents_df(
        spark, ["Über: ONE two, three-four five! Rest.", "one two", None]
    )
    rows = collect_by_id(
        find_contamination(
            docs,
            make_benchmark_df(spark, [(1, "zero one two three four five six")]),
            window=3,
        )
    )
    assert [rows[doc_id].clean_text for doc_id in range(3)] == [
        "Über: ! Rest.",
        "one two",
        None,
    ]
    assert [rows[doc_id].longest_match for doc_id in range(3)] == [5, 0, 0]


def test_empty_benchmark_produces_no_matches(spark):
    rows = find_contamination(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).collect()
    assert all(row.n_hit == 0 and row.clean_text == row.text for row in rows) and len(
        rows
    ) == len(EDGE_CASE_TEXTS)


def test_benchmark_overlap_on_sample_data(spark, sample_dir):
    texts, items = (
        read_sample_column(sample_dir, table, "text")
        for table in ("documents", "benchmark")
    )
    expected = {
        doc_id: (n_words, n_hit, len(ids), digest(",".join(ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, ids) in compute_expected_overlaps(
            texts, items.items()
        ).items()
    }
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(
            jobs.benchmark_overlap(spark, sample_dir)
        ).items()
    } == expected
    assert any(row[-1] for row in expected.values())
