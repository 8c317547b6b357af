"""Test each substring deduplication method against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from idloom.llm import jobs, repeats
from idloom.llm.repeats import WindowConfig, partition_by_prefix
from idloom.llm.substring_dedup import build_subtrees, remove_repeated_passages
from idloom.llm.suffix_array_dedup import (
    remove_repeated_bytes,
    remove_repeated_words,
    build_suffix_array,
)
from idloom.llm.units import Words
from idloom.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    make_documents_df,
    generate_overlapping_texts,
    generate_text,
    read_sample_column,
    write_table,
)


def expected_kept_words(texts, window_size):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(words) - window_size + 1):
            if (passage := tuple(words[i : i + window_size])) in seen:
                removed_indices.update(range(i, i + window_size))
            seen.add(passage)
        result[doc_id] = (
            len(words),
            len(removed_indices),
            " ".join(word for i, word in enumerate(words) if i not in removed_indices),
        )
    return result


def kept_bytes(texts, window_size):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded.values()
        for i in range(len(data) - window_size + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[hash(data[i : i + window_size])] > 1:
                removed_mask[i : i + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(removed_mask),
            sum(is_removed for is_removed, _ in groupby(removed_mask)),
            deduplicated,
        )
    return result


def expected_unrepeated_words(texts, window_size):
    words_by_doc = {
        doc_id: tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }
    counts = Counter(
        words[i : i + window_size]
        for words in words_by_doc.values()
        for i in range(len(words) - window_size + 1)
    )
    result = {}
    for doc_id, words in words_by_doc.items():
        duplicate_starts = [
            i
            for i in range(len(words) - window_size + 1)
            if counts[words[i : i + window_size]] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        result[doc_id] = len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
    return result


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(0)
    short_texts = [
        list(text) for size in range(8) for text in product(range(3), repeat=size)
    ]
    long_texts = [
        rng.choices(range(rng.randint(1, 6)), k=rng.randrange(40)) * rng.randint(1, 5)
        for _ in range(400)
    ]
    for text in short_texts + long_texts:
        assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


def test_subtrees_have_node_at_each_branch_point():
    suffixes = np.array([[1, 2, 3], [1, 5, 0], [1, 2, 4], [1, 2, 3], [1, 2, 3]])
    trees = build_subtrees(np.array([7, 7, 7, 7, 8]), suffixes)
    nodes = {
        (depth, frozenset(trees.leaves[start : start + n_leaves]))
        for depth, start, n_leaves in zip(*trees[1:])
    }
    assert nodes == {
        (1, frozenset({0, 1, 2, 3})),
        (2, frozenset({0, 2, 3})),
        (3, frozenset({0, 3})),
    }


@pytest.mark.parametrize(
    "window, prefix, group_bytes", [(20, 8, 2**19), (12, 2, 150), (1, 1, 10)]
)
def test_passage_dedup_matches_brute_force(
    spark, as_on_a_cluster, window, prefix, group_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(
            window, 150, ["a", "A", "é", "long-word-here", "b c"], " \n"
        ),
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts),
        window,
        shortest_prefix=prefix,
        group_bytes=group_bytes,
    )
    actual = {
        doc_id: (row.n_words, row.n_removed, row.kept_text)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == expected_kept_words(dict(enumerate(texts)), window)


@pytest.mark.parametrize(
    "length, block, group_bytes",
    [(400, 32, 2**19), (24, 5, 200), (13, 1, 2**19), (1, 32, 10)],
)
def test_byte_dedup_matches_brute_force(
    spark, as_on_a_cluster, length, block, group_bytes
):
    alphabet = (
        ["a", "\x00", "é", "😀"]
        if length < 400
        else [generate_text(seed, 3) for seed in range(9)]
    )
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(length, 150, alphabet, "")]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, texts),
        length,
        block_bytes=block,
        group_bytes=group_bytes,
    )
    actual = {
        doc_id: (row.n_bytes, row.n_removed, len(row.removed), row.kept_bytes)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == kept_bytes(dict(enumerate(texts)), length)


@pytest.mark.parametrize(
    "length, block, group_bytes", [(51, 8, 2**19), (12, 5, 150), (1, 8, 10)]
)
def test_word_dedup_matches_brute_force(
    spark, as_on_a_cluster, length, block, group_bytes
):
    alphabet = (
        ["a", "A", "é", "\x00", "b c"]
        if length < 51
        else [generate_text(seed, 3) for seed in range(200)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(length, 150, alphabet, " \n"),
    ]
    result_df = remove_repeated_words(
        make_documents_df(spark, texts),
        length,
        block_words=block,
        group_bytes=group_bytes,
    )
    actual = {
        doc_id: (row.n_removed, row.kept_text)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == expected_unrepeated_words(dict(enumerate(texts)), length)


def test_passage_shared_by_all_documents_does_not_cause_skew(spark):
    texts = [
        f"{generate_text(seed, 15)} {generate_text(-1000, 30)} {generate_text(-seed - 1, 15)}"
        for seed in range(400)
    ]
    groups_df, _ = partition_by_prefix(
        make_documents_df(spark, texts).select("text", "doc_id"),
        WindowConfig(Words, 20, 8),
        2000,
    )
    assert (
        groups_df.groupBy("key").sum("n_bytes").groupBy().max("sum(n_bytes)").first()[0]
        <= 2000
    )


def test_finds_duplicate_at_end_of_long_text(spark):
    passage = generate_text(1, 90)
    docs_df = make_documents_df(
        spark, [passage, f"{generate_text(2, 400_000)}\n{passage}"]
    )
    assert [
        tuple(span)
        for span in collect_by_id(remove_repeated_passages(docs_df))[1].removed
    ] == [(400_000, 400_090)]
    assert [row.n_removed for row in remove_repeated_bytes(docs_df).collect()] == [
        len(passage)
    ] * 2


def test_report_includes_word_level_duplicates_below_byte_threshold(spark, tmp_path):
    long_passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    texts = [
        f"a {long_passage} b",
        f"c {long_passage} d",
        long_passage.replace(" ", "\n"),
        f"e {short_passage} f",
        f"g {short_passage} h",
    ]
    rows = collect_by_id(
        jobs.repeated_bytes(
            spark, write_table(tmp_path, "documents", doc_id=range(5), text=texts)
        )
    )
    assert [rows[doc_id].n_repeated_words for doc_id in range(5)] == [51, 51, 51, 0, 0]
    assert [rows[doc_id].kept_words_sha256 for doc_id in range(5)] == list(
        map(digest, ["a b", "c d", "", *texts[3:]])
    )
    assert [rows[doc_id][1:5] for doc_id in range(5)] == [
        (len(text), 0, 0, digest(text)) for text in texts
    ]


def test_report_join_does_not_reshuffle_text(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    intermediate_dfs = []
    monkeypatch.setattr(
        repeats,
        "materialize",
        lambda df, *args: intermediate_dfs.append(df) or materialize(df, *args),
    )
    report_df = jobs.repeated_bytes(
        spark,
        write_table(
            tmp_path, "documents", doc_id=[1, 2], text=[generate_text(1, 90)] * 2
        ),
    )
    explain = spark._jvm.PythonSQLUtils.explainString
    plans = "".join(
        explain(df._jdf.queryExecution(), "formatted")
        for df in [*intermediate_dfs, report_df]
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plans)
    assert intermediate_dfs and shuffle_inputs
    assert [columns for columns in shuffle_inputs if "text#" in columns] == []
    assert [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("scratch")
    ] == []


def test_report_handles_nulls_and_duplicate_ids(spark, tmp_path):
    duplicate_text = generate_text(1, 90)
    unique_text = generate_text(2, 90)
    rows = [
        (1, duplicate_text),
        (2, "z"),
        (2, duplicate_text),
        (2, None),
        (3, unique_text),
        (3, unique_text),
        (None, unique_text),
        (4, None),
        (5, ""),
    ]
    doc_ids, texts = zip(*rows)
    report_df = jobs.repeated_bytes(
        spark, write_table(tmp_path, "documents", doc_id=doc_ids, text=texts)
    )
    empty_digest = digest("")
    assert {doc_id: row[1:] for doc_id, row in collect_by_id(report_df).items()} == {
        **dict.fromkeys(
            [1, 2],
            (
                len(duplicate_text),
                len(duplicate_text),
                1,
                empty_digest,
                90,
                empty_digest,
            ),
        ),
        3: (len(unique_text), 0, 0, digest(unique_text), 0, digest(unique_text)),
        None: (len(unique_text), 0, 0, digest(unique_text), None, None),
        **dict.fromkeys([4, 5], (0, 0, 0, empty_digest, 0, empty_digest)),
    }


@pytest.mark.parametrize("n_rows", [0, 2])
def test_report_handles_empty_table_and_all_null_text(spark, tmp_path, n_rows):
    data_dir = write_table(
        tmp_path, "documents", doc_id=np.arange(n_rows), text=[None] * n_rows
    )
    report_df = jobs.repeated_bytes(spark, data_dir)
    assert [row[1:] for row in report_df.collect()] == [
        (0, 0, 0, digest(""), 0, digest(""))
    ] * n_rows


def test_sample_passage_dedup_matches_brute_force(spark, sample_dir):
    expected = expected_kept_words(
        read_sample_column(sample_dir, "documents", "text"), 20
    )
    actual = collect_by_id(jobs.repeated_passages(spark, sample_dir))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (*row[:2], digest(row[2])) for doc_id, row in expected.items()
    }


def test_sample_byte_dedup_matches_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    expected_bytes = kept_bytes(texts, 400)
    expected_words = expected_unrepeated_words(texts, 51)
    actual = collect_by_id(jobs.repeated_bytes(spark, sample_dir))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            *row[:3],
            digest(row[3]),
            expected_words[doc_id][0],
            digest(expected_words[doc_id][1]),
        )
        for doc_id, row in expected_bytes.items()
    }
