"""Test the pipeline on injected bad records, and each stage and text operator on edge cases. All secrets are fake."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from idloom.functions.frames import create_local_df
from idloom.llm.bpe import BpeTokenizer
from idloom.llm.embedding_dedup import group_similar_vectors
from idloom.llm.jobs import TOKENIZER_FILE
from idloom.llm.order_minhash import group_near_copies
from idloom.llm.substring_dedup import remove_repeated_passages
from idloom.llm.suffix_array_dedup import remove_repeated_bytes
from idloom.sources.stored_table import read_published
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    write_table,
)

CONFLICTING_COLUMNS = "id owner spans place given annotations kept score class_id n_words n_links removed hits secrets a.b".split()
PASSAGE = generate_text(1, 100)

SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from idloom.llm import jobs
from idloom.llm.tool_calls import link_tool_calls
from idloom.session import build_session

spark, folder = build_session(2, {"spark.checkpoint.dir": "shared"}), sys.argv[2]
steps = corpus_pipeline.run, jobs.repeated_passages, jobs.repeated_bytes, jobs.page_texts, jobs.vector_components
results = [step(spark, folder) for step in steps]
results += [link_tool_calls(spark.read.parquet(f"{folder}/conversations.parquet"), {})]
print(all(result.collect() for result in results))
"""


@pytest.fixture
def odd_docs(spark):
    rows = [
        (doc_id, text, "en" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, PASSAGE, "en", "a", 1)] * 2 + [
        (20, "zzz", "en", "a", 3),
        (21, PASSAGE, "en", "a", 1),
    ]
    rows += [(None, PASSAGE, "en", "a", 1)]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def test_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(seed, 150) for seed in range(10, 40)]
    benchmark_text = generate_text(2, 30)
    texts = [
        *clean_texts,
        None,
        "12 34",
        clean_texts[0],
        clean_texts[1] + " more",
        f"{generate_text(3, 99)} {benchmark_text.upper()}",
        "use token=abc123xyz now",
    ]
    columns = {
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [len(text or "") for text in texts],
    }
    write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts, **columns)
    rows = collect_by_id(
        corpus_pipeline.run(
            spark,
            write_table(tmp_path, "benchmark", item_id=[0], text=[benchmark_text]),
        )
    )
    expected_texts = dict(enumerate(clean_texts)) | {
        len(texts) - 1: "use token=<SECRET> now"
    }
    expected_tokens = (
        BpeTokenizer.from_file(TOKENIZER_FILE)
        .encode(pa.array(expected_texts.values()))
        .to_pylist()
    )
    assert {doc_id: row.token_ids for doc_id, row in rows.items()} == dict(
        zip(expected_texts, expected_tokens)
    )


def test_build_resumes_from_failed_stage_unless_input_changed(
    spark, tmp_path, output_dir, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'lost') IS NULL")

    def run_build(last_stage, resume=True):
        stages = [
            ("even", lambda spark, docs, sf_dir: docs.filter("doc_id % 2 = 0")),
            ("last", last_stage),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.build_tables(
            spark, str(tmp_path), output_dir, resume=resume
        )

    write_table(
        tmp_path,
        "documents",
        doc_id=range(6),
        text=list("abcdef"),
        n_chars=[1] * 6,
        **{"a.b": [0] * 6},
    )
    write_table(tmp_path, "benchmark", item_id=[0], text=["a"])
    with pytest.raises(Exception, match="lost"):
        run_build(failing_stage)
    assert run_build(corpus_pipeline.decontaminate) == [
        ("even", 3, True),
        ("last", 2, False),
    ]
    assert run_build(failing_stage) == [("even", 3, True), ("last", 2, True)]
    with pytest.raises(Exception, match="lost"):
        run_build(failing_stage, resume=False)
    assert set(collect_by_id(read_published(spark, f"{output_dir}/last"))) == {2, 4}
    assert run_build(corpus_pipeline.decontaminate) == [
        ("even", 3, True),
        ("last", 2, False),
    ]
    write_table(tmp_path, "benchmark", item_id=[0, 1], text=["a", "c"])
    assert run_build(corpus_pipeline.decontaminate) == [
        ("even", 3, False),
        ("last", 1, False),
    ]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, odd_docs, name, stage
):
    data_dir = write_table(tmp_path, "benchmark", item_id=[0], text=["zzz"])
    result_df = stage(spark, odd_docs, data_dir)
    input_rows = Counter(odd_docs.collect())
    n_dropped = {"language_id": 5, "near_dedup": 3, "decontamination": 1}.get(name, 0)
    output_rows = Counter(
        row[:3] if name == "bpe_encoding" else row for row in result_df.collect()
    )
    assert output_rows.total() == input_rows.total() - n_dropped
    if name != "bpe_encoding":
        # The long run of "a" is valid hexadecimal, so it matches the hex secret rule.
        expected_changes = (
            [(7, "<SECRET>", "en", None, 8)] if name == "secret_scan" else []
        )
        assert (
            result_df.dtypes == odd_docs.dtypes
            and [row[:5] for row in output_rows - input_rows] == expected_changes
        )
    assert stage(spark, odd_docs.limit(0), data_dir).collect() == []


@pytest.mark.parametrize(
    "operator, column, expected",
    [
        (remove_repeated_passages, "n_removed", {None: 0, 20: 0, 21: 100}),
        (
            remove_repeated_bytes,
            "n_removed",
            {None: 0, 20: len(PASSAGE), 21: len(PASSAGE)},
        ),
        (group_near_copies, "class_id", {None: None, 20: 20, 21: 20}),
        (group_similar_vectors, "n_links", {None: 0, 20: 1, 21: 1}),
    ],
)
def test_operator_handles_duplicate_and_null_ids(odd_docs, operator, column, expected):
    docs_df = odd_docs.withColumn(
        "embedding", when(col("text") == PASSAGE, lit([1.0, 2.0]))
    )
    rows = collect_by_id(operator(docs_df, id_column="doc_id"))
    assert {doc_id: rows[doc_id][column] for doc_id in expected} == expected
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(row.owner == row.id == row["a.b"] == "theirs" for row in rows.values())
    assert operator(docs_df.limit(0), id_column="doc_id").collect() == []


def test_runs_without_package_installed_on_workers(sample_dir, tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(Path(corpus_pipeline.__file__).parent),
        sample_dir,
    ]
    process = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert process.stdout.split()[-1:] == ["True"], process.stderr[-3000:]
