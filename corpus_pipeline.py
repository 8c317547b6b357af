"""Convert raw documents into training tokens in five stages, persisting the output of each.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names or types. An empty input produces an empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--resume]
"""

import argparse
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, struct, when
from pyspark.sql.types import StructType

from idloom.llm.bpe import BpeTokenizer, encode_texts
from idloom.llm.corpus import read_corpus_table, table_fingerprint
from idloom.llm.decontamination import find_contamination
from idloom.llm.jobs import TOKENIZER_FILE
from idloom.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from idloom.llm.order_minhash import group_near_copies
from idloom.llm.secret_scan import (
    label_findings_by_rules,
    fit_secret_classifier,
    scan_secrets,
)
from idloom.session import build_session
from idloom.sources.stored_table import StoredTable, read_published
from idloom.sources.workspace import materialize, own_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a top language score below `min_score`.

    The model is trained on the `lang` column, which is left unchanged. If no document is labeled,
    languages cannot be scored, so every document that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.within:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = identify_language(_pack_original_row(docs), model)
    return _restore_original_row(
        scored_docs.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates.

    Repeated rows are kept once. Documents with no words or no ID are never treated as duplicates.
    """
    return _restore_original_row(
        group_near_copies(_pack_original_row(docs)).filter("kept")
    )


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_hit_share: float = 0.0
) -> DataFrame:
    """Drop documents whose benchmark overlap exceeds `max_hit_share` of their words, and strip it from the rest.

    By default, any benchmark passage drops the whole document, because a quoted question often appears
    next to its answer. Documents with no words are kept.
    """
    scored_docs = find_contamination(
        _pack_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_original_row(
        scored_docs.filter(col("n_hit") <= max_hit_share * col("n_words")), "clean_text"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and null text stays null."""
    classifier = fit_secret_classifier(label_findings_by_rules(docs))
    return _restore_original_row(
        scan_secrets(_pack_original_row(docs), classifier), "redacted_text"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `token_ids` and `n_tokens` for each document. Null text has no tokens.

    `decoded_sha256` is a hash of the decoded tokens, so consumers can verify that they use the same vocabulary.
    """
    encoded = encode_texts(docs, BpeTokenizer.from_file(TOKENIZER_FILE), decoded=True)
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", "token_ids", "n_tokens", digest)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


class StageReport(NamedTuple):
    """A stage's output document count, and whether its table was `reused` from an earlier build."""

    stage: str
    n_documents: int
    reused: bool


def build_tables(
    spark: SparkSession, sf_dir: str, output_dir: str, *, resume: bool = False
) -> list[StageReport]:
    """Like `run`, but publish each result as a table in `output_dir`, named after its stage; see `read_published`.

    Writes are atomic, so a failed build leaves the last complete version of each table intact. With `resume`,
    a stage is skipped if its input has not changed since its table was built. Changes to the `documents`
    or `benchmark` files are detected, but changes to the code or the tokenizer are not.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    reports = []
    input_fingerprint = [
        table_fingerprint(spark, sf_dir, name) for name in ("documents", "benchmark")
    ]
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}", StructType())
        reused = resume and table.notes.get("origin") == input_fingerprint
        if not reused:
            with own_scratch(spark):
                result = stage(spark, docs, sf_dir)
                table = StoredTable(spark, table.root, result.schema)
                table.overwrite(result, origin=input_fingerprint)
        docs = read_published(spark, table.root)
        input_fingerprint = table.folders()
        reports.append(StageReport(name, docs.count(), reused))
    return reports


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages already done on these inputs",
    )
    args = parser.parse_args()
    with build_session() as spark:
        for report in build_tables(spark, args.tables, args.output, resume=args.resume):
            print(
                f"{report.stage}: {report.n_documents:,} documents{' (reused)' * report.reused}"
            )


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_original_row(
    packed_docs: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Unpack the original rows, taking `text` from `text_column` and recomputing `n_chars` where it changed."""
    text = col(text_column)
    n_chars = when(text != col("text"), length(text)).otherwise(col("given.n_chars"))
    restored = col("given").withField("text", text).withField("n_chars", n_chars)
    return packed_docs.select(restored.alias("given")).select("given.*")


if __name__ == "__main__":
    main()
