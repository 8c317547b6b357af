"""Predefined report jobs, each applying one operator to a full table in a data directory.

Texts and lists are reported as SHA-256 digests so that runs can be compared cheaply. Call the
operators directly to get the cleaned texts, spans and tokens.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from idloom.llm.bpe import BpeTokenizer, encode_texts
from idloom.llm.corpus import left_join_by_id, read_corpus_table
from idloom.llm.decontamination import find_contamination
from idloom.llm.embedding_dedup import group_similar_vectors
from idloom.llm.html_extraction import extract_main_text, fit_block_labeller
from idloom.llm.language_id import fit_language_model, identify_language
from idloom.llm.order_minhash import group_near_copies
from idloom.llm.secret_scan import (
    SECRET_KINDS,
    LEARNED_KIND,
    RULES,
    label_findings_by_rules,
    fit_secret_classifier,
    scan_secrets,
)
from idloom.llm.substring_dedup import remove_repeated_passages
from idloom.llm.suffix_array_dedup import remove_repeated_bytes, remove_repeated_words
from idloom.sources.workspace import materialize_bucketed, releasing_shuffles

TOKENIZER_FILE = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text").alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third flagged as `held_out` from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and count and hash the matched item IDs."""
    docs_df, items_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, items_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts per rule, a digest of those spans, and all rule and classifier spans.

    A rule's span covers its full match, so the span of an assignment starts at the variable name.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        docs_df, fit_secret_classifier(label_findings_by_rules(docs_df))
    )

    def to_match_span(secret: Column) -> Column:
        rank = array_position(lit(list(SECRET_KINDS)), secret.kind)
        return struct(
            secret.match_start.alias("start"),
            rank,
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def format_spans(condition: str) -> Column:
        spans = sort_array(
            transform(expr(f"filter(secrets, secret -> {condition})"), to_match_span)
        )
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(secrets, secret -> secret.kind = '{kind}'))) AS n_{kind}"
            )
            for kind, *_ in RULES
        ),
        _digest(format_spans(f"secret.kind <> '{LEARNED_KIND}'")).alias("base_sha256"),
        format_spans("true").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate such as menus, ads and comments."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_block_labeller(pages_df)).select(
        "page_id", "url", "text", "n_chars"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return group_near_copies(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings and hash the remaining bytes.

    A passage of more than 50 words can be shorter than 400 bytes, so the last two columns report the
    word-level equivalent for such passages. Both deduplication passes run independently on the input.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    # Each pass joins the texts by ID twice. Bucket them up front so that one shuffle serves all four joins.
    with releasing_shuffles(spark):
        docs_df = materialize_bucketed(
            docs_df.select("doc_id", "text"), "doc_id", "zstd"
        )
    byte_stats_df = remove_repeated_bytes(docs_df).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        _digest("kept_bytes").alias("kept_sha256"),
    )
    word_stats_df = remove_repeated_words(docs_df).select(
        col("doc_id").alias("id"),
        col("n_removed").alias("n_repeated_words"),
        _digest("kept_text").alias("kept_words_sha256"),
    )
    return left_join_by_id(byte_stats_df, "doc_id", word_stats_df)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's neighbour count (cosine similarity of at least 0.9) and connected component."""
    components_df = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token IDs and decoded text."""
    tokenizer = BpeTokenizer.from_file(TOKENIZER_FILE, tokenizer_dir)
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        _digest(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest("decoded").alias("decoded_sha256"),
    )


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)
