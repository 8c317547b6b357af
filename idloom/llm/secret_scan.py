"""Detects and redacts credentials using regex rules and a neural classifier."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from idloom.llm.arrays import counts_to_offsets, merge_spans
from idloom.llm.batches import (
    Columns,
    WorkerCachedBroadcast,
    with_arrow_columns,
    flat_map_batches,
)
from idloom.llm.corpus import as_text, sample_texts
from idloom.llm.secret_examples import generate_synthetic_findings
from idloom.llm.secret_network import (
    CONTEXT_CHARS,
    MAX_CHUNK_CHARS,
    Finding,
    SecretClassifier,
)

# Each rule is (kind, pattern, minimum secret length). The pattern's last group captures the secret.
RULES = (
    (
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
LEARNED_KIND = "learned"
SECRET_KINDS = (*(rule[0] for rule in RULES), LEARNED_KIND)
PLACEHOLDER = "<SECRET>"

# Candidates for the classifier: long tokens, assigned values, and passwords in URLs.
_CANDIDATE_PATTERNS = (
    re.compile(
        r"(?<![A-Za-z0-9+/_])([A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_]={0,2})"
    ),
    re.compile(r"""[:=] *["']?([^\s"'<>:=,;()]{8,})"""),
    re.compile(r"://[^\s:/@]+:([^\s/@]+)@"),
)
# Plain words and numbers, optionally joined by punctuation, are used as negative examples.
_PLAIN_TEXT_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[./_-]++|$))++"
)
_KIND_ORDER = {kind: i for i, kind in enumerate(SECRET_KINDS)}

# (kind, secret start, secret end, full match start)
Span = tuple[str, int, int, int]


def label_findings_by_rules(
    docs: DataFrame, *, text_column: str = "text", sample_docs: int = 2000
) -> DataFrame:
    """Automatically label the findings in a sample of about `sample_docs` documents.

    `is_secret` is true for rule matches and false for plain words or numbers. Other candidates are dropped.
    """

    def label_batch(texts: pa.Array) -> Iterator[Columns]:
        rows = []
        for text in texts.to_pylist():
            for kind, start, end, _ in _find_spans(text):
                if kind != LEARNED_KIND or _PLAIN_TEXT_PATTERN.fullmatch(
                    text, start, end
                ):
                    rows.append(
                        (*_chunk_span(text, start, end)[0], kind != LEARNED_KIND)
                    )
        if rows:
            yield list(map(list, zip(*rows)))

    schema = "before string, value string, after string, is_secret boolean"
    return flat_map_batches(
        sample_texts(docs, text_column, sample_docs), label_batch, schema
    )


def fit_secret_classifier(
    labelled: DataFrame,
    *,
    sample_rows: int = 2000,
    starter_rows: int = 4000,
    min_recall: float = 0.98,
) -> SecretClassifier:
    """Train a classifier on at most `sample_rows` labelled findings plus `starter_rows` synthetic ones.

    `labelled` has the columns `before`, `value`, `after` and `is_secret`, and may be empty. Rows with
    a missing value or label are dropped. See `SecretClassifier.fit` for `min_recall`.
    """
    findings = labelled.filter("value <> '' AND is_secret IS NOT NULL").selectExpr(
        f"right(coalesce(before, ''), {CONTEXT_CHARS}) AS before",
        f"left(value, {MAX_CHUNK_CHARS}) AS value",
        f"left(coalesce(after, ''), {CONTEXT_CHARS}) AS after",
        "is_secret",
    )
    sample = findings.orderBy(xxhash64(*findings.columns)).take(sample_rows)
    examples = dict.fromkeys(
        [
            *((Finding(*row[:3]), row.is_secret) for row in sample),
            *generate_synthetic_findings(starter_rows // 2),
        ]
    )
    return SecretClassifier.fit(
        [finding for finding, _ in examples],
        [label for _, label in examples],
        min_recall,
    )


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier, *, text_column: str = "text"
) -> DataFrame:
    """Add `secrets` and `redacted_text` columns, overwriting them if they exist.

    Each secret has a `kind`, a `start` and an exclusive `end` (zero-based code point offsets), and the
    classifier's `probability`. Secrets are sorted by start, then kind, and may overlap. Matches of `RULES` are
    reported regardless of probability; other candidates are reported with kind "learned" if they reach the
    classifier's threshold. In the redacted text, each contiguous run of secrets is replaced by `PLACEHOLDER`.

    `match_start` is the start of the full rule match. For an assignment it points to the key name,
    which is not redacted; for every other kind it equals `start`.

    Each row is scanned independently and in full, regardless of its other columns, with no shuffle.
    Null or empty text has no secrets and is returned unchanged.
    """
    secret_type = "struct<kind: string, start: long, end: long, probability: double, match_start: long>"
    schema = f"secrets array<{secret_type}>, redacted_text string"
    return with_arrow_columns(
        docs,
        partial(_scan, WorkerCachedBroadcast(docs.sparkSession, classifier)),
        schema,
        as_text(text_column),
    )


def _scan(shared: WorkerCachedBroadcast, column: pa.Array) -> Columns:
    classifier: SecretClassifier = shared.get()
    texts = column.to_pylist()
    spans = [_find_spans(text or "") for text in texts]
    span_chunks = [
        _chunk_span(text, start, end)
        for text, doc_spans in zip(texts, spans)
        for _, start, end, _ in doc_spans
    ]
    chunk_probs = classifier.probabilities(
        [finding for chunks in span_chunks for finding in chunks]
    )
    span_probs = iter(
        np.maximum.reduceat(
            chunk_probs, counts_to_offsets(list(map(len, span_chunks)))[:-1]
        ).tolist()
    )
    secrets = [
        [
            (kind, start, end, round(probability, 4), match_start)
            for (kind, start, end, match_start), probability in zip(
                doc_spans, islice(span_probs, len(doc_spans))
            )
            if kind != LEARNED_KIND or probability >= classifier.threshold
        ]
        for doc_spans in spans
    ]
    return secrets, [
        _redact(text, doc_secrets) if doc_secrets else text
        for text, doc_secrets in zip(texts, secrets)
    ]


def _find_spans(text: str) -> list[Span]:
    """Return rule matches and any candidates they do not fully cover, sorted by start, kind and end."""
    spans = set()
    for kind, pattern, min_length in RULES:
        matches = (
            match
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )
        spans.update(
            (kind, *match.span(pattern.groups), match.start()) for match in matches
        )
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = (
        match.span(1)
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    )
    spans.update(
        (LEARNED_KIND, start, end, start)
        for start, end in candidates
        if covered.find(0, start, end) >= 0
    )
    return sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2]))


def _chunk_span(text: str, start: int, end: int) -> list[Finding]:
    """Split a span evenly into chunks of at most `MAX_CHUNK_CHARS`, each with its own context."""
    n_chunks = -(-(end - start) // MAX_CHUNK_CHARS)
    bounds = [start + (end - start) * i // n_chunks for i in range(n_chunks + 1)]
    return [
        Finding(
            text[max(0, a - CONTEXT_CHARS) : a], text[a:b], text[b : b + CONTEXT_CHARS]
        )
        for a, b in pairwise(bounds)
    ]


def _redact(text: str, secrets: list[tuple]) -> str:
    starts, ends = merge_spans(*np.array([secret[1:3] for secret in secrets]).T)
    return PLACEHOLDER.join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
