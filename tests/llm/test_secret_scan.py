"""Test detection rules against reference regexes, and the classifier on held-out findings. All secrets are fake."""

import re

import numpy as np
import pytest

from idloom.llm import jobs, secret_network
from idloom.llm.secret_examples import generate_synthetic_findings
from idloom.llm.secret_scan import (
    label_findings_by_rules,
    fit_secret_classifier,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_gradients,
    collect_by_id,
    digest,
    make_documents_df,
    read_sample_column,
    write_table,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_EDGE_CASES = [
    "😀 Api_Key': 'abc.de' token=short password=secret=abcdef paſſword=abcdefgh",
    f"xAKIA{'A1' * 8} AKIA{'B' * 15} {'f' * 23} g{'0a' * 12}G secret:{'ab12' * 8}",
    f"{'word ' * 200_000}TOKEN = \"AKIA{'7' * 30}\"",
]


def find_expected_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_secret_classifier(label_findings_by_rules(make_documents_df(spark, [])))


def test_rules_match_reference_regexes_and_classifier_ignores_prose(
    spark, sample_dir, tmp_path
):
    sample_texts = list(read_sample_column(sample_dir, "documents", "text").values())
    texts = [*sample_texts, *EDGE_CASE_TEXTS, *SECRET_EDGE_CASES]
    rows = collect_by_id(
        jobs.document_secrets(
            spark,
            write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts),
        )
    )
    for doc_id, text in enumerate(texts):
        spans = find_expected_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:5] == (*counts, digest(serialized_spans))
        assert (
            ",".join(
                span for span in rows[doc_id].spans.split(",") if "learned" not in span
            )
            == serialized_spans
        )
    assert not any(
        "learned" in rows[doc_id].spans for doc_id in range(len(sample_texts))
    )


def test_assignment_span_includes_key_but_only_value_is_redacted(
    spark, classifier, tmp_path
):
    # These are fake test credentials.
    texts = [
        f'😀 Token = "{"0a" * 12}"',
        "token=short apikey:abcdef",
        f"{'0' * 24}api_key=AKIA{'7' * 16}",
    ]
    expected = [
        "assign:2:35,hex:11:35",
        "assign:12:25",
        "hex:0:25,assign:24:52,access:32:52",
    ]
    rows = collect_by_id(
        jobs.document_secrets(
            spark,
            write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts),
        )
    )
    for doc_id, serialized_spans in enumerate(expected):
        assert (
            ",".join(
                span for span in rows[doc_id].spans.split(",") if "learned" not in span
            )
            == serialized_spans
        )
        assert rows[doc_id].base_sha256 == digest(serialized_spans)
    scanned_row = scan_secrets(make_documents_df(spark, texts[:1]), classifier).first()
    assert [
        (secret.match_start, secret.start, secret.end) for secret in scanned_row.secrets
    ] == [(2, 11, 35), (11, 11, 35)]
    assert scanned_row.redacted_text == '😀 Token = "<SECRET>"'


def test_held_out_recall_and_calibration(classifier):
    findings, labels = zip(*generate_synthetic_findings(1500, seed=7))
    probabilities = classifier.probabilities(findings)
    labels = np.array(labels)
    flagged = probabilities >= classifier.threshold
    assert flagged[labels].mean() >= 0.97 and flagged[~labels].mean() <= 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.015


def test_classifier_detects_secrets_missed_by_rules(spark, classifier):
    texts = [
        "Send Bearer zq8XkP2vLm9TfR4wYb7NcH1dJs6GaE3u with it.",
        "é pwd = Tr7#kq9!Zx2m\nand token: abcdef123",
        "The internationalisation of /usr/local/share/documents is in release_notes_for_users.",
        None,
    ]
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts), classifier))
    expected = [
        "Send Bearer <SECRET> with it.",
        "é pwd = <SECRET>\nand token: <SECRET>",
        *texts[2:],
    ]
    assert [rows[doc_id].redacted_text for doc_id in range(4)] == expected
    assert [secret[:3] for secret in rows[1].secrets] == [
        ("learned", 8, 20),
        ("assign", 32, 41),
    ]


def test_gradients_match_finite_differences(classifier):
    findings, labels = zip(*generate_synthetic_findings(3))
    labels = ~np.array(labels)
    assert_gradients(
        classifier.weights,
        lambda weights: secret_network.forward(weights, findings).scores,
        lambda weights: secret_network.compute_gradients(weights, findings, labels),
        labels,
    )
