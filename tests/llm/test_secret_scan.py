"""Tests for secret scanning: rule edge cases, CNN gradient checks, and classifier accuracy on held-out findings.

All credentials are fake test data and grant no access.
"""

import base64
import hashlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.llm import jobs, secret_scan
from riskframe.llm.char_cnn import Candidate, CharCnn
from riskframe.llm.secret_examples import generate_labelled_findings
from riskframe.llm.spans import find_rule_spans
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import documents, collect_ordered_by_doc_id, write_tables

HEX = "0123456789abcdef" * 2
TOKEN = "ghp_x7Kq2LmP9vTz4RbN8cWd1YhJ6sFe3GuA0oXi"
FINDING_SCHEMA = "left string, value string, right string, is_secret boolean"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('my_API_Key\'  :"12345678"', [("assign", 3, 23)]),
        ("password=1234567 passwd\t=12345678 to\u212aen=12345678", []),
        ("token=secret =12345678", []),
        ("AKIA12345678901 xAKIA123456789012a", [("access", 17, 33)]),
        (f"{HEX[1:]} {HEX.upper()} z{HEX}0z", [("hex", 66, 99)]),
        (f"😀secret: {HEX}", [("assign", 1, 41), ("hex", 9, 41)]),
    ],
)
def test_rules_handle_boundary_cases(text, expected):
    assert find_rule_spans(text, secret_scan.RULES) == expected


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = CharCnn.untrained()
    network = replace(
        initial_network,
        parameters=tuple(param.astype(float) for param in initial_network.parameters),
    )
    char_codes = rng.integers(1, 128, (5, 72))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_perturbed_loss(param: np.ndarray, delta: np.ndarray) -> float:
        param += delta
        log_odds = network.forward(char_codes)[-1]
        param -= delta
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for param, grad in zip(
        network.parameters, network.gradients(char_codes, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=param.shape)
        assert (
            compute_perturbed_loss(param, delta) - compute_perturbed_loss(param, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_classifier_meets_min_recall_and_is_calibrated_on_held_out_findings(
    classifier, plain_docs
):
    candidates, labels = zip(
        *generate_labelled_findings(
            collect_ordered_by_doc_id(plain_docs, "text"), 4000, seed=99
        ),
        strict=True,
    )
    probabilities = classifier.probabilities(candidates)
    labels = np.array(labels)
    flagged = probabilities >= classifier.threshold
    assert (
        flagged[labels].mean() >= secret_scan.MIN_RECALL
        and flagged[~labels].mean() < 0.03
    )
    for bin_indices in np.array_split(np.argsort(probabilities), 5):
        assert probabilities[bin_indices].mean() == pytest.approx(
            labels[bin_indices].mean(), abs=0.04
        )


def test_context_distinguishes_key_from_checksum(classifier):
    key_findings, checksum_findings = classifier.scan(
        [f'{name} = "9f86d081884c7d659a2feaa0"' for name in ("access_key", "checksum")]
    )
    assert [(finding.kind, finding.by_rule) for finding in key_findings] == [
        ("value", False)
    ] and checksum_findings == []


def test_detects_entire_private_key_and_ignores_certificate(classifier):
    body = base64.encodebytes(np.random.default_rng(0).bytes(700)).decode()
    texts = [
        f"-----BEGIN {label}-----\n{body}-----END {label}-----"
        for label in ("PRIVATE KEY", "CERTIFICATE")
    ]
    (key_finding,), certificate_findings = classifier.scan(texts)
    assert (
        texts[0][key_finding.start : key_finding.end] == body.strip()
        and certificate_findings == []
    )


def test_last_character_of_long_candidate_affects_score(classifier):
    first_score, second_score = classifier.network.scores(
        [Candidate("", "ab" * 20_000 + suffix, "") for suffix in ("a", "Z")]
    )
    assert first_score != second_score


def test_report_includes_rule_and_model_spans(spark, tmp_path):
    texts = [f'token = "{HEX}" and {TOKEN} at mail2.example.com', None]
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    secret_row, empty_row = sorted(jobs.secrets_report(spark, data_dir).collect())
    rule_spans = "assign:0:41,hex:9:41"
    assert secret_row == (
        0,
        1,
        0,
        1,
        hashlib.sha256(rule_spans.encode()).hexdigest(),
        f"{rule_spans},token:47:87",
    )
    assert empty_row == (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_clean_documents_have_no_findings(spark, small_dir):
    assert (
        jobs.secrets_report(spark, small_dir)
        .filter("n_assign + n_access + n_hex = 0 AND spans != ''")
        .isEmpty()
    )


def test_redaction_replaces_only_secrets(spark, classifier):
    docs = documents(
        spark, [f"é secret={HEX} then {TOKEN} ends", "plain", None]
    ).withColumn("redacted", F.lit(1))
    expected = [
        (0, "é [REDACTED] then [REDACTED] ends", 1),
        (1, "plain", 1),
        (2, None, 1),
    ]
    assert secret_scan.redact_secrets(docs, classifier).collect() == expected


def test_value_extending_past_rule_match_is_fully_redacted(spark, classifier):
    # Fake password for testing.
    texts = ["password=Summer2024!xK9#pQ and more", f"The key is {HEX}."]
    assert [finding[:4] for finding in classifier.scan(texts)[0]] == [
        ("assign", 0, 19, True),
        ("value", 19, 26, False),
    ]
    redacted_df = secret_scan.redact_secrets(documents(spark, texts), classifier)
    assert collect_ordered_by_doc_id(redacted_df, "text") == [
        "[REDACTED] and more",
        "The key is [REDACTED].",
    ]


def test_fit_lowers_threshold_for_higher_recall_and_rejects_single_class(spark):
    rows = [
        (*candidate, label)
        for candidate, label in generate_labelled_findings([], 1200, seed=1)
    ]
    findings_df = create_local_dataframe(
        spark, [*rows, (None, None, None, True), ("a", "b", "c", None)], FINDING_SCHEMA
    )
    low_recall_model, high_recall_model = (
        secret_scan.fit_secret_classifier(findings_df, min_recall=recall)
        for recall in (0.6, 0.99)
    )
    assert high_recall_model.threshold < low_recall_model.threshold
    with pytest.raises(UnusableDataError, match="harmless"):
        secret_scan.fit_secret_classifier(findings_df.filter("is_secret"))
