"""Secret detection using regex rules for known formats and a character-level CNN for all other candidates.

Candidate generation is deliberately broad: any PEM block, assigned value, or long token that is not a plain word or
number. CNN scores are calibrated on a held-out set, which is also used to choose a threshold that meets the target
recall, because a missed secret costs more than a wrongly redacted identifier.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.llm import secret_examples
from riskframe.llm.batches import apply_kernel, text_of
from riskframe.llm.char_cnn import LEFT, RIGHT, Candidate, CharCnn
from riskframe.llm.frames import bounded_sample, sample_passages
from riskframe.llm.spans import SPAN_FIELDS, Rule, Span, redact, find_rule_spans
from riskframe.llm.training import PlattCalibration

MIN_RECALL = 0.95

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 8),
    Rule("access", re.compile(r"AKIA[A-Z0-9]{12,}")),
    Rule("hex", re.compile(r"[0-9a-f]{32,}")),
)

_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]{1,40}-----\s{1,8}((?:[A-Za-z0-9+/]{16,}+\s+)*[A-Za-z0-9+/]+=*)"
)
_VALUE_PATTERN = re.compile(r"""[:=] {0,8}["']?([^\s"'&,:;=@]{6,}=*)""")
_TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.-]{16,}=*")
_PLAIN_WORD_PATTERN = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)\.*")
_CALIBRATION_DIVISOR = 4
# The 95% quantile of the normal distribution.
_Z_ONE_SIDED_95 = 1.645


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    by_rule: bool
    probability: float


@dataclass(frozen=True)
class SecretClassifier:
    network: CharCnn
    calibration: PlattCalibration
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return self.calibration(self.network.scores(candidates))

    def scan(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return findings per text, sorted by start: all rule matches plus other candidates that meet the threshold."""
        locations, candidates = [], []
        for text_id, text in enumerate(texts):
            rule_spans = find_rule_spans(text, RULES)
            for by_rule, spans in (
                (True, rule_spans),
                (False, _find_extra_candidates(text, rule_spans)),
            ):
                locations += [(text_id, span, by_rule) for span in spans]
                candidates += [_build_candidate(text, span) for span in spans]
        results: list[list[Finding]] = [[] for _ in texts]
        for (text_id, span, by_rule), probability in zip(
            locations, self.probabilities(candidates).tolist(), strict=True
        ):
            if by_rule or probability >= self.threshold:
                results[text_id].append(Finding(*span, by_rule, round(probability, 4)))
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in map(_trim_overlaps, texts, results)
        ]


def train_classifier(
    findings: Sequence[tuple[Candidate, bool]],
    min_recall: float = MIN_RECALL,
    epochs: int = 4,
) -> SecretClassifier:
    """Train on 75% of each class and hold out the rest for calibration and threshold selection. The threshold is 0.5,
    lowered as needed for held-out recall to reach ``min_recall`` with 95% confidence.
    """
    by_class = [
        [candidate for candidate, label in findings if label == target]
        for target in (False, True)
    ]
    if min(map(len, by_class)) < _CALIBRATION_DIVISOR:
        raise UnusableDataError(
            f"training needs {_CALIBRATION_DIVISOR} secrets and as many harmless findings at least"
        )
    held_out = [
        examples[: len(examples) // _CALIBRATION_DIVISOR] for examples in by_class
    ]
    training = [
        examples[len(examples) // _CALIBRATION_DIVISOR :] for examples in by_class
    ]
    network = CharCnn.fit(
        [*training[0], *training[1]], np.repeat([0, 1], [*map(len, training)]), epochs
    )

    scores = network.scores([*held_out[0], *held_out[1]])
    labels = np.repeat([0, 1], [*map(len, held_out)])
    calibration = PlattCalibration.fit(scores, labels, np.ones(len(labels)))
    positive_probs = np.sort(calibration(scores[labels == 1]))
    expected_misses = len(positive_probs) * (1 - min_recall)
    allowed_misses = max(
        math.floor(
            expected_misses - _Z_ONE_SIDED_95 * math.sqrt(expected_misses * min_recall)
        ),
        0,
    )
    return SecretClassifier(
        network, calibration, min(float(positive_probs[allowed_misses]), 0.5)
    )


def fit_secret_classifier(
    findings: DataFrame, max_findings: int = 100_000, min_recall: float = MIN_RECALL
) -> SecretClassifier:
    """Fit a classifier on up to ``max_findings`` labelled ``(left, value, right, is_secret)`` rows, where ``left`` and
    ``right`` are the candidate's context. Null strings are treated as empty, and rows with a null label are dropped.
    """
    text_cols = [text_of(name).alias(name) for name in Candidate._fields]
    labelled = findings.select(*text_cols, F.col("is_secret").cast("boolean")).dropna()
    rows = bounded_sample(labelled, max_findings)
    return train_classifier(
        [(Candidate(*row[:-1]), row.is_secret) for row in rows], min_recall
    )


def bootstrap_secret_classifier(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_findings: int = 8_000,
    min_recall: float = MIN_RECALL,
    seed: int = 0,
) -> SecretClassifier:
    """Fit a classifier on ``n_findings`` synthetic findings injected into ``n_findings // 8`` passages from ``docs``.

    No labelled data is required, but the recall target only holds for secrets that resemble the synthetic ones.
    """
    passages = sample_passages(docs, n_findings // 8, 120, id_col, text_col)
    return train_classifier(
        list(secret_examples.generate_labelled_findings(passages, n_findings, seed)),
        min_recall,
    )


def find_secrets(
    docs: DataFrame, classifier: SecretClassifier, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end, by_rule, probability)`` findings in each full text.

    Offsets are in code points, and findings are sorted by start, then by rule. ``RULES`` matches are kept regardless
    of probability, and model findings never overlap them. Null or empty texts have no findings. An existing
    ``secrets`` column is overwritten; all rows and other columns are preserved.
    """
    schema = (
        f"secrets array<struct<{SPAN_FIELDS}, by_rule: boolean, probability: double>>"
    )
    return apply_kernel(
        docs,
        text_of(text_col),
        lambda texts: [classifier.scan(texts.to_pylist())],
        schema,
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each ``find_secrets`` finding with ``marker``. Other text, nulls and other columns are unchanged."""

    def kernel(texts: pa.Array) -> list[list[str | None]]:
        scanned = zip(
            originals := texts.to_pylist(), classifier.scan(originals), strict=True
        )
        return [
            [
                redact(text, findings, marker) if findings else None
                for text, findings in scanned
            ]
        ]

    rows = apply_kernel(
        docs.select(F.struct("*").alias("row")),
        text_of(f"row.`{text_col}`"),
        kernel,
        "redacted string",
    )
    redacted_row = F.col("row").withField(
        f"`{text_col}`", F.coalesce("redacted", F.col("row")[text_col])
    )
    return rows.select(redacted_row.alias("row")).select("row.*")


def _find_extra_candidates(text: str, rule_spans: Sequence[Span]) -> list[Span]:
    """Return untrimmed spans for PEM blocks, assigned values and tokens, in that order. Skip any that are fully
    covered by ``rule_spans`` and earlier candidates."""
    spans = [
        Span("block", *match.span(1)) for match in _PEM_BLOCK_PATTERN.finditer(text)
    ]
    spans += [Span("value", *match.span(1)) for match in _VALUE_PATTERN.finditer(text)]
    spans += [
        Span("token", *match.span())
        for match in _TOKEN_PATTERN.finditer(text)
        if not _PLAIN_WORD_PATTERN.fullmatch(match[0])
    ]
    covered = np.zeros(len(text), bool)
    candidates = []
    for span in rule_spans:
        covered[span.start : span.end] = True
    for span in spans:
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            candidates.append(span)
    return candidates


def _trim_overlaps(text: str, findings: Sequence[Finding]) -> list[Finding]:
    """Trim model findings to the segments not covered by earlier findings, dropping segments that are only a period.
    Rule matches are returned unchanged."""
    uncovered = np.ones(len(text), np.int8)
    trimmed = []
    for finding in findings:
        if finding.by_rule:
            trimmed.append(finding)
        else:
            bounds = finding.start + np.flatnonzero(
                np.diff(uncovered[finding.start : finding.end], prepend=0, append=0)
            )
            segments = bounds.reshape(-1, 2).tolist()
            trimmed += [
                finding._replace(start=start, end=end)
                for start, end in segments
                if text[start:end] != "."
            ]
        uncovered[finding.start : finding.end] = 0
    return trimmed


def _build_candidate(text: str, span: Span) -> Candidate:
    start = (
        _ASSIGNMENT_PATTERN.match(text, span.start).start(2)
        if span.kind == "assign"
        else span.start
    )
    return Candidate(
        text[max(start - LEFT, 0) : start],
        text[start : span.end],
        text[span.end : span.end + RIGHT],
    )
