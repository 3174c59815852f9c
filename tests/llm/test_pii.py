"""Tests for PII detection: rules against reference regexes, CRF inference against enumeration, and tagging of unseen names.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs, pii
from riskframe.llm.crf import UNLABELLED, Graph, SkipChainCrf
from riskframe.llm.pii_examples import generate_labelled_examples
from riskframe.llm.spans import SPAN_FIELDS, find_rule_spans
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import collect_ordered_by_doc_id, write_tables

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "x@y.z",
    "_",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "007",
    "255",
    "256",
    "1.2.3",
    "é",
    "٣",
    "\n",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010-0199", "30569309025904"]
NAME_TEXT_TEMPLATE = "Yesterday {} Okonkwo arrived. The weather was fine. Okonkwo spoke about rivers. Later, we thanked Okonkwos."


def find_reference_spans(text: str) -> list[tuple]:
    def is_luhn_valid(digits: str) -> bool:
        return (
            sum(
                int(char)
                for i, digit in enumerate(digits[::-1])
                for char in str(int(digit) << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 < len(digits) < 20 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 < len(digits) < 16),
    }
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def tag_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end, _ in tagger.tag([text], 0.8)[0]
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text, pii.RULES) == find_reference_spans(text)


def test_rules_handle_very_long_character_runs():
    text = f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 9000}1.2.3.4"
    assert [
        (kind, end - start) for kind, start, end in find_rule_spans(text, pii.RULES)
    ] == [("ip", 9007)]


def test_context_cue_requires_skip_edges_to_label_all_mentions(tagger):
    assert tag_entities(tagger, NAME_TEXT_TEMPLATE.format("Dr.")) == [
        ("person", name) for name in ("Okonkwo", "Okonkwo", "Okonkwos")
    ]
    linear_chain_tagger = replace(
        tagger, crf=replace(tagger.crf, skips=0 * tagger.crf.skips)
    )
    assert len(tag_entities(linear_chain_tagger, NAME_TEXT_TEMPLATE.format("Dr."))) < 3


@pytest.mark.parametrize("n_before", [0, 25, 50])
def test_context_cue_labels_all_mentions_regardless_of_position(tagger, n_before):
    text_without_cue = "The weather was fine. Okonkwo spoke about rivers. "
    text = f"{text_without_cue * n_before}Yesterday Dr. Okonkwo arrived. {text_without_cue * (50 - n_before)}"
    assert tag_entities(tagger, text) == [("person", "Okonkwo")] * 51
    assert tag_entities(tagger, text_without_cue * 50) == []


def test_context_cue_propagates_past_nearby_mention(tagger):
    text = "Dr. Okonkwo left. Okonkwo spoke about rivers. The weather was fine. Later, we thanked Okonkwo."
    assert tag_entities(tagger, text) == [("person", "Okonkwo")] * 3


def test_evidence_propagates_along_entire_chain():
    transitions = 6 * np.eye(2)
    empty_indices = np.zeros(0, int)
    graph = Graph(
        [np.zeros(40, int)],
        np.array([1] + [UNLABELLED] * 39),
        empty_indices,
        empty_indices,
    )
    marginals = (
        SkipChainCrf(np.zeros((1, 2)), transitions, np.zeros((2, 2)))
        .infer(graph)
        .marginals
    )
    transition_probs = np.exp(transitions) / np.exp(transitions).sum(axis=1)
    np.testing.assert_allclose(
        marginals[-1], np.linalg.matrix_power(transition_probs, 39)[1], atol=1e-6
    )


def test_context_cue_does_not_leak_across_documents(tagger):
    texts = [NAME_TEXT_TEMPLATE.format("Dr.") + " Dear", "Okonkwo is a large town."]
    assert tagger.tag(texts, 0.8) == [tagger.tag(texts[:1], 0.8)[0], []]


def test_unseen_names_and_numbers_are_tagged(tagger, plain_docs):
    texts, gold_spans = zip(
        *generate_labelled_examples(
            collect_ordered_by_doc_id(plain_docs, "text"), 300, seed=99
        ),
        strict=True,
    )

    def to_char_labels(spans_by_text) -> set[tuple]:
        spans = (
            (i, *span[:3])
            for i, text_spans in enumerate(spans_by_text)
            for span in text_spans
        )
        return {
            (i, kind, offset)
            for i, kind, start, end in spans
            for offset in range(start, end)
            if texts[i][offset] != " "
        }

    predicted = to_char_labels(
        [[span for span in spans if not span[3]] for spans in tagger.tag(texts, 0.8)]
    )
    true_positives = len(predicted & to_char_labels(gold_spans))
    assert (
        true_positives / len(predicted) > 0.95
        and true_positives / len(to_char_labels(gold_spans)) > 0.9
    )


def test_report_lists_rule_spans_as_code_point_offsets(spark, tmp_path):
    text = "😀 ann@mail.example from 10.0.0.256 or 10.0.0.1, +4111111111111111 and +49 30 5550 1234. SSN 987-65-4320"
    data_dir = write_tables(
        tmp_path, documents=[{"doc_id": 1, "text": text}, {"doc_id": 2}]
    )
    pii_row, empty_row = sorted(jobs.personal_data_report(spark, data_dir).collect())
    rule_spans = "email:2:18,ip:38:46,card:49:65,phone:70:86"
    assert pii_row == (
        1,
        1,
        1,
        1,
        1,
        hashlib.sha256(rule_spans.encode()).hexdigest(),
        f"{rule_spans},id:92:103",
    )
    assert empty_row == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_false_positive_rate_is_low_on_clean_documents(spark, small_dir):
    report = (
        jobs.personal_data_report(spark, small_dir)
        .where("n_email + n_ip + n_card + n_phone = 0")
        .toPandas()
    )
    assert (report.spans != "").mean() < 0.01


def test_fits_tagger_from_annotation_table(spark):
    schema = f"text string, spans array<struct<{SPAN_FIELDS}>>"
    names = [
        "".join(letters).capitalize()
        for letters in product("bdklm", "aeiou", "nrst", "aeiou")
    ]
    rows = [(f"agent {name} met the Board", [("person", 6, 10)]) for name in names]
    rows += [(None, None), ("odd", [None, ("planet", 0, 3), ("person", None, 1)])]
    fitted_tagger = pii.fit_pii_tagger(create_local_dataframe(spark, rows, schema))
    assert tag_entities(fitted_tagger, "agent Zyxw met the Board") == [
        ("person", "Zyxw")
    ]
    assert tag_entities(
        pii.fit_pii_tagger(create_local_dataframe(spark, [], schema)), "Dr. No, a@b.cd"
    ) == [("email", "a@b.cd")]


@pytest.mark.parametrize(
    ("known", "tolerance"),
    [
        ([UNLABELLED, UNLABELLED, 1, UNLABELLED, UNLABELLED], 1e-9),
        ([UNLABELLED] * 5, 0.02),
    ],
)
def test_marginals_and_gradients_match_enumeration(known, tolerance):
    """Observing the middle label breaks the graph's only cycle, which makes belief propagation exact."""
    rng = np.random.default_rng(0)
    emissions, transitions, skips = (
        rng.normal(0, 0.5, shape) for shape in ((5, 3), (3, 3), (3, 3))
    )
    model = SkipChainCrf(emissions, transitions, skips + skips.T, sweeps=20)
    graph = Graph([np.arange(5)], np.array(known), np.array([0]), np.array([4]))
    true_labels = np.array([0, 2, 1, 1, 0])

    def count_features(labels) -> np.ndarray:
        one_hot = np.eye(3)[list(labels)]
        skip_counts = np.outer(one_hot[0], one_hot[4])
        return np.vstack(
            [one_hot, one_hot[:-1].T @ one_hot[1:], (skip_counts + skip_counts.T) / 2]
        )

    feature_counts = np.array(
        [
            count_features(labels)
            for labels in product(range(3), repeat=5)
            if known[2] in (UNLABELLED, labels[2])
        ]
    )
    weights = np.exp(
        (feature_counts * np.vstack([emissions, transitions, model.skips])).sum(
            axis=(1, 2)
        )
    )
    expected = np.average(feature_counts, axis=0, weights=weights)
    np.testing.assert_allclose(
        model.infer(graph).marginals, expected[:5], atol=tolerance
    )
    np.testing.assert_allclose(
        np.vstack(model.gradients(graph, true_labels)),
        expected - count_features(true_labels),
        atol=tolerance,
    )
