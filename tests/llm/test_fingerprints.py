"""Tests for phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import random

import pytest

from riskframe.llm.fingerprints import (
    add_fingerprints,
    extract_lz_phrases,
    estimate_jaccard,
)
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import generate_text


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    fingerprinted = add_fingerprints(pairs_df, {"one": "first", "other": "second"})
    return [
        value
        for (value,) in fingerprinted.select(
            estimate_jaccard("first", "second")
        ).collect()
    ]


def jaccard(left: str, right: str) -> float:
    return len(extract_lz_phrases(left) & extract_lz_phrases(right)) / len(
        extract_lz_phrases(left) | extract_lz_phrases(right)
    )


def test_each_lz_phrase_is_the_shortest_unseen_prefix():
    assert extract_lz_phrases("aababcab") == {"a", "ab", "abc"}
    assert extract_lz_phrases("😀😀😀") == {"😀", "😀😀"}


def test_similarity_is_exact_for_small_sets_and_defined_for_empty_sets(spark):
    pairs = [
        ("abracadabra", "abracadabras!"),
        ("same", "same"),
        ("abc", "xyz"),
        (None, ""),
        (None, "a"),
    ]
    assert compute_similarities(spark, pairs) == [
        jaccard(*pairs[0]),
        1.0,
        0.0,
        1.0,
        0.0,
    ]


def test_estimates_approximate_exact_jaccard_and_detect_suffix_changes(spark):
    rng = random.Random(0)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 3000, "or")
    pairs = [
        (
            text,
            text[: len(text) * tenths // 10]
            + other_text[: len(text) * (10 - tenths) // 10],
        )
        for tenths in (1, 5, 9)
    ]
    estimates = compute_similarities(spark, pairs)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.1)
    assert estimates == sorted(estimates) and estimates[-1] < 1
