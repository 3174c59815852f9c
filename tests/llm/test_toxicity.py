"""Tests for the Kneser-Ney toxicity models: probability normalization and held-out accuracy."""

import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import jobs, toxicity
from riskframe.llm.training import PlattCalibration, sigmoid
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    documents,
    collect_ordered_by_doc_id,
    generate_text,
    write_tables,
)


def fit_model(
    spark, examples: list[tuple[str, int]], **settings
) -> toxicity.ToxicityModel:
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    docs = documents(spark, [text for text, _ in examples])
    return toxicity.fit_toxicity_model(
        docs, labels_df, settings=toxicity.ToxicitySettings(**settings)
    )


def generate_text_with_phrase(rng: random.Random, phrase: str) -> str:
    return f" {phrase} ".join(generate_text(rng, 15) for _ in range(4))


@pytest.fixture(scope="module")
def phrase_model(spark):
    """Fit a model where both classes use both words equally often, so only word order indicates toxicity."""
    rng = random.Random(0)
    return fit_model(
        spark,
        [
            (generate_text_with_phrase(rng, ("lost get", "get lost")[i % 2]), i % 2)
            for i in range(120)
        ],
    )


def test_held_out_documents_are_classified(spark, small_dir):
    scored = jobs.toxicity_scores(spark, small_dir).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert (
        scored.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id]
    ).all()
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (
        test_set.predicted[test_set.toxic == 1].mean() > 0.7
        and test_set.predicted[test_set.toxic == 0].mean() < 0.03
    )


def test_learns_toxic_phrase_made_of_benign_words(spark, phrase_model):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            generate_text_with_phrase(rng, "Get lost!"),
            generate_text_with_phrase(rng, "lost get"),
        ],
    )
    toxic_score, benign_score = collect_ordered_by_doc_id(
        toxicity.score_toxicity(docs, phrase_model), "toxicity"
    )
    assert toxic_score > 0.9 and benign_score < 0.1


@pytest.mark.parametrize("name", ["phrase_model", "toxicity_model"])
def test_probabilities_sum_to_one_in_every_context(request, name):
    model = request.getfixturevalue(name).block(0)
    token_ids = np.arange(len(model.shared))
    observed_ids = np.concatenate([model.pieces.keys, model.pairs.keys % 2**32])
    token_ids[observed_ids % len(token_ids)] = observed_ids
    assert len(observed_ids) and model.n_blocks == 1
    for context_id in (12345, *model.backoff.keys[:3]):
        assert model.factors(np.full(len(token_ids), context_id), token_ids).sum(
            axis=0
        ) == pytest.approx([1, 1], 1e-5)


def test_multi_block_model_preserves_entries_and_scores(strained_spark, phrase_model):
    rng = random.Random(0)
    examples = [
        (generate_text_with_phrase(rng, ("lost get", "get lost")[i % 2]), i % 2)
        for i in range(120)
    ]
    single_block = phrase_model.block(0)
    n_entries = (
        len(single_block.pairs.keys)
        + len(single_block.backoff.keys)
        + len(single_block.pieces.keys)
    )
    multi_block_model = fit_model(
        strained_spark, examples, block_entries=max(n_entries // 3, 1)
    )
    assert multi_block_model.n_blocks > 1 and multi_block_model.pairs.count() == len(
        single_block.pairs.keys
    )

    docs = documents(
        strained_spark,
        [
            generate_text_with_phrase(rng, "get lost"),
            generate_text_with_phrase(rng, "lost get"),
            "get",
            "",
            None,
        ],
    )
    expected, actual = (
        toxicity.score_toxicity(docs, model).sort("doc_id").toPandas()
        for model in (phrase_model, multi_block_model)
    )
    pd.testing.assert_frame_equal(expected, actual, rtol=1e-9)


def test_duplicated_toxic_text_does_not_inflate_benign_word_scores(strained_spark):
    rng = random.Random(2)
    examples = [
        (generate_text_with_phrase(rng, "zorg" * (i % 3 == 0)), int(i % 3 == 0))
        for i in range(150)
    ]
    model = fit_model(
        strained_spark, [*examples, *[("zorg sells fresh bread daily", 1)] * 100]
    )
    docs = documents(
        strained_spark,
        [
            generate_text_with_phrase(rng, "sells fresh bread daily"),
            generate_text_with_phrase(rng, "zorg"),
            "",
        ],
    )
    benign_score, toxic_score, empty_score = collect_ordered_by_doc_id(
        toxicity.score_toxicity(docs, model), "toxicity"
    )
    assert benign_score < 0.3 < toxic_score and empty_score < 0.3


def test_bigram_continuation_counts_use_distinct_predecessors(spark):
    words = ["".join(letters) for letters in product("bcdfghjklm", repeat=3)]
    rows = [
        (label, f"{word} get lost")
        for label, class_words in enumerate([words, words[:40]])
        for word in class_words
    ] * 3
    counts_df = toxicity._continuation_counts(
        create_local_dataframe(spark, rows, "label int, text string").repartition(4), 5
    )
    assert max((row.ordinary, row.toxic) for row in counts_df.collect()) == (1000, 40)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(3)
    docs = [
        {
            "doc_id": doc_id,
            "text": generate_text_with_phrase(rng, "zorg" * (doc_id % 2)),
        }
        for doc_id in range(60)
    ]

    def compute_scores(dir_name: str, held_out_label) -> list[float]:
        held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(60)]
        labels = [
            {
                "doc_id": doc_id,
                "toxic": held_out_label if held_out[doc_id] else doc_id % 2,
            }
            for doc_id in range(60)
        ]
        edge_case_labels = [
            {"doc_id": None, "toxic": 1},
            {"doc_id": 0, "toxic": None},
            {"doc_id": 0, "toxic": 7},
            *labels[:9],
        ]
        data_dir = write_tables(
            tmp_path / dir_name,
            documents=docs,
            labels=labels + edge_case_labels * held_out_label,
        )
        return collect_ordered_by_doc_id(jobs.toxicity_scores(spark, data_dir), "score")

    assert compute_scores("ordinary", 0) == compute_scores("toxic", 1)


@pytest.mark.parametrize(
    ("labelled", "share"), [([], 1 / 2), ([("some words", 0), (None, 0)], 1 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labelled, share):
    scored_df = toxicity.score_toxicity(
        documents(spark, ["other words", None]), fit_model(spark, labelled)
    )
    assert collect_ordered_by_doc_id(scored_df, "toxicity") == pytest.approx(
        [share, share]
    )


def test_platt_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibration = PlattCalibration.fit(
        scores,
        (rng.random(20_000) < sigmoid(3 * scores - 1)).astype(int),
        np.ones(20_000),
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((3, -1), abs=0.1)
