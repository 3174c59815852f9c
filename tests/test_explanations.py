"""Test that reason codes come from the same model and entity store that produced the decision."""

import json

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import explanations
from riskframe.plans.scoring import score_request_batch
from riskframe.sources.schemas import REQUEST_FIELDS

DERIVED_CODES = [
    "time_unusual",
    "pattern_time_period",
    "amount_unusual",
    "pattern_amount_bin",
]


@pytest.fixture(scope="module")
def served(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("served")
    return (
        explanations.serve_explained_scores(spark, small_dir, output_dir)
        .toPandas()
        .set_index("request_id"),
        output_dir,
    )


def test_contributions_and_intercept_reproduce_new_model_score(
    spark, small_dir, served
):
    explained_pdf, output_dir = served
    log_odds = explained_pdf.intercept + explained_pdf.contributions.map(sum)
    np.testing.assert_allclose(explained_pdf.model_score, 1 / (1 + np.exp(-log_odds)))
    scores_pdf = (
        score_request_batch(spark, small_dir, model_dir=f"{output_dir}/model")
        .toPandas()
        .set_index("request_id")
    )
    assert scores_pdf.decision.dropna().to_dict() == explained_pdf.decision.to_dict()
    np.testing.assert_allclose(
        scores_pdf.risk_score[explained_pdf.index],
        explained_pdf.risk_score,
        atol=5.1e-5,
    )
    assert sorted(pd.read_parquet(output_dir / "rejects").request_id) == sorted(
        scores_pdf.index[scores_pdf.status != 200]
    )


def test_response_reason_codes_match_top_contributions_across_all_features(
    small_dir, served
):
    explained_pdf, output_dir = served
    stored_codes = (
        pd.read_parquet(f"{small_dir}/model_weights.parquet")
        .set_index("feature")
        .reason_code
    )
    codes = [
        stored_codes[name] or f"pattern_{name.lower()}" for name in REQUEST_FIELDS
    ] + DERIVED_CODES
    responses = (
        pd.read_parquet(output_dir / "responses")
        .set_index("request_id")
        .response.map(json.loads)
    )
    for request_id, row in explained_pdf.iterrows():
        ranked_codes = [
            code
            for _, _, code in sorted(
                zip(np.abs(row.contributions), range(34), codes, strict=True)
            )[::-1]
        ]
        expected = (["entity_risk_high"] * (row.entity_risk > 0.3) + ranked_codes)[:5]
        assert (
            list(row.reason_codes) == responses[request_id]["reason_codes"] == expected
        )
        assert responses[request_id]["primary_reason"] == expected[0]


def test_reason_codes_and_feature_importance_accept_saved_model(
    spark, small_dir, served
):
    explained_pdf, output_dir = served
    reasons_pdf = explanations.top_reason_codes(
        spark, small_dir, model_dir=f"{output_dir}/model"
    ).toPandas()
    codes_by_request = (
        reasons_pdf.sort_values("reason_rank")
        .groupby("request_id")
        .reason_code.agg(list)
    )
    assert codes_by_request.to_dict() == explained_pdf.reason_codes.map(list).to_dict()
    assert (
        explanations.global_feature_importance(
            spark, small_dir, f"{output_dir}/model"
        ).count()
        == 34
    )
