"""Test the card models: convergence of the logistic model, and held-out accuracy and reloading for both."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.models.card_scorer import load_card_model
from riskframe.models.linear import LinearModel
from riskframe.plans import fast_lane
from riskframe.plans.lifecycle import tune_saved_model
from riskframe.plans.quality import check_drift
from riskframe.plans.tuning import optimize_thresholds
from riskframe.sources.schemas import CARD_INPUTS, REQUEST_FIELDS
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import find_latest_run_folder
from tests.compare import assert_same_rows, pairwise_auc, read_reports
from tests.tables import read_rows, write_rows


def fit_newton_weights(
    inputs: np.ndarray, labels: np.ndarray, inverse_penalty: float = 0.01
) -> np.ndarray:
    """Minimise the L2-regularised, class-balanced log loss with Newton's method; return weights, intercept last."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    sample_weights = inverse_penalty * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = penalty @ weights + design.T @ (sample_weights * (probs - labels))
        weights -= np.linalg.solve(
            penalty + (design.T * sample_weights * probs * (1 - probs)) @ design,
            gradient,
        )
    return weights


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    runs_dir = str(tmp_path_factory.mktemp("runs"))
    results = fast_lane.train_fast_lane(spark, small_dir, runs_dir).collect()
    return results, find_latest_run_folder(spark, fast_lane.JOB, runs_dir)


@pytest.mark.parametrize("folder", ["small_dir", "hostile_dir"])
def test_logistic_weights_converge_to_newton_optimum(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    cards_pdf = pd.read_parquet(f"{data_dir}/card_txns.parquet").query(
        "is_fraud in (0, 1)"
    )
    inputs = np.nan_to_num(cards_pdf[CARD_INPUTS].to_numpy(), nan=0, posinf=0, neginf=0)
    expected_weights = fit_newton_weights(
        (inputs - inputs.mean(0)) / inputs.std(0), cards_pdf.is_fraud.to_numpy(int)
    )

    weights_pdf = (
        fast_lane.fit_logistic_model(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("feature")
    )
    weights_pdf = weights_pdf.loc[[*REQUEST_FIELDS, "intercept"]]
    np.testing.assert_allclose(weights_pdf.feature_mean, [*inputs.mean(0), 0])
    np.testing.assert_allclose(weights_pdf.feature_scale, [*inputs.std(0), 1])
    np.testing.assert_allclose(weights_pdf.weight, expected_weights, atol=0.002)
    assert (
        LinearModel.load(spark, str(tmp_path)).intercept
        == weights_pdf.weight["intercept"]
    )


def test_logistic_model_requires_both_classes(spark, tiny_dir, tmp_path):
    non_fraud_rows = [
        row for row in read_rows(tiny_dir, "card_txns") if row["is_fraud"] != 1
    ]
    with pytest.raises(UnusableDataError, match="both classes"):
        fast_lane.fit_logistic_model(
            spark, write_rows(tmp_path, "card_txns", non_fraud_rows)
        )


def test_cross_validation_is_stratified_and_meets_minimum_auc(
    spark, small_dir, tmp_path
):
    scores_pdf = fast_lane.cross_validate_logistic(
        spark, small_dir, tmp_path
    ).toPandas()
    counts = pd.crosstab(scores_pdf.fold, scores_pdf.is_fraud)
    assert (
        scores_pdf.row_id.is_unique
        and list(counts.index) == [1, 2, 3, 4, 5]
        and (counts.max() - counts.min()).max() <= 1
    )
    (report,) = read_reports(tmp_path, "cross-validation")
    fold_aucs = [
        pairwise_auc(fold.oof_score, fold.is_fraud)
        for _, fold in scores_pdf.groupby("fold")
    ]
    assert list(report["fold_aucs"].values()) == pytest.approx(fold_aucs)
    assert (report["mean_auc"], report["std_auc"]) == pytest.approx(
        (np.mean(fold_aucs), np.std(fold_aucs))
    )
    assert pairwise_auc(scores_pdf.oof_score, scores_pdf.is_fraud) >= 0.85


def test_reported_metrics_match_reference_and_meet_minimum_auc_on_all_splits(trained):
    results, run_dir = trained
    grouped_scores = pd.read_parquet(f"{run_dir}/scores").groupby(["model", "split"])
    assert (
        len(results)
        == len(json.loads(Path(run_dir, "results.json").read_text())["results"])
        == 6
    )
    for row in results:
        split_pdf = grouped_scores.get_group((row.model, row.split))
        assert (row.n_rows, row.n_fraud) == (len(split_pdf), split_pdf.is_fraud.sum())
        assert row.auc == pytest.approx(
            pairwise_auc(split_pdf.risk_score, split_pdf.is_fraud)
        )
        assert row.recall == pytest.approx(
            (split_pdf.risk_score[split_pdf.is_fraud == 1] >= row.threshold).mean()
        )
        assert row.auc >= 0.7 and row.meets_targets == (
            row.auc >= 0.95 and row.recall >= 0.7
        )


def test_tuning_uses_latest_run_and_saves_its_scores_as_baseline(
    spark, small_dir, trained, tmp_path
):
    (tuned,) = tune_saved_model(
        spark, small_dir, tmp_path, model_dir=str(Path(trained[1]).parent)
    ).collect()
    saved_pdf = pd.read_parquet(f"{trained[1]}/scores").query("model == 'logistic'")
    baseline_pdf = pd.read_parquet(tmp_path / "baseline_scores.parquet")
    assert_same_rows(
        baseline_pdf.values.tolist(), saved_pdf[baseline_pdf.columns].values.tolist()
    )
    assert (
        optimize_thresholds(spark, small_dir, baseline_dir=str(tmp_path))
        .first()
        .total_cost
        == tuned.total_cost
    )
    drift = check_drift(spark, small_dir, baseline_dir=str(tmp_path)).first()
    assert drift.baseline_auc == pytest.approx(
        pairwise_auc(saved_pdf.risk_score, saved_pdf.is_fraud)
    )
    assert (
        len(read_reports(tmp_path, "thresholds")[0]["grid"]) == 399
        and read_reports(tmp_path, "drift")[0]["psi"] == tuned.psi
    )


def test_loading_model_without_preprocessing_state_raises(spark, trained, tmp_path):
    LinearModel.load(spark, trained[1]).save(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="preprocessing state"):
        load_card_model(spark, str(tmp_path))
