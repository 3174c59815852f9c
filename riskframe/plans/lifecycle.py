"""Orchestration jobs: periodic optimisation, and retraining when drift is critical."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.functions.policy import Thresholds
from riskframe.functions.temporal import timestamp_ntz_literal
from riskframe.models.boosted import CARD_BOOSTING, WIDE_BOOSTING, Boosting
from riskframe.models.card_scorer import CardModel, load_card_model
from riskframe.operators import ranking, sampling
from riskframe.operators.drift import GREEN, RED, STATUSES, DriftLimits
from riskframe.operators.rows import LABEL, SCORE, labelled, tagged_union
from riskframe.operators.scoring import apply_model, with_decision
from riskframe.operators.thresholds import THRESHOLD_COLUMNS, GridSearchConfig
from riskframe.plans import deep_lane, fast_lane
from riskframe.plans.entities import load_exports
from riskframe.plans.operations import publish_metrics
from riskframe.plans.quality import check_drift, compare_and_report
from riskframe.plans.scoring import score_request_batch
from riskframe.plans.tuning import tune_and_report
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.store import RISK_TABLE, read_export, read_store
from riskframe.sources.tables import read_table, read_wide
from riskframe.sources.workspace import (
    RUN_REPORT,
    find_latest_run_folder,
    create_local_dataframe,
    materialize,
    new_run_folder,
    resolve_output_folder,
    collect_records,
    write_table,
)

MODES = ("all", "threshold-only", "drift-only")
DEPLOYMENT = "deployment"

_log = logging.getLogger(__name__)


def run_optimization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "all",
    search: GridSearchConfig = GridSearchConfig(),
    limits: DriftLimits = DriftLimits(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Run threshold tuning, drift detection or both, write their reports and publish summary metrics.

    The reports are the source of truth for the run, so they are written first and publishing errors are only logged.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    validation = read_table(spark, baseline_dir or data_dir, "baseline_scores")
    if validation.isEmpty():
        raise UnusableDataError(
            "baseline_scores is empty: there is no validation data to optimise on"
        )
    folder = resolve_output_folder(spark, "optimization", out_dir)

    def run_threshold_tuning() -> dict:
        best = tune_and_report(validation, folder, search).first()
        return {
            "OptimalPassThreshold": best.pass_threshold,
            "OptimalBlockThreshold": best.block_threshold,
            "OptimizationCostSavings": best.cost_savings,
        }

    def run_drift_check() -> dict:
        drift = check_drift(spark, data_dir, folder, limits, baseline_dir).first()
        severity = float(STATUSES.index(drift.overall_status))
        return {
            "PSI": drift.psi,
            "CurrentAUC": drift.current_auc,
            "CurrentKS": drift.current_ks,
            "DriftStatus": severity,
        }

    steps = {
        "all": (run_threshold_tuning, run_drift_check),
        "threshold-only": (run_threshold_tuning,),
        "drift-only": (run_drift_check,),
    }[mode]
    metric_rows = [
        entry for result in run_concurrently(spark, *steps) for entry in result.items()
    ]
    metrics = create_local_dataframe(
        spark, metric_rows, "metric_name string, metric_value double"
    )
    try:
        publish_metrics(
            metrics.withColumn("unit", F.lit("None")),
            f"{folder}/metrics",
            "optimization",
        )
    except Exception:
        _log.exception("could not publish the metrics; the reports in %s stand", folder)
    return metrics


def tune_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    search: GridSearchConfig = GridSearchConfig(),
    limits: DriftLimits = DriftLimits(),
) -> DataFrame:
    """Tune a saved card model's thresholds on labelled transactions and check its request scores for drift.

    ``model_dir`` (default: ``data_dir``) contains either a model or training runs, in which case the latest is used.
    Validation scores are written as ``baseline_scores``, so other jobs can use ``out_dir`` as their ``baseline_dir``.
    """
    model = load_card_model(spark, model_dir or data_dir)
    folder = resolve_output_folder(spark, "model-tuning", out_dir)
    valid_requests = apply_model(
        read_table(spark, data_dir, "score_requests"), model
    ).filter("error_type IS NULL")
    validation, traffic = run_concurrently(
        spark,
        lambda: _write_baseline(
            model, labelled(read_table(spark, data_dir, "card_txns")), folder
        ),
        lambda: materialize(
            valid_requests.select(
                "request_id", F.col("model_score").alias(SCORE)
            ).distinct()
        ),
    )
    best, drift, n_validation, n_traffic = run_concurrently(
        spark,
        lambda: tune_and_report(validation, folder, search),
        lambda: compare_and_report(validation, traffic, folder, limits).first(),
        validation.count,
        traffic.count,
    )
    return best.select(
        F.lit(n_validation).cast("long").alias("n_validation"),
        F.lit(n_traffic).cast("long").alias("n_traffic"),
        *THRESHOLD_COLUMNS,
        "total_cost",
        "fraud_catch_rate",
        *(F.lit(drift[name]).alias(name) for name in ("psi", "psi_status")),
    )


@dataclass(frozen=True)
class Deployment:
    """Deployed scoring configuration. Unset model, store and baseline directories default to the input data directory.

    ``log_end`` is the latest ``logged_at`` before the deployment. Only later traffic is relevant to its drift checks.
    """

    thresholds: Thresholds = Thresholds()
    model_dir: str | None = None
    store_dir: str | None = None
    baseline_dir: str | None = None
    log_end: str | None = None

    @classmethod
    def latest(cls, spark: SparkSession, runs_dir: str | None) -> Deployment:
        """Load the deployment from the latest completed ``retrain_and_redeploy`` run in ``runs_dir``."""
        run_dir = runs_dir and find_latest_run_folder(spark, DEPLOYMENT, runs_dir)
        if not run_dir:
            return cls()
        config = files.read_json(spark, f"{run_dir}/{RUN_REPORT}")[DEPLOYMENT]
        return cls(**config | {"thresholds": Thresholds(**config["thresholds"])})

    def drift_status(
        self, spark: SparkSession, data_dir: str, folder: str, limits: DriftLimits
    ) -> str:
        """Compare model scores logged since the deployment with its baseline. Return green if there are none."""
        if self.baseline_dir is None:
            return check_drift(spark, data_dir, folder, limits).first().overall_status
        is_post_deployment = F.col("logged_at") > timestamp_ntz_literal(
            datetime.fromisoformat(self.log_end)
        )
        traffic = (
            read_table(spark, data_dir, "score_log")
            .filter(is_post_deployment)
            .withColumn(SCORE, F.col("model_score"))
        )
        if traffic.isEmpty():
            return GREEN
        baseline = read_table(spark, self.baseline_dir, "baseline_scores")
        return (
            compare_and_report(baseline, traffic, folder, limits).first().overall_status
        )


def retrain_and_redeploy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: DriftLimits = DriftLimits(),
    card_boosting: Boosting = CARD_BOOSTING,
    wide_boosting: Boosting = WIDE_BOOSTING,
    force: bool = False,
    max_auc_loss: float = 0.02,
) -> DataFrame:
    """On critical drift, retrain both models and refresh the entity store and thresholds; then score requests.

    A new card model is rejected if its holdout AUC is more than ``max_auc_loss`` below the current model's.
    Returns the output of ``score_request_batch`` plus the drift status and thresholds used. Each run writes to a new
    folder in ``out_dir``. Its report is written last and commits the deployment, so an interrupted run deploys nothing.
    """
    deployment = Deployment.latest(spark, out_dir)
    folder = new_run_folder(spark, DEPLOYMENT, out_dir)
    status = deployment.drift_status(spark, data_dir, folder, limits)
    run_summary = {"drift_status": status, "retrained": force or status == RED}
    retraining_details = {}
    if run_summary["retrained"]:
        card_txns = read_table(spark, data_dir, "card_txns")
        card_run_dir, wide_run_dir, store_dir = (
            f"{folder}/{subdir}"
            for subdir in (fast_lane.JOB, deep_lane.JOB, "entity-store")
        )
        training_metrics, _, split_df = run_concurrently(
            spark,
            lambda: collect_records(
                fast_lane.train_card_models(card_txns, card_run_dir, card_boosting)
            ),
            lambda: deep_lane.train_wide_models(
                read_wide(spark, data_dir), wide_run_dir, wide_boosting
            ),
            lambda: sampling.stratified_split(card_txns, fast_lane.ID),
        )
        current_store = read_store(spark, data_dir, deployment.store_dir)
        load_exports(
            read_export(spark, f"{wide_run_dir}/{RISK_TABLE}"), store_dir, current_store
        )

        aucs = _compute_holdout_aucs(
            split_df, current=deployment.model_dir or data_dir, new=card_run_dir
        )
        accepted = aucs["new"] is None or aucs["new"] >= aucs["current"] - max_auc_loss
        deployment = replace(
            deployment,
            model_dir=card_run_dir if accepted else deployment.model_dir,
            store_dir=store_dir,
        )
        deployment = _recalibrate_deployment(
            deployment, split_df.filter("split = 'val'"), data_dir, folder
        )
        retraining_details = {
            "training": training_metrics,
            "held_out_auc": aucs,
            "new_model_accepted": accepted,
        }

    responses = score_request_batch(
        spark,
        data_dir,
        folder,
        deployment.thresholds,
        deployment.model_dir,
        deployment.store_dir,
    )
    files.write_json(
        spark,
        f"{folder}/{RUN_REPORT}",
        run_summary | retraining_details | {DEPLOYMENT: asdict(deployment)},
    )
    run_metadata = run_summary | asdict(deployment.thresholds)
    return responses.withColumns(
        {name: F.lit(value) for name, value in run_metadata.items()}
    )


def _score_cards(model: CardModel, card_txns: DataFrame) -> DataFrame:
    return model.score(card_txns).select(
        "row_id", F.col("model_score").alias(SCORE), LABEL
    )


def _write_baseline(model: CardModel, validation: DataFrame, folder: str) -> DataFrame:
    return write_table(
        _score_cards(model, validation), f"{folder}/baseline_scores.parquet"
    )


def _compute_holdout_aucs(
    split_df: DataFrame, **model_dirs: str
) -> dict[str, float | None]:
    """Compute each model's AUC on the new model's holdout rows. The AUC is None if either class is missing."""
    spark = split_df.sparkSession
    holdout_df = split_df.filter("split != 'train'")
    scores = {
        name: _score_cards(load_card_model(spark, path), holdout_df)
        for name, path in model_dirs.items()
    }
    return dict.fromkeys(model_dirs) | dict(
        ranking.auc(tagged_union("model", scores), ["model"]).collect()
    )


def _recalibrate_deployment(
    deployment: Deployment, validation: DataFrame, data_dir: str, folder: str
) -> Deployment:
    """Write a new baseline and retune thresholds on the blended score used for decisions, assuming zero entity risk."""
    spark = validation.sparkSession
    baseline = _write_baseline(
        load_card_model(spark, deployment.model_dir or data_dir), validation, folder
    )
    blended = with_decision(
        baseline.withColumns({"model_score": F.col(SCORE), "entity_risk": F.lit(0.0)})
    )
    thresholds = Thresholds(
        *tune_and_report(blended, folder).select(*THRESHOLD_COLUMNS).first()
    )
    log_end = (
        read_table(spark, data_dir, "score_log").agg(F.max("logged_at")).first()[0]
        or datetime.min
    )
    return replace(
        deployment,
        thresholds=thresholds,
        baseline_dir=folder,
        log_end=log_end.isoformat(),
    )
