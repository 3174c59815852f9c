"""Jobs that evaluate the model's ranking performance and detect drift between validation and production."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.functions.text import null_to_empty
from riskframe.models.wide_features import ColumnSelectionRules
from riskframe.operators import drift, ranking
from riskframe.operators.drift import RED, YELLOW, Baseline, DriftLimits
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import (
    LABEL,
    REPEATS,
    SCORE,
    filter_labelled_scores,
    tagged_union,
)
from riskframe.session import run_concurrently
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    create_local_dataframe,
    materialize,
    resolve_output_folder,
    collect_records,
    write_report,
)

# Table name for each score source.
SOURCES = {"baseline": "baseline_scores", "current": "score_log"}

_RECOMMENDATIONS = {
    (
        "psi_status",
        RED,
    ): "Scores have shifted far from the baseline: retrain the model.",
    (
        "psi_status",
        YELLOW,
    ): "Scores have shifted moderately: watch them, and retrain if the shift lasts.",
    (
        "performance_status",
        RED,
    ): "The model separates fraud much worse than in validation: retrain it now.",
    (
        "performance_status",
        YELLOW,
    ): "The model separates fraud worse than in validation: plan a retraining.",
}
_STABLE_RECOMMENDATION = "The model is stable: keep monitoring."


def check_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: DriftLimits = DriftLimits(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Compare production scores with the validation baseline and report whether the model needs retraining.

    Set ``baseline_dir`` to read ``baseline_scores`` from another folder, such as the output of ``tune_saved_model``.
    """
    baseline = read_table(spark, baseline_dir or data_dir, "baseline_scores")
    folder = resolve_output_folder(spark, "drift-check", out_dir)
    return compare_and_report(
        baseline, read_table(spark, data_dir, "score_log"), folder, limits
    )


def compare_and_report(
    baseline: DataFrame,
    current: DataFrame,
    out_dir: str,
    limits: DriftLimits = DriftLimits(),
) -> DataFrame:
    """Return a single-row drift summary and write it to a JSON report with supporting metrics and recommendations.

    Production labels arrive late, so ``current`` may be unlabelled; the status then depends only on the scores.
    Each table is scanned once and aggregated into counts by score and label, from which all metrics are derived.
    """
    spark = baseline.sparkSession
    all_scores = tagged_union(
        "source",
        {
            "baseline": _select_score_and_label(baseline),
            "current": _select_score_and_label(current),
        },
    )
    score_counts = materialize(
        all_scores.groupBy("source", SCORE, LABEL).agg(F.count("*").alias(REPEATS))
    )
    sources = {
        name: score_counts.filter(F.col("source") == name).drop("source")
        for name in SOURCES
    }

    def compute_psi_bins() -> list[dict]:
        expected = Baseline.of(sources["baseline"])
        if not expected.n_rows:
            raise UnusableDataError(
                "the baseline is empty: drift cannot be judged without validation scores"
            )
        return collect_records(expected.breakdown(sources["current"]))

    psi_bins, metrics = run_concurrently(
        spark, compute_psi_bins, lambda: _compute_performance_metrics(spark, sources)
    )

    drift_metrics = {"psi": sum(psi_bin["psi_contribution"] for psi_bin in psi_bins)}
    for name in ("auc", "ks"):
        baseline_value, current_value = (metrics[source][name] for source in sources)
        change = (
            None
            if None in (baseline_value, current_value)
            else current_value - baseline_value
        )
        drift_metrics |= {
            f"baseline_{name}": baseline_value,
            f"current_{name}": current_value,
            f"{name}_change": change,
        }
    summary_df = create_local_dataframe(
        spark,
        [list(drift_metrics.values())],
        ", ".join(f"{name} double" for name in drift_metrics),
    ).select(
        "psi",
        limits.status("psi").alias("psi_status"),
        *list(drift_metrics)[1:],
        limits.status(None, "auc_change", "ks_change").alias("performance_status"),
        limits.status("psi", "auc_change", "ks_change").alias("overall_status"),
    )
    summary = collect_records(summary_df)[0]
    recommendations = [
        text
        for (name, status), text in _RECOMMENDATIONS.items()
        if summary[name] == status
    ] or [_STABLE_RECOMMENDATION]
    details = {"limits": asdict(limits), "psi_breakdown": psi_bins, "metrics": metrics}
    write_report(
        spark,
        out_dir,
        "drift",
        {**summary, "recommendations": recommendations, **details},
    )
    return summary_df.drop("performance_status")


def psi_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score bin's contribution to the PSI between validation and production."""
    baseline, current = _load_scores_by_source(spark, data_dir).values()
    return Baseline.of(baseline).breakdown(current)


def daily_model_quality(
    spark: SparkSession, data_dir: str, limits: DriftLimits = DriftLimits()
) -> DataFrame:
    """Compute PSI and AUC per day and channel to show when and where the model degrades."""
    baseline = read_table(spark, data_dir, "baseline_scores")
    group_cols = ["event_date", "channel"]
    score_log = read_table(spark, data_dir, "score_log").withColumns(
        {
            "event_date": F.col("event_time").cast("date"),
            "channel": null_to_empty("channel"),
        }
    )
    expected, baseline_auc, aucs = run_concurrently(
        spark,
        lambda: Baseline.of(baseline),
        lambda: ranking.auc(baseline).first().auc,
        lambda: ranking.auc(score_log, group_cols),
    )
    psi_df = drift.score_bins(score_log, group_cols).select(
        *group_cols, "n_rows", expected.psi().alias("psi")
    )
    status = limits.status("psi", F.col("auc") - F.lit(baseline_auc))
    return psi_df.join(aucs, group_cols, "left").withColumn("status", status)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    limits: DriftLimits = DriftLimits(),
    rules: ColumnSelectionRules = ColumnSelectionRules(),
) -> DataFrame:
    """Compute the PSI of each double-typed wide feature between the training period and new traffic."""
    train, current = (
        rules.candidates(read_table(spark, data_dir, name))
        for name in ("wide_train", "wide_test")
    )
    columns = [name for name, dtype in train.dtypes if dtype == "double"]
    return drift.feature_stability(train, current, columns).withColumn(
        "psi_status", limits.status("psi")
    )


def score_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median score per class (fraud or legitimate) for validation and production."""
    scores = filter_labelled_scores(_load_all_scores(spark, data_dir))
    group_cols = ["source", LABEL]
    means = scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.avg(SCORE).alias("mean_score")
    )
    return means.join(
        compute_exact_quantiles(scores, group_cols, SCORE, {"median_score": 0.5}).drop(
            "n_values"
        ),
        group_cols,
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's exact AUC, plus confusion counts, precision and recall at the standard thresholds."""
    sources = _load_scores_by_source(spark, data_dir)
    confusion_df = tagged_union(
        "source", {name: ranking.confusion(scores) for name, scores in sources.items()}
    )
    metric_columns = [
        "tp",
        "fp",
        "fn",
        "tn",
        "flag_precision",
        "flag_recall",
        "n_samples",
        "fraud_rate",
        "auc",
    ]
    metrics_df = confusion_df.join(
        ranking.auc(tagged_union("source", sources), ["source"]), "source", "left"
    )
    return metrics_df.select(
        "source",
        F.round(100 * F.col("threshold")).cast("int").alias("threshold_pct"),
        *metric_columns,
    )


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production KS curve: each class's score CDF and the point of maximum separation."""
    return drift.ks_curve(read_table(spark, data_dir, "score_log"))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for both sources, with one point per distinct score."""
    points = ranking.compute_roc_pr_curve(_load_all_scores(spark, data_dir), ["source"])
    return points.select(
        "source", "threshold", "tp", "fp", "tpr", "fpr", "flag_precision"
    )


def recall_at_fpr(
    spark: SparkSession, data_dir: str, target_fpr: float = 0.01
) -> DataFrame:
    """Return each source's threshold and recall at the operating point closest to the target false-positive rate."""
    return ranking_report(spark, data_dir, target_fpr).select(
        "source", "threshold", "actual_fpr", "recall"
    )


def ranking_report(
    spark: SparkSession,
    data_dir: str,
    target_fpr: float = 0.01,
    target_recall: float = 0.5,
) -> DataFrame:
    """Return each source's AUC, operating point, average precision, precision at the target recall and best F1."""
    points = ranking.compute_roc_pr_curve(_load_all_scores(spark, data_dir), ["source"])
    summary = ranking.summarize_curve(points, ["source"], target_fpr, target_recall)
    sources = create_local_dataframe(
        spark, [(name,) for name in SOURCES], "source string"
    )
    return sources.join(summary, "source", "left").fillna(0, ["n_rows", "n_fraud"])


def score_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full score CDFs for validation and production."""
    return ranking.compute_score_cdf(_load_all_scores(spark, data_dir), ["source"])


def _compute_performance_metrics(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> dict[str, dict]:
    """Compute the AUC, KS statistic and confusion counts for each source."""

    def collect_per_source(metric_fn: Callable[[DataFrame], DataFrame]) -> list[dict]:
        return collect_records(
            tagged_union(
                "source", {name: metric_fn(scores) for name, scores in sources.items()}
            )
        )

    aucs, ks_records, confusion_records = run_concurrently(
        spark,
        lambda: dict(
            ranking.auc(tagged_union("source", sources), ["source"]).collect()
        ),
        lambda: collect_per_source(drift.ks_statistic),
        lambda: collect_per_source(ranking.confusion),
    )
    metrics = {name: {"auc": aucs.get(name), "at_thresholds": []} for name in sources}
    for record in ks_records:
        metrics[record.pop("source")].update(record)
    for record in confusion_records:
        metrics[record.pop("source")]["at_thresholds"].append(record)
    return metrics


def _select_score_and_label(df: DataFrame) -> DataFrame:
    return df.select(
        SCORE,
        F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("int").alias(LABEL),
    )


def _load_scores_by_source(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: _select_score_and_label(read_table(spark, data_dir, table))
        for name, table in SOURCES.items()
    }


def _load_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_union("source", _load_scores_by_source(spark, data_dir))
