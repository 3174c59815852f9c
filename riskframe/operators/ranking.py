"""Exact ranking metrics: AUC, ROC and precision-recall curves, operating points and cumulative distributions.

Scores may all be distinct, so cumulative counts are computed per slice to avoid a single-task global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import widen_count, is_finite, safe_divide
from riskframe.operators.quantiles import as_fraction
from riskframe.operators.rows import LABEL, SCORE, count_where, filter_labelled_scores
from riskframe.operators.slices import SLICE, Slices

STANDARD_THRESHOLDS = (0.3, 0.5, 0.7)


def class_counts(scores: DataFrame) -> list[Column]:
    return [
        count_where(scores, F.col(LABEL) == label).alias(name)
        for label, name in ((1, "fraud"), (0, "legit"))
    ]


def auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per group: the fraction of fraud-legitimate pairs where fraud scores higher (ties count half).

    Pairs within a slice are counted with a window, and pairs across slices from the per-slice class counts.
    """
    labelled_df = filter_labelled_scores(scores)
    slices = Slices.draw(labelled_df, by, SCORE)
    counts_df = slices.assign(
        labelled_df.groupBy(*by, SCORE).agg(*class_counts(labelled_df))
    )
    cumulative_legit = F.sum("legit").over(slices.window().orderBy(SCORE))
    per_slice_df = (
        counts_df.withColumn(
            "half_wins",
            widen_count("fraud") * widen_count(2 * cumulative_legit - F.col("legit")),
        )
        .groupBy(*by, SLICE)
        .agg(*(F.sum(name).alias(name) for name in ("fraud", "legit", "half_wins")))
    )
    preceding_legit = F.coalesce(F.sum("legit").over(slices.earlier()), F.lit(0))
    pair_counts_df = per_slice_df.withColumn(
        "half_wins",
        F.col("half_wins") + widen_count("fraud") * widen_count(2 * preceding_legit),
    )
    doubled_pair_count = 2.0 * F.sum("fraud") * F.sum("legit")
    return pair_counts_df.groupBy(*by).agg(
        safe_divide(F.sum("half_wins").cast("double"), doubled_pair_count).alias("auc")
    )


def compute_roc_pr_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score, flagging rows at or above that score."""
    labelled_df = filter_labelled_scores(scores)
    slices = Slices.draw(labelled_df, by, SCORE)
    per_score_df = labelled_df.groupBy(*by, SCORE).agg(*class_counts(labelled_df))
    counts_df = slices.running_totals(slices.assign(per_score_df), ["fraud", "legit"])
    tp, fp = (
        F.col(f"{name}_total") - F.col(f"{name}_running") + F.col(name)
        for name in ("fraud", "legit")
    )
    return counts_df.select(
        *by,
        F.col(SCORE).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, "fraud_total").alias("tpr"),
        safe_divide(fp, "legit_total").alias("fpr"),
        (tp / (tp + fp)).alias("flag_precision"),
        F.col("fraud").alias("fraud_at_threshold"),
        F.col("legit").alias("legit_at_threshold"),
        F.col("fraud_total").alias("n_fraud"),
        F.col("legit_total").alias("n_legit"),
    )


def summarize_curve(
    curve_df: DataFrame,
    by: Sequence[str] = (),
    target_fpr: float = 0.01,
    target_recall: float = 0.5,
    may_flag_nothing: bool = True,
) -> DataFrame:
    """Compute model metrics per group from ``compute_roc_pr_curve`` output. All but the counts require both classes.

    ``threshold``, ``actual_fpr`` and ``recall`` describe the operating point nearest ``target_fpr``. Distances are
    compared exactly and ties go to the higher threshold. ``may_flag_nothing`` adds a null threshold as a candidate.
    """
    target = as_fraction(target_fpr)
    zero_fpr_distance = widen_count("n_legit") * target.numerator
    distance = F.abs(widen_count("fp") * target.denominator - zero_fpr_distance)
    candidate = F.struct(distance, -F.col("threshold"), "threshold", "fpr", "tpr")
    nearest = F.min(
        F.when(distance < zero_fpr_distance, candidate)
        if may_flag_nothing
        else candidate
    )
    recall_step = safe_divide("fraud_at_threshold", "n_fraud")
    tie_adjusted_tnr = (
        1 - F.col("fpr") + safe_divide("legit_at_threshold", "n_legit") / 2
    )
    metrics = {
        "auc": F.least(F.lit(1.0), F.sum(recall_step * tie_adjusted_tnr)),
        "threshold": nearest["threshold"],
        "actual_fpr": F.coalesce(nearest["fpr"], F.lit(0.0)),
        "recall": F.coalesce(nearest["tpr"], F.lit(0.0)),
        "average_precision": F.sum(recall_step * F.col("flag_precision")),
        "precision_at_recall": F.max_by(
            "flag_precision", F.when(F.col("tpr") >= target_recall, F.col("threshold"))
        ),
        "best_f1": F.max(
            safe_divide(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("n_fraud"))
        ),
    }
    has_both_classes = (F.max("n_fraud") > 0) & (F.max("n_legit") > 0)
    return curve_df.groupBy(*by).agg(
        F.max(F.col("n_fraud") + F.col("n_legit")).alias("n_rows"),
        F.max("n_fraud").alias("n_fraud"),
        *(
            F.when(has_both_classes, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def confusion(
    scores: DataFrame, thresholds: Sequence[float] = STANDARD_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold, plus the overall row count and fraud rate."""
    is_fraud = F.col(LABEL) == 1

    def build_confusion_matrix(threshold: float) -> Column:
        flagged = F.col(SCORE) >= threshold
        conditions = {
            "tp": flagged & is_fraud,
            "fp": flagged & ~is_fraud,
            "fn": ~flagged & is_fraud,
            "tn": ~flagged & ~is_fraud,
        }
        counts = [
            count_where(scores, condition).alias(name)
            for name, condition in conditions.items()
        ]
        return F.struct(F.lit(threshold).alias("threshold"), *counts)

    totals_df = filter_labelled_scores(scores).agg(
        F.array(*map(build_confusion_matrix, thresholds)).alias("cells"),
        count_where(scores).alias("n_samples"),
        safe_divide(count_where(scores, is_fraud), count_where(scores)).alias(
            "fraud_rate"
        ),
    )
    return totals_df.select(F.inline("cells"), "n_samples", "fraud_rate").withColumns(
        {
            "flag_precision": safe_divide("tp", F.col("tp") + F.col("fp"), 0.0),
            "flag_recall": safe_divide("tp", F.col("tp") + F.col("fn"), 0.0),
        }
    )


def compute_score_cdf(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and empirical CDF for each distinct finite score."""
    finite_df = scores.filter(is_finite(SCORE))
    slices = Slices.draw(finite_df, by, SCORE)
    counts_df = slices.assign(
        finite_df.groupBy(*by, SCORE).agg(F.count("*").alias("n_rows"))
    )
    return slices.running_totals(counts_df, ["n_rows"]).select(
        *by,
        SCORE,
        "n_rows",
        F.col("n_rows_running").alias("n_at_or_below"),
        (F.col("n_rows_running") / F.col("n_rows_total")).alias("cdf"),
    )
