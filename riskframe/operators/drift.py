"""Drift between validation and production scores: population stability index (PSI), class separation and status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    ColumnLike,
    as_column,
    widen_count,
    bin_index,
    clamp,
    double_array,
    grid_ceiling,
    safe_divide,
)
from riskframe.operators.columns import column_histograms, column_quantiles
from riskframe.operators.ranking import class_counts
from riskframe.operators.rows import (
    SCORE,
    count_where,
    filter_labelled_scores,
    tagged_union,
)

GREEN, YELLOW, RED = STATUSES = ("green", "yellow", "red")

PSI_BINS = 10
PSI_EPSILON = 1e-10
# Edges are float products, not literals: 3 * 0.1 is slightly above 0.3, so a score of 0.3 falls in the lower bin.
PSI_EDGES = tuple(step * (1 / PSI_BINS) for step in range(1, PSI_BINS))
KS_STEPS = 999


@dataclass(frozen=True)
class DriftLimits:
    """Warning and critical thresholds for PSI and for drops in AUC and the KS statistic."""

    psi: tuple[float, float] = (0.1, 0.25)
    auc_drop: tuple[float, float] = (0.02, 0.05)
    ks_drop: tuple[float, float] = (0.05, 0.10)

    def status(
        self,
        psi: ColumnLike | None,
        auc_change: ColumnLike | None = None,
        ks_change: ColumnLike | None = None,
    ) -> Column:
        """Return the most severe status triggered by any of the metrics. Null metrics are ignored."""
        psi, auc_change, ks_change = (
            F.lit(None) if metric is None else as_column(metric)
            for metric in (psi, auc_change, ks_change)
        )
        is_warning, is_critical = (
            (psi >= self.psi[level])
            | (auc_change < -self.auc_drop[level])
            | (ks_change < -self.ks_drop[level])
            for level in (0, 1)
        )
        return F.when(is_critical, RED).when(is_warning, YELLOW).otherwise(GREEN)


def score_bins(scores: DataFrame, group_cols: Sequence[ColumnLike] = ()) -> DataFrame:
    """Compute ``n_rows`` and per-bin score ``counts`` and ``shares`` for each group, in batch or streaming mode.

    Rows without a valid score count towards ``n_rows`` only, so a rise in unscored traffic shows up as drift.
    """
    counts = F.array(
        *(count_where(scores, F.col("_bin") == index) for index in range(PSI_BINS))
    )
    binned_df = scores.withColumn("_bin", bin_index(SCORE, PSI_EDGES))
    totals_df = binned_df.groupBy(*group_cols).agg(
        count_where(scores).alias("n_rows"), counts.alias("counts")
    )
    proportions = F.transform(
        "counts", lambda count: _smoothed_proportion(count, F.col("n_rows"))
    )
    return totals_df.withColumn("shares", proportions)


@dataclass(frozen=True)
class Baseline:
    """Binned validation scores used as the reference distribution for drift detection."""

    n_rows: int
    counts: list[int]
    shares: list[float]

    @classmethod
    def of(cls, scores: DataFrame) -> Baseline:
        return cls(**score_bins(scores).first().asDict())

    def contributions(self) -> Column:
        """Return each bin's PSI contribution as an expression over the output of ``score_bins``."""
        return F.zip_with("shares", double_array(self.shares), _psi_contribution)

    def psi(self) -> Column:
        """Return the PSI as an expression over the output of ``score_bins``."""
        return F.aggregate(self.contributions(), F.lit(0.0), lambda acc, x: acc + x)

    def breakdown(self, current_df: DataFrame) -> DataFrame:
        """Return one row per bin, showing how much each score range contributes to the PSI."""
        columns = {
            "bin": F.sequence(F.lit(0), F.lit(PSI_BINS - 1)),
            "expected_count": F.lit(self.counts).cast("array<long>"),
            "actual_count": F.col("counts"),
            "expected_prop": double_array(self.shares),
            "actual_prop": F.col("shares"),
            "psi_contribution": self.contributions(),
        }
        return (
            score_bins(current_df)
            .withColumns(columns)
            .select(F.inline(F.arrays_zip(*columns)))
        )


def feature_stability(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's PSI, binned by the exact deciles of ``expected`` with an extra bin for missing values."""
    probabilities = {f"decile_{step}": step / PSI_BINS for step in range(1, PSI_BINS)}
    deciles = {
        name: values
        for name, _, *values in column_quantiles(
            expected, columns, probabilities
        ).collect()
    }
    edges = {name: deciles.get(name, []) for name in columns}
    histograms = {
        "expected": column_histograms(expected, edges),
        "actual": column_histograms(actual, edges),
    }
    counts_df = (
        tagged_union("side", histograms)
        .groupBy("feature", "bin")
        .pivot("side", list(histograms))
        .sum("n_rows")
        .fillna(0)
    )
    window = Window.partitionBy("feature")
    proportions_df = counts_df.withColumns(
        {
            side: _smoothed_proportion(F.col(side), F.sum(side).over(window))
            for side in histograms
        }
    )
    is_missing = (F.col("bin") < 0).cast("double")
    return proportions_df.groupBy("feature").agg(
        *(
            F.sum(is_missing * F.col(side)).alias(f"{side}_missing_rate")
            for side in histograms
        ),
        F.sum(_psi_contribution(F.col("actual"), F.col("expected"))).alias("psi"),
    )


def ks_curve(scores: DataFrame, steps: int = KS_STEPS) -> DataFrame:
    """Compute each class's empirical CDF on a uniform grid over [0, 1], and mark the points of maximum separation.

    Scores are first aggregated per grid cell, so the windows process ``steps + 2`` rows regardless of input size.
    ``is_ks_point`` marks the largest absolute difference. ``is_signed_ks_point`` marks the maximum of
    ``fraud_cdf - legit_cdf``, which stays near zero for a model that ranks fraud high.
    """
    grid_index = (
        clamp(grid_ceiling(SCORE, steps), 0, steps + 1).cast("int").alias("grid_index")
    )
    counts_df = (
        filter_labelled_scores(scores).groupBy(grid_index).agg(*class_counts(scores))
    )
    grid_df = scores.sparkSession.range(steps + 2, numPartitions=1).select(
        F.col("id").cast("int").alias("grid_index")
    )

    cumulative_window = Window.orderBy("grid_index")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = (
        grid_df.join(F.broadcast(counts_df), "grid_index", "left")
        .fillna(0)
        .select(
            "grid_index",
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in ("fraud", "legit")
            ),
            *(
                F.sum(name).over(full_window).alias(f"all_{name}")
                for name in ("fraud", "legit")
            ),
        )
    )
    exact_gap = widen_count("fraud") * widen_count("all_legit") - widen_count(
        "legit"
    ) * widen_count("all_fraud")

    def is_peak(gap: Column) -> Column:
        peak_index = F.min(F.struct(-gap, "grid_index")).over(full_window)["grid_index"]
        return (
            (F.col("grid_index") == peak_index)
            & (F.col("all_fraud") > 0)
            & (F.col("all_legit") > 0)
        )

    return cumulative_df.filter(F.col("grid_index") <= steps).select(
        "grid_index",
        (F.col("grid_index") / steps).alias("threshold"),
        safe_divide("fraud", "all_fraud").alias("fraud_cdf"),
        safe_divide("legit", "all_legit").alias("legit_cdf"),
        is_peak(F.abs(exact_gap)).alias("is_ks_point"),
        is_peak(exact_gap).alias("is_signed_ks_point"),
    )


def ks_statistic(scores: DataFrame) -> DataFrame:
    """Return one row with the KS statistic, its threshold and its signed variant; all null if a class is absent."""
    gap = F.col("fraud_cdf") - F.col("legit_cdf")
    return ks_curve(scores).agg(
        F.max(F.abs(gap)).alias("ks"),
        F.max(F.when(F.col("is_ks_point"), F.col("threshold"))).alias("ks_threshold"),
        F.max(gap).alias("signed_ks"),
    )


def _smoothed_proportion(count: Column, total: Column) -> Column:
    return (count + PSI_EPSILON) / (total + PSI_BINS * PSI_EPSILON)


def _psi_contribution(actual: Column, expected: Column) -> Column:
    return (actual - expected) * F.log(actual / expected)
