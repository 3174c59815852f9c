"""Cost-based grid search for the pass and block thresholds.

Scores are aggregated once into a histogram of a few dozen bins, with the candidate thresholds as edges. The cost of
every threshold pair is derived from it, so the search needs one aggregation regardless of grid or table size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import bin_index, double_array, safe_divide
from riskframe.functions.policy import DECISIONS, Costs, Thresholds
from riskframe.operators.rows import LABEL, SCORE, filter_labelled_scores

THRESHOLD_COLUMNS = ["pass_threshold", "block_threshold"]
COUNT_COLUMNS = [
    "passed_fraud",
    "passed_legit",
    "challenged_fraud",
    "challenged_legit",
    "blocked_fraud",
    "blocked_legit",
]
COST_COLUMNS = [
    "fraud_loss_cost",
    "investigation_cost",
    "false_decline_cost",
    "total_cost",
]
RATE_COLUMNS = ["fraud_catch_rate", "false_positive_rate"]


@dataclass(frozen=True)
class GridSearchConfig:
    """The search grid, the unit costs, and the current thresholds used as the baseline for savings."""

    costs: Costs = Costs()
    current: Thresholds = Thresholds()
    pass_range: tuple[float, float] = (0.1, 0.5)
    block_range: tuple[float, float] = (0.5, 0.9)
    points: int = 20

    def pass_values(self) -> list[float]:
        return np.linspace(*self.pass_range, self.points).tolist()

    def block_values(self) -> list[float]:
        return np.linspace(*self.block_range, self.points).tolist()


@dataclass(frozen=True)
class ThresholdConstraints:
    """Constraints that a threshold pair must satisfy; None means unconstrained."""

    min_catch_rate: float | None = None
    max_false_positive_rate: float | None = None

    def is_met(self) -> Column:
        condition = F.lit(True)
        if self.min_catch_rate is not None:
            condition &= F.col("fraud_catch_rate") >= self.min_catch_rate
        if self.max_false_positive_rate is not None:
            condition &= F.col("false_positive_rate") <= self.max_false_positive_rate
        return condition


def compute_outcomes(
    scores: DataFrame,
    thresholds: Thresholds = Thresholds(),
    costs: Costs = Costs(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, costs and rates for one threshold pair, per ``by`` group."""
    decisions_df = filter_labelled_scores(scores).withColumn(
        "_decision", thresholds.decide(SCORE)
    )
    conditions = [
        (F.col("_decision") == decision) & (F.col(LABEL) == label)
        for decision in DECISIONS
        for label in (1, 0)
    ]
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions, strict=True)
    ]
    return (
        decisions_df.groupBy(*by)
        .agg(*counts)
        .select("*", *_build_cost_and_rate_columns(costs))
    )


def compute_outcome_grid(
    scores: DataFrame,
    config: GridSearchConfig = GridSearchConfig(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, costs and rates for every threshold pair, per ``by`` group.

    Each row also holds the same metrics for the current thresholds, in the ``current`` struct.
    """
    pass_values = config.pass_values()
    block_values = config.block_values()
    edges = sorted(
        {
            *pass_values,
            *block_values,
            config.current.pass_below,
            config.current.block_from,
        }
    )
    bins_df = (
        filter_labelled_scores(scores)
        .groupBy(*by, bin_index(SCORE, edges).alias("bin"))
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("fraud"),
            F.count_if(F.col(LABEL) == 0).alias("legit"),
        )
    )
    bin_start = double_array([-math.inf, *edges])[F.col("bin")].alias("start")
    histogram_df = bins_df.groupBy(*by).agg(
        F.collect_list(F.struct(bin_start, "fraud", "legit")).alias("bins")
    )

    baseline_counts = F.struct(
        *_outcome_counts(
            F.lit(config.current.pass_below), F.lit(config.current.block_from)
        )
    )
    baseline_df = histogram_df.withColumn("current", baseline_counts).withColumn(
        "current",
        F.struct("current.*", *_build_cost_and_rate_columns(config.costs, "current.")),
    )
    pairs_df = (
        baseline_df.select(
            "*",
            F.posexplode(double_array(pass_values)).alias(
                "pass_index", "pass_threshold"
            ),
        )
        .select(
            "*",
            F.posexplode(double_array(block_values)).alias(
                "block_index", "block_threshold"
            ),
        )
        .filter("pass_threshold < block_threshold")
    )
    grid_columns = [*by, "pass_index", "block_index", *THRESHOLD_COLUMNS]
    counts_df = pairs_df.select(
        *grid_columns, *_outcome_counts(*map(F.col, THRESHOLD_COLUMNS)), "current"
    )
    return counts_df.select(
        *grid_columns,
        *COUNT_COLUMNS,
        *_build_cost_and_rate_columns(config.costs),
        "current",
    )


def min_cost_row(constraints: ThresholdConstraints = ThresholdConstraints()) -> Column:
    """Build an aggregate for the lowest-cost grid row satisfying ``constraints``. Ties go to the lowest thresholds."""
    row = F.struct(
        "total_cost",
        *THRESHOLD_COLUMNS,
        *COUNT_COLUMNS,
        *COST_COLUMNS[:-1],
        *RATE_COLUMNS,
        "current",
    )
    return F.min(F.when(constraints.is_met(), row))


def optimum(
    grid_df: DataFrame,
    constraints: ThresholdConstraints = ThresholdConstraints(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the lowest-cost feasible pair per group and its savings; its columns are null if no pair is feasible."""
    optimum_df = (
        grid_df.groupBy(*by)
        .agg(min_cost_row(constraints).alias("best"))
        .select(*by, "best.*")
    )
    baseline = F.col("current.total_cost")
    savings = baseline - F.col("total_cost")
    return optimum_df.withColumns(
        {
            "baseline_cost": baseline,
            "cost_savings": savings,
            "cost_savings_pct": 100 * safe_divide(savings, baseline),
        }
    )


def derive_feasible_constraints(
    grid_df: DataFrame, floor: float = 0.6, fraction_of_best: float = 0.9
) -> ThresholdConstraints:
    """Require a catch rate close to the grid's maximum, or return no constraints if that maximum is below ``floor``."""
    best_rate = grid_df.agg(F.max("fraud_catch_rate")).first()[0]
    return (
        ThresholdConstraints(max(floor, fraction_of_best * best_rate))
        if best_rate is not None and best_rate >= floor
        else ThresholdConstraints()
    )


def find_optimum_per_goal(
    grid_df: DataFrame, goals: Mapping[str, ThresholdConstraints]
) -> DataFrame:
    """Return one row per goal with a ``feasible`` flag and the optimal threshold pair, if any."""
    optima = [
        F.struct(F.lit(name).alias("goal"), min_cost_row(constraints).alias("best"))
        for name, constraints in goals.items()
    ]
    optima_df = grid_df.agg(F.array(*optima).alias("options")).select(
        F.inline("options")
    )
    return optima_df.select(
        "goal", F.col("best").isNotNull().alias("feasible"), "best.*"
    )


def build_cost_surface(grid_df: DataFrame, n_points: int) -> DataFrame:
    """Pivot cost and both rates into matrices: a row per metric and block threshold, a column per pass threshold."""
    unpivoted_df = grid_df.unpivot(
        ["pass_index", "block_index", "block_threshold"],
        ["total_cost", *RATE_COLUMNS],
        "metric",
        "value",
    )
    pivot_exprs = [
        f"max(if(pass_index = {index}, value, NULL)) AS pass_{index:02d}"
        for index in range(n_points)
    ]
    return unpivoted_df.groupBy("metric", "block_index", "block_threshold").agg(
        *map(F.expr, pivot_exprs)
    )


def build_change_report(optimum_df: DataFrame, periods_per_year: int = 12) -> DataFrame:
    """Compare each cost and rate between the current thresholds and the ``optimum``."""

    def build_report_row(metric: str, source_col: str, scale: float) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            (scale * F.col(f"current.{source_col}")).alias("current_value"),
            (scale * F.col(source_col)).alias("optimal_value"),
        )

    report_rows = [build_report_row(name, name, 1.0) for name in COST_COLUMNS]
    report_rows += [
        build_report_row(name.replace("_rate", "_pct"), name, 100.0)
        for name in RATE_COLUMNS
    ]
    delta = F.col("optimal_value") - F.col("current_value")
    is_cost = F.col("metric").isin(COST_COLUMNS)
    return optimum_df.select(F.inline(F.array(*report_rows))).withColumns(
        {
            "delta": delta,
            "delta_pct": F.when(is_cost, safe_divide(100 * delta, "current_value")),
            "annual_savings": F.when(
                is_cost,
                periods_per_year * (F.col("current_value") - F.col("optimal_value")),
            ),
        }
    )


def _outcome_counts(pass_below: Column, block_from: Column) -> list[Column]:
    def count_in_range(low: Column | float, high: Column | float, label: str) -> Column:
        bins_in_range = F.filter(
            "bins", lambda x: (x["start"] >= low) & (x["start"] < high)
        )
        return F.aggregate(
            bins_in_range, F.lit(0).cast("long"), lambda acc, x: acc + x[label]
        )

    ranges = pairwise([-math.inf, pass_below, block_from, math.inf])
    counts = [
        count_in_range(low, high, label)
        for low, high in ranges
        for label in ("fraud", "legit")
    ]
    return [expr.alias(name) for name, expr in zip(COUNT_COLUMNS, counts, strict=True)]


def _build_cost_and_rate_columns(costs: Costs, prefix: str = "") -> list[Column]:
    counts = {name: F.col(prefix + name) for name in COUNT_COLUMNS}
    fraud_loss = counts["passed_fraud"] * float(costs.fraud_loss)
    investigation_cost = (
        counts["challenged_fraud"] + counts["challenged_legit"]
    ) * float(costs.investigation)
    decline_cost = counts["blocked_legit"] * float(costs.false_decline)
    tp = counts["challenged_fraud"] + counts["blocked_fraud"]
    fp = counts["challenged_legit"] + counts["blocked_legit"]
    rates = [
        safe_divide(tp, tp + counts["passed_fraud"], 0.0),
        safe_divide(fp, fp + counts["passed_legit"]),
    ]
    metrics = [
        fraud_loss,
        investigation_cost,
        decline_cost,
        fraud_loss + investigation_cost + decline_cost,
        *rates,
    ]
    return [
        metric.alias(name)
        for name, metric in zip([*COST_COLUMNS, *RATE_COLUMNS], metrics, strict=True)
    ]
