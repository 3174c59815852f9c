"""Jobs that tune the pass and block thresholds and estimate the impact of changing them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.functions.policy import HOUR_ADJUSTMENTS, Costs, Thresholds
from riskframe.functions.temporal import lookup_hour_band
from riskframe.operators import rollout, thresholds
from riskframe.operators.rollout import ProjectionAssumptions
from riskframe.operators.rows import LABEL, SCORE, deduplicate_transactions
from riskframe.operators.thresholds import (
    COUNT_COLUMNS,
    THRESHOLD_COLUMNS,
    RATE_COLUMNS,
    ThresholdConstraints,
    GridSearchConfig,
)
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    materialize_summary,
    collect_records,
    write_report,
    write_table,
)

# Minimum catch rate and maximum false-positive rate for each business goal.
BUSINESS_GOALS = {
    "catch_only": ThresholdConstraints(0.80),
    "target": ThresholdConstraints(0.75, 0.03),
    "stretch": ThresholdConstraints(0.85, 0.02),
    "expected": ThresholdConstraints(0.87, 0.005),
}
PROPOSED_THRESHOLDS = Thresholds(0.1, 0.9)


def optimize_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    costs: Costs = Costs(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Find the lowest-cost thresholds on the validation scores, subject to a feasible minimum catch rate.

    Set ``baseline_dir`` to read ``baseline_scores`` from another folder, such as the output of ``tune_saved_model``.
    """
    scores = read_table(spark, baseline_dir or data_dir, "baseline_scores")
    return tune_and_report(
        scores,
        resolve_output_folder(spark, "threshold-tuning", out_dir),
        GridSearchConfig(costs),
    )


def tune_and_report(
    scores: DataFrame, out_dir: str, search: GridSearchConfig = GridSearchConfig()
) -> DataFrame:
    """Return the optimal thresholds as one row, and write them to a JSON report with the baseline and full grid."""
    grid = materialize_summary(thresholds.compute_outcome_grid(scores, search))
    constraints = thresholds.derive_feasible_constraints(grid)
    required_catch_rate = F.lit(constraints.min_catch_rate).cast("double")
    optimum_df = materialize_summary(
        thresholds.optimum(grid, constraints).withColumn(
            "required_catch_rate", required_catch_rate
        )
    )
    optimum = collect_records(optimum_df)[0]
    report = {
        "search": asdict(search),
        "baseline": optimum.pop("current"),
        "optimum": optimum,
    }
    write_report(
        scores.sparkSession,
        out_dir,
        "thresholds",
        {**report, "grid": collect_records(grid.drop("current"))},
    )
    savings_cols = ["baseline_cost", "cost_savings", "cost_savings_pct"]
    return optimum_df.select(
        *THRESHOLD_COLUMNS,
        "required_catch_rate",
        "total_cost",
        *RATE_COLUMNS,
        *savings_cols,
    )


def decision_outcomes(
    spark: SparkSession,
    data_dir: str,
    policy: Thresholds = Thresholds(),
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute daily outcomes and costs for one threshold pair on labelled production traffic."""
    score_log = read_table(spark, data_dir, "score_log").withColumn(
        "event_date", F.col("event_time").cast("date")
    )
    return thresholds.compute_outcomes(score_log, policy, costs, by=["event_date"])


def threshold_grid(
    spark: SparkSession, data_dir: str, search: GridSearchConfig = GridSearchConfig()
) -> DataFrame:
    """Compute outcomes and costs for every threshold pair on labelled production traffic."""
    return _compute_production_grid(spark, data_dir, search).drop("current")


def constrained_thresholds(
    spark: SparkSession,
    data_dir: str,
    search: GridSearchConfig = GridSearchConfig(),
    goals: Mapping[str, ThresholdConstraints] = BUSINESS_GOALS,
) -> DataFrame:
    """Find the lowest-cost thresholds that meet each business goal, or mark the goal as infeasible."""
    optimum_df = thresholds.find_optimum_per_goal(
        _compute_production_grid(spark, data_dir, search), goals
    )
    return optimum_df.select(
        "goal", "feasible", *THRESHOLD_COLUMNS, "total_cost", *RATE_COLUMNS
    )


def thresholds_by_segment(
    spark: SparkSession,
    data_dir: str,
    search: GridSearchConfig = GridSearchConfig(),
    min_rows: int = 100,
) -> DataFrame:
    """Find the lowest-cost thresholds for each channel and each hour band with at least ``min_rows`` labelled rows."""
    band_labels = {(start, end): f"{start}-{end}" for start, end in HOUR_ADJUSTMENTS}
    score_log = read_table(spark, data_dir, "score_log").withColumn(
        "hour_band", lookup_hour_band(F.hour("event_time"), band_labels)
    )
    group_cols = ["dimension", "segment"]
    segments = score_log.unpivot(
        [SCORE, LABEL], ["channel", "hour_band"], *group_cols
    ).filter(F.col("segment").isNotNull())
    optimum_df = thresholds.optimum(
        thresholds.compute_outcome_grid(segments, search, group_cols), by=group_cols
    )
    eligible_df = optimum_df.withColumn(
        "n_rows", F.expr(" + ".join(COUNT_COLUMNS))
    ).filter(F.col("n_rows") >= min_rows)
    return eligible_df.select(
        *group_cols,
        "n_rows",
        *THRESHOLD_COLUMNS,
        "total_cost",
        "fraud_catch_rate",
        "baseline_cost",
        "cost_savings",
    )


def cost_surface(
    spark: SparkSession, data_dir: str, search: GridSearchConfig = GridSearchConfig()
) -> DataFrame:
    """Pivot cost, catch rate and false-positive rate into block-by-pass threshold matrices for heat maps."""
    return thresholds.build_cost_surface(
        _compute_production_grid(spark, data_dir, search), search.points
    )


def cost_change_report(
    spark: SparkSession, data_dir: str, search: GridSearchConfig = GridSearchConfig()
) -> DataFrame:
    """Compare costs and rates at the current and lowest-cost thresholds, assuming the log covers one month."""
    return thresholds.build_change_report(
        thresholds.optimum(_compute_production_grid(spark, data_dir, search))
    )


def cost_projection(
    spark: SparkSession,
    data_dir: str,
    assumed: ProjectionAssumptions = ProjectionAssumptions(),
) -> DataFrame:
    """Project monthly cost, savings and customer friction for each detection scenario at the observed fraud rate."""
    return rollout.project_costs(read_table(spark, data_dir, "score_log"), assumed)


def shadow_policy_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_policy: Thresholds = Thresholds(),
    new_policy: Thresholds = PROPOSED_THRESHOLDS,
) -> DataFrame:
    """Cross-tabulate decisions and costs under two policies, and write the transactions whose decision changes."""
    score_log = materialize(
        deduplicate_transactions(
            read_table(spark, data_dir, "score_log").filter(is_finite(SCORE)),
            SCORE,
            LABEL,
        )
    )
    comparison_df = rollout.apply_both_policies(score_log, old_policy, new_policy)
    output_folder = resolve_output_folder(spark, "shadow-policy", out_dir)
    comparison_df.filter("old_decision != new_decision").write.parquet(
        f"{output_folder}/changed_decisions"
    )
    return rollout.summarize_decision_changes(comparison_df)


def rollout_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_policy: Thresholds = Thresholds(),
    new_policy: Thresholds = PROPOSED_THRESHOLDS,
) -> DataFrame:
    """Assign customers to rollout stages, and write each stage's outcomes for the control and treatment arms."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        F.col("customer_id").isNotNull()
    )
    comparison_df = rollout.apply_both_policies(
        deduplicate_transactions(score_log, "customer_id", SCORE, LABEL),
        old_policy,
        new_policy,
    )
    output_folder = resolve_output_folder(spark, "rollout", out_dir)
    customers = write_table(
        rollout.assign_rollout_stages(comparison_df), f"{output_folder}/customers"
    )
    rollout.stage_outcomes(customers).write.parquet(f"{output_folder}/stage_outcomes")
    return customers.select(
        "customer_id", "first_stage", "n_txns", "old_cost", "new_cost"
    )


def _compute_production_grid(
    spark: SparkSession, data_dir: str, search: GridSearchConfig
) -> DataFrame:
    return thresholds.compute_outcome_grid(
        read_table(spark, data_dir, "score_log"), search
    )
