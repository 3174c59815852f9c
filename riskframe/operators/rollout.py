"""Impact analysis for a policy change: cost projections, a shadow run and a staged rollout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import bin_index, safe_divide, uniform
from riskframe.functions.policy import DECISIONS, Costs, Thresholds
from riskframe.operators.rows import LABEL, SCORE, filter_labelled_scores

ARMS = ("old", "new")
ROLLOUT_STAGES = (10, 50, 100)

# Recall and false-positive rate of each what-if scenario.
SCENARIOS = {
    "optimistic": (0.85, 0.02),
    "conservative": (0.75, 0.03),
    "low_recall": (0.70, 0.03),
    "high_fpr": (0.75, 0.04),
}


@dataclass(frozen=True)
class ProjectionAssumptions:
    """Assumptions about monthly traffic, the rule-based baseline and the customer impact of false positives."""

    scenarios: Mapping[str, tuple[float, float]] = field(default_factory=SCENARIOS.copy)
    costs: Costs = Costs()
    current: Thresholds = Thresholds()
    monthly_transactions: float = 1_000_000.0
    model_running_cost: float = 11.0
    rule_recall: float = 0.60
    rule_challenges: float = 150_000.0
    rule_running_cost: float = 75.0
    churn_per_false_positive: float = 0.01
    nps_per_false_positive: float = -10.0


def project_costs(
    scores: DataFrame, assumptions: ProjectionAssumptions = ProjectionAssumptions()
) -> DataFrame:
    """Project monthly cost and customer friction at the observed fraud rate.

    Returns one row per what-if scenario, one for the measured rates and one for the rule-based baseline.
    """
    flagged = (F.col(SCORE) >= assumptions.current.pass_below).cast("double")
    indicators = {
        "fraud_share": F.col(LABEL),
        "recall": F.when(F.col(LABEL) == 1, flagged),
        "false_positive_rate": F.when(F.col(LABEL) == 0, flagged),
    }
    observed_df = (
        filter_labelled_scores(scores)
        .agg(*(F.avg(expr).alias(name) for name, expr in indicators.items()))
        .fillna(0.0)
    )
    n_fraud = assumptions.monthly_transactions * F.col("fraud_share")

    def project_scenario(
        name: str, true_positives: Column, false_positives: Column, running_cost: float
    ) -> Column:
        cost = (
            assumptions.costs.fraud_loss * (n_fraud - true_positives)
            + assumptions.costs.investigation * (true_positives + false_positives)
            + assumptions.costs.false_decline * false_positives
            + running_cost
        )
        metrics = {
            "caught": true_positives,
            "false_positives": false_positives,
            "monthly_cost": cost,
        }
        return F.struct(
            F.lit(name).alias("scenario"),
            *(expr.alias(key) for key, expr in metrics.items()),
        )

    rates = {
        **assumptions.scenarios,
        "measured": (F.col("recall"), F.col("false_positive_rate")),
    }
    projections = [
        project_scenario(
            name,
            recall * n_fraud,
            fpr * (assumptions.monthly_transactions - n_fraud),
            assumptions.model_running_cost,
        )
        for name, (recall, fpr) in rates.items()
    ]
    rule_true_positives = assumptions.rule_recall * n_fraud
    rule_false_positives = F.greatest(
        F.lit(0.0), assumptions.rule_challenges - rule_true_positives
    )
    baseline = project_scenario(
        "rule_based",
        rule_true_positives,
        rule_false_positives,
        assumptions.rule_running_cost,
    )

    n_challenged = F.col("caught") + F.col("false_positives")
    return observed_df.select(
        baseline["monthly_cost"].alias("rule_cost"),
        F.inline(F.array(*projections, baseline)),
    ).select(
        "scenario",
        "caught",
        "false_positives",
        "monthly_cost",
        (12 * (F.col("rule_cost") - F.col("monthly_cost"))).alias("annual_savings"),
        (n_challenged / assumptions.monthly_transactions).alias("challenge_rate"),
        safe_divide("caught", n_challenged).alias("challenge_precision"),
        (assumptions.churn_per_false_positive * F.col("false_positives")).alias(
            "churned_customers"
        ),
        (assumptions.nps_per_false_positive * F.col("false_positives")).alias(
            "nps_points"
        ),
    )


def apply_both_policies(
    df: DataFrame, old: Thresholds, new: Thresholds, costs: Costs = Costs()
) -> DataFrame:
    """Add ``old_decision``, ``new_decision`` and the cost of each."""
    decisions_df = df.withColumns(
        {"old_decision": old.decide(SCORE), "new_decision": new.decide(SCORE)}
    )
    return decisions_df.withColumns(
        {f"{arm}_cost": costs.of(f"{arm}_decision", LABEL) for arm in ARMS}
    )


def summarize_decision_changes(decisions_df: DataFrame) -> DataFrame:
    """Aggregate transaction counts, label counts and costs for each combination of old and new decision."""
    return decisions_df.groupBy("old_decision", "new_decision").agg(
        F.count("*").alias("n_txns"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col(LABEL) == 0).alias("n_legit"),
        *(F.sum(f"{arm}_cost").alias(f"{arm}_cost") for arm in ARMS),
    )


def assign_rollout_stages(
    decisions_df: DataFrame, stages: Sequence[int] = ROLLOUT_STAGES, seed: int = 42
) -> DataFrame:
    """Assign each customer's first stage on the new policy, and aggregate outcomes and costs under both policies.

    ``stages`` are ascending percentages that end at 100. The stage depends only on the customer ID and the seed, so it
    is stable across reruns and new data.
    """
    aggregates = [
        expr.alias(f"{arm}_{name}")
        for arm in ARMS
        for name, expr in _build_arm_aggregates(arm).items()
    ]
    customers_df = decisions_df.groupBy("customer_id").agg(
        F.count("*").alias("n_txns"), *aggregates
    )
    stage_index = bin_index(100 * uniform("customer_id", seed), stages[:-1])
    return customers_df.withColumn("first_stage", F.lit(list(stages))[stage_index])


def stage_outcomes(
    customers_df: DataFrame, stages: Sequence[int] = ROLLOUT_STAGES
) -> DataFrame:
    """Aggregate outcomes per rollout stage for the treatment (new policy) and control (old policy) arms."""
    exploded_df = customers_df.select(
        "*", F.explode(F.lit(list(stages))).alias("stage")
    )
    is_new = F.col("first_stage") <= F.col("stage")
    arm_metrics = {
        name: F.when(is_new, F.col(f"new_{name}")).otherwise(F.col(f"old_{name}"))
        for name in _build_arm_aggregates("old")
    }
    return exploded_df.groupBy(
        "stage", F.when(is_new, "new").otherwise("old").alias("arm")
    ).agg(
        F.count("*").alias("n_customers"),
        F.sum("n_txns").alias("n_txns"),
        *(F.sum(expr).alias(name) for name, expr in arm_metrics.items()),
    )


def _build_arm_aggregates(arm: str) -> dict[str, Column]:
    counts = {
        f"{decision}_{class_name}": F.count_if(
            (F.col(f"{arm}_decision") == decision) & (F.col(LABEL) == label)
        )
        for decision in DECISIONS
        for class_name, label in (("fraud", 1), ("legit", 0))
    }
    return {**counts, "cost": F.sum(f"{arm}_cost")}
