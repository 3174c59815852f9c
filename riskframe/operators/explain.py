"""Score explanations: the linear model's top feature contributions and rule-based reason codes for analysts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import double_array, finite_or_default
from riskframe.functions.temporal import is_night
from riskframe.models.card_scorer import CardModel
from riskframe.models.linear import Term
from riskframe.operators.entity_store import max_entity_risk

ENTITY_REASON = "entity_risk_high"

# Analyst-facing descriptions by reason code. Other codes fall back to a description based on the feature name.
REASON_DESCRIPTIONS = {
    "amount_high": "The amount is far from what is typical",
    "amount_unusual": "The size of the amount is out of the ordinary",
    "time_unusual": "The transaction came at an unusual hour",
    "time_sequence_anomaly": "The timing of the transaction is abnormal",
    "pattern_velocity_v17": "Transactions are coming at an abnormal pace",
    ENTITY_REASON: "The device, network or e-mail domain has a history of fraud",
}


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds above which each rule fires."""

    amount: float = 500.0
    notable_entity_risk: float = 0.3
    high_entity_risk: float = 0.5
    very_high_entity_risk: float = 0.7
    device_fraud_rate: float = 0.10
    ip_fraud_rate: float = 0.10
    email_fraud_rate: float = 0.05


def describe_term(term: Term) -> str:
    kind = "behaviour" if "behavioral" in term.code else "pattern"
    return REASON_DESCRIPTIONS.get(term.code, f"Unusual {kind} in {term.feature}")


def with_reasons(
    df: DataFrame,
    model: CardModel,
    top_n: int = 5,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Add per-feature log-odds ``contributions`` and the ``top_n`` ``reasons`` to rows scored by ``model``.
    Reasons are ranked by absolute contribution, with ``entity_risk`` first if it exceeds ``notable_entity_risk``.

    For a linear model on standardised inputs, weight times value is a feature's exact Shapley value. Terms are
    ranked within each row, so no shuffle is needed.
    """
    terms = sorted(model.terms, key=lambda term: term.feature_no)
    weights = double_array([term.weight for term in terms])
    features = F.lit([term.feature for term in terms])
    codes = F.lit([term.code for term in terms])
    descriptions = F.lit([describe_term(term) for term in terms])
    values = F.col("_values")
    risk = F.col("entity_risk")

    def build_term_reason(ranked_term: Column) -> Column:
        idx = ranked_term["at"]
        return _build_reason_struct(
            features[idx],
            codes[idx],
            descriptions[idx],
            values[idx],
            weights[idx] * values[idx],
        )

    magnitudes = F.transform(
        values,
        lambda value, idx: F.struct(F.abs(weights[idx] * value), idx.alias("at")),
    )
    top_reasons = F.transform(
        F.slice(F.sort_array(magnitudes, asc=False), 1, top_n), build_term_reason
    )
    entity_reason = _build_reason_struct(
        F.lit("entity_risk"),
        F.lit(ENTITY_REASON),
        F.lit(REASON_DESCRIPTIONS[ENTITY_REASON]),
        risk,
        risk,
    )
    leading_reasons = F.filter(
        F.array(entity_reason), lambda _: risk > thresholds.notable_entity_risk
    )
    standardised = df.withColumn(
        "_values", F.array(*(term.standardised() for term in terms))
    )
    contributions = F.zip_with(weights, values, lambda weight, value: weight * value)
    reasons = F.slice(F.concat(leading_reasons, top_reasons), 1, top_n)
    return standardised.withColumns(
        {"contributions": contributions, "reasons": reasons}
    ).drop("_values")


def compute_mean_contributions(df: DataFrame, model: CardModel) -> DataFrame:
    """Rank features by their mean absolute contribution to the log-odds, in descending order."""
    importances = [
        F.struct(
            F.avg(F.abs(term.weight * term.standardised())).alias("importance"),
            F.lit(term.feature_no).alias("feature_no"),
            F.lit(term.feature).alias("feature"),
            F.lit(term.code).alias("reason_code"),
        )
        for term in model.terms
    ]
    aggregated = model.score(df).agg(
        F.sort_array(F.array(*importances), asc=False).alias("terms")
    )
    ranked = aggregated.select(F.posexplode("terms"))
    rank = (F.col("pos") + 1).alias("importance_rank")
    return ranked.select("col.feature", "col.importance", "col.reason_code", rank)


def build_rule_reason_codes(thresholds: RuleThresholds = RuleThresholds()) -> Column:
    """Build an array of reason codes for the rules a logged transaction matches, in priority order."""
    rules = {
        "amount_high": finite_or_default("amount") > thresholds.amount,
        "time_unusual": is_night("event_time"),
        "ip_proxy_detected": uses_proxy(),
        ENTITY_REASON: finite_or_default("entity_risk")
        > thresholds.notable_entity_risk,
        "card_not_present_risk": F.col("channel") == "card_not_present",
    }
    return get_matching_codes(rules)


def get_matching_codes(rules: Mapping[str, Column]) -> Column:
    """Return an array of the codes whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(condition, code) for code, condition in rules.items()))
    )


def build_entity_flags(
    anomaly_threshold: float | None, thresholds: RuleThresholds = RuleThresholds()
) -> dict[str, Column]:
    """Build non-null boolean flags for a transaction enriched with its entities' ``risk`` and ``fraud_rate``."""
    flags = {
        "device_fraud": F.col("device_info_fraud_rate") > thresholds.device_fraud_rate,
        "ip_fraud": F.col("id_23_fraud_rate") > thresholds.ip_fraud_rate,
        "email_fraud": F.col("p_emaildomain_fraud_rate") > thresholds.email_fraud_rate,
        "entity_risk_high": max_entity_risk() > thresholds.high_entity_risk,
        "entity_risk_very_high": max_entity_risk() > thresholds.very_high_entity_risk,
        "proxy_used": uses_proxy(),
        "time_unusual": is_night("event_time"),
        "pattern_anomaly": finite_or_default("anomaly_score")
        > F.lit(anomaly_threshold),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}


def uses_proxy() -> Column:
    return F.col("ip_proxy").eqNullSafe("1")


def _build_reason_struct(
    feature: Column,
    code: Column,
    description: Column,
    value: Column,
    contribution: Column,
) -> Column:
    return F.struct(
        feature.alias("feature"),
        code.alias("reason_code"),
        description.alias("description"),
        value.alias("feature_value"),
        contribution.alias("contribution"),
        F.when(contribution > 0, "increases").otherwise("decreases").alias("impact"),
    )
