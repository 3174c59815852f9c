"""Entity risk: fraud history and anomaly scores per device, card, email domain and other entity types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, safe_divide
from riskframe.functions.text import category
from riskframe.operators.quantiles import QUARTILES, compute_exact_quantiles
from riskframe.operators.rows import LABEL, labelled, tagged_union

# Entity type -> ID column, for wide transactions and for requests or the score log, respectively.
WIDE_ENTITIES = {
    name: name
    for name in (
        "id_23",
        "device_info",
        "id_30",
        "id_31",
        "id_33",
        "p_emaildomain",
        "card1",
    )
}
LOG_ENTITIES = {
    "device_info": "device_id",
    "id_23": "ip_proxy",
    "p_emaildomain": "email_domain",
}

ENTITY_COLUMNS = ["entity_type", "entity_id"]
_HISTORY_COLUMNS = [*ENTITY_COLUMNS, "transaction_count", "fraud_count", "fraud_rate"]


@dataclass(frozen=True)
class RiskFormula:
    """Minimum transaction count per entity and the weights for combining its fraud rate and anomaly score."""

    min_transactions: int = 2
    fraud_weight: float = 0.6
    anomaly_weight: float = 0.4
    range_epsilon: float = 1e-8

    def anomaly_norm(self, avg_anomaly: Column, low: Column, high: Column) -> Column:
        """Min-max scale a mean anomaly score to the range of its entity type, returning 0 if it is null."""
        return F.coalesce(
            (avg_anomaly - low) / (high - low + self.range_epsilon), F.lit(0.0)
        )

    def risk(self, fraud_rate: Column, anomaly_norm: Column) -> Column:
        return self.fraud_weight * fraud_rate + self.anomaly_weight * anomaly_norm


def aggregate_by_entity(
    df: DataFrame,
    entities: Mapping[str, str],
    measures: Sequence[str] = (),
    include_missing: bool = False,
) -> DataFrame:
    """Aggregate labelled rows per entity into counts, a fraud rate and the ``avg_`` and ``max_`` of each measure.

    All entity types share one aggregation. Partial aggregation runs before the shuffle, so high-volume entities do
    not cause skew. Supports both batch and streaming input.
    """
    entity_structs = [
        F.struct(
            F.lit(entity_type).alias("entity_type"),
            (
                category(column) if include_missing else F.col(column).cast("string")
            ).alias("entity_id"),
        )
        for entity_type, column in entities.items()
    ]
    exploded = labelled(df).select(
        LABEL,
        *(finite_or_default(name).alias(name) for name in measures),
        F.inline(F.array(*entity_structs)),
    )
    totals = (
        exploded.filter(F.col("entity_id").isNotNull())
        .groupBy(*ENTITY_COLUMNS)
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(LABEL).alias("fraud_count"),
            *(F.avg(name).alias(f"avg_{name}") for name in measures),
            *(F.max(name).alias(f"max_{name}") for name in measures),
        )
    )
    return totals.withColumn(
        "fraud_rate", F.col("fraud_count") / F.col("transaction_count")
    )


def fraud_rate_risk(
    totals: DataFrame, formula: RiskFormula = RiskFormula()
) -> DataFrame:
    """Use the fraud rate as the risk score, for when no anomaly model is available."""
    return _filter_min_transactions(totals, formula).select(
        *_HISTORY_COLUMNS, F.col("fraud_rate").alias("risk_score")
    )


def blended_risk(totals: DataFrame, formula: RiskFormula = RiskFormula()) -> DataFrame:
    """Compute risk from the fraud rate and the mean anomaly score, which is scaled to [0, 1] per entity type.

    ``totals`` is read twice, so it should be materialized.
    """
    eligible = _filter_min_transactions(totals, formula)
    avg_anomaly = F.col("avg_anomaly_score")
    bounds = eligible.groupBy("entity_type").agg(
        F.min(avg_anomaly).alias("_low"), F.max(avg_anomaly).alias("_high")
    )
    norm = formula.anomaly_norm(avg_anomaly, F.col("_low"), F.col("_high"))
    risk = formula.risk(F.col("fraud_rate"), norm)
    # Safe to broadcast: one row per configured entity type.
    return eligible.join(F.broadcast(bounds), "entity_type").select(
        *_HISTORY_COLUMNS,
        avg_anomaly,
        "max_anomaly_score",
        norm.alias("anomaly_norm"),
        risk.alias("risk_score"),
    )


def with_rescaled_fraud_rate(totals: DataFrame) -> DataFrame:
    """Add ``risk_score``, the fraud rate min-max scaled to [0, 1] across all entities."""
    bounds = totals.agg(F.array(F.min("fraud_rate"), F.max("fraud_rate"))).scalar()
    return totals.withColumn(
        "risk_score",
        safe_divide(F.col("fraud_rate") - bounds[0], bounds[1] - bounds[0], 0.0),
    )


def risk_distribution(store: DataFrame, high_risk_threshold: float = 0.5) -> DataFrame:
    """Compute the min, max and exact quartiles of risk and the high-risk count, per entity type and overall."""
    scores = store.select("entity_type", "risk_score")
    scopes = {"type": scores, "all": scores.withColumn("entity_type", F.lit(""))}
    risks = tagged_union("scope", scopes)
    keys = ["scope", "entity_type"]
    stats = risks.groupBy(*keys).agg(
        F.count("*").alias("n_entities"),
        F.min("risk_score").alias("minimum"),
        F.max("risk_score").alias("maximum"),
        F.count_if(F.col("risk_score") > high_risk_threshold).alias("n_high_risk"),
    )
    summary = stats.join(
        compute_exact_quantiles(risks, keys, "risk_score", QUARTILES), keys, "left"
    )
    return summary.select(
        *keys, "n_entities", "minimum", *QUARTILES, "maximum", "n_high_risk"
    )


def top_risk_entities(store: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-risk entities per type. Spark applies the limit per partition before shuffling."""
    window = Window.partitionBy("entity_type").orderBy(
        F.desc("risk_score"), "entity_key"
    )
    return store.withColumn("risk_rank", F.row_number().over(window)).filter(
        F.col("risk_rank") <= top_n
    )


def _filter_min_transactions(totals: DataFrame, formula: RiskFormula) -> DataFrame:
    return totals.filter(F.col("transaction_count") >= formula.min_transactions)
