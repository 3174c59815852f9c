"""Point-in-time entity risk, as a periodic refresh would have published it at each transaction's event time.

Full snapshots are never computed. An entity's totals change only when one of its labels becomes available, so its
history is a short list of versions, at most one per refresh regardless of its transaction volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, is_finite, safe_divide
from riskframe.functions.temporal import (
    EPOCH,
    timestamp_ntz_literal,
    epoch_micros,
    seconds,
)
from riskframe.operators.entities import ENTITY_COLUMNS, LOG_ENTITIES, RiskFormula
from riskframe.operators.rows import LABEL, labelled
from riskframe.sources.workspace import materialize

REPLAY_INPUTS = (
    "event_time",
    "logged_at",
    LABEL,
    "model_score",
    "anomaly_score",
    *LOG_ENTITIES.values(),
)


@dataclass(frozen=True)
class RefreshSchedule:
    """Epoch-aligned risk refreshes every ``period_s``. A label is available ``label_delay_s`` after it was logged."""

    period_s: int = 900
    label_delay_s: int = 86_400

    def last_refresh(self, micros: Column) -> Column:
        """Return the index of the latest refresh at or before a timestamp in epoch microseconds."""
        period = F.lit(self.period_s * 1_000_000)
        return F.call_function("div", micros - F.pmod(micros, period), period)


def replay_entity_risk(
    log_df: DataFrame,
    schedule: RefreshSchedule = RefreshSchedule(),
    formula: RiskFormula = RiskFormula(),
) -> DataFrame:
    """Compute ``refreshed_at`` and ``entity_risk`` for each scored transaction in a materialized, deduplicated log."""
    scored_df = log_df.filter(is_finite("model_score"))
    transactions_df = scored_df.withColumn(
        "refresh", schedule.last_refresh(epoch_micros("event_time"))
    )
    lookups_df = transactions_df.select(
        "txn_id", "refresh", _explode_entities()
    ).filter("entity_id != ''")
    versions_df = materialize(
        _build_entity_versions(log_df, lookups_df, schedule, formula)
    )

    anomaly_norm = formula.anomaly_norm(F.col("average"), F.col("low"), F.col("high"))
    with_bounds_df = versions_df.filter("is_asked").join(
        _compute_min_max_per_refresh(versions_df), ["entity_type", "refresh"], "left"
    )
    risks_df = with_bounds_df.select(
        *ENTITY_COLUMNS,
        "refresh",
        formula.risk(F.col("fraud_rate"), anomaly_norm).alias("risk"),
    )
    max_risk_df = (
        lookups_df.join(risks_df, [*ENTITY_COLUMNS, "refresh"])
        .groupBy("txn_id")
        .agg(F.max("risk").alias("entity_risk"))
    )
    refreshed_at = timestamp_ntz_literal(EPOCH) + F.col("refresh") * seconds(
        schedule.period_s
    )
    timestamped_df = transactions_df.select(
        "txn_id", LABEL, "model_score", refreshed_at.alias("refreshed_at")
    )
    return timestamped_df.join(max_risk_df, "txn_id", "left").fillna(
        0.0, ["entity_risk"]
    )


def _explode_entities() -> Column:
    entities = (
        F.struct(
            F.lit(entity_type).alias(ENTITY_COLUMNS[0]),
            F.col(name).alias(ENTITY_COLUMNS[1]),
        )
        for entity_type, name in LOG_ENTITIES.items()
    )
    return F.inline(F.array(*entities))


def _build_entity_versions(
    log_df: DataFrame,
    lookups_df: DataFrame,
    schedule: RefreshSchedule,
    formula: RiskFormula,
) -> DataFrame:
    """Build versioned statistics for entities with at least ``formula.min_transactions`` available labels.

    A version starts at each ``refresh`` where the entity changes or is looked up; ``until`` is the start of the next.
    """
    available_at_micros = (
        epoch_micros(F.greatest("event_time", "logged_at"))
        + schedule.label_delay_s * 1_000_000
    )
    labels_df = labelled(log_df).select(
        (schedule.last_refresh(available_at_micros - 1) + 1).alias("refresh"),
        LABEL,
        finite_or_default("anomaly_score").alias("anomaly"),
        _explode_entities(),
    )
    events_df = labels_df.filter("entity_id IS NOT NULL").unionByName(
        lookups_df.drop("txn_id"), allowMissingColumns=True
    )
    aggregates = {
        "n": F.count(LABEL),
        "frauds": F.sum(LABEL),
        "n_anomalies": F.count("anomaly"),
        "anomaly": F.sum("anomaly"),
    }
    increments_df = events_df.groupBy(*ENTITY_COLUMNS, "refresh").agg(
        F.bool_or(F.isnull(LABEL)).alias("is_asked"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    entity_window = Window.partitionBy(*ENTITY_COLUMNS).orderBy("refresh")
    window_columns = {name: F.sum(name).over(entity_window) for name in aggregates} | {
        "until": F.lead("refresh").over(entity_window)
    }
    eligible_df = increments_df.withColumns(window_columns).filter(
        F.col("n") >= formula.min_transactions
    )
    metrics = [
        safe_divide("frauds", "n").alias("fraud_rate"),
        safe_divide("anomaly", "n_anomalies").alias("average"),
    ]
    return eligible_df.select(*ENTITY_COLUMNS, "refresh", "until", "is_asked", *metrics)


def _compute_min_max_per_refresh(versions_df: DataFrame) -> DataFrame:
    """Return the min (``low``) and max (``high``) of the active versions' averages per entity type and queried refresh.

    As in a segment tree, a version's validity interval is covered by a few aligned blocks whose lengths are powers of
    two. Min and max are aggregated per block, and each refresh joins to the one block per level that contains it. The
    cost per version is therefore logarithmic in its interval length, and the join size is bounded by the time range.
    """
    min_refresh, max_refresh = (
        bound or 0
        for bound in versions_df.agg(F.min("refresh"), F.max("refresh")).first()
    )
    levels_expr = (
        f"explode(sequence(0, {(max_refresh - min_refresh + 1).bit_length()})) AS level"
    )
    min_max_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]

    by_interval = versions_df.groupBy(
        "entity_type",
        "refresh",
        F.coalesce("until", F.lit(max_refresh + 1)).alias("until"),
    )
    intervals_df = by_interval.agg(
        F.min("average").alias("low"), F.max("average").alias("high")
    ).selectExpr("*", levels_expr)
    block_ranges_df = intervals_df.selectExpr(
        "*",
        f"shiftright(refresh - {min_refresh} - 1, level) + 1 AS head",
        f"shiftright(until - {min_refresh}, level) - 1 AS tail",
    )
    boundary_blocks_df = block_ranges_df.filter("head <= tail").withColumn(
        "block", F.explode(F.array("head", "tail"))
    )
    blocks_df = boundary_blocks_df.groupBy("entity_type", "level", "block").agg(
        *min_max_aggs
    )

    lookups_df = (
        versions_df.filter("is_asked")
        .select("entity_type", "refresh")
        .distinct()
        .selectExpr("*", levels_expr)
    )
    lookup_blocks_df = lookups_df.withColumn(
        "block", F.expr(f"shiftright(refresh - {min_refresh}, level)")
    )
    return (
        lookup_blocks_df.join(blocks_df, ["entity_type", "level", "block"])
        .groupBy("entity_type", "refresh")
        .agg(*min_max_aggs)
    )
