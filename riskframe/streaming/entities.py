"""Streaming job that refreshes entity risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.text import entity_key
from riskframe.operators.entities import (
    ENTITY_COLUMNS,
    LOG_ENTITIES,
    RiskFormula,
    blended_risk,
    aggregate_by_entity,
)
from riskframe.operators.entity_store import KEY_COL
from riskframe.operators.rows import LABEL, labelled
from riskframe.sources.sinks import AppendTable, KeyedTable
from riskframe.sources.workspace import resolve_output_folder
from riskframe.streaming.runner import (
    StreamOptions,
    computed_once,
    deduplicate_events,
    read_event_stream,
    run_foreach_batch,
)

EVERY_QUARTER_HOUR = StreamOptions(trigger_interval="15 minutes")


def stream_entity_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    formula: RiskFormula = RiskFormula(),
) -> DataFrame:
    """Merge new transactions into running totals per entity, and publish a full risk snapshot after each refresh.

    Totals are upserted, but risk is republished in full because one entity's new anomaly score can rescale all entities
    of its type. Refreshes once by default; pass ``EVERY_QUARTER_HOUR`` as ``options`` to keep it running.
    """
    output_path = resolve_output_folder(spark, "entity-refresh", out_dir)
    log_df = labelled(read_event_stream(spark, data_dir, "score_log", options))
    deduplicated_df = deduplicate_events(
        log_df, "txn_id", LABEL, "anomaly_score", *LOG_ENTITIES.values()
    )
    running_totals_df = aggregate_by_entity(
        deduplicated_df, LOG_ENTITIES, ["anomaly_score"]
    )
    totals_table = KeyedTable(
        spark, f"{output_path}/totals", running_totals_df.schema, ENTITY_COLUMNS
    )

    def compute_risk() -> DataFrame:
        return blended_risk(totals_table.read(), formula).select(
            entity_key(*ENTITY_COLUMNS).alias(KEY_COL), "*"
        )

    risk_table = AppendTable(spark, f"{output_path}/entity_risk", compute_risk().schema)

    @computed_once
    def refresh_risk(updated_totals_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(updated_totals_df, batch_id)
        risk_table.append(compute_risk(), batch_id)

    run_foreach_batch(running_totals_df, refresh_risk, output_path, options, "update")
    return risk_table.read_latest()
