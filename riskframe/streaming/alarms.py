"""Streaming jobs that raise alarms on model predictions and service metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.policy import BLOCK
from riskframe.operators.alarms import SERVICE_RULES, STARTED, AlarmRule, Alarms
from riskframe.operators.lookup import semi_join_keys
from riskframe.operators.metrics import with_series
from riskframe.operators.rows import get_latest_by_key
from riskframe.sources.history import History, overlaps, get_affected_time_ranges
from riskframe.sources.sinks import BATCH, KeyedTable
from riskframe.sources.workspace import cached, resolve_output_folder
from riskframe.streaming.runner import (
    StreamOptions,
    read_event_stream,
    run_foreach_batch,
)

WITHDRAWN = "withdrawn"

# Model alarm rules for latency (milliseconds), risk score and block rate (percentage of decisions).
MODEL_RULES = {
    "HighLatency": AlarmRule("p95", 200, periods=3, period_s=300),
    "HighRiskScore": AlarmRule("mean", 0.5, periods=3, period_s=600),
    "HighBlockRate": AlarmRule("mean", 10, periods=2, period_s=600),
}


def stream_model_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rules: Mapping[str, AlarmRule] = MODEL_RULES,
) -> DataFrame:
    """Maintain the latency, risk and block-rate alarm states, and write a notification when an alarm starts."""
    metrics_by_alarm = {
        "HighLatency": F.col("latency_ms"),
        "HighRiskScore": F.col("risk_score"),
        "HighBlockRate": F.when(F.col("decision") == BLOCK, 100.0).otherwise(0.0),
    }
    metric_structs = [
        F.struct(F.lit(alarm).alias("alarm"), value.alias("metric_value"))
        for alarm, value in metrics_by_alarm.items()
    ]
    log_df = read_event_stream(spark, data_dir, "score_log", options)
    metrics_df = log_df.select(
        F.col("event_time").alias("point_time"), F.inline(F.array(*metric_structs))
    )
    return monitor_alarms(
        metrics_df,
        Alarms(rules, series=["alarm"]),
        resolve_output_folder(spark, "model-alarms", out_dir),
        options,
    )


def stream_service_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rules: Mapping[str, AlarmRule] = SERVICE_RULES,
) -> DataFrame:
    """Maintain the error, throttle and duration alarm states from metric points, and notify when an alarm starts."""
    metrics_df = with_series(
        read_event_stream(spark, data_dir, "metric_points", options)
    )
    return monitor_alarms(
        metrics_df,
        Alarms(rules),
        resolve_output_folder(spark, "service-alarm-stream", out_dir),
        options,
    )


def monitor_alarms(
    metrics_df: DataFrame, alarms: Alarms, out_dir: str, options: StreamOptions
) -> DataFrame:
    """Maintain the ``alarm_states`` and ``notifications`` tables for a metric stream, and return the states.

    Exact percentiles cannot be merged, so each micro-batch stores its partial aggregates in ``tallies``. For each
    series in the batch, the batch's periods and any later periods whose consecutive-breach counts depend on them are
    then recomputed from all their partial aggregates. If late data invalidates an alarm start, a ``withdrawn``
    notification is emitted.
    """
    spark = metrics_df.sparkSession
    key_cols = [*alarms.series, "period_start"]
    aggregates_table = History(
        spark, f"{out_dir}/tallies", alarms.tally(metrics_df).schema, "tick"
    )
    empty_states_df = alarms.states(aggregates_table.read([]))
    states_table = KeyedTable(
        spark, f"{out_dir}/alarm_states", empty_states_df.schema, key_cols
    )
    notifications_table = History(
        spark,
        f"{out_dir}/notifications",
        alarms.notifications(empty_states_df).schema,
        "period_start",
    )
    lookback_s = alarms.cycle_s * alarms.longest_run

    def evaluate_alarms(batch_df: DataFrame, batch_id: int) -> None:
        new_aggregates_df = aggregates_table.read(
            [aggregates_table.append(alarms.tally(batch_df), batch_id)]
        )
        if not (
            affected_ranges := get_affected_time_ranges(
                new_aggregates_df, "tick", alarms.cycle_s, after_s=lookback_s
            )
        ):
            return

        def filter_affected_series(df: DataFrame) -> DataFrame:
            return semi_join_keys(
                df, new_aggregates_df.select(*alarms.series).distinct()
            )

        history_df = aggregates_table.within(
            [
                (start - timedelta(seconds=lookback_s), end)
                for start, end in affected_ranges
            ]
        )
        is_affected = overlaps(affected_ranges, "period_start")
        is_start = F.col("event") == STARTED
        with cached(
            alarms.states(filter_affected_series(history_df))
        ) as updated_states_df:
            states_table.upsert(updated_states_df.filter(is_affected), batch_id)
            starts_df = alarms.notifications(updated_states_df).filter(
                is_affected & is_start
            )
            existing_starts_df = get_latest_by_key(
                filter_affected_series(notifications_table.within(affected_ranges)),
                key_cols,
                [BATCH],
            ).filter(is_start)
            withdrawn_df = (
                existing_starts_df.join(starts_df, key_cols, "left_anti")
                .drop(BATCH)
                .withColumn("event", F.lit(WITHDRAWN))
            )
            notifications_table.append(
                starts_df.join(existing_starts_df, key_cols, "left_anti").unionByName(
                    withdrawn_df
                ),
                batch_id,
            )

    run_foreach_batch(metrics_df, evaluate_alarms, out_dir, options)
    return states_table.read()
