"""Streaming jobs that monitor the scoring service: metrics, percentiles and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, is_finite
from riskframe.functions.policy import DECISIONS
from riskframe.functions.text import null_to_empty
from riskframe.operators.drift import Baseline, DriftLimits, score_bins
from riskframe.operators.metrics import PREDICTION_METRICS
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import resolve_output_folder
from riskframe.streaming.runner import (
    StreamOptions,
    event_window,
    upsert_aggregates,
    read_event_stream,
    with_window_start,
)

_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_PERCENTILE_ACCURACY = 2000


def stream_channel_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate decision counts, mean scores and mean latency per channel in five-minute windows."""
    score_log = read_event_stream(spark, data_dir, "score_log", options)
    metrics = score_log.groupBy(
        event_window("5 minutes"), null_to_empty("channel").alias("channel")
    ).agg(
        F.count("*").alias("prediction_count"),
        *(
            F.count_if(F.col("decision") == decision).alias(f"{decision}_count")
            for decision in DECISIONS
        ),
        *(
            F.avg(finite_or_default(column)).alias(f"avg_{column}")
            for column, _ in PREDICTION_METRICS.values()
        ),
    )
    folder = resolve_output_folder(spark, "channel-metrics", out_dir)
    return upsert_aggregates(
        with_window_start(metrics),
        ["window_start", "channel"],
        folder,
        "channel_metrics",
        options,
    )


def stream_latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Estimate latency and risk score percentiles in five-minute windows, using sketches to keep state small."""
    metric_entries = F.explode(
        F.create_map(
            F.lit("latency_ms"), "latency_ms", F.lit("risk_score"), "risk_score"
        )
    )
    score_log = read_event_stream(spark, data_dir, "score_log", options)
    values = score_log.select("*", metric_entries.alias("metric", "value")).filter(
        is_finite("value")
    )
    sketch = F.percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = values.groupBy(event_window("5 minutes"), "metric").agg(
        F.count("*").alias("n_values"),
        *(sketch[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )
    folder = resolve_output_folder(spark, "latency-percentiles", out_dir)
    return upsert_aggregates(
        with_window_start(percentiles),
        ["window_start", "metric"],
        folder,
        "percentiles",
        options,
    )


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    limits: DriftLimits = DriftLimits(),
) -> DataFrame:
    """Compute the hourly population stability index (PSI) against the validation baseline."""
    baseline = Baseline.of(read_table(spark, data_dir, "baseline_scores"))
    hourly_bins = score_bins(
        read_event_stream(spark, data_dir, "score_log", options),
        [event_window("1 hour")],
    )
    hourly_psi = with_window_start(hourly_bins).select(
        "window_start", "n_rows", baseline.psi().alias("psi")
    )
    hourly_drift = hourly_psi.withColumn("psi_status", limits.status("psi"))
    folder = resolve_output_folder(spark, "hourly-drift", out_dir)
    return upsert_aggregates(
        hourly_drift, ["window_start"], folder, "hourly_drift", options
    )
