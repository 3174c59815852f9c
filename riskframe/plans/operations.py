"""Jobs for the operations dashboard: metrics, alarms, latency and the live feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import exceeds
from riskframe.functions.text import mapped, null_to_empty
from riskframe.operators import metrics
from riskframe.operators.alarms import SERVICE_RULES, AlarmRule, Alarms
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import LABEL, tagged_union, deduplicate_transactions
from riskframe.sources.history import History, get_affected_time_ranges
from riskframe.sources.schemas import TABLE_SCHEMAS
from riskframe.sources.sinks import AppendTable
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    materialize_summary,
    collect_records,
    write_report,
    write_table,
)

# Maximum allowed latency in milliseconds, by percentile.
LATENCY_TARGETS = {50: 40.0, 95: 150.0, 99: 200.0}

_HOUR_S = 3600


def publish_metrics(metrics_df: DataFrame, path: str, job: str) -> None:
    """Append ``(metric_name, metric_value, unit)`` rows to a metric points table with the current timestamp."""
    AppendTable(metrics_df.sparkSession, path, TABLE_SCHEMAS["metric_points"]).append(
        metrics.to_metric_points(metrics_df, job).coalesce(1)
    )


def publish_prediction_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append each transaction's metric points to the monitoring table."""
    metric_columns = [column for column, _ in metrics.PREDICTION_METRICS.values()]
    score_log = deduplicate_transactions(
        read_table(spark, data_dir, "score_log"),
        "event_time",
        "channel",
        "decision",
        *metric_columns,
    )
    path = f"{resolve_output_folder(spark, 'prediction-metrics', out_dir)}/prediction_metrics"
    points_table = History(
        spark, path, metrics.build_prediction_points(score_log).schema, "point_time"
    )
    if points_table.batches():
        # Every published transaction has exactly one PredictionCount point, on its event date.
        published = points_table.within(
            get_affected_time_ranges(score_log, "event_time", _HOUR_S)
        )
        score_log = score_log.join(
            published.filter("metric_name = 'PredictionCount'"), "txn_id", "left_anti"
        )
    points_table.append(metrics.build_prediction_points(score_log))
    return points_table.read().drop("dimensions")


def publish_performance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the scores, latency and decisions of all predictions as a JSON report and as metrics."""
    summary = materialize_summary(
        metrics.summarize_predictions(read_table(spark, data_dir, "score_log"))
    )
    folder = resolve_output_folder(spark, "performance-summary", out_dir)
    write_report(spark, folder, "performance", collect_records(summary)[0])
    metrics_df = metrics.summary_to_metrics(summary)
    publish_metrics(metrics_df, f"{folder}/metrics", "performance_summary")
    return metrics_df


def service_metric_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate raw metric points into five-minute time series and write the result."""
    series = metrics.aggregate_metric_points(
        read_table(spark, data_dir, "metric_points")
    )
    return write_table(
        series, f"{resolve_output_folder(spark, 'metric-series', out_dir)}/series"
    )


def service_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Mapping[str, AlarmRule] = SERVICE_RULES,
) -> DataFrame:
    """Evaluate the error, throttle and duration alarms, and write their states and state-change notifications."""
    alarms = Alarms(rules)
    folder = resolve_output_folder(spark, "service-alarms", out_dir)
    period_aggregates = materialize(
        alarms.tally(metrics.with_series(read_table(spark, data_dir, "metric_points")))
    )
    states = write_table(alarms.states(period_aggregates), f"{folder}/alarm_states")
    alarms.notifications(states).write.parquet(f"{folder}/notifications")
    return states


def latency_targets(
    spark: SparkSession, data_dir: str, targets: Mapping[int, float] = LATENCY_TARGETS
) -> DataFrame:
    """Compute exact daily latency percentiles per channel and check them against the service targets."""
    score_log = read_table(spark, data_dir, "score_log").withColumns(
        {
            "event_date": F.col("event_time").cast("date"),
            "channel": null_to_empty("channel"),
        }
    )
    quantiles = {f"p{percentile}_ms": percentile / 100 for percentile in targets}
    latencies = compute_exact_quantiles(
        score_log, ["event_date", "channel"], "latency_ms", quantiles
    )
    exceeds_any_target = reduce(or_, map(exceeds, quantiles, targets.values()))
    return latencies.withColumnRenamed("n_values", "n_rows").withColumn(
        "meets_targets", ~exceeds_any_target
    )


def recent_transactions(
    spark: SparkSession, data_dir: str, max_rows: int = 50, display_limit: int = 20
) -> DataFrame:
    """Return the latest scored transactions for the live feed."""
    columns = (
        "txn_id",
        "event_time",
        "customer_id",
        "channel",
        "amount",
        "risk_score",
        "decision",
    )
    feed = metrics.get_latest_transactions(
        read_table(spark, data_dir, "score_log").select(*columns), max_rows
    )
    return feed.select(
        "feed_rank", (F.col("feed_rank") <= display_limit).alias("shown"), *columns
    )


def channel_decision_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic breakdown by channel and by decision."""
    return metrics.compute_category_shares(
        read_table(spark, data_dir, "score_log"), ["channel", "decision"]
    )


def score_histogram(
    spark: SparkSession, data_dir: str, decision_bins: int = 20, class_bins: int = 50
) -> DataFrame:
    """Compute risk score histograms by decision and by true class."""
    score_log = read_table(spark, data_dir, "score_log")
    histograms = {
        "decision": metrics.compute_histogram(
            score_log, F.col("decision"), decision_bins
        ),
        "class": metrics.compute_histogram(
            score_log, mapped(LABEL, {1: "fraud", 0: "legit"}), class_bins
        ),
    }
    return tagged_union("dimension", histograms)
