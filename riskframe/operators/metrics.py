"""Operational metrics: per-prediction data points, summaries, five-minute time series and dashboard breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    finite_or_default,
    grid_floor,
    is_finite,
    safe_divide,
)
from riskframe.functions.policy import DECISIONS
from riskframe.functions.temporal import period_start, to_utc_ntz
from riskframe.functions.text import empty_to_null, series_name
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import SCORE, melt

SERIES_KEYS = ["metric_name", "series", "period_start"]
PERIOD_S = 300

# Metrics published for every prediction: metric name -> (source column, unit).
PREDICTION_METRICS = {
    "RiskScore": ("risk_score", "None"),
    "ModelScore": ("model_score", "None"),
    "EntityRisk": ("entity_risk", "None"),
    "Latency": ("latency_ms", "Milliseconds"),
}

_FEED_BUCKETS = 4096


def build_prediction_points(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into its metric points.

    The channel and, for DecisionCount, the decision appear both in ``dimensions`` and as columns for filtering.
    """

    def build_point(
        name: str, value: Column, unit: str, decision: Column | None = None
    ) -> Column:
        fields = {
            "metric_name": name,
            "metric_value": value,
            "unit": unit,
            "decision": F.lit(decision).cast("string"),
        }
        return F.struct(*(F.lit(field).alias(key) for key, field in fields.items()))

    points = [
        build_point(name, finite_or_default(column), unit)
        for name, (column, unit) in PREDICTION_METRICS.items()
    ]
    points.append(build_point("PredictionCount", F.lit(1.0), "Count"))
    points.append(
        build_point(
            "DecisionCount",
            F.when(F.col("decision").isNotNull(), 1.0),
            "Count",
            F.col("decision"),
        )
    )
    common_cols = [
        F.col("event_time").alias("point_time"),
        empty_to_null("channel").alias("channel"),
    ]
    exploded = transactions.select("txn_id", *common_cols, F.inline(F.array(*points)))
    columns = [
        "txn_id",
        "metric_name",
        "point_time",
        "metric_value",
        "unit",
        "channel",
        "decision",
    ]
    dimensions_col = dimensions(
        {"Channel": F.col("channel"), "Decision": F.col("decision")}
    )
    return exploded.filter(F.col("metric_value").isNotNull()).select(
        *columns, dimensions_col
    )


def dimensions(values: Mapping[str, Column]) -> Column:
    """Build the ``dimensions`` array of a metric point, omitting null values."""
    pairs = [
        F.when(value.isNull(), F.array()).otherwise(
            F.array(F.struct(F.lit(name).alias("name"), value.alias("value")))
        )
        for name, value in values.items()
    ]
    return F.concat(*pairs).alias("dimensions")


def to_metric_points(metrics: DataFrame, job: str) -> DataFrame:
    """Add the current timestamp and job dimension to ``(metric_name, metric_value, unit)`` rows, dropping null values."""
    return metrics.filter(F.col("metric_value").isNotNull()).select(
        "metric_name",
        to_utc_ntz(F.current_timestamp()).alias("point_time"),
        "metric_value",
        "unit",
        dimensions({"Job": F.lit(job)}),
    )


def summarize_predictions(log_df: DataFrame) -> DataFrame:
    """Return one nested row with the prediction count, score and latency statistics, and decision counts and rates."""
    probabilities = {"median": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles_df = compute_exact_quantiles(
        melt(log_df, ["risk_score", "latency_ms"]), ["feature"], "value", probabilities
    )
    quantiles = {row.feature: row.asDict() for row in quantiles_df.collect()}

    def build_stats_struct(name: str) -> Column:
        quantile_cols = [
            F.lit(quantiles.get(name, {}).get(key)).cast("double").alias(key)
            for key in probabilities
        ]
        return F.struct(
            F.avg(finite_or_default(name)).alias("mean"),
            *quantile_cols,
            F.stddev_pop(finite_or_default(name)).alias("std"),
        ).alias(name)

    counts = {
        decision: F.count_if(F.col("decision") == decision) for decision in DECISIONS
    }
    return log_df.agg(
        F.count("*").alias("total_predictions"),
        build_stats_struct("risk_score"),
        build_stats_struct("latency_ms"),
        F.struct(*(count.alias(name) for name, count in counts.items())).alias(
            "decisions"
        ),
        F.struct(
            *(
                safe_divide(count, F.count("*")).alias(name)
                for name, count in counts.items()
            )
        ).alias("decision_rates"),
    )


def summary_to_metrics(summary: DataFrame) -> DataFrame:
    """Unpivot the output of ``summarize_predictions`` into ``(metric_name, metric_value, unit)`` rows."""
    stat_names = ("mean", "median", "p95", "p99")
    metrics = [("TotalPredictions", F.col("total_predictions"), "Count")]
    metrics += [
        (f"RiskScore_{key.title()}", F.col(f"risk_score.{key}"), "None")
        for key in (*stat_names, "std")
    ]
    metrics += [
        (f"Latency_{key.title()}", F.col(f"latency_ms.{key}"), "Milliseconds")
        for key in stat_names
    ]
    metrics += [
        (f"{key.title()}Rate", 100 * F.col(f"decision_rates.{key}"), "Percent")
        for key in DECISIONS
    ]
    metric_structs = [
        F.struct(F.lit(name), value.cast("double"), F.lit(unit))
        for name, value, unit in metrics
    ]
    return summary.select(
        F.inline(F.array(*metric_structs)).alias("metric_name", "metric_value", "unit")
    )


def with_series(points: DataFrame) -> DataFrame:
    """Add a ``series`` name derived from each metric point's dimensions, independent of their order."""
    return points.withColumn("series", series_name("dimensions"))


def aggregate_metric_points(points: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """Compute the count, sum, mean, max and exact p95 and p99 of finite metric values per series and period."""
    valid_points = with_series(points.filter(is_finite("metric_value")))
    bucketed = valid_points.withColumn(
        "period_start", period_start("point_time", period_s)
    )
    stats = bucketed.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_points"),
        F.sum("metric_value").alias("total"),
        F.avg("metric_value").alias("mean"),
        F.max("metric_value").alias("maximum"),
    )
    percentiles = compute_exact_quantiles(
        bucketed, SERIES_KEYS, "metric_value", {"p95": 0.95, "p99": 0.99}
    )
    return stats.join(percentiles.drop("n_values"), SERIES_KEYS)


def compute_category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and percentage for each non-null value of each column. The denominator includes nulls."""
    values = melt(df, columns, "string").filter(F.col("value").isNotNull())
    counts = values.groupBy(
        F.col("feature").alias("dimension"), F.col("value").alias("category")
    ).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "pct", 100.0 * F.col("n_rows") / df.agg(F.count("*")).scalar()
    )


def compute_histogram(scores: DataFrame, category: Column, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram of scores in [0, 1] per non-null category, including empty bins."""
    bin_index = F.least(grid_floor(SCORE, n_bins), F.lit(n_bins - 1)).cast("int")
    valid_scores = scores.filter(F.col(SCORE).between(0.0, 1.0) & category.isNotNull())
    counts = valid_scores.groupBy(
        category.alias("category"), bin_index.alias("bin")
    ).count()
    by_category = counts.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    n_rows = F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0))
    return by_category.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    ).select(
        "category",
        "bin",
        (F.col("bin") / n_bins).alias("bin_start"),
        n_rows.alias("n_rows"),
        (n_rows / F.col("total")).alias("share"),
    )


def get_latest_transactions(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` distinct transactions with a 1-based ``feed_rank``.

    Deduplicating the whole log would require a full shuffle. Duplicates share a hash bucket, so if ``limit`` buckets
    have an event at or after a cutoff, at least ``limit`` distinct transactions do too. Older rows can therefore be
    filtered out during the scan.
    """
    bucket = F.pmod(F.xxhash64("txn_id"), F.lit(max(_FEED_BUCKETS, 4 * limit)))
    bucket_max_times = (
        log_df.groupBy(bucket)
        .agg(F.max("event_time").alias("end"))
        .orderBy(F.desc("end"))
        .limit(limit)
    )
    cutoff = bucket_max_times.agg(
        F.when(F.count("*") == limit, F.min("end")).cast("string")
    ).first()[0]
    if cutoff is not None:
        log_df = log_df.filter(
            F.col("event_time") >= F.lit(cutoff).cast("timestamp_ntz")
        )
    sort_cols = ["event_time", "txn_id"]
    latest = log_df.distinct().orderBy(*map(F.desc, sort_cols)).limit(limit)
    record = F.struct(
        *sort_cols, *(name for name in log_df.columns if name not in sort_cols)
    )
    feed = latest.agg(
        F.sort_array(F.collect_list(record), asc=False).alias("feed")
    ).select(F.posexplode("feed"))
    return feed.select((F.col("pos") + 1).alias("feed_rank"), "col.*")
