"""Rules that compare a transaction with its customer's or device's own history.

A payment gateway can appear as a single customer and device with a large share of the transactions. To handle this key
skew, each rule windows over time slices instead of a key's full history, and carries forward aggregates of prior slices.

The rules take one row per transaction and return the same rows with additional columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions.numeric import exceeds, finite_or_default, safe_divide
from riskframe.operators.rows import LABEL, labelled
from riskframe.operators.slices import Slices

TIME_COL = "event_time"

# Flags used by backtests and explanations.
HISTORY_FLAGS = ("amount_very_high", "amount_high", "velocity_high", "device_new")


def build_time_slices(txns_df: DataFrame, key: str) -> Slices:
    """Build time slices of each customer's or device's history from the raw transaction log."""
    return Slices.draw(txns_df, [key], TIME_COL)


def with_velocity(
    df: DataFrame, slices: Slices, window_s: int = 3600, limit: int = 10
) -> DataFrame:
    """Add ``txns_last_hour``, which includes both window bounds and tied timestamps, and ``velocity_high``.

    Each transaction adds +1 to a running total at its event time and -1 just after its window expires. This is linear
    in the row count, whereas a sliding window frame recounts a high-volume customer's whole hour for every row.
    """
    expiry = F.col(TIME_COL) + F.expr(f"INTERVAL '{window_s}.000001' SECOND")
    deltas_df = df.withColumn("_step", F.explode(F.lit([1, -1])))
    events_df = deltas_df.withColumn(
        TIME_COL, F.when(F.col("_step") == 1, F.col(TIME_COL)).otherwise(expiry)
    )
    txn_count = F.col("_step_running")
    counts_df = slices.running_totals(slices.assign(events_df), ["_step"]).filter(
        "_step = 1"
    )
    return counts_df.select(
        *df.columns,
        txn_count.alias("txns_last_hour"),
        (txn_count > limit).alias("velocity_high"),
    )


def with_amount_deviation(
    df: DataFrame, slices: Slices, high_z: float = 2.0, very_high_z: float = 3.0
) -> DataFrame:
    """Add the count, mean and standard deviation of prior finite amounts, and flag amounts with high z-scores."""
    sliced_df = slices.assign(df).withColumn("_amount", finite_or_default("amount"))
    agg_exprs = {
        "_n": F.count("_amount"),
        "_sum": F.sum("_amount"),
        "_variance": F.var_pop("_amount"),
        "_low": F.min("_amount"),
        "_high": F.max("_amount"),
    }
    # Increase in the sum of squared deviations (M2) from merging a group of amounts with the prior ones, using Chan,
    # Golub and LeVeque's pairwise update. Unlike a raw sum of squares, it stays precise for large, similar amounts.
    n = F.col("_n")
    n_before = F.coalesce("_n_before", F.lit(0))
    mean_delta = safe_divide("_sum", n) - safe_divide("_sum_before", n_before)
    between_group_m2 = mean_delta * mean_delta * n * safe_divide(n_before, n + n_before)
    m2_increment = F.coalesce(F.col("_variance") * n, F.lit(0.0)) + F.coalesce(
        between_group_m2, F.lit(0.0)
    )

    summary_df = slices.summarise(
        sliced_df, *(expr.alias(name) for name, expr in agg_exprs.items())
    ).withColumns(
        {
            "_n_before": F.sum("_n").over(slices.earlier()),
            "_sum_before": F.sum("_sum").over(slices.earlier()),
        }
    )
    prior_slice_stats = {
        "_n_before": F.col("_n_before"),
        "_sum_before": F.col("_sum_before"),
        "_squares_before": F.sum(m2_increment).over(slices.earlier()),
        "_low_before": F.min("_low").over(slices.earlier()),
        "_high_before": F.max("_high").over(slices.earlier()),
    }
    prior_rows_window = _in_order(slices).rowsBetween(Window.unboundedPreceding, -1)
    history_df = slices.carry(sliced_df, summary_df, prior_slice_stats).withColumns(
        {name: expr.over(prior_rows_window) for name, expr in agg_exprs.items()}
    )

    n_prior = n + n_before
    prior_min = F.least("_low", "_low_before")
    all_equal = prior_min == F.greatest("_high", "_high_before")
    prior_sum = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_sum_before", F.lit(0.0))
    prior_m2 = F.coalesce("_squares_before", F.lit(0.0)) + m2_increment
    stats_df = history_df.select(
        *df.columns,
        n_prior.alias("n_prior"),
        F.when(all_equal, prior_min)
        .otherwise(safe_divide(prior_sum, n_prior))
        .alias("prior_mean"),
        F.when(all_equal, 0.0)
        .otherwise(F.sqrt(safe_divide(prior_m2, n_prior)))
        .alias("prior_std"),
    )
    z_score = safe_divide(
        finite_or_default("amount") - F.col("prior_mean"), "prior_std"
    )
    return stats_df.withColumns(
        {
            "amount_high": exceeds(z_score, high_z),
            "amount_very_high": exceeds(z_score, very_high_z),
        }
    )


def with_first_seen(df: DataFrame, slices: Slices) -> DataFrame:
    """Add ``first_seen_at`` and ``device_new``, which is true on the first transaction of each key."""
    sliced_df = slices.assign(df)
    summary_df = slices.summarise(sliced_df, F.min(TIME_COL).alias("_start"))
    history_df = slices.carry(
        sliced_df, summary_df, {"_seen_before": F.min("_start").over(slices.earlier())}
    )
    is_first_in_slice = F.row_number().over(_in_order(slices)) == 1
    return history_df.select(
        *df.columns,
        F.coalesce("_seen_before", F.min(TIME_COL).over(_in_order(slices))).alias(
            "first_seen_at"
        ),
        (is_first_in_slice & F.col("_seen_before").isNull()).alias("device_new"),
    )


def with_unusual_hour(
    df: DataFrame, slices: Slices, min_history: int = 20, rare_pct: int = 1
) -> DataFrame:
    """Add prior transaction counts, overall and for the same hour of day, and flag rarely used hours."""
    sliced_df = slices.assign(df).withColumn("hour_of_day", F.hour(TIME_COL))
    hourly_df = slices.summarise(
        sliced_df, F.count("*").alias("_n"), subgroup=["hour_of_day"]
    )
    prior_slice_counts = {
        "_before": F.sum("_n").over(slices.earlier()),
        "_before_same_hour": F.sum("_n").over(slices.earlier("hour_of_day")),
    }

    def count_prior(offset_col: str, *subgroup: str) -> Column:
        return (
            F.coalesce(offset_col, F.lit(0))
            + F.row_number().over(_in_order(slices, *subgroup))
            - 1
        )

    counts_df = slices.carry(
        sliced_df, hourly_df, prior_slice_counts, subgroup=["hour_of_day"]
    ).select(
        *df.columns,
        "hour_of_day",
        count_prior("_before").alias("n_prior"),
        count_prior("_before_same_hour", "hour_of_day").alias("n_prior_same_hour"),
    )
    is_rare = 100 * F.col("n_prior_same_hour") < rare_pct * F.col("n_prior")
    return counts_df.withColumn(
        "time_pattern_anomaly", (F.col("n_prior") >= min_history) & is_rare
    )


def with_gap_anomaly(df: DataFrame, slices: Slices, limit: float = 3.0) -> DataFrame:
    """Add ``gap_s`` since the previous transaction, and flag per-key outliers by the z-score of the log gap."""
    sliced_df = slices.assign(df)
    summary_df = slices.summarise(sliced_df, F.max(TIME_COL).alias("_end"))
    history_df = slices.carry(
        sliced_df, summary_df, {"_previous": F.max("_end").over(slices.earlier())}
    )
    gap = F.col(TIME_COL) - F.coalesce(
        F.lag(TIME_COL).over(_in_order(slices)), "_previous"
    )
    gaps_df = history_df.withColumn(
        "gap_s", gap.cast("decimal(18,6)").cast("double")
    ).withColumn("_log", F.log1p("gap_s"))

    gap_stats = {
        "_mean": F.avg("_log"),
        "_std": F.stddev_pop("_log"),
        "_low": F.min("_log"),
        "_high": F.max("_log"),
    }
    z_score = F.when(
        F.col("_low") < F.col("_high"),
        safe_divide(F.col("_log") - F.col("_mean"), "_std"),
    )
    is_anomaly = exceeds(F.abs(z_score), limit).alias("sequence_anomaly")
    return slices.over_group(gaps_df, gap_stats).select(
        *df.columns, "gap_s", is_anomaly
    )


def with_history_flags(txns_df: DataFrame) -> DataFrame:
    """Add ``HISTORY_FLAGS`` to a materialized, deduplicated transaction log.

    Flags are false where the customer or device is unknown. Each rule reads only the columns it needs and returns only
    the flagged transactions, so the log is joined once.
    """
    amounts_df = txns_df.filter(F.col("customer_id").isNotNull()).select(
        "txn_id", "customer_id", TIME_COL, "amount"
    )
    slices = build_time_slices(amounts_df, "customer_id")
    by_device = txns_df.filter(F.col("device_id") != "").groupBy("device_id")
    high_amount_df = with_amount_deviation(amounts_df, slices).filter("amount_high")
    rule_hit_dfs = [
        high_amount_df.select("txn_id", "amount_high", "amount_very_high"),
        with_velocity(amounts_df, slices)
        .filter("velocity_high")
        .select("txn_id", "velocity_high"),
        by_device.agg(F.min(F.struct(TIME_COL, "txn_id")).alias("first")).selectExpr(
            "first.txn_id", "true AS device_new"
        ),
    ]
    all_hits_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rule_hit_dfs
    )
    flags_df = all_hits_df.groupBy("txn_id").agg(
        *(F.bool_or(name).alias(name) for name in HISTORY_FLAGS)
    )
    return txns_df.join(flags_df, "txn_id", "left").fillna(False, HISTORY_FLAGS)


def backtest(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute precision and recall on labelled rows for each rule and their union (``any``) in one aggregation."""
    flags = {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    flags["any"] = F.array_max(F.array(*flags.values()))
    is_fraud = F.col(LABEL) == 1
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(flag).alias("n_flagged"),
            F.count_if(flag & is_fraud).alias("n_fraud_flagged"),
        )
        for name, flag in flags.items()
    ]
    counts_df = labelled(df).agg(
        F.count_if(is_fraud).alias("frauds"), F.array(*rule_counts).alias("tallies")
    )
    return counts_df.select(F.inline("tallies"), "frauds").select(
        "rule_name",
        "n_flagged",
        "n_fraud_flagged",
        safe_divide("n_fraud_flagged", "n_flagged", 0.0).alias("flag_precision"),
        safe_divide("n_fraud_flagged", "frauds", 0.0).alias("flag_recall"),
    )


def _in_order(slices: Slices, *subgroup: str) -> WindowSpec:
    return slices.window(*subgroup).orderBy(TIME_COL, "txn_id")
