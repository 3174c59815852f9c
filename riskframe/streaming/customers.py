"""Per-customer streaming jobs: velocity alerts, spending profiles and sessionization.

Transactions are pre-aggregated by customer and short time bucket. Per-customer sorts and windows are therefore bounded
by the number of buckets, even for a skewed key such as a gateway that sends a large share of all traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, is_finite
from riskframe.functions.temporal import epoch_micros, period_start, seconds
from riskframe.sources.history import History, overlaps, get_affected_time_ranges
from riskframe.sources.sinks import BATCH, REMOVED, KeyedTable
from riskframe.sources.workspace import resolve_output_folder
from riskframe.streaming.runner import (
    StreamOptions,
    computed_once,
    deduplicate_events,
    upsert_aggregates,
    read_event_stream,
    run_foreach_batch,
)

CUSTOMER = "customer_id"

_SLIDES_SCHEMA = "customer_id long, slide timestamp_ntz, txn_count long, last_event_time timestamp_ntz"
_ALERTS_SCHEMA = "customer_id long, window_start timestamp_ntz, txn_count long, last_event_time timestamp_ntz"
_SESSIONS_SCHEMA = (
    "customer_id long, session_start timestamp_ntz, session_end timestamp_ntz, txn_count long, total_amount double, "
    "max_risk_score double"
)


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    limit: int = 10,
    window_s: int = 3600,
    slide_s: int = 300,
) -> DataFrame:
    """Maintain an alert for every sliding window in which a customer has more than ``limit`` transactions.

    With the defaults, a sliding-window aggregation would hold 12 state rows for most transactions. This stores one
    count per slide interval instead, and expands only the few intervals in high-activity periods into windows.
    """
    if window_s % slide_s:
        raise ValueError("window_s must be a multiple of slide_s")
    output_path = resolve_output_folder(spark, "velocity-alerts", out_dir)
    slides_table = History(spark, f"{output_path}/slides", _SLIDES_SCHEMA, "slide")
    alerts_table = KeyedTable(
        spark, f"{output_path}/alerts", _ALERTS_SCHEMA, [CUSTOMER, "window_start"]
    )
    overlap_s = window_s - slide_s
    customer_window = Window.partitionBy(CUSTOMER).orderBy(epoch_micros("slide"))
    centered_txn_count = F.sum("txn_count").over(
        customer_window.rangeBetween(-overlap_s * 1_000_000, overlap_s * 1_000_000)
    )

    @computed_once
    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.withColumn(
            "slide", period_start("event_time", slide_s)
        ).groupBy(CUSTOMER, "slide")
        agg_exprs = [
            F.count("*").alias("txn_count"),
            F.max("event_time").alias("last_event_time"),
        ]
        new_slides_df = slides_table.read(
            [slides_table.append(grouped.agg(*agg_exprs), batch_id)]
        )

        history_df = slides_table.within(
            get_affected_time_ranges(
                new_slides_df, "slide", slide_s, overlap_s, overlap_s
            )
        )
        customer_history_df = history_df.join(
            new_slides_df.select(CUSTOMER).distinct(), CUSTOMER, "left_semi"
        )
        candidates_df = customer_history_df.withColumn(
            "_around", centered_txn_count
        ).filter(F.col("_around") > limit)
        window_start = F.window("slide", f"{window_s} seconds", f"{slide_s} seconds")[
            "start"
        ]
        totals_df = (
            candidates_df.withColumn("window_start", window_start)
            .groupBy(CUSTOMER, "window_start")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.max("last_event_time").alias("last_event_time"),
                F.bool_or(F.col(BATCH) == batch_id).alias("_changed"),
            )
        )
        alerts_table.upsert(
            totals_df.filter(F.col("_changed") & (F.col("txn_count") > limit)), batch_id
        )

    run_foreach_batch(
        _stream_customer_transactions(spark, data_dir, options),
        upsert_alerts,
        output_path,
        options,
    )
    return alerts_table.read()


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each customer's spending profile, including thresholds for high and very high transaction amounts."""
    transactions_df = _stream_customer_transactions(
        spark, data_dir, options, "amount"
    ).filter(is_finite("amount"))
    has_variance = F.min("amount") < F.max("amount")
    mean = F.when(has_variance, F.avg("amount")).otherwise(F.min("amount"))
    stddev = F.when(has_variance, F.stddev_pop("amount")).otherwise(0.0)
    latest_txn = F.max(F.struct("event_time", "txn_id", "amount"))
    profiles_df = transactions_df.groupBy(CUSTOMER).agg(
        F.count("*").alias("txn_count"),
        mean.alias("mean_amount"),
        stddev.alias("std_amount"),
        (mean + 2 * stddev).alias("high_limit"),
        (mean + 3 * stddev).alias("very_high_limit"),
        latest_txn["event_time"].alias("last_event_time"),
        latest_txn["amount"].alias("last_amount"),
    )
    return upsert_aggregates(
        profiles_df,
        [CUSTOMER],
        resolve_output_folder(spark, "customer-profiles", out_dir),
        "profiles",
        options,
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    idle_s: int = 1800,
) -> DataFrame:
    """Sessionize each customer's transactions. A session ends after more than ``idle_s`` seconds of inactivity.

    Spark's session windows emit a session only after the watermark has closed it. This job exposes open sessions
    immediately, and replaces stored sessions when a late transaction extends or merges them.
    """
    output_path = resolve_output_folder(spark, "sessions", out_dir)
    sessions_table = KeyedTable(
        spark, f"{output_path}/sessions", _SESSIONS_SCHEMA, [CUSTOMER, "session_start"]
    )

    @computed_once
    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # A customer's transactions in the same bucket of idle_s seconds always belong to the same session.
        partial_sessions_df = (
            batch_df.withColumn("_stretch", period_start("event_time", idle_s))
            .groupBy(CUSTOMER, "_stretch")
            .agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                F.count("*").alias("txn_count"),
                F.sum(finite_or_default("amount", 0.0)).alias("total_amount"),
                F.max(finite_or_default("risk_score")).alias("max_risk_score"),
            )
        )
        affected_ranges = get_affected_time_ranges(
            batch_df, "event_time", idle_s, before_s=idle_s, after_s=idle_s
        )
        is_affected = overlaps(affected_ranges, "session_start", "session_end")
        stored_df = sessions_table.read(
            is_affected, among=batch_df.select(CUSTOMER)
        ).withColumn("_stored", F.lit(True))
        sessions_table.upsert(
            _merge_sessions(
                partial_sessions_df.unionByName(stored_df, allowMissingColumns=True),
                idle_s,
            ),
            batch_id,
        )

    run_foreach_batch(
        _stream_customer_transactions(spark, data_dir, options, "amount", "risk_score"),
        upsert_sessions,
        output_path,
        options,
    )
    return sessions_table.read()


def _merge_sessions(sessions_df: DataFrame, idle_s: int) -> DataFrame:
    """Merge new partial sessions with stored sessions.

    Return the new and updated sessions, plus a tombstone for each stored session whose start time changed.
    """
    customer_window = Window.partitionBy(CUSTOMER).orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > previous_end + seconds(idle_s), F.lit(True)
    )
    sessionized_df = sessions_df.withColumn("_opens", is_new_session).withColumn(
        "_session", F.count_if("_opens").over(customer_window)
    )
    merged_df = sessionized_df.groupBy(CUSTOMER, "_session").agg(
        F.min("session_start").alias("_start"),
        F.max("session_end").alias("session_end"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_risk_score").alias("max_risk_score"),
        F.collect_list(F.when(F.col("_stored"), F.col("session_start"))).alias(
            "_replaced"
        ),
        F.bool_or(F.col("_stored").isNull()).alias("_changed"),
    )
    session_starts = F.explode(F.array_union(F.array("_start"), "_replaced"))
    changes_df = merged_df.filter("_changed").withColumn(
        "session_start", session_starts
    )
    return changes_df.withColumn(REMOVED, F.col("session_start") != F.col("_start"))


def _stream_customer_transactions(
    spark: SparkSession, data_dir: str, options: StreamOptions, *columns: str
) -> DataFrame:
    log_df = read_event_stream(spark, data_dir, "score_log", options).filter(
        F.col(CUSTOMER).isNotNull()
    )
    return deduplicate_events(log_df, "txn_id", CUSTOMER, "event_time", *columns)
