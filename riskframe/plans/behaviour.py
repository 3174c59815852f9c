"""Jobs that compare each transaction with the history of its customer or device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.temporal import is_night
from riskframe.operators import behaviour
from riskframe.operators.behaviour import TIME_COL
from riskframe.operators.explain import uses_proxy
from riskframe.operators.rows import LABEL, deduplicate_transactions
from riskframe.operators.slices import Slices
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import materialize


def customer_velocity(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Count each customer's transactions over a trailing one-hour window and flag high velocity."""
    return behaviour.with_velocity(
        *_load_customer_histories(spark, data_dir), limit=limit
    ).drop(TIME_COL)


def amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts more than two and three standard deviations above the mean of the customer's prior amounts."""
    return behaviour.with_amount_deviation(
        *_load_customer_histories(spark, data_dir, "amount")
    ).drop(TIME_COL, "amount")


def time_habit_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions at an hour of day that is rare among the customer's prior transactions."""
    return behaviour.with_unusual_hour(*_load_customer_histories(spark, data_dir)).drop(
        TIME_COL
    )


def sequence_gap_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually short or long time gaps between a customer's consecutive transactions."""
    return behaviour.with_gap_anomaly(*_load_customer_histories(spark, data_dir)).drop(
        TIME_COL
    )


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first transaction ever seen from each device."""
    log_df = read_table(spark, data_dir, "score_log").filter(F.col("device_id") != "")
    transactions_df = deduplicate_transactions(log_df, "device_id", TIME_COL)
    return behaviour.with_first_seen(
        transactions_df, behaviour.build_time_slices(log_df, "device_id")
    ).drop(TIME_COL)


def behaviour_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the behavioural rules, individually and combined, against confirmed fraud labels."""
    columns = (TIME_COL, "customer_id", "device_id", "amount", "ip_proxy", LABEL)
    log_df = materialize(
        deduplicate_transactions(read_table(spark, data_dir, "score_log"), *columns)
    )
    rules = {
        name: F.col(name) for name in ("velocity_high", "amount_high", "device_new")
    }
    rules |= {"time_unusual": is_night(TIME_COL), "ip_proxy": uses_proxy()}
    return behaviour.backtest(behaviour.with_history_flags(log_df), rules)


def _load_customer_histories(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, Slices]:
    log_df = read_table(spark, data_dir, "score_log").filter(
        F.col("customer_id").isNotNull()
    )
    return deduplicate_transactions(
        log_df, "customer_id", TIME_COL, *columns
    ), behaviour.build_time_slices(log_df, "customer_id")
