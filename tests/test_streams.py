"""Streaming output must not depend on micro-batch boundaries, arrival order, duplicate delivery or crashes."""

import math
import random
import shutil
import threading
import time
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.operators.alarms import AlarmRule
from riskframe.plans.operations import service_alarms
from riskframe.plans.operations_sql import SERVICE_ALARM_STATES
from riskframe.sources import files
from riskframe.sources.history import History, get_affected_time_ranges
from riskframe.sources.workspace import create_local_dataframe
from riskframe.streaming import (
    alarms,
    customers,
    entities,
    final_results_sql,
    monitoring,
    scoring,
)
from riskframe.streaming.exports import ExportVersionStore
from riskframe.streaming.runner import StreamOptions
from tests.compare import assert_matches_sql, assert_approx_quantile
from tests.tables import START, make_score_log_row, read_rows, write_rows

REFERENCE_SQL_BY_JOB = {
    scoring.stream_score_requests: final_results_sql.REQUEST_DECISIONS,
    scoring.stream_request_errors: final_results_sql.REQUEST_ERROR_COUNTS,
    scoring.stream_refreshed_lookup: final_results_sql.POINT_IN_TIME_DECISIONS,
    monitoring.stream_channel_metrics: final_results_sql.CHANNEL_METRICS,
    monitoring.stream_drift: final_results_sql.HOURLY_DRIFT,
    alarms.stream_model_alarms: final_results_sql.MODEL_ALARM_STATES,
    alarms.stream_service_alarms: SERVICE_ALARM_STATES,
    customers.stream_velocity: final_results_sql.VELOCITY_ALERTS,
    customers.stream_customer_profiles: final_results_sql.CUSTOMER_PROFILES,
    customers.stream_sessions: final_results_sql.CUSTOMER_SESSIONS,
    entities.stream_entity_refresh: final_results_sql.REFRESHED_ENTITY_RISK,
}
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_with_crash_and_restart(job, spark, data_dir, out_dir, monkeypatch):
    """Crash the job right after it commits its second micro-batch to one of its tables, then restart it."""
    original_promote = files.promote

    def promote_and_crash(session, staging_path, target_path):
        original_promote(session, staging_path, target_path)
        if target_path.endswith("batch=1"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "promote", promote_and_crash)
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    return job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)


def update(update_id: int, offset_s: float, risk_score: float) -> dict:
    metrics = {
        "risk_score": risk_score,
        "fraud_rate": 0.0,
        "anomaly_score": 0.0,
        "transaction_count": 2,
    }
    exported_at = START + timedelta(seconds=offset_s)
    return {
        "update_id": update_id,
        "exported_at": exported_at,
        "entity_type": "id_23",
        "entity_id": "0",
        **metrics,
    }


@parametrize_streaming_jobs
def test_single_batch_matches_reference_sql(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), REFERENCE_SQL_BY_JOB[job], small_dir)


@parametrize_streaming_jobs
def test_out_of_order_edge_cases_match_reference_sql_after_crash(
    strained_spark, hostile_dir, tmp_path, monkeypatch, job
):
    result_df = run_with_crash_and_restart(
        job, strained_spark, hostile_dir, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], hostile_dir)
    if (tmp_path / "rejects").exists():
        rejects_df = strained_spark.read.parquet(f"{tmp_path}/rejects")
        assert (
            0 < rejects_df.count() == rejects_df.select("request_id").distinct().count()
        )


@pytest.mark.parametrize(
    "job",
    [alarms.stream_model_alarms, customers.stream_velocity, customers.stream_sessions],
    ids=lambda job: job.__name__,
)
def test_out_of_order_batches_with_short_time_ranges_match_reference_sql(
    spark, tmp_path, job
):
    """These jobs reread only history near a batch's time range, so send batches out of order to test those bounds."""
    rng = random.Random(5)
    for range_index in (3, 0, 4, 2, 1):
        rows = [
            make_score_log_row(
                100 * range_index + i,
                rng.uniform(1500 * range_index, 1500 * (range_index + 1)),
                customer_id=rng.choice([1, 1, 1, 2, rng.randrange(3, 20)]),
                latency_ms=rng.uniform(190, 400),
                risk_score=rng.uniform(0.3, 0.9),
                decision=rng.choice(["pass", "block"]),
            )
            for i in range(40)
        ]
        write_rows(tmp_path, "score_log", rows)
    assert_matches_sql(
        job(spark, str(tmp_path), None, ONE_FILE_PER_BATCH),
        REFERENCE_SQL_BY_JOB[job],
        tmp_path,
    )


def test_percentiles_stay_within_tolerance_across_batches_and_restart(
    spark, hostile_dir, tmp_path, monkeypatch
):
    actual = run_with_crash_and_restart(
        monitoring.stream_latency_percentiles, spark, hostile_dir, tmp_path, monkeypatch
    ).collect()
    log_pdf = pd.read_parquet(f"{hostile_dir}/score_log.parquet")
    metrics_pdf = log_pdf.assign(window=log_pdf.event_time.dt.floor("5min")).melt(
        "window", ["latency_ms", "risk_score"]
    )
    window_values = dict(
        iter(
            metrics_pdf[np.isfinite(metrics_pdf.value)]
            .groupby(["window", "variable"])
            .value
        )
    )
    assert len(actual) == len(window_values)
    for start, metric, n_values, *percentiles in actual:
        assert n_values == len(window_values[start, metric])
        for probability, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert_approx_quantile(
                window_values[start, metric], value, probability, 0.005
            )


def test_history_reads_only_requested_day_partitions_after_restart(spark, tmp_path):
    schema = "at timestamp_ntz"
    days = [START + timedelta(days=day) for day in range(3)]
    for batch in ([days[0], days[1]], [days[2]], [], [days[1]]):
        History(spark, str(tmp_path), schema, "at").append(
            create_local_dataframe(spark, zip(batch), schema)
        )
    for pruned_day in (days[0], days[2]):
        for file_path in tmp_path.glob(f"batch=*/day={pruned_day.date()}/*.parquet"):
            file_path.write_text("corrupted on purpose, so that reading it would fail")
    history_df = History(spark, str(tmp_path), schema, "at").within(
        [(days[1], days[1] + timedelta(hours=23))]
    )
    assert sorted(history_df.collect()) == [(days[1], 0), (days[1], 3)]


def test_excess_affected_time_ranges_are_merged_across_smallest_gaps(spark):
    timestamps = [START + timedelta(minutes=step * step) for step in range(100)]
    time_ranges = get_affected_time_ranges(
        create_local_dataframe(spark, zip(timestamps), "at timestamp_ntz"),
        "at",
        60,
        before_s=1,
    )
    assert len(time_ranges) == 64 and all(
        any(start <= ts < end for start, end in time_ranges) for ts in timestamps
    )
    assert time_ranges[-1] == (
        timestamps[-1] - timedelta(seconds=1),
        timestamps[-1] + timedelta(minutes=1),
    )


@pytest.mark.parametrize(
    ("job", "table", "most_rows"),
    [
        (alarms.stream_model_alarms, "alarm_states", 20),
        (customers.stream_velocity, "alerts", 24),
        (customers.stream_sessions, "sessions", 2),
    ],
)
def test_event_two_days_late_rewrites_only_affected_time_range(
    default_spark, tmp_path, job, table, most_rows
):
    overrides = {"latency_ms": 300.0, "risk_score": 0.6, "decision": "block"}
    event_offsets = [
        offset_s for offset_s in range(0, 3 * 86400, 240) if offset_s // 3600 % 3
    ]
    write_rows(
        tmp_path,
        "score_log",
        [
            make_score_log_row(offset_s, offset_s, **overrides)
            for offset_s in event_offsets
        ],
    )
    write_rows(
        tmp_path,
        "score_log",
        [
            make_score_log_row(-1, 86400 + 7200, **overrides),
            make_score_log_row(-2, 3 * 86400, **overrides),
        ],
    )
    assert_matches_sql(
        job(default_spark, str(tmp_path), tmp_path / "out", ONE_FILE_PER_BATCH),
        REFERENCE_SQL_BY_JOB[job],
        tmp_path,
    )
    assert (
        0 < len(pd.read_parquet(tmp_path / f"out/{table}/changes/batch=1")) <= most_rows
    )


def test_late_export_corrects_only_affected_decisions(spark, tmp_path):
    def ingest_and_get_risks(*exports):
        write_rows(tmp_path, "entity_updates", list(exports))
        decisions_df = scoring.stream_refreshed_lookup(
            spark, str(tmp_path), tmp_path / "out"
        )
        return [row.entity_risk for row in sorted(decisions_df.collect())]

    write_rows(tmp_path, "entity_store", [])
    write_rows(
        tmp_path,
        "score_log",
        [
            make_score_log_row(offset_s, offset_s, model_score=0.1, ip_proxy="0")
            for offset_s in (100, 900, 2000)
        ],
    )
    assert ingest_and_get_risks(update(1, 0, 0.2), update(2, 1800, 0.4)) == [
        0.2,
        0.2,
        0.4,
    ]
    assert ingest_and_get_risks(update(3, 900, 0.9)) == [0.2, 0.9, 0.4]
    corrections_pdf = pd.read_parquet(tmp_path / "out/decisions/batch=1")
    assert corrections_pdf[["txn_id", "decision"]].values.tolist() == [
        [900, "challenge"]
    ]


def test_exports_superseded_before_cutoff_are_skipped(spark, tmp_path):
    version_store = ExportVersionStore(spark, str(tmp_path))
    days = [START + timedelta(days=day) for day in range(4)]
    schema = "entity_key string, exported_at timestamp_ntz, update_id long, risk_score double"
    for batch_id, day in enumerate(days):
        version_store.add(
            export_df := create_local_dataframe(
                spark, [("key", day, batch_id, 0.5)], schema
            ),
            batch_id,
        )
    effective_df = version_store.in_force_since(
        days[2] + timedelta(hours=1), export_df.select("entity_key")
    )
    assert sorted(row.update_id for row in effective_df.collect()) == [2, 3]


@pytest.mark.parametrize(
    "job",
    [service_alarms, partial(alarms.stream_service_alarms, options=ONE_FILE_PER_BATCH)],
)
def test_all_statistic_types_aggregate_across_batches(spark, tmp_path, job):
    expected = {
        "sum": 16.0,
        "mean": 4.0,
        "maximum": 9.0,
        "minimum": 1.0,
        "count": 4.0,
        "p50": 3.0,
    }
    for minute, values in ((1, [1.0, 9.0]), (7, [1.0, 5.0, math.nan]), (8, [None])):
        base_row = {"point_time": START + timedelta(minutes=minute)}
        metric_rows = [
            base_row | {"metric_name": name, "metric_value": value}
            for name in expected
            for value in values
        ]
        write_rows(tmp_path, "metric_points", metric_rows)
    rules = {
        name: AlarmRule(name, limit=4, periods=1, period_s=600) for name in expected
    }
    states = job(spark, str(tmp_path), rules=rules).collect()
    assert {row.metric_name: row.statistic for row in states} == expected
    assert {row.metric_name for row in states if row.state == "ALARM"} == {
        "sum",
        "maximum",
    }


def test_small_batches_with_prefiltered_entity_store_match_reference_sql(
    default_spark, small_dir, tmp_path
):
    for name in ("entity_store", "entity_updates", "model_weights"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    for name in ("score_log", "score_requests"):
        write_rows(tmp_path, name, read_rows(small_dir, name)[-60:])
    for job in (scoring.stream_refreshed_lookup, scoring.stream_score_requests):
        assert_matches_sql(
            job(default_spark, str(tmp_path)), REFERENCE_SQL_BY_JOB[job], tmp_path
        )


def test_late_transaction_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*rows):
        sessions_df = customers.stream_sessions(
            spark, write_rows(tmp_path, "score_log", list(rows)), tmp_path / "out"
        )
        return [row.txn_count for row in sessions_df.orderBy("session_start").collect()]

    assert ingest_and_get_session_sizes(
        make_score_log_row(1, 0),
        make_score_log_row(2, 3600),
        make_score_log_row(3, 5400.000001),
    ) == [1, 1, 1]
    assert ingest_and_get_session_sizes(
        make_score_log_row(4, 1800), make_score_log_row(1, 0)
    ) == [3, 1]


def test_alarm_notifies_once_and_is_retracted_by_late_data(spark, tmp_path):
    def ingest_and_get_latency_states(*rows):
        states_df = alarms.stream_model_alarms(
            spark, write_rows(tmp_path, "score_log", list(rows)), tmp_path / "out"
        )
        return [
            row.state
            for row in states_df.where("alarm = 'HighLatency'")
            .orderBy("period_start")
            .collect()
        ]

    high_latency_rows = [
        make_score_log_row(period, 300 * period, latency_ms=900.0)
        for period in range(3)
    ]
    assert ingest_and_get_latency_states(*high_latency_rows) == ["OK", "OK", "ALARM"]
    assert ingest_and_get_latency_states(
        make_score_log_row(3, 610, latency_ms=900.0)
    ) == ["OK", "OK", "ALARM"]
    assert (
        ingest_and_get_latency_states(
            *(make_score_log_row(10 + i, 5, latency_ms=20.0) for i in range(40))
        )
        == ["OK"] * 3
    )
    notifications_df = (
        spark.read.parquet(f"{tmp_path}/out/notifications")
        .orderBy("batch")
        .select("alarm", "period_start", "event")
    )
    alarm_start = START + timedelta(minutes=10)
    assert notifications_df.collect() == [
        ("HighLatency", alarm_start, "started"),
        ("HighLatency", alarm_start, "withdrawn"),
    ]


def test_running_stream_picks_up_new_exports(spark, tmp_path):
    data_dir = write_rows(tmp_path / "data", "entity_store", [])
    out_dir = tmp_path / "out"
    write_rows(data_dir, "entity_updates", [update(1, 0, 0.2)])
    write_rows(
        data_dir,
        "score_log",
        [make_score_log_row(1, 10, model_score=0.0, ip_proxy="0")],
    )

    def wait_for_decisions(n_decisions: int):
        deadline = time.monotonic() + 120
        while (
            sum(
                len(pd.read_parquet(part_file))
                for part_file in out_dir.glob("decisions/batch=*/*/*.parquet")
            )
            < n_decisions
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    job_args = (
        spark,
        data_dir,
        out_dir,
        StreamOptions(trigger_interval="200 milliseconds"),
    )
    stream_thread = threading.Thread(
        target=scoring.stream_refreshed_lookup, args=job_args
    )
    stream_thread.start()
    try:
        wait_for_decisions(1)
        write_rows(data_dir, "entity_updates", [update(2, 900, 0.9)])
        boundary_rows = [
            make_score_log_row(txn_id, offset_s, model_score=0.0, ip_proxy="0")
            for txn_id, offset_s in ((2, 899), (3, 900))
        ]
        write_rows(data_dir, "score_log", boundary_rows)
        wait_for_decisions(3)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    decisions_df = scoring.stream_refreshed_lookup(spark, data_dir, out_dir).select(
        "txn_id", "entity_risk"
    )
    assert dict(decisions_df.collect()) == {1: 0.2, 2: 0.2, 3: 0.9}


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (customers.stream_customer_profiles, "txn_count"),
        (monitoring.stream_channel_metrics, "prediction_count"),
    ],
)
def test_late_rows_are_never_dropped(spark, tmp_path, job, count):
    seconds_per_day = 86400
    for txn_id, offset_s in enumerate(
        [
            0,
            3 * seconds_per_day,
            3 * seconds_per_day + 1,
            2.5 * seconds_per_day,
            -400 * seconds_per_day,
        ]
    ):
        write_rows(
            tmp_path, "score_log", [make_score_log_row(txn_id, offset_s, amount=1.0)]
        )
    result_df = job(spark, str(tmp_path), None, ONE_FILE_PER_BATCH)
    assert sum(row[count] for row in result_df.collect()) == 5
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
