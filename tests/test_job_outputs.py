"""Test the side outputs, idempotency and error handling of batch jobs."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.functions.policy import Costs
from riskframe.operators.entities import blended_risk
from riskframe.plans import (
    explanations,
    ingest,
    lifecycle,
    operations,
    profiling,
    quality,
    scoring,
    tuning,
)
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows, read_reports
from tests.tables import START, read_rows, write_rows


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.ingest_card_csv, ["cards", "quarantine"]),
        (scoring.score_request_batch, ["responses", "rejects"]),
        (operations.publish_prediction_metrics, ["prediction_metrics"]),
    ],
)
def test_rerun_is_idempotent(spark, tiny_dir, tmp_path, job, tables):
    def run_job():
        return job(spark, tiny_dir, tmp_path).collect(), [
            spark.read.parquet(f"{tmp_path}/{t}").count() for t in tables
        ]

    (first_rows, first_counts), (second_rows, second_counts) = run_job(), run_job()
    assert_same_rows(second_rows, first_rows)
    assert first_counts == second_counts and all(first_counts)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (scoring.score_request_batch, "score_requests"),
        (operations.publish_prediction_metrics, "score_log"),
    ],
)
def test_incremental_run_appends_only_new_rows(spark, tiny_dir, tmp_path, job, table):
    for name in ("model_weights", "entity_store"):
        write_rows(tmp_path, name, read_rows(tiny_dir, name))
    rows = read_rows(tiny_dir, table)
    for batch in (rows[::2], rows[1::2]):
        result_df = job(spark, write_rows(tmp_path, table, batch), tmp_path / "out")
    assert_same_rows(result_df.collect(), job(spark, tiny_dir).collect())


def test_ingest_counts_reconcile_with_input_lines(spark, small_dir, tmp_path):
    n_accepted = ingest.ingest_card_csv(spark, small_dir, tmp_path).count()
    (report,) = read_reports(tmp_path, "ingest")
    n_quarantined = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert (report["accepted"], report["quarantined"]) == (n_accepted, n_quarantined)
    assert n_accepted + report["skipped"] + report["quarantined"] == len(
        read_rows(small_dir, "card_lines")
    )


def test_responses_are_json_with_utc_timestamp(strained_spark, tiny_dir, tmp_path):
    scoring.score_request_batch(strained_spark, tiny_dir, tmp_path)
    for row in strained_spark.read.parquet(f"{tmp_path}/responses").collect():
        response = json.loads(row.response)
        assert abs(
            datetime.fromisoformat(response.pop("timestamp")) - datetime.now(UTC)
        ) < timedelta(minutes=10)
        entity_risks = {
            "device": row.device_risk,
            "ip_proxy": row.ip_risk,
            "email": row.email_risk,
        }
        assert response.pop("entity_risks") == {
            name: risk for name, risk in entity_risks.items() if risk is not None
        }
        assert response == {
            name: row[name]
            for name in ("risk_score", "model_score", "entity_risk", "decision")
        }
    rejects = strained_spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert all(row.status in (400, 500) and row.message for row in rejects)


def test_every_reason_has_a_description(spark, tiny_dir, tmp_path):
    explanations.top_reason_codes(spark, tiny_dir, tmp_path, top=3)
    for row in spark.read.parquet(f"{tmp_path}/explanations").collect():
        assert len(row.reasons) == 3 and all(
            reason.description for reason in row.reasons
        )


def test_scoring_requires_model_weights(spark, tiny_dir, tmp_path):
    data_dir = write_rows(tmp_path, "card_txns", read_rows(tiny_dir, "card_txns"))
    with pytest.raises(MissingInputError, match="model_weights not found"):
        scoring.score_card_table(spark, data_dir)
    write_rows(data_dir, "model_weights", [])
    with pytest.raises(MissingInputError, match="holds no model"):
        scoring.score_card_table(spark, data_dir)


def test_extreme_inputs_produce_valid_probabilities(spark, tiny_dir, tmp_path):
    extreme_rows = [
        {"row_id": 1, "v26": 1.7e308, "v27": 1.7e308},
        {"row_id": 2, "v4": 1e308},
        {"row_id": 3, "v4": -1e308},
    ]
    data_dir = write_rows(
        tmp_path, "model_weights", read_rows(tiny_dir, "model_weights")
    )
    scores_df = scoring.score_card_table(
        spark, write_rows(data_dir, "card_txns", extreme_rows)
    )
    assert [row.model_score for row in scores_df.orderBy("row_id").collect()] == [
        0,
        1,
        0,
    ]


def test_entity_risk_blends_fraud_rate_and_anomaly_score_for_entities_with_min_support(
    spark,
):
    entity_stats = [
        ("id_23", "0", 50, 0, 0.0, 1.0, 1.0),
        ("id_23", "1", 99121, 3438, 0.034685, 9.0, 9.0),
    ]
    entity_stats.append(("id_23", "seen once", 1, 0, 0.0, 500.0, 500.0))
    schema = (
        "entity_type string, entity_id string, transaction_count long, fraud_count long, fraud_rate double, "
        "avg_anomaly_score double, max_anomaly_score double"
    )
    risks = dict(
        blended_risk(create_local_dataframe(spark, entity_stats, schema))
        .select("entity_id", "risk_score")
        .collect()
    )
    assert risks == pytest.approx({"0": 0.0, "1": 0.420811})


def test_tokenized_log_excludes_raw_identifiers_and_salt(spark, tiny_dir, tmp_path):
    # Dummy salt for testing.
    tokens_df = ingest.tokenize_identifiers(
        spark, tiny_dir, tmp_path, salt="pepper"
    ).select(*ingest.TOKEN_SOURCE_COLUMNS)
    assert spark.read.parquet(f"{tmp_path}/tokenized_log").columns == [
        "txn_id",
        "event_time",
        "amount",
        *ingest.TOKEN_SOURCE_COLUMNS,
    ]
    assert {
        len(token) for row in tokens_df.collect() for token in row if token is not None
    } == {64}
    assert tokens_df.join(
        ingest.tokenize_identifiers(spark, tiny_dir), "customer_token"
    ).isEmpty()


def test_downcast_schema_matches_reported_types(spark, tiny_dir, tmp_path):
    reported_types = dict(
        profiling.narrow_column_types(spark, tiny_dir, tmp_path)
        .select("feature", "narrow_type")
        .collect()
    )
    original_df = read_table(spark, tiny_dir, "wide_train")
    downcast_df = spark.read.parquet(f"{tmp_path}/wide_train")
    assert dict(downcast_df.dtypes) == dict(original_df.dtypes) | reported_types
    lossless_columns = ["transaction_id", "is_fraud", "card2", "p_emaildomain"]
    assert_same_rows(
        downcast_df.select(*lossless_columns).collect(),
        original_df.select(*lossless_columns).collect(),
    )


def test_selected_columns_are_saved(spark, tiny_dir, tmp_path):
    selected = (
        profiling.wide_column_selection(spark, tiny_dir, tmp_path)
        .filter("kept")
        .collect()
    )
    assert json.loads((tmp_path / "kept_columns.json").read_text()) == sorted(
        row.feature for row in selected
    )


def test_higher_fraud_cost_lowers_pass_threshold_and_report_includes_grid(
    spark, small_dir, tmp_path
):
    low_cost, high_cost = (
        tuning.optimize_thresholds(
            spark, small_dir, tmp_path, Costs(loss, 5, 20)
        ).first()
        for loss in (10, 50_000)
    )
    assert high_cost.pass_threshold < low_cost.pass_threshold
    assert low_cost.fraud_catch_rate >= low_cost.required_catch_rate
    report = read_reports(tmp_path, "thresholds")[-1]
    assert len(report["grid"]) == 399
    assert (report["optimum"]["total_cost"], report["baseline"]["total_cost"]) == (
        high_cost.total_cost,
        high_cost.baseline_cost,
    )


def test_infeasible_catch_rate_constraint_is_dropped(spark, tmp_path):
    scores = [
        {"row_id": 1, "risk_score": 0.01, "is_fraud": 1},
        {"row_id": 2, "risk_score": 0.15, "is_fraud": 0},
    ]
    best = tuning.optimize_thresholds(
        spark, write_rows(tmp_path, "baseline_scores", scores)
    ).first()
    assert (best.required_catch_rate, best.total_cost, best.block_threshold) == (
        None,
        500.0,
        0.5,
    )


def test_changed_decisions_are_written(spark, tiny_dir, tmp_path):
    changes_df = tuning.shadow_policy_compare(spark, tiny_dir, tmp_path).filter(
        "old_decision != new_decision"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/changed_decisions").count()
        == changes_df.agg(F.sum("n_txns")).first()[0]
    )


def test_drift_check_runs_without_current_labels(spark, tiny_dir, tmp_path):
    baseline_df = read_table(spark, tiny_dir, "baseline_scores")
    drift = quality.compare_and_report(
        baseline_df, baseline_df.drop("is_fraud"), str(tmp_path)
    ).first()
    assert (drift.psi, drift.current_auc, drift.ks_change, drift.overall_status) == (
        0.0,
        None,
        None,
        "green",
    )
    (report,) = read_reports(tmp_path, "drift")
    assert (
        len(report["psi_breakdown"]) == 10
        and report["metrics"]["baseline"]["auc"] == drift.baseline_auc
    )
    assert "stable" in report["recommendations"][0]


def test_auc_degradation_is_critical_even_with_stable_psi(spark, tiny_dir, tmp_path):
    baseline_df = read_table(spark, tiny_dir, "baseline_scores")
    inverted_df = baseline_df.withColumn("is_fraud", 1 - F.col("is_fraud"))
    drift = quality.compare_and_report(baseline_df, inverted_df, str(tmp_path)).first()
    assert (drift.psi_status, drift.overall_status) == ("green", "red")
    assert "retrain" in read_reports(tmp_path, "drift")[0]["recommendations"][0]


@pytest.mark.parametrize("job", [quality.check_drift, lifecycle.run_optimization])
def test_monitoring_requires_baseline_scores(spark, tiny_dir, tmp_path, job):
    data_dir = write_rows(tmp_path, "score_log", read_rows(tiny_dir, "score_log"))
    with pytest.raises(MissingInputError, match="baseline_scores"):
        job(spark, data_dir)
    with pytest.raises(UnusableDataError, match="empty"):
        job(spark, write_rows(data_dir, "baseline_scores", []))


def test_optimization_mode_controls_reports_and_metrics(spark, tiny_dir, tmp_path):
    assert (
        lifecycle.run_optimization(spark, tiny_dir, tmp_path, "threshold-only").count()
        == 3
    )
    assert (
        len(read_reports(tmp_path, "thresholds")),
        len(read_reports(tmp_path, "drift")),
    ) == (1, 0)
    assert (
        lifecycle.run_optimization(spark, tiny_dir, tmp_path, "drift-only").count() == 4
    )
    assert (
        len(read_reports(tmp_path, "thresholds")),
        len(read_reports(tmp_path, "drift")),
    ) == (1, 1)
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 7
    with pytest.raises(ValueError, match="mode"):
        lifecycle.run_optimization(spark, tiny_dir, tmp_path, "everything")


def test_reports_are_written_when_metric_publishing_fails(
    spark, tiny_dir, tmp_path, caplog
):
    (tmp_path / "metrics").write_text("a file where the table should be")
    assert lifecycle.run_optimization(spark, tiny_dir, tmp_path).count() == 7
    assert (
        read_reports(tmp_path, "thresholds")
        and read_reports(tmp_path, "drift")
        and "could not publish" in caplog.text
    )


def test_performance_summary_is_reported_and_published(spark, tiny_dir, tmp_path):
    summary_df = operations.publish_performance_summary(spark, tiny_dir, tmp_path)
    metrics = {row.metric_name: row.metric_value for row in summary_df.collect()}
    assert (
        read_reports(tmp_path, "performance")[0]["latency_ms"]["p95"]
        == metrics["Latency_P95"]
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/metrics")
            .select("metric_name", "metric_value")
            .collect()
        )
        == metrics
    )


def test_alarms_notify_on_state_transitions(spark, tmp_path):
    errors_by_period = {0: 9, 1: 9, 2: 9, 3: 0, 4: 9, 5: 9, 7: 9, 8: 9}
    points = [
        {
            "metric_name": "Errors",
            "point_time": START + timedelta(minutes=5 * period),
            "metric_value": float(value),
        }
        for period, value in errors_by_period.items()
    ]
    operations.service_alarms(
        spark, write_rows(tmp_path, "metric_points", points), tmp_path / "out"
    )
    notifications = (
        spark.read.parquet(f"{tmp_path}/out/notifications")
        .orderBy("period_start")
        .collect()
    )
    events = [
        ((row.period_start - START) // timedelta(minutes=5), row.event)
        for row in notifications
    ]
    assert events == [
        (1, "started"),
        (3, "cleared"),
        (5, "started"),
        (6, "cleared"),
        (8, "started"),
    ]
