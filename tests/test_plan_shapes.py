"""Test physical plan properties that affect scalability but are not visible in job results."""

import re

import pytest

from riskframe.plans import behaviour, explanations, profiling, quality, tuning
from riskframe.sources.tables import read_table

ORDERED_JOBS = [
    behaviour.customer_velocity,
    behaviour.amount_deviation,
    behaviour.time_habit_anomaly,
    behaviour.sequence_gap_anomaly,
    behaviour.device_first_seen,
    quality.roc_pr_curve,
    quality.score_cdf,
    quality.score_class_stats,
]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("job", ORDERED_JOBS, ids=lambda job: job.__name__)
def test_skewed_windows_are_partitioned_by_slice_without_cross_joins(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice#" in window for window in windows)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_uses_plain_window_without_skew(default_spark, small_dir, plan_of):
    plan = plan_of(behaviour.amount_deviation(default_spark, small_dir))
    assert "Join" not in plan and plan.count("ReadSchema") == 1


def test_threshold_grid_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(tuning.threshold_grid(spark, small_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<risk_score:double,is_fraud:int>"
    ]
    assert "In(is_fraud, [0,1])" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "job", [behaviour.behaviour_rule_backtest, explanations.explained_decisions]
)
def test_sliced_history_rules_have_bounded_scan_count(spark, small_dir, plan_of, job):
    scans = re.findall(r"ReadSchema: (.*event_time.*)", plan_of(job(spark, small_dir)))
    assert len(scans) <= 6 and sum("ip_proxy" in scan for scan in scans) == 1


def test_drift_check_reads_each_table_once(spark, small_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    baseline_df = read_table(spark, small_dir, "baseline_scores")
    instrumented_dfs = [
        baseline_df.mapInArrow(count_rows, baseline_df.schema) for _ in range(2)
    ]
    quality.compare_and_report(*instrumented_dfs, str(tmp_path)).collect()
    assert rows_read.value == 2 * baseline_df.count()


def test_approx_quartiles_use_partial_aggregation_without_arrow_udfs(
    spark, tiny_dir, plan_of
):
    plan = plan_of(profiling.wide_quartiles_approx(spark, tiny_dir))
    assert "partial_percentile_approx" in plan and "Arrow" not in plan
