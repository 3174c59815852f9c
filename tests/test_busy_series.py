"""Tests that a skewed series holding most of a stream's data points is not processed by a single task."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.alarms import Alarms
from riskframe.operators.lookup import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_BYTES
from riskframe.session import session_settings
from riskframe.streaming.alarms import stream_service_alarms
from tests.tables import START, write_rows


@pytest.mark.parametrize("budget", [DEFAULT_BROADCAST_BYTES, 0])
def test_evaluates_only_updated_series_and_spreads_hot_key_across_partitions(
    spark, tmp_path, monkeypatch, budget
):
    original_states = Alarms.states
    partition_sizes = []

    def spy_on_states(alarms, counts_df):
        partition_sizes[:] = [
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return original_states(alarms, counts_df)

    def ingest_and_get_statistics(metric_name: str, values) -> dict:
        # Synthetic metric data points.
        points = [
            {
                "metric_name": metric_name,
                "point_time": START + timedelta(seconds=1),
                "metric_value": x,
            }
            for x in values
        ]
        result_df = stream_service_alarms(
            spark, write_rows(tmp_path, "metric_points", points), tmp_path / "out"
        )
        return {row.metric_name: row.statistic for row in result_df.collect()}

    monkeypatch.setattr(Alarms, "states", spy_on_states)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BROADCAST_LIMIT_SETTING: str(budget),
    }
    with session_settings(spark, settings):
        assert ingest_and_get_statistics("Errors", [7]) == {"Errors": 7}
        actual = ingest_and_get_statistics("Duration", range(2000))
    assert actual == pytest.approx(
        {"Errors": 7, "Duration": np.quantile(range(2000), 0.95)}
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000
