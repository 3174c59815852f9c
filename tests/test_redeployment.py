"""Test that retraining runs only on critical drift and that the resulting deployment persists."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
from riskframe.plans.lifecycle import retrain_and_redeploy
from riskframe.plans.scoring import score_request_batch
from riskframe.sources.schemas import TABLE_SCHEMAS
from riskframe.sources.workspace import find_latest_run_folder
from tests.compare import assert_same_rows
from tests.tables import START, read_rows, write_rows


def copy_with_production_scores(source_dir, target_dir: Path, **overrides) -> str:
    """Copy the tables to ``target_dir``, building the score log from the baseline scores with ``overrides`` applied."""
    target_dir.mkdir()
    for name in set(TABLE_SCHEMAS) - {"score_log"}:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    rows = [
        row | {"logged_at": START} | overrides
        for row in read_rows(source_dir, "baseline_scores")
    ]
    return write_rows(target_dir, "score_log", rows)


def test_skips_retraining_without_critical_drift(spark, tiny_dir, tmp_path):
    actual_df = retrain_and_redeploy(
        spark,
        copy_with_production_scores(tiny_dir, tmp_path / "calm"),
        str(tmp_path / "runs"),
    )
    expected_df = score_request_batch(spark, tiny_dir)
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert actual_df.select("drift_status", "retrained").distinct().collect() == [
        ("green", False)
    ]
