"""Tests for the command-line interface."""

import pytest

from riskframe import cli
from riskframe.functions.policy import Costs
from riskframe.plans import scoring, tuning
from tests.compare import read_reports


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in cli.discover_jobs())
        and "flag bursts" in help_text
    )


def test_overrides_apply_to_nested_settings():
    assignments = ["search.costs.fraud_loss=800", "search.points=5", "min_rows=1"]
    settings = cli.parse_job_settings(tuning.thresholds_by_segment, assignments)
    assert (
        settings["search"].costs,
        settings["search"].points,
        settings["min_rows"],
    ) == (Costs(800), 5, 1)
    policy = cli.parse_job_settings(
        scoring.context_decisions, ["policy.channels.kiosk=0.2"]
    )["policy"]
    assert (policy.channels["kiosk"], policy.channels["atm"]) == (0.2, 0.05)


@pytest.mark.parametrize("assignment", ["colour=red", "costs.bribes=1"])
def test_rejects_unknown_settings(assignment):
    with pytest.raises(ValueError, match="no setting"):
        cli.parse_job_settings(tuning.optimize_thresholds, [assignment])


def test_jobs_apply_settings_and_write_results(spark, tiny_dir, tmp_path):
    path_args = ["--data", tiny_dir, "--out", str(tmp_path)]
    assert (
        cli.main(["optimize_thresholds", *path_args, "--set", "costs.investigation=7"])
        == 0
    )
    assert (
        read_reports(tmp_path, "thresholds")[0]["search"]["costs"]["investigation"] == 7
    )
    assert cli.main(["recent_transactions", *path_args, "--set", "kept=3"]) == 0
    assert spark.read.parquet(f"{tmp_path}/recent_transactions").count() == 3


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["train_fast_lane", "--data", str(tmp_path)]) == 1
    assert "card_txns not found" in capsys.readouterr().err
