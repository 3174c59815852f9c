"""Small test cases with hand-calculated results, covering ties, boundary values and missing classes."""

import math

import pytest

from riskframe.functions.policy import ContextPolicy
from riskframe.plans import (
    behaviour,
    explanations,
    operations,
    quality,
    scoring,
    tuning,
)
from tests.compare import assert_same_rows
from tests.tables import make_score_log_row, write_rows

NOON_SECONDS = 12 * 3600
# The second of the 20 pass thresholds, and the lowest at which a score of 0.1 passes.
SECOND_PASS_THRESHOLD = 0.1 + 0.4 / 19
# Default thresholds cost 500 + 5 + 20. Optimal thresholds challenge both fraud rows and the 0.7 row, costing 15.
MIXED_LABEL_SCORES = [
    (0.2, 1),
    (0.3, 1),
    (0.1, 0),
    (0.1, 0),
    (0.7, 0),
    (math.nan, 1),
    (0.9, None),
]
# The lowest block threshold above 0.7.
LENIENT_BLOCK_THRESHOLD = 0.5 + 0.4 * 10 / 19
FRAUD_ONLY_SCORES = [(0.95, 1)] * 2


@pytest.fixture
def run(default_spark, tmp_path_factory):
    def run_on_score_log(job, rows):
        """Run the job on score log rows or (score, label) tuples and collect the result."""
        rows = [
            (
                make_score_log_row(1, risk_score=row[0], is_fraud=row[1])
                if isinstance(row, tuple)
                else row
            )
            for row in rows
        ]
        return job(
            default_spark, write_rows(tmp_path_factory.mktemp("log"), "score_log", rows)
        ).collect()

    return run_on_score_log


def test_cost_change_report(run):
    expected = [
        ("fraud_loss_cost", 500.0, 0.0, -500.0, -100.0, 6000.0),
        ("investigation_cost", 5.0, 15.0, 10.0, 200.0, -120.0),
        ("false_decline_cost", 20.0, 0.0, -20.0, -100.0, 240.0),
        ("total_cost", 525.0, 15.0, -510.0, -51000 / 525, 6120.0),
        ("fraud_catch_pct", 50.0, 100.0, 50.0, None, None),
        ("false_positive_pct", 100 / 3, 100 / 3, 0.0, None, None),
    ]
    assert_same_rows(run(tuning.cost_change_report, MIXED_LABEL_SCORES), expected)
    zero_cost_report = {
        row.metric: row[1:] for row in run(tuning.cost_change_report, FRAUD_ONLY_SCORES)
    }
    assert (
        zero_cost_report["total_cost"] == (0, 0, 0, None, 0)
        and zero_cost_report["false_positive_pct"] == (None,) * 5
    )


def test_cost_surface(run):
    surface = {
        (row.metric, row.block_index): row
        for row in run(tuning.cost_surface, MIXED_LABEL_SCORES)
    }
    min_block_row = surface["total_cost", 0]
    max_block_row = surface["total_cost", 19]
    assert len(surface) == 60 and (
        min_block_row.pass_00,
        min_block_row.pass_01,
        min_block_row.pass_18,
        min_block_row.pass_19,
    ) == (40, 30, 1020, None)
    assert (
        max_block_row.block_threshold,
        max_block_row.pass_00,
        max_block_row.pass_19,
    ) == (0.9, 25, 1005)
    assert (
        surface["fraud_catch_rate", 5].pass_05,
        surface["false_positive_rate", 5].pass_00,
    ) == (0.5, 1)


def test_constrained_thresholds(run):
    infeasible_rows = [
        (goal, False, *[None] * 5) for goal in ("target", "stretch", "expected")
    ]
    min_cost_row = (
        "catch_only",
        True,
        SECOND_PASS_THRESHOLD,
        LENIENT_BLOCK_THRESHOLD,
        15.0,
        1.0,
        1 / 3,
    )
    assert_same_rows(
        run(tuning.constrained_thresholds, MIXED_LABEL_SCORES),
        [min_cost_row, *infeasible_rows],
    )
    tie_break_row = ("catch_only", True, 0.1, 0.5, 0.0, 1.0, None)
    assert_same_rows(
        run(tuning.constrained_thresholds, FRAUD_ONLY_SCORES),
        [tie_break_row, *infeasible_rows],
    )


def test_thresholds_by_segment(run):
    rows_before_6am = [
        make_score_log_row(1, 6 * 3600 - 1, channel="", risk_score=0.2, is_fraud=1)
    ] * 100
    rows_at_6am = [
        make_score_log_row(2, 6 * 3600, channel=channel, risk_score=0.1, is_fraud=0)
        for channel in ["atm"] * 99 + [None]
    ]
    fraud_segment_metrics = (100, 0.1, 0.5, 500.0, 1.0, 50_000.0, 49_500.0)
    expected = [
        ("channel", "", *fraud_segment_metrics),
        ("hour_band", "0-6", *fraud_segment_metrics),
    ]
    expected.append(
        ("hour_band", "6-9", 100, SECOND_PASS_THRESHOLD, 0.5, 0.0, 0.0, 0.0, 0.0)
    )
    assert_same_rows(
        run(tuning.thresholds_by_segment, rows_before_6am + rows_at_6am), expected
    )


def test_cost_projection(run):
    """The model catches half of 200,000 monthly frauds and flags one eighth of 800,000 legitimate transactions."""
    projections = {
        row.scenario: row[1:]
        for row in run(
            tuning.cost_projection, [*MIXED_LABEL_SCORES[:2], (0.3, 0), *[(0.0, 0)] * 7]
        )
    }
    rule_cost = 40e6 + 750_000 + 600_000 + 75
    model_cost = 50e6 + 1e6 + 2e6 + 11
    assert projections["rule_based"] == pytest.approx(
        (120_000, 30_000, rule_cost, 0, 0.15, 0.8, 300, -300_000)
    )
    annual_savings = 12 * (rule_cost - model_cost)
    assert projections["measured"] == pytest.approx(
        (1e5, 1e5, model_cost, annual_savings, 0.2, 0.5, 1e3, -1e6)
    )
    (no_fraud_row,) = (
        row
        for row in run(tuning.cost_projection, [(0.0, 0)])
        if row.scenario == "measured"
    )
    assert (
        no_fraud_row.caught,
        no_fraud_row.monthly_cost,
        no_fraud_row.challenge_precision,
    ) == (0, 11, None)


def test_score_histogram(run):
    scores = [(0.0, 0), (0.15, 0), (0.15, None), (0.58, 0), (1.0, 0), (1.01, 1)]
    bins = run(
        operations.score_histogram,
        [
            make_score_log_row(1, risk_score=score, is_fraud=label, decision="pass")
            for score, label in scores
        ],
    )
    decision_bins = [
        ("pass", 0, 1, 0.2),
        ("pass", 3, 2, 0.4),
        ("pass", 11, 1, 0.2),
        ("pass", 19, 1, 0.2),
    ]
    non_empty_bins = sorted(
        (row.category, row.bin, row.n_rows, row.share) for row in bins if row.n_rows
    )
    assert (
        len(bins) == 70
        and non_empty_bins
        == [("legit", bin_index, 1, 0.25) for bin_index in (0, 7, 29, 49)]
        + decision_bins
    )


def test_behaviour_rule_backtest(run):
    """After amounts 1 and 3, 4 has a z-score of exactly 2 and is not flagged. Row 11 is on the one-hour window boundary."""
    burst_rows = [
        make_score_log_row(txn_id, NOON_SECONDS, is_fraud=0, device_id="phone")
        for txn_id in range(10)
    ]
    burst_rows.append(make_score_log_row(10, NOON_SECONDS + 3600, is_fraud=1))
    amount_rows = [
        make_score_log_row(
            10 * customer_id + i,
            NOON_SECONDS + i,
            customer_id=customer_id,
            amount=amount,
            is_fraud=int(i == 2),
            device_id="",
        )
        for customer_id, last_amount in ((2, 4.0), (3, 4.01))
        for i, amount in enumerate((1.0, 3.0, last_amount))
    ]
    night_rows = [
        make_score_log_row(50, 23 * 3600, customer_id=None, is_fraud=0),
        make_score_log_row(51, 0, customer_id=None, ip_proxy="1"),
    ]
    expected = [
        ("velocity_high", 1, 1, 1.0, 1 / 3),
        ("amount_high", 1, 1, 1.0, 1 / 3),
        ("device_new", 1, 0, 0.0, 0.0),
        ("time_unusual", 1, 0, 0.0, 0.0),
        ("ip_proxy", 0, 0, 0.0, 0.0),
        ("any", 4, 2, 0.5, 2 / 3),
    ]
    assert_same_rows(
        run(
            behaviour.behaviour_rule_backtest, burst_rows * 2 + amount_rows + night_rows
        ),
        expected,
    )


def test_explained_decisions(default_spark, tmp_path):
    """A risk score of exactly 0.7 is high but not very high, and a fraud rate of exactly 0.1 adds no reason code."""
    write_rows(
        tmp_path,
        "entity_store",
        [{"entity_key": "device_info#d", "risk_score": 0.7, "fraud_rate": 0.1}],
    )
    rows = [make_score_log_row(1, NOON_SECONDS, risk_score=0.3, device_id="d")]
    rows += [
        make_score_log_row(2, NOON_SECONDS, risk_score=0.7, device_id="d", ip_proxy="1")
    ]
    rows += [
        make_score_log_row(3, 0, risk_score=0.39),
        make_score_log_row(4, NOON_SECONDS, risk_score=0.0),
        make_score_log_row(5, NOON_SECONDS),
    ]
    explained_df = explanations.explained_decisions(
        default_spark, write_rows(tmp_path, "score_log", rows)
    )
    assert sorted(explained_df.collect()) == [
        (
            1,
            0.3,
            "challenge",
            "step_up_auth",
            ["entity_risk_high", "device_new"],
            "entity_risk_high",
        ),
        (
            2,
            0.7,
            "block",
            "block_and_review",
            ["entity_risk_high", "proxy_used"],
            "entity_risk_high",
        ),
        (3, 0.39, "pass", "allow", ["time_unusual"], "time_unusual"),
        (4, 0.0, "pass", "allow", [], None),
    ]


def test_feature_drift(default_spark, tmp_path):
    """The missing rate of c1 drops from 50% to 25%, while c2 stays constant."""
    for table, values in (
        ("wide_train", [1.0, 1.0, None, math.nan]),
        ("wide_test", [1.0, 1.0, 1.0, None]),
    ):
        write_rows(tmp_path, table, [{"c1": value, "c2": 5.0} for value in values])
    drift_by_feature = {
        row.feature: row[1:]
        for row in quality.feature_drift(default_spark, str(tmp_path)).collect()
    }
    assert drift_by_feature["c1"] == pytest.approx(
        (0.5, 0.25, 0.25 * math.log(3), "red")
    )
    assert drift_by_feature["c2"] == (0, 0, 0, "green")


def test_context_decisions_include_message_colour_and_auth_methods(
    default_spark, tmp_path
):
    rows = [
        make_score_log_row(txn_id, NOON_SECONDS, risk_score=score)
        for txn_id, score in enumerate((0.29, 0.3, 0.7))
    ]
    policy = ContextPolicy(
        messages={"pass": "Yes", "challenge": "Who is it?", "block": "No"}
    )
    scoring.context_decisions(
        default_spark, write_rows(tmp_path, "score_log", rows), tmp_path / "out", policy
    )
    decisions = (
        default_spark.read.parquet(f"{tmp_path}/out/decisions")
        .orderBy("txn_id")
        .collect()
    )
    expected = [
        ("Yes", "green", False),
        ("Who is it?", "yellow", True),
        ("No", "red", False),
    ]
    assert [
        (row.message, row.colour, bool(row.auth_methods)) for row in decisions
    ] == expected
