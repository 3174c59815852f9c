"""Test column expressions against known values, focusing on bin boundaries."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskframe.functions import numeric, temporal, text
from riskframe.functions.policy import (
    ContextPolicy,
    Thresholds,
    combined_score,
    decision_attribute,
)
from riskframe.operators.drift import PSI_EDGES
from riskframe.operators.scoring import decide_with_context_thresholds
from riskframe.sources.workspace import create_local_dataframe

CONTEXT_SCHEMA = (
    "risk_score double, channel string, event_time timestamp_ntz, trust_level string"
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_decisions_change_exactly_at_thresholds(evaluate):
    scores = [math.nextafter(0.3, 0), 0.3, math.nextafter(0.7, 0), 0.7, math.nan, None]
    assert evaluate(Thresholds().decide("x"), scores) == [
        "pass",
        "challenge",
        "challenge",
        "block",
        None,
        None,
    ]


def test_combined_score(evaluate):
    assert evaluate(combined_score(F.lit(0.3245), "x"), [0.4208, 0.0]) == pytest.approx(
        [0.35339, 0.22715]
    )


def test_unknown_decision_defaults_to_block(evaluate):
    decisions = ["pass", "challenge", "PASS", None]
    assert evaluate(decision_attribute("x", "colour"), decisions, "string") == [
        "green",
        "yellow",
        "red",
        "red",
    ]
    assert evaluate(
        F.size(decision_attribute("x", "auth_methods")), decisions, "string"
    ) == [None, 4, None, None]


def test_context_thresholds_are_not_rounded(spark):
    cases = [
        (0.15, "mobile_app", 14, "trusted", 0.14999999999999997, 0.5499999999999999),
        (0.45, "online_banking", 20, "new_user", 0.32999999999999996, 0.73),
        (0.75, "card_not_present", 2, "new_user", 0.5, 0.8999999999999999),
        (0.35, "online_banking", 10, "trusted", 0.19999999999999998, 0.6),
    ]
    rows = [
        (score, channel, datetime(2025, 3, 3, hour), trust)
        for score, channel, hour, trust, _, _ in cases
    ]
    decisions_df = decide_with_context_thresholds(
        create_local_dataframe(spark, rows, CONTEXT_SCHEMA)
    )
    actual = decisions_df.select(
        "pass_threshold", "challenge_threshold", "decision"
    ).collect()
    assert actual == [(*case[4:], "challenge") for case in cases]


@pytest.mark.parametrize(
    ("base", "expected"),
    [((0.6, 0.5), (0.6, 0.7)), ((0.95, 0.95), (0.95, 1.0)), ((-1, 2), (0, 1))],
)
def test_overlapping_thresholds_are_separated_and_out_of_range_thresholds_clamped(
    spark, base, expected
):
    df = create_local_dataframe(
        spark, [(0.5, None, datetime(2025, 3, 3, 12), None)], CONTEXT_SCHEMA
    )
    actual = decide_with_context_thresholds(
        df, ContextPolicy(Thresholds(*base))
    ).first()
    assert (actual.pass_threshold, actual.challenge_threshold) == pytest.approx(
        expected
    )


def test_some_boundary_scores_fall_in_lower_psi_bin(evaluate):
    scores = [-5.0, 0.1, 0.3, 0.6, 0.7, 0.9, 5.0, math.nan, math.inf]
    assert evaluate(numeric.bin_index("x", PSI_EDGES), scores) == [
        0,
        1,
        2,
        5,
        6,
        9,
        9,
        None,
        None,
    ]


@pytest.mark.parametrize("steps", [20, 50, 999])
def test_grid_floor_and_ceiling_are_exact_at_boundaries(evaluate, steps):
    points = [k / steps for k in range(1, steps + 1)]
    values = [
        value
        for point in points
        for value in (math.nextafter(point, 0), point, math.nextafter(point, 2))
    ]
    assert evaluate(numeric.grid_floor("x", steps), values) == [
        c for k in range(1, steps + 1) for c in (k - 1, k, k)
    ]
    assert evaluate(numeric.grid_ceiling("x", steps), values) == [
        c for k in range(1, steps + 1) for c in (k, k, k + 1)
    ]


def test_quarter_of_day_upper_bound_is_inclusive(evaluate):
    hours = [0.0, 6.0, 7.0, 12.0, 13.0, 18.0, 19.0, 23.0]
    assert evaluate(temporal.quarter_of_day("x"), hours) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_calendar_parts_continue_across_year_boundary(evaluate):
    days = [date(2017, 12, 31), date(2018, 1, 1), date(2018, 12, 31)]
    elapsed_seconds = [
        (day - temporal.WIDE_START.date()).days * 86400 + 7200 for day in days
    ]
    parts = evaluate(
        F.array(*temporal.calendar_parts("x").values()),
        [*elapsed_seconds, 2**62],
        "long",
    )
    assert parts == [
        [12, 52, 365, 2, 6, 31],
        [13, 53, 366, 2, 0, 1],
        [24, 53, 730, 2, 0, 31],
        [None] * 6,
    ]


def test_timestamp_ntz_round_trip_is_independent_of_session_time_zone(
    strained_spark, evaluate
):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    instant = F.timestamp_micros(temporal.epoch_micros("x"))
    assert (
        evaluate(temporal.to_utc_ntz(instant), timestamps, "timestamp_ntz")
        == timestamps
    )


def test_client_timestamps_ignore_offset_and_are_null_when_malformed(evaluate):
    valid = [
        "2025-03-03T10:11:12",
        "2025-03-03 10:11:12Z",
        "2025-03-03T10:11:12.0-07:00",
    ]
    # Synthetic malformed timestamps.
    malformed = [
        *(
            "2025-02-30T10:11:12",
            "2025-03-03T24:00:00",
            "2025-03-03T23:59:60",
            "0000-01-01T00:00:00",
            "2025-03-03",
        ),
        *(
            " 2025-03-03T10:11:12",
            "2025-03-03T10:11:12\n",
            "2025-03-03T10:11:12.1234567",
            "just now",
            "",
            None,
        ),
    ]
    actual = evaluate(temporal.client_clock("x"), valid + malformed, "string")
    assert actual == [datetime(2025, 3, 3, 10, 11, 12)] * len(valid) + [None] * len(
        malformed
    )


def test_series_name_ignores_dimension_order(evaluate):
    dimensions = [
        [("b", "2"), ("a", None)],
        [("a", None), ("b", "2")],
        [None],
        [],
        None,
    ]
    actual = evaluate(
        text.series_name("x"), dimensions, "array<struct<name: string, value: string>>"
    )
    assert actual == ["a=,b=2", "a=,b=2", "=", "", ""]
