"""Sliced windows, quantiles and salted joins must match brute-force results and distribute hot keys."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import ranking
from riskframe.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    estimate_hot_keys,
    prefilter_by_keys,
    find_oversized_partitions,
    salted_left_join,
)
from riskframe.operators.quantiles import compute_exact_quantiles, collect_quantiles
from riskframe.operators.slices import DEFAULT_MIN_ROWS, SLICE, Slices
from riskframe.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows, pairwise_auc


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows with one hot key, a null key, many low-frequency keys and tied values."""
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"cold-{rng.randrange(200)}"])
        for _ in range(3000)
    ]
    return [
        (key, rng.choice([0.5, round(rng.gauss(0, 1), 2)]), rng.randrange(1, 4))
        for key in keys
    ]


@pytest.fixture
def skewed_table(spark, skewed):
    return create_local_dataframe(
        spark, skewed, "key string, value double, weight long"
    )


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_running_totals_include_ties_and_span_slices(skewed, skewed_table):
    slices = Slices.draw(skewed_table, ["key"], "value")
    totals_df = slices.running_totals(slices.assign(skewed_table), ["weight"])
    groups = group_rows(skewed)
    expected = [
        (
            key,
            value,
            sum(w for v, w in groups[key] if v <= value),
            sum(w for _, w in groups[key]),
        )
        for key, value, _ in skewed
    ]
    assert_same_rows(
        totals_df.select("key", "value", "weight_running", "weight_total").collect(),
        expected,
    )


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "id AS position"
    )
    slice_sizes_df = (
        Slices.draw(df, ["key"], "position").assign(df).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 12


def test_default_slice_size_splits_only_hot_key(default_spark):
    df = default_spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id div 3000) AS key", "id AS position"
    )
    slices = Slices.draw(df, ["key"], "position")
    assert [row.key for row in slices.cuts.collect()] == [-1]
    assert (
        slices.assign(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 3 * DEFAULT_MIN_ROWS
    )


@pytest.mark.parametrize("repeats", [None, "weight"])
def test_quantiles_match_numpy(skewed, skewed_table, repeats):
    probabilities = {
        "lowest": 0.0,
        "q30": 0.3,
        "median": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    expected = []
    for key, group in group_rows(skewed).items():
        values = [
            value for value, weight in group for _ in range(weight if repeats else 1)
        ]
        expected.append(
            (
                key,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
        )
    assert_same_rows(
        compute_exact_quantiles(
            skewed_table, ["key"], "value", probabilities, repeats
        ).collect(),
        expected,
    )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    # In double precision 0.7 * 90 is just under 63, which would interpolate to slightly below the exact decile.
    assert collect_quantiles(
        spark.range(91).selectExpr("id * 1e9 AS value"), "value", [0.7]
    ) == [63e9]


def test_quantiles_are_null_without_finite_values(spark):
    df = create_local_dataframe(
        spark, [(None,), (math.nan,), (math.inf,)], "value double"
    )
    assert collect_quantiles(df, "value", [0.5, 1.0]) == [None, None]


def test_auc_matches_pairwise_auc_for_sliced_and_unsliced_groups(spark, skewed):
    rows = [(key, value, int(weight == 1)) for key, value, weight in skewed]
    scores_df = create_local_dataframe(
        spark, rows, "key string, risk_score double, is_fraud int"
    )
    expected = [
        (
            key,
            (
                pairwise_auc(*zip(*group, strict=True))
                if len({label for _, label in group}) == 2
                else None
            ),
        )
        for key, group in group_rows(rows).items()
    ]
    assert_same_rows(ranking.auc(scores_df, ["key"]).collect(), expected)
    curve_summary_df = ranking.summarize_curve(
        ranking.compute_roc_pr_curve(scores_df, ["key"]), ["key"]
    )
    assert_same_rows(curve_summary_df.select("key", "auc").collect(), expected)


def test_salted_join_matches_plain_join_and_salts_hot_and_null_keys(strained_spark):
    spark = strained_spark
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 20_000, 2).selectExpr("id AS key", "-id AS found")
    hot_keys_df = estimate_hot_keys(df.select("key"))
    assert {key: n_salts >= 8 for key, n_salts in hot_keys_df.collect()} == {
        0: True,
        None: True,
    }
    joined_df = salted_left_join(df, lookup_df, hot_keys_df, "id")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_partitions_exceeding_cumulative_broadcast_limit_are_oversized(strained_spark):
    strained_spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    partition_sizes = {"tiny": 5, "small": 100, "medium": 120, "large": 1000}
    rows = [
        (partition, str(i))
        for partition, size in partition_sizes.items()
        for i in range(size)
    ]
    lookup_df = create_local_dataframe(strained_spark, rows, "part string, key string")
    assert find_oversized_partitions(lookup_df, F.col("part"), "key") == {
        "medium",
        "large",
    }


def test_prefilter_requires_selective_keys_within_broadcast_limit(strained_spark):
    lookup_df = strained_spark.range(1000).selectExpr("string(id) AS key")
    keys_df = create_local_dataframe(
        strained_spark, [("7",), ("7",), ("unknown",), (None,)], "key string"
    )
    assert prefilter_by_keys(lookup_df, keys_df) is lookup_df
    strained_spark.conf.set(BROADCAST_LIMIT_SETTING, "1000000")
    assert prefilter_by_keys(lookup_df, keys_df).collect() == [("7",)]
    assert prefilter_by_keys(lookup_df, lookup_df) is lookup_df
