"""Test per-column statistics on columns large enough to require sketching across multiple batches and tasks."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators import profile
from riskframe.operators.columns import RANK_ERROR, column_histograms, column_quantiles
from tests.compare import assert_approx_quantile, assert_same_rows

N_ROWS = 70_000


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=N_ROWS)
    return {
        "distinct": noise,
        "ascending": np.arange(N_ROWS, dtype=float),
        "one_value_in_three": np.where(rng.random(N_ROWS) < 1 / 3, 0.25, noise),
        "crowded": 1e9 + noise * 1e-3,
        "sparse": np.where(rng.random(N_ROWS) < 0.0002, noise, math.nan),
        "odd": rng.choice([math.nan, math.inf, -math.inf, 0.0, -0.0, 2.0], N_ROWS),
        "empty": np.full(N_ROWS, math.nan),
    }


@pytest.fixture(scope="module")
def table(spark, columns, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("columns") / "table")
    spark.createDataFrame(pa.table(columns)).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


def finite_values(columns) -> dict[str, np.ndarray]:
    return {
        name: values[np.isfinite(values)]
        for name, values in columns.items()
        if np.isfinite(values).any()
    }


def test_quantiles_are_exact(table, columns):
    probabilities = {
        "highest": 1.0,
        "lowest": 0.0,
        "median": 0.5,
        "just_over": 0.501,
        "p99": 0.99,
    }
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in finite_values(columns).items()
    ]
    actual = column_quantiles(table, table.columns, probabilities).collect()
    assert_same_rows(actual, expected)
    assert {row.feature: row.median for row in actual}["crowded"] == pytest.approx(
        np.median(columns["crowded"]), 1e-15
    )


def test_approx_quartiles_are_within_rank_error(table, columns):
    stats_by_column = {
        name: stats
        for name, *stats in profile.describe_approximately(
            table, table.columns
        ).collect()
    }
    assert stats_by_column.pop("empty") == [0, *[None] * 5]
    for name, values in finite_values(columns).items():
        n_values, minimum, *quartiles, maximum = stats_by_column[name]
        assert (n_values, minimum, maximum) == (len(values), values.min(), values.max())
        for probability, actual in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert_approx_quantile(values, actual, probability, RANK_ERROR)


@pytest.mark.parametrize(
    ("count", "error"),
    [(profile.distinct_counts, 0), (profile.estimated_distinct_counts, 0.05)],
)
def test_distinct_counts_merge_across_batches(table, columns, count, error):
    for row in count(table, table.columns).collect():
        non_nan = columns[row.feature][~np.isnan(columns[row.feature])]
        assert (row.n_present, row.n_distinct) == (
            len(non_nan),
            pytest.approx(len(np.unique(non_nan)), rel=error),
        )


def test_histogram_assigns_edge_values_to_lower_bin(table, columns):
    values = columns["odd"]
    expected = [
        ("odd", -1, (~np.isfinite(values)).sum()),
        ("odd", 0, (values == 0).sum()),
        ("odd", 2, (values == 2).sum()),
    ]
    assert (
        sorted(column_histograms(table, {"odd": [0.0, 0.0, 2.0]}).collect()) == expected
    )


def test_describe_lists_all_columns_of_empty_table(table):
    empty_df = table.filter("ascending < 0")
    for describe_fn in (profile.describe, profile.describe_approximately):
        counts = dict(
            describe_fn(empty_df, table.columns).select("feature", "n_values").collect()
        )
        assert counts == dict.fromkeys(table.columns, 0)


@pytest.mark.parametrize("n_rows", [1, 2, 333, 1999, 2000, 2500])
def test_quantiles_are_exact_around_sketch_size_threshold(table, columns, n_rows):
    probabilities = {"lowest": 0.0, "decile": 0.1, "median": 0.5, "nearly_all": 0.9999}
    (actual,) = column_quantiles(
        table.filter(f"ascending < {n_rows}"), ["distinct"], probabilities
    ).collect()
    assert actual[2:] == pytest.approx(
        np.quantile(columns["distinct"][:n_rows], list(probabilities.values())), 1e-12
    )
