"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from riskframe.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}', can_have_nan = true)"
            )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir) -> None:
    columns, expected = run_sql(query, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_approx_quantile(
    values, actual: float, quantile: float, tolerance: float
) -> None:
    """Assert that ``actual`` is the given ``quantile`` of ``values``, within a rank error of ``tolerance``."""
    values = np.asarray(values)
    assert (
        np.mean(values < actual) <= quantile + tolerance
        and np.mean(values <= actual) >= quantile - tolerance
    )


def pairwise_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def read_reports(folder, name: str) -> list[dict]:
    """Read the JSON reports with the given name from a job's output folder, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(folder).glob(f"reports/{name}-*.json"))
    ]


def _row_sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
