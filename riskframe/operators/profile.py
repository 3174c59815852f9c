"""Column profiling: missing values, distinct counts, distributions and numeric type downcasting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, safe_divide
from riskframe.kernels import summaries
from riskframe.operators.columns import (
    column_quantiles,
    summarise_columns,
    approx_column_quantiles,
)
from riskframe.operators.quantiles import QUARTILES
from riskframe.operators.rows import LABEL, melt
from riskframe.sources.workspace import create_local_dataframe

_APPROX_DISTINCT_RSD = 0.02

_INTEGER_RANGES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
_INTEGER_TYPES = (*_INTEGER_RANGES, "bigint")
_FLOAT_TYPES = ("float", "double")


def summarize_dataset(
    rows: DataFrame, row_id_col: str, elapsed_s_col: str
) -> DataFrame:
    """Return a single-row summary of dataset size, class balance, missing values and time span."""
    n_fraud = F.count_if(F.col(LABEL) == 1)
    n_legit = F.count_if(F.col(LABEL) == 0)
    elapsed_s = finite_or_default(F.col(elapsed_s_col).cast("double"))
    n_present = present_counts(rows, rows.columns).agg(F.sum("n_present")).scalar()
    return rows.agg(
        F.count("*").alias("n_samples"),
        F.lit(len(set(rows.columns) - {row_id_col, elapsed_s_col, LABEL})).alias(
            "n_features"
        ),
        n_fraud.alias("n_fraud"),
        n_legit.alias("n_legit"),
        safe_divide(n_fraud, n_fraud + n_legit).alias("fraud_rate"),
        safe_divide(n_legit, n_fraud).alias("positive_weight"),
        (F.count("*") * len(rows.columns) - n_present).alias("missing_values"),
        ((F.max(elapsed_s) - F.min(elapsed_s)) / 3600).alias("time_span_hours"),
    )


def present_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``dtype`` and ``n_present``, the count of values that are neither null nor NaN."""
    counts = summarise_columns(
        rows, dict.fromkeys(columns, summaries.present_count), "n_rows long"
    )
    return _include_all_columns(
        rows, columns, counts.groupBy("feature").agg(F.sum("n_rows").alias("n_present"))
    ).fillna(0)


def distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``dtype``, ``n_present`` and exact ``n_distinct``.

    Grouping by both column and value distributes high-cardinality columns across all tasks.
    """
    value_counts = (
        _count_values(rows, columns)
        .groupBy("feature", "number", "text")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    counts = value_counts.groupBy("feature").agg(
        F.sum("n_rows").alias("n_present"), F.count("*").alias("n_distinct")
    )
    return _include_all_columns(rows, columns, counts).fillna(0)


def estimated_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``dtype``, ``n_present`` and a HyperLogLog ``n_distinct`` (about 2% error) without shuffling values."""
    estimate = F.approx_count_distinct(
        F.xxhash64("number", "text"), _APPROX_DISTINCT_RSD
    ).alias("n_distinct")
    counts = (
        _count_values(rows, columns)
        .groupBy("feature")
        .agg(F.sum("n_rows").alias("n_present"), estimate)
    )
    return _include_all_columns(rows, columns, counts).fillna(0)


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    aggregates = {
        "n_values": F.count,
        "mean": F.avg,
        "std": F.stddev_samp,
        "minimum": F.min,
        "maximum": F.max,
    }
    melted = melt(rows, columns).withColumn("value", finite_or_default("value"))
    stats = melted.groupBy("feature").agg(
        *(agg_fn("value").alias(name) for name, agg_fn in aggregates.items())
    )
    quartiles = column_quantiles(rows, columns, QUARTILES).drop("n_values")
    summary = _include_all_columns(
        rows, columns, stats.join(quartiles, "feature")
    ).fillna(0, ["n_values"])
    return summary.select(
        "feature", "n_values", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def describe_approximately(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles (rank error at most 0.1%), in one pass."""
    summary = _include_all_columns(
        rows, columns, approx_column_quantiles(rows, columns, QUARTILES.values())
    )
    quartiles = [
        F.col("quantiles")[idx].alias(name) for idx, name in enumerate(QUARTILES)
    ]
    return summary.select(
        "feature", "n_values", "minimum", *quartiles, "maximum"
    ).fillna(0, ["n_values"])


def infer_narrowest_types(
    rows: DataFrame, exclude: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Return each numeric column's min and max, and the narrowest type whose range strictly contains them."""
    columns = [
        name
        for name, dtype in rows.dtypes
        if dtype in _INTEGER_TYPES + _FLOAT_TYPES and name not in exclude
    ]
    partial_bounds = summarise_columns(
        rows, dict.fromkeys(columns, summaries.extremes), "low double, high double"
    )
    bounds = partial_bounds.groupBy("feature").agg(
        F.min("low").alias("minimum"), F.max("high").alias("maximum")
    )

    def can_downcast(
        source_types: Sequence[str], limits: np.iinfo | np.finfo
    ) -> Column:
        in_range = (F.col("minimum") > float(limits.min)) & (
            F.col("maximum") < float(limits.max)
        )
        return F.col("dtype").isin(*source_types) & in_range

    type_expr = F.when(can_downcast(_FLOAT_TYPES, np.finfo(np.float32)), "float")
    for name, limits in _INTEGER_RANGES.items():
        type_expr = type_expr.when(can_downcast(_INTEGER_TYPES, limits), name)
    narrow_type = type_expr.otherwise(F.col("dtype")).alias("narrow_type")
    return _include_all_columns(rows, columns, bounds).select(
        "feature", "minimum", "maximum", narrow_type
    )


def cast_columns(rows: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``dtypes``, leaving the others unchanged."""
    casts = {
        name: f"cast({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    }
    return rows.selectExpr(*(casts.get(name, name) for name in rows.columns))


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return summarise_columns(
        rows,
        dict.fromkeys(columns, summaries.value_counts),
        "number double, text string, n_rows long",
    )


def _include_all_columns(
    rows: DataFrame, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Return one row per column with its ``dtype`` and statistics, including columns missing from ``stats``."""
    dtypes = dict(rows.dtypes)
    schema_df = create_local_dataframe(
        rows.sparkSession,
        [(name, dtypes[name]) for name in columns],
        "feature string, dtype string",
    )
    return schema_df.join(stats, "feature", "left")
