"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    double_sql,
    finite_or_default,
    finite_or_default_sql,
)
from riskframe.operators.rows import melt


@dataclass(frozen=True)
class Scaler:
    """Column order, means and scales. Null and non-finite values are treated as 0; constant columns have scale 1."""

    columns: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        value = F.col("value")
        has_variance = (F.min(value) < F.max(value)) & (F.stddev_pop(value) > 0)
        mean = F.when(has_variance, F.avg(value)).otherwise(F.min(value))
        long_df = melt(df, columns).withColumn("value", finite_or_default(value, 0.0))
        stats_df = long_df.groupBy("feature").agg(
            finite_or_default(mean, 0.0),
            finite_or_default(F.when(has_variance, F.stddev_pop(value)), 1.0),
        )
        stats_by_column = {name: stats for name, *stats in stats_df.collect()}
        means, scales = zip(
            *(stats_by_column.get(name, (0.0, 1.0)) for name in columns), strict=True
        )
        return cls(list(columns), list(means), list(scales))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        # Multiply by the reciprocal: checked divisions would make the generated code too large for the JVM to compile.
        scaled_exprs = {
            name: f"({finite_or_default_sql(name, 0.0)} - {double_sql(mean)}) * {double_sql(1 / scale)} AS {name}"
            for name, mean, scale in zip(
                self.columns, self.means, self.scales, strict=True
            )
        }
        return df.selectExpr(*(scaled_exprs.get(name, name) for name in df.columns))
