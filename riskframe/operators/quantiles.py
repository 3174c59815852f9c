"""Exact order statistics and quantiles for groups of any size.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. This module splits large groups
into value ranges (slices), counts each slice, and only shuffles and sorts those that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.operators.slices import SLICE, Slices

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def as_fraction(value: float) -> Fraction:
    """Convert a float to the closest fraction with a bounded denominator, e.g. 0.7 to 7/10."""
    return Fraction(value).limit_denominator(10**8)


def scaled_rank(count: Column, fraction: Fraction) -> Column:
    """Compute ``floor(count * fraction)`` with integer arithmetic to avoid floating-point error in the rank."""
    denominator = F.lit(fraction.denominator)
    numerator = fraction.numerator
    return F.call_function("div", count, denominator) * numerator + F.call_function(
        "div", count % denominator * numerator, denominator
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
    repeats: str | None = None,
) -> DataFrame:
    """Return each group's ``n_values`` and a ``picked`` array of its values at the given 0-based ascending ranks.

    ``ranks_fn`` maps the group size to the target ranks and may reference the key columns. Out-of-range ranks yield
    null, and null values are ignored. ``repeats`` optionally names a column of frequency weights.
    """
    weight = F.col(repeats) if repeats else F.lit(1)
    values = df.select(*keys, value_col, weight.alias("_size")).filter(
        F.col(value_col).isNotNull()
    )
    slices = Slices.draw(values, keys, value_col)
    sliced = slices.assign(values)

    slice_sizes = slices.summarise(sliced, F.sum("_size").alias("_size")).withColumns(
        {
            "_before": F.coalesce(F.sum("_size").over(slices.earlier()), F.lit(0)),
            "_total": F.sum("_size").over(slices.group()),
        }
    )
    target_ranks = ranks_fn(F.col("_total"))
    has_target_rank = F.exists(
        F.array(*target_ranks), lambda rank: _contains_rank(rank, "_before", "_size")
    )
    # Always keep a group's first slice, so that the group has an output row even if every rank is out of range.
    slice_cols = {
        "_before": F.col("_before"),
        "_total": F.col("_total"),
        "_needed": has_target_rank | (F.col("_before") == 0),
    }
    candidates = slices.carry(sliced, slice_sizes, slice_cols).filter(
        F.coalesce("_needed", F.lit(True))
    )

    value_counts = candidates.groupBy(*keys, SLICE, "_before", "_total", value_col).agg(
        F.sum("_size").alias("_size")
    )
    cumulative_count = F.coalesce("_before", F.lit(0)) + F.sum("_size").over(
        slices.window().orderBy(value_col)
    )
    ranked = value_counts.withColumns(
        {
            "_before": cumulative_count - F.col("_size"),
            "_total": F.coalesce("_total", F.sum("_size").over(slices.window())),
        }
    )
    rank_values = [
        F.max(F.when(_contains_rank(rank, "_before", "_size"), F.col(value_col)))
        for rank in target_ranks
    ]
    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("n_values"), F.array(*rank_values).alias("picked")
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    repeats: str | None = None,
) -> DataFrame:
    """Compute ``n_values`` and one linearly interpolated quantile per probability for each group with finite values."""
    fractions = {
        name: as_fraction(probability) for name, probability in probabilities.items()
    }

    def get_bounding_ranks(count: Column) -> list[Column]:
        lower_ranks = [
            scaled_rank(count - 1, fraction) for fraction in fractions.values()
        ]
        return [rank for low in lower_ranks for rank in (low, low + 1)]

    def interpolate(idx: int, fraction: Fraction) -> Column:
        low = F.col("picked")[2 * idx]
        high = F.col("picked")[2 * idx + 1]
        remainder = (
            (F.col("n_values") - 1)
            % fraction.denominator
            * fraction.numerator
            % fraction.denominator
        )
        return F.when(remainder == 0, low).otherwise(
            low + (high - low) * (remainder / fraction.denominator)
        )

    order_stats = compute_order_statistics(
        df.filter(is_finite(value_col)), keys, value_col, get_bounding_ranks, repeats
    )
    quantiles = [
        interpolate(idx, fraction).alias(name)
        for idx, (name, fraction) in enumerate(fractions.items())
    ]
    return order_stats.select(*keys, "n_values", *quantiles)


def collect_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Collect a column's exact quantiles to the driver. Each is None if the column has no finite values."""
    named_probabilities = {
        f"q{idx}": probability for idx, probability in enumerate(probabilities)
    }
    return list(
        compute_exact_quantiles(df, [], value_col, named_probabilities)
        .select(*named_probabilities)
        .collect()[0]
    )


def _contains_rank(rank: Column, offset_col: str, size_col: str) -> Column:
    return (rank >= F.col(offset_col)) & (rank < F.col(offset_col) + F.col(size_col))
