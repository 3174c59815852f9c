"""Numeric expressions that handle null, NaN and infinite input, and binning with exact boundary comparisons."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnLike) -> Column:
    """Return true if finite, false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_default(value: ColumnLike, default: float | None = None) -> Column:
    """Return the value if it is finite, otherwise ``default``."""
    return F.when(F.abs(value) < math.inf, as_column(value)).otherwise(default)


def finite_or_default_sql(value: str, default: float | None = None) -> str:
    """Return ``finite_or_default`` as a SQL string, which is much faster to build for hundreds of columns."""
    return f"if(abs({value}) < double('inf'), {value}, {'NULL' if default is None else double_sql(default)})"


def double_sql(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"double('{float(value)!r}')"


def double_array(values: Sequence[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return F.expr(f"cast(array({', '.join(map(double_sql, values))}) AS array<double>)")


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, default: float | None = None
) -> Column:
    """Return the quotient, or ``default`` where the denominator is zero."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def widen_count(count: ColumnLike) -> Column:
    """Cast a count to decimal so that the product of two counts is exact and cannot overflow."""
    return as_column(count).cast("decimal(18,0)")


def clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def sigmoid(log_odds: ColumnLike) -> Column:
    return 1.0 / (1.0 + F.exp(-as_column(log_odds)))


def exceeds(value: ColumnLike, limit: Column | float) -> Column:
    """Check whether a statistic exceeds ``limit``, ignoring floating-point noise. Null and NaN return false."""
    return F.coalesce(F.round(F.nanvl(value, F.lit(None)), 6) > limit, F.lit(False))


def bin_index(
    value: ColumnLike, edges: Sequence[float], right_closed: bool = False
) -> Column:
    """Return the bin index of a finite value for ascending ``edges``, from 0 to ``len(edges)``.

    A value on an edge falls in the upper bin, or the lower bin if ``right_closed``. Uses a binary search over the
    exact edges, because dividing by a bin width misassigns boundary values.
    """
    value = as_column(value)

    def build_search_tree(low: int, high: int) -> Column | int:
        if low == high:
            return low
        mid = (low + high) // 2
        is_below = value <= edges[mid] if right_closed else value < edges[mid]
        return F.when(is_below, build_search_tree(low, mid)).otherwise(
            build_search_tree(mid + 1, high)
        )

    return F.when(is_finite(value), build_search_tree(0, len(edges)))


def grid_floor(value: ColumnLike, steps: int) -> Column:
    """Return the largest ``k`` with ``k / steps <= value`` in double precision, for grids too fine to enumerate."""
    nearest = F.rint(as_column(value) * steps)
    return F.when(nearest / steps <= as_column(value), nearest).otherwise(nearest - 1)


def grid_ceiling(value: ColumnLike, steps: int) -> Column:
    """Return the smallest ``k`` with ``k / steps >= value`` in double precision."""
    return -grid_floor(-as_column(value), steps)


def shuffle_key(row_id: ColumnLike, seed: int) -> Column:
    """Return a pseudo-random 64-bit sort key from the id and seed, independent of partitioning and row order."""
    return F.xxhash64(F.lit(seed), row_id)


def uniform(row_id: ColumnLike, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1), uncorrelated with any ``shuffle_key`` used for sampling."""
    return F.shiftrightunsigned(F.xxhash64(shuffle_key(row_id, seed)), 11) / float(
        2**53
    )
