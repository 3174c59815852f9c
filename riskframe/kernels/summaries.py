"""Partial aggregates over one column of an Arrow batch, returned as small arrays that Spark merges per column."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Summary = tuple[Sequence, ...]


def present_count(column: pa.Array) -> Summary:
    return ([len(_drop_missing(column))],)


def extremes(column: pa.Array) -> Summary:
    """Return the minimum and maximum non-missing values as doubles."""
    min_max = pc.min_max(_drop_missing(column).cast(pa.float64(), safe=False)).as_py()
    return [min_max["min"]], [min_max["max"]]


def value_counts(column: pa.Array) -> Summary:
    """Return distinct non-missing values and their counts. Floats stay numeric; other types are cast to string."""
    values, counts = pc.value_counts(_drop_missing(column)).flatten()
    nulls = pa.nulls(len(values))
    if pa.types.is_floating(values.type):
        # Adding zero turns -0.0 into 0.0.
        return pc.add(values, 0.0), nulls, counts
    return nulls, values.cast(pa.string()), counts


def clipped_counts(column: pa.Array, ranges: Sequence[tuple[float, float]]) -> Summary:
    """Return counts per finite value, after clipping values outside the ascending ``ranges`` to a range boundary.

    Clipping preserves order, so the ranks of values inside a range are unchanged.
    """
    lows, highs = np.transpose(ranges)
    values = np.maximum(_finite_values(column), lows[0])
    return np.unique(
        np.minimum(values, highs[np.searchsorted(lows, values, "right") - 1]),
        return_counts=True,
    )


def bin_counts(column: pa.Array, edges: Sequence[float]) -> Summary:
    """Return the indices and counts of non-empty right-closed bins. Null and non-finite values go in bin -1."""
    values = column.to_numpy(zero_copy_only=False)
    return np.unique(
        np.where(np.isfinite(values), np.searchsorted(edges, values), -1),
        return_counts=True,
    )


def _drop_missing(column: pa.Array) -> pa.Array:
    return column.filter(pc.invert(column.is_null(nan_is_null=True)))


def _finite_values(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values[np.isfinite(values)]
