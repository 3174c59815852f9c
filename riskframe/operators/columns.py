"""Column statistics for very wide tables.

Hundreds of aggregates in one query make the generated code too large for the JVM to compile, so built-in aggregates run
over groups of columns, with one column-pruned scan per group. Value counts are computed per Arrow batch inside tasks
and merged by Spark, which avoids an unpivoted row and a hash lookup for every cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.numeric import is_finite
from riskframe.kernels import summaries
from riskframe.kernels.summaries import Summary
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import melt, union_all
from riskframe.sources.workspace import materialize

# Maximum rank error of an approximate quantile, as a fraction of the column's value count.
RANK_ERROR = 0.001

# Spark hash-aggregates up to 128 sketches per task, then falls back to sort-based aggregation.
_SKETCHES_PER_SCAN = 100


def summarise_columns(
    df: DataFrame,
    summarisers: Mapping[str, Callable[[pa.Array], Summary]],
    fields_ddl: str,
) -> DataFrame:
    """Summarise each column per Arrow batch, returning ``feature`` and the fields in ``fields_ddl``."""
    schema = StructType.fromDDL(f"feature string, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)
    names = list(summarisers)
    functions = list(summarisers.values())

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(column)
                for func, column in zip(functions, batch.columns, strict=True)
            ]
            feature = pa.array(names).take(
                np.repeat(
                    np.arange(len(names)), [len(summary[0]) for summary in results]
                )
            )
            field_chunks = zip(
                arrow_schema.types[1:], zip(*results, strict=True), strict=True
            )
            arrays = [
                pa.concat_arrays([pa.array(chunk, dtype) for chunk in chunks])
                for dtype, chunks in field_chunks
            ]
            yield pa.record_batch([feature, *arrays], schema=arrow_schema)

    return df.selectExpr(*(f"`{name}`" for name in names)).mapInArrow(
        summarise_batches, schema
    )


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact ``n_values``, ``minimum`` and ``maximum``, and ``quantiles`` within ``RANK_ERROR``, for each column
    with finite values. Only Spark's mergeable sketches are shuffled."""
    groups = (
        columns[start : start + _SKETCHES_PER_SCAN]
        for start in range(0, len(columns), _SKETCHES_PER_SCAN)
    )
    agg_exprs = [
        F.count("*").alias("n_values"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.percentile_approx("value", list(probabilities), round(1 / RANK_ERROR)).alias(
            "quantiles"
        ),
    ]
    return union_all(
        melt(df, group).where(is_finite("value")).groupBy("feature").agg(*agg_exprs)
        for group in groups
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles in two passes for each column with finite values; see ``compute_exact_quantiles``.

    The first pass finds a narrow range guaranteed to contain each quantile. The second reduces values outside those
    ranges to counts, so most of the table is aggregated before the shuffle.
    """
    probability_bounds = np.add.outer(
        sorted(probabilities.values()), [-3 * RANK_ERROR, 3 * RANK_ERROR]
    ).clip(0, 1)
    # Below this count the margin spans only a few values, and could miss the two that a quantile lies between.
    approx_df = approx_column_quantiles(
        df, columns, probability_bounds.ravel().tolist()
    ).where(F.col("n_values") >= 2 / RANK_ERROR)
    value_bounds = dict(approx_df.select("feature", "quantiles").collect())
    ranges = {
        name: np.reshape(value_bounds.get(name, [-np.inf, np.inf]), (-1, 2))
        for name in columns
    }
    summarisers = {
        name: partial(summaries.clipped_counts, ranges=col_ranges)
        for name, col_ranges in ranges.items()
    }
    candidates_df = materialize(
        summarise_columns(df, summarisers, "value double, n_rows long")
    )
    return compute_exact_quantiles(
        candidates_df, ["feature"], "value", probabilities, repeats="n_rows"
    )


def column_histograms(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Compute ``n_rows`` per column and right-closed ``bin``, using per-column edges. Bin -1 holds missing values."""
    summarisers = {
        name: partial(summaries.bin_counts, edges=col_edges)
        for name, col_edges in edges.items()
    }
    counts_df = summarise_columns(df, summarisers, "bin long, n_rows long")
    return counts_df.groupBy("feature", "bin").agg(F.sum("n_rows").alias("n_rows"))
