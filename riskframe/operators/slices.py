"""Skew-tolerant ordered window functions.

A regular window sends a whole group to one task, which fails when one customer, device or score source holds a large
share of the table. This module uses a small random sample to detect skewed groups and choose cut points that
range-partition them into slices of about equal size. Windows then run per slice, and values that depend on the rest
of the group come from a per-slice summary.

Only split groups have summaries, so cut points and summaries are bounded by ``MAX_CUTS`` regardless of data size, and
can be broadcast. If no group is split, Spark prunes the summaries, leaving a regular window. The sample affects only
load balance, never results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

SLICE = "_slice"
IS_CUT = "_is_cut"

MIN_ROWS_SETTING = "spark.riskframe.slices.minRows"
DEFAULT_MIN_ROWS = 50_000

USUAL_CUTS, MAX_CUTS = 4_000, 100_000
_SLICES_PER_PARTITION = 8
_DRAWS_PER_SLICE = 8
# A group is split only if it would fill more than this many slices.
_SKEW_TOLERANCE_SLICES = 4


@dataclass(frozen=True)
class Slices:
    """Cut points that range-partition each ``keys`` group by the ``order`` column. Ties stay in the same slice."""

    keys: tuple[str, ...]
    order: str
    cuts: DataFrame
    most_cuts: int = 0

    @classmethod
    def draw(cls, df: DataFrame, keys: Sequence[str], order: str) -> Slices:
        """Sample cut points from ``df``. It need only approximate the data to slice, so pass the cheapest such scan."""
        spark = df.sparkSession
        projected_df = df.select(*keys, order)
        n_rows = projected_df.count()
        rows_per_slice = _compute_rows_per_slice(spark, n_rows)
        if n_rows <= _SKEW_TOLERANCE_SLICES * rows_per_slice:
            return cls(
                tuple(keys),
                order,
                projected_df.select(*keys, F.array(order).alias("_cuts")).limit(0),
            )

        sample_df = projected_df.sample(
            min(1.0, _DRAWS_PER_SLICE / rows_per_slice), seed=0
        ).limit(_DRAWS_PER_SLICE * MAX_CUTS)
        group_samples_df = sample_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(order)).alias("_drawn")
        )
        cut_points = F.array_distinct(
            F.filter("_drawn", lambda _, index: (index + 1) % _DRAWS_PER_SLICE == 0)
        )
        skewed_df = group_samples_df.filter(
            F.size("_drawn") > _SKEW_TOLERANCE_SLICES * _DRAWS_PER_SLICE
        )
        cuts_df = skewed_df.select(*keys, cut_points.alias("_cuts"))
        cuts_table = cuts_df.toArrow()
        max_group_cuts = max(
            (len(group_cuts) for group_cuts in cuts_table["_cuts"]), default=0
        )
        return cls(
            tuple(keys),
            order,
            spark.createDataFrame(cuts_table, cuts_df.schema),
            max_group_cuts,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``IS_CUT`` (whether the group is split) and ``SLICE`` (the number of cut points at or before the row).

        ``SLICE`` is found by binary search, one projection per step. Filter on ``IS_CUT`` and never on ``SLICE``:
        predicate pushdown would inline every step into the next, tripling the expression size each time.
        """
        if not self.most_cuts:
            return df.withColumns({IS_CUT: F.lit(False), SLICE: F.lit(0)})
        df = (
            _left_join_null_safe(df, self.cuts, self.keys)
            if self.keys
            else df.withColumn("_cuts", self.cuts.scalar())
        )
        df = df.withColumns({IS_CUT: F.col("_cuts").isNotNull(), SLICE: F.lit(0)})
        for bit in reversed(range(self.most_cuts.bit_length())):
            at_or_after_cut = f"get(_cuts, {SLICE} + {2**bit - 1}) <= `{self.order}`"
            df = df.withColumn(
                SLICE, F.expr(f"{SLICE} + if({at_or_after_cut}, {2**bit}, 0)")
            )
        return df.drop("_cuts")

    def window(self, *subgroup: str) -> WindowSpec:
        """Return a window over one slice, or one subgroup within it. All such windows share a shuffle."""
        return Window.partitionBy(*self.keys, SLICE, *subgroup)

    def summarise(
        self, sliced_df: DataFrame, *aggregates: Column, subgroup: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate split groups per slice. ``subgroup`` columns must have low cardinality, such as hour of day."""
        return (
            sliced_df.filter(IS_CUT)
            .groupBy(*self.keys, *subgroup, SLICE)
            .agg(*aggregates)
        )

    def every_slice(self) -> DataFrame:
        """Return a placeholder row per slice of each split group, to union in when a summary needs empty slices."""
        slice_index = F.explode(F.sequence(F.lit(0), F.size("_cuts")))
        return self.cuts.select(
            *self.keys, F.lit(True).alias(IS_CUT), slice_index.alias(SLICE)
        )

    def group(self, *subgroup: str) -> WindowSpec:
        """Return a window over summary rows that spans all slices of the same group."""
        return self._in_order(*subgroup).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def earlier(self, *subgroup: str) -> WindowSpec:
        """Return a window over summary rows that spans the preceding slices of the same group."""
        return self._in_order(*subgroup).rangeBetween(Window.unboundedPreceding, -1)

    def carry(
        self,
        sliced_df: DataFrame,
        summary_df: DataFrame,
        exprs: Mapping[str, Column],
        subgroup: Sequence[str] = (),
    ) -> DataFrame:
        """Evaluate ``exprs`` on the summary and join them to each slice's rows; they are null for unsplit groups."""
        join_keys = [*self.keys, *subgroup, SLICE]
        return _left_join_null_safe(
            sliced_df,
            summary_df.select(
                *join_keys, *(expr.alias(name) for name, expr in exprs.items())
            ),
            join_keys,
        )

    def over_group(
        self, sliced_df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level ``aggregates`` to each row, using a window if unsplit and partial aggregation otherwise."""
        is_split = F.col(IS_CUT)
        group_aggs_df = (
            sliced_df.filter(is_split)
            .groupBy(*self.keys)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        return _left_join_null_safe(sliced_df, group_aggs_df, self.keys).withColumns(
            {
                name: F.when(is_split, F.col(name)).otherwise(expr.over(self.window()))
                for name, expr in aggregates.items()
            }
        )

    def running_totals(
        self, sliced_df: DataFrame, count_columns: Sequence[str]
    ) -> DataFrame:
        """Add ``<count>_running``, the group's cumulative sum by ``order`` (ties included), and ``<count>_total``."""
        summary_df = self.summarise(
            sliced_df, *(F.sum(name).alias(name) for name in count_columns)
        )
        summary_exprs, row_exprs = {}, {}
        for name in count_columns:
            running_col = f"{name}_running"
            total_col = f"{name}_total"
            summary_exprs[running_col] = F.sum(name).over(self.earlier())
            summary_exprs[total_col] = F.sum(name).over(self.group())
            row_exprs[running_col] = F.coalesce(running_col, F.lit(0)) + F.sum(
                name
            ).over(self.window().orderBy(self.order))
            row_exprs[total_col] = F.coalesce(
                total_col, F.sum(name).over(self.window())
            )
        return self.carry(sliced_df, summary_df, summary_exprs).withColumns(row_exprs)

    def _in_order(self, *subgroup: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *subgroup).orderBy(SLICE)


def _compute_rows_per_slice(spark: SparkSession, n_rows: int) -> float:
    """Target several slices per shuffle partition, with a minimum size so that splitting is worth its overhead."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(
        max(USUAL_CUTS, _SLICES_PER_PARTITION * n_partitions), MAX_CUTS // 2
    )
    return max(
        int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))),
        n_rows / target_slices,
    )


def _left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left join ``lookup_df``, whose size is bounded by the number of cut points. Null keys match."""
    key_aliases = {name: f"_twin_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())
