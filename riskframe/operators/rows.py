"""Filtering, deduplication and reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite

LABEL = "is_fraud"
SCORE = "risk_score"
# Frequency weight in pre-aggregated scores: the number of source rows each row represents.
REPEATS = "n_repeats"


def labelled(df: DataFrame) -> DataFrame:
    """Return rows labelled as fraud (1) or legitimate (0)."""
    return df.filter(F.col(LABEL).isin(0, 1))


def filter_labelled_scores(df: DataFrame) -> DataFrame:
    """Return labelled rows with a finite risk score."""
    return labelled(df).filter(is_finite(SCORE))


def count_where(scores: DataFrame, condition: Column | bool = True) -> Column:
    """Build an aggregate counting rows that match ``condition``, weighted by ``REPEATS`` if present in ``scores``."""
    predicate = F.lit(condition)
    return (
        F.zeroifnull(F.sum(F.when(predicate, F.col(REPEATS))))
        if REPEATS in scores.columns
        else F.count_if(predicate)
    )


def deduplicate_transactions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``txn_id`` with the given columns.

    Redeliveries are exact duplicates, so a distinct over the selected columns removes them, mostly before the shuffle.
    """
    return log_df.select("txn_id", *columns).distinct()


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as earliest.

    Spark applies a rank limit within each input partition first, so a hot key shuffles only one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(tag_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as the leading column ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``(feature, value)`` rows. Generates far less code than the built-in ``unpivot``."""
    values = ", ".join(f"cast(`{name}` AS {as_type})" for name in columns)
    names = ", ".join(f"'{name}'" for name in columns)
    exploded_df = df.selectExpr(
        *keep, f"posexplode(array({values})) AS (_position, value)"
    )
    return exploded_df.selectExpr(
        *keep, f"array({names})[_position] AS feature", "value"
    )
