"""Join and sampling helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.llm.batches import text_of
from riskframe.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_BYTES,
    estimate_hot_keys,
    salted_left_join,
)

_BROADCAST_ROW_BYTES = 96


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left join a materialized ``lookup_df`` that has unique keys and a few numeric columns.

    The lookup is broadcast if its size, estimated from its row count, fits the broadcast limit, which avoids shuffling
    the texts. Otherwise both sides are shuffled, and hot keys are salted by ``salt_by`` to spread them across tasks.
    """
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if lookup_df.count() * _BROADCAST_ROW_BYTES <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return salted_left_join(
        df, lookup_df, estimate_hot_keys(df.select(join_key)), salt_by
    )


def estimate_num_partitions(
    df: DataFrame, n_items: int, items_per_partition: int
) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within ``items_per_partition``."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-n_items // items_per_partition),
    )


def bounded_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect at most ``max_rows`` rows for model fitting. The sample and its order depend only on row content.

    A prefilter keeps only slightly more than ``max_rows``. Without it, every task would send its own top ``max_rows``.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
        .collect()
    )


def sample_passages(
    docs: DataFrame, max_passages: int, length: int, id_col: str, text_col: str
) -> list[str]:
    """Sample passages of up to ``length`` characters at random offsets in random documents, as context for examples."""
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("draw"), text_of(text_col).alias("text")
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    )
    passages = texts.select("draw", F.substring("text", start, length).alias("text"))
    return [row.text for row in bounded_sample(passages, max_passages)]
