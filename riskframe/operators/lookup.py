"""Key lookups in tables that grow with the data, such as the entity store and the category dictionaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import materialize_summary

BROADCAST_LIMIT_SETTING = "spark.riskframe.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 64
_MIN_REDUCTION_FACTOR = 4
_SAMPLE_ROWS = 1_000_000
_MAX_HOT_KEYS = 10_000


def find_oversized_partitions(
    table: DataFrame, partition_col: Column, key: str
) -> set[str]:
    """Return the ``partition_col`` values whose rows do not fit in the broadcast budget.

    Partitions share one budget, allocated smallest first. The size estimate assumes that each row holds a key and a
    few numeric columns. ``partition_col`` must have low cardinality.
    """
    sizes = table.groupBy(partition_col).agg(_estimate_broadcast_bytes(key)).collect()
    budget = _get_broadcast_budget(table)
    oversized = set()
    for partition, size_bytes in sorted(sizes, key=lambda row: row[1]):
        budget -= size_bytes
        if budget < 0:
            oversized.add(partition)
    return oversized


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``table`` to the single-column ``keys_df`` if the keys can be broadcast and are selective enough.

    This lets a micro-batch filter a much larger table during the scan, instead of shuffling it for a few lookups.
    """
    (key,) = keys_df.columns
    n_keys, size_bytes = keys_df.agg(
        F.count("*"), _estimate_broadcast_bytes(key)
    ).first()
    if (
        size_bytes > _get_broadcast_budget(table)
        or n_keys * _MIN_REDUCTION_FACTOR > table.count()
    ):
        return table
    return table.join(F.broadcast(keys_df), key, "left_semi")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, broadcasting or salting to avoid skew. The keys must be distinct."""
    (size_bytes,) = (
        keys_df.select(F.concat_ws(",", *keys_df.columns).alias("key"))
        .agg(_estimate_broadcast_bytes("key"))
        .first()
    )
    if size_bytes <= _get_broadcast_budget(df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    hashed = df.withColumn("_row", F.xxhash64(*df.columns))
    hot_keys = estimate_hot_keys(df.select(*keys_df.columns))
    joined = salted_left_join(
        hashed, keys_df.withColumn("_found", F.lit(True)), hot_keys, "_row"
    )
    return joined.filter("_found").drop("_row", "_found")


def estimate_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Sample ``keys_df`` to estimate which keys would skew a shuffle partition and how many salts each needs."""
    n_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(keys_df.count(), 1)
    rows_per_salt = max(min(n_rows, _SAMPLE_ROWS) / (4 * n_partitions), 1.0)
    counts = (
        keys_df.sample(min(1.0, _SAMPLE_ROWS / n_rows), seed=0)
        .groupBy(*keys_df.columns)
        .count()
    )
    salt_counts = counts.select(
        *keys_df.columns, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )
    return materialize_summary(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, row_id_col: str
) -> DataFrame:
    """Left join with a shuffle, salting hot keys (including null) and replicating their lookup rows for every salt.

    ``hot_keys`` comes from ``estimate_hot_keys`` and defines the join columns. Keys in ``lookup_df`` must be unique.
    """
    join_keys = [name for name in hot_keys.columns if name != "_salts"]
    aliases = {name: f"_hot_{name}" for name in join_keys}
    broadcast_hot_keys = F.broadcast(hot_keys.withColumnsRenamed(aliases))
    is_hot = [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()]
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(broadcast_hot_keys, is_hot, "left").select(
            *side_df.columns, salt.alias("_salt")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(row_id_col), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def _get_broadcast_budget(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_broadcast_bytes(key: str) -> Column:
    return F.zeroifnull(F.sum(F.octet_length(key))) + _ROW_OVERHEAD_BYTES * F.count("*")
