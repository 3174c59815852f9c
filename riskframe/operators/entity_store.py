"""Upserts and lookups for the entity store, the keyed table of entity risk used in scoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.functions.temporal import timestamp_ntz_literal
from riskframe.functions.text import entity_key, empty_to_null
from riskframe.operators.entities import ENTITY_COLUMNS, LOG_ENTITIES
from riskframe.operators.lookup import (
    estimate_hot_keys,
    prefilter_by_keys,
    find_oversized_partitions,
    salted_left_join,
)
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import LABEL, get_latest_by_key, melt
from riskframe.operators.slices import Slices

KEY_COL = "entity_key"
_RISK_COLUMNS = ["risk_score", "fraud_rate", "anomaly_score"]
STORE_COLUMNS = [KEY_COL, *ENTITY_COLUMNS, *_RISK_COLUMNS, "transaction_count"]

# Store column -> suffix of the corresponding transaction feature.
FEATURE_SUFFIXES = {
    "risk_score": "risk",
    "fraud_rate": "fraud_rate",
    "transaction_count": "tx_count",
    "anomaly_score": "anomaly",
}


def to_store_updates(risk_df: DataFrame, exported_at: Column) -> DataFrame:
    """Convert computed entity risk to store updates. Missing anomaly scores default to 0."""
    anomaly = (
        F.zeroifnull("avg_anomaly_score")
        if "avg_anomaly_score" in risk_df.columns
        else F.lit(0.0)
    )
    return risk_df.select(
        F.xxhash64(*ENTITY_COLUMNS, "risk_score").alias("update_id"),
        exported_at.alias("exported_at"),
        *ENTITY_COLUMNS,
        "risk_score",
        "fraud_rate",
        anomaly.alias("anomaly_score"),
        "transaction_count",
    )


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add ``entity_key`` and a rejection ``reason`` that lists the invalid columns, or is null for a valid update."""
    checks = {
        name: F.col(name).isNotNull()
        for name in ("update_id", "exported_at", *ENTITY_COLUMNS, "transaction_count")
    }
    checks |= {name: is_finite(name) for name in _RISK_COLUMNS}
    invalid_cols = F.concat_ws(
        ", ",
        *(
            F.when(is_valid, F.lit(None)).otherwise(name)
            for name, is_valid in checks.items()
        ),
    )
    return updates.withColumns(
        {
            KEY_COL: entity_key(*ENTITY_COLUMNS),
            "reason": F.concat(F.lit("unusable "), empty_to_null(invalid_cols)),
        }
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    return (
        validate_updates(updates)
        .filter(F.col("reason").isNull())
        .select(*STORE_COLUMNS, "exported_at", "update_id")
    )


def upsert_entities(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the valid ``updates``.

    Each row keeps its source ``exported_at`` and ``update_id`` and is only replaced by a later export, so the upsert
    is idempotent and handles out-of-order exports.
    """
    candidates = filter_valid_updates(updates).unionByName(
        store, allowMissingColumns=True
    )
    return get_latest_by_key(candidates, [KEY_COL], ["exported_at", "update_id"])


def request_entities() -> dict[str, Column]:
    """Return the entity ID columns of a request or logged transaction by entity type. Empty IDs become null."""
    return {
        entity_type: empty_to_null(column)
        for entity_type, column in LOG_ENTITIES.items()
    }


def request_keys() -> Column:
    """Build an array of store keys for a request's entities, with null for each missing entity."""
    return F.array(
        *(
            entity_key(F.lit(entity_type), entity_id)
            for entity_type, entity_id in request_entities().items()
        )
    )


def filter_to_requested_keys(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``table`` to the ``entity_key`` values in a cached micro-batch, if the filter is selective enough."""
    return prefilter_by_keys(
        table, requests.select(F.explode(request_keys()).alias(KEY_COL)).distinct()
    )


def join_entity_features(
    df: DataFrame,
    store: DataFrame,
    entity_ids: Mapping[str, Column],
    suffixes: Mapping[str, str],
    row_id_col: str,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Left join ``<entity type>_<suffix>`` for each entity in ``entity_ids`` and store column in ``suffixes``.

    The store's size is estimated first. Entity types that fit the broadcast budget are broadcast, and the rest use a
    shuffle join with salted hot keys. Hot keys are sampled from ``sample_source``, if given, which should have the
    same IDs as ``df`` and be cheaper to scan.
    """
    key = F.col(KEY_COL)
    filtered_store = store.filter(F.substring_index(key, "#", 1).isin(*entity_ids))
    oversized = find_oversized_partitions(
        filtered_store, F.substring_index(key, "#", 1), KEY_COL
    )
    sample_source = df if sample_source is None else sample_source
    for entity_type, entity_id in entity_ids.items():
        join_key = entity_key(F.lit(entity_type), entity_id).alias(KEY_COL)
        feature_cols = [
            F.col(name).alias(f"{entity_type}_{suffix}")
            for name, suffix in suffixes.items()
        ]
        lookup_df = store.filter(key.startswith(f"{entity_type}#")).select(
            key, *feature_cols
        )
        keyed_df = df.select("*", join_key)
        if entity_type in oversized:
            df = salted_left_join(
                keyed_df,
                lookup_df,
                estimate_hot_keys(sample_source.select(join_key)),
                row_id_col,
            ).drop(KEY_COL)
        else:
            df = keyed_df.join(F.broadcast(lookup_df), KEY_COL, "left").drop(KEY_COL)
    return df


def max_entity_risk() -> Column:
    """Return the maximum of a request's joined entity risk columns, floored at 0."""
    return F.greatest(
        F.lit(0.0), *(f"{entity_type}_risk" for entity_type in LOG_ENTITIES)
    )


def with_entity_risk(df: DataFrame, store: DataFrame, row_id_col: str) -> DataFrame:
    """Add the stored risk of each of a request's entities, and their maximum as ``entity_risk``."""
    enriched_df = join_entity_features(
        df, store, request_entities(), {"risk_score": "risk"}, row_id_col
    )
    return enriched_df.withColumn("entity_risk", max_entity_risk())


def lookup_coverage(enriched_df: DataFrame, group_col: Column) -> DataFrame:
    """Compute lookup counts, hit rate and fraud rates of labelled hits and misses per ``group_col`` and entity type."""
    lookup_structs = [
        F.struct(
            F.lit(entity_type),
            entity_id.isNotNull(),
            F.col(f"{entity_type}_risk").isNotNull(),
        )
        for entity_type, entity_id in request_entities().items()
    ]
    lookups = enriched_df.select(
        "*", F.inline(F.array(*lookup_structs)).alias("entity_type", "_named", "_known")
    ).filter("_named")
    is_hit = F.col("_known")
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))
    return lookups.groupBy(group_col, "entity_type").agg(
        F.count("*").alias("n_lookups"),
        F.count_if(is_hit).alias("n_known"),
        (F.count_if(is_hit) / F.count("*")).alias("coverage"),
        F.avg(F.when(is_hit, label)).alias("known_fraud_rate"),
        F.avg(F.when(~is_hit, label)).alias("unknown_fraud_rate"),
    )


def fill_with_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Impute nulls with each column's exact median. ``df`` is read several times, so it should be materialized."""
    medians_df = compute_exact_quantiles(
        melt(df, columns), ["feature"], "value", {"median": 0.5}
    )
    medians = {row.feature: row.median for row in medians_df.collect()}
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(medians.get(name)))
            for name in columns
        }
    )


def get_entity_risk_as_of(
    transactions: DataFrame, store: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return ``(txn_id, entity_risk)`` as of each ``event_time`` from the valid ``exports``, falling back to the store.

    A key can have many exports and many transactions, so this avoids a many-to-many join. Both are unioned into one
    timeline per key, and the latest published risk is forward-filled onto each transaction.
    """
    exploded = transactions.select(
        "txn_id", "event_time", F.posexplode(request_keys()).alias("_nth", KEY_COL)
    )
    # Keep the first key even if it is null, so that transactions without entities are not dropped.
    lookups = exploded.filter(F.col(KEY_COL).isNotNull() | (F.col("_nth") == 0)).drop(
        "_nth"
    )

    grouped_exports = exports.groupBy(KEY_COL, F.col("exported_at").alias("event_time"))
    deduped_exports = grouped_exports.agg(
        F.max_by("risk_score", "update_id").alias("risk_score")
    )
    baseline = store.select(
        KEY_COL, timestamp_ntz_literal(datetime.min).alias("event_time"), "risk_score"
    )
    history = deduped_exports.unionByName(baseline).filter(
        F.substring_index(KEY_COL, "#", 1).isin(*LOG_ENTITIES)
    )

    slices = Slices.draw(
        lookups.unionByName(history, allowMissingColumns=True), [KEY_COL], "event_time"
    )
    history = slices.assign(history)
    slice_end_risk = F.max_by("risk_score", "event_time").alias("_closing")
    summary = slices.summarise(
        history.unionByName(slices.every_slice(), allowMissingColumns=True),
        slice_end_risk,
    )
    timeline = slices.assign(lookups).unionByName(history, allowMissingColumns=True)
    with_prior_risk = slices.carry(
        timeline,
        summary,
        {"_opening": F.last("_closing", ignorenulls=True).over(slices.earlier())},
    )

    latest_risk = F.last("risk_score", ignorenulls=True).over(
        slices.window().orderBy("event_time")
    )
    filled = with_prior_risk.withColumn(
        "_risk", F.coalesce(latest_risk, "_opening")
    ).filter(F.col("txn_id").isNotNull())
    return filled.groupBy("txn_id").agg(
        F.greatest(F.lit(0.0), F.max("_risk")).alias("entity_risk")
    )
