"""Streaming jobs for scoring, risk decisions and request validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.functions.policy import Thresholds
from riskframe.functions.temporal import period_start
from riskframe.models.card_scorer import load_card_model
from riskframe.operators import scoring
from riskframe.operators.entity_store import (
    KEY_COL,
    get_entity_risk_as_of,
    filter_to_requested_keys,
    request_keys,
    filter_valid_updates,
)
from riskframe.operators.metrics import PERIOD_S
from riskframe.operators.rows import get_latest_by_key
from riskframe.sources.history import History, overlaps, get_affected_time_ranges
from riskframe.sources.requests import ENTITY_FIELDS, ERROR_STATUS, parse_requests
from riskframe.sources.sinks import BATCH, AppendTable, KeyedTable
from riskframe.sources.store import read_store
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import cached, resolve_output_folder
from riskframe.streaming.exports import EXPORT_COLUMNS, ExportVersionStore
from riskframe.streaming.runner import (
    StreamOptions,
    computed_once,
    deduplicate_events,
    read_event_stream,
    run_foreach_batch,
)

_REQUEST_SCHEMA = "request_id string, received_at timestamp_ntz"
_REJECTS_SCHEMA = (
    f"{_REQUEST_SCHEMA}, status int, error_type string, message string, payload string"
)
_DECISION_SCHEMA = "entity_risk double, risk_score double, decision string"
_LOOKUP_INPUT_COLUMNS = ("txn_id", "event_time", "model_score", *ENTITY_FIELDS)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    thresholds: Thresholds = Thresholds(),
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score each request on the stream exactly once, writing it to ``decisions`` or ``rejects``.

    The entity store is reloaded for every micro-batch: from ``store_dir`` if given, where ``load_entity_store``
    refreshes it, or otherwise from ``data_dir``.
    """
    folder = resolve_output_folder(spark, "request-stream", out_dir)
    decisions = AppendTable(
        spark,
        f"{folder}/decisions",
        f"{_REQUEST_SCHEMA}, model_score double, {_DECISION_SCHEMA}",
    )
    rejects = AppendTable(spark, f"{folder}/rejects", _REJECTS_SCHEMA)

    @computed_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = filter_to_requested_keys(
            read_store(spark, data_dir, store_dir), batch_df
        )
        decisions.append(scoring.decide_requests(batch_df, store, thresholds), batch_id)
        rejects.append(scoring.get_rejected_requests(batch_df), batch_id)

    requests = read_event_stream(spark, data_dir, "score_requests", options)
    scored = scoring.apply_model(
        requests, load_card_model(spark, model_dir or data_dir)
    )
    columns = ("received_at", "error_type", "payload", "model_score", *ENTITY_FIELDS)
    run_foreach_batch(
        deduplicate_events(scored, "request_id", *columns),
        process_batch,
        folder,
        options,
    )
    return decisions.read()


def stream_request_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Route invalid requests to ``rejects`` and count errors by type in five-minute windows."""
    folder = resolve_output_folder(spark, "request-errors", out_dir)
    rejects = AppendTable(spark, f"{folder}/rejects", _REJECTS_SCHEMA)
    count_exprs = {
        error_type: F.count_if(F.col("error_type") == error_type)
        for error_type in ERROR_STATUS
    } | {"request_count": F.count("*")}
    schema = ", ".join(
        ["window_start timestamp_ntz", *(f"{name} long" for name in count_exprs)]
    )
    counts = KeyedTable(spark, f"{folder}/error_counts", schema, ["window_start"])

    @computed_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects.append(scoring.get_rejected_requests(batch_df), batch_id)
        windowed = batch_df.withColumn(
            "window_start", period_start("received_at", PERIOD_S)
        )
        batch_counts = windowed.groupBy("window_start").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        stored_counts = counts.read(
            overlaps(
                get_affected_time_ranges(batch_df, "received_at", PERIOD_S),
                "window_start",
            )
        )
        totals = (
            batch_counts.unionByName(stored_counts)
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
        )
        counts.upsert(totals, batch_id)

    parsed = parse_requests(
        read_event_stream(spark, data_dir, "score_requests", options)
    )
    pruned = parsed.withColumn(
        "payload", F.when(F.col("error_type").isNotNull(), F.col("payload"))
    )
    run_foreach_batch(
        deduplicate_events(
            pruned, "request_id", "received_at", "error_type", "payload"
        ),
        process_batch,
        folder,
        options,
    )
    counts_by_type = counts.read().unpivot(
        ["window_start", "request_count"],
        list(ERROR_STATUS),
        "error_type",
        "error_count",
    )
    return counts_by_type.filter("error_count > 0").select(
        "window_start", "error_type", "error_count", "request_count"
    )


def stream_refreshed_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute each transaction's decision from the entity risk as of its event time, ingesting exports as they arrive.

    An export may arrive after transactions that it applies to. Transactions whose risk changes are appended to
    ``decisions`` again, and the latest row per transaction is used, so the result does not depend on arrival order.
    """
    folder = resolve_output_folder(spark, "refreshed-lookup", out_dir)
    score_log = read_event_stream(spark, data_dir, "score_log", options).filter(
        is_finite("model_score")
    )
    transactions = deduplicate_events(score_log, *_LOOKUP_INPUT_COLUMNS)
    exports = filter_valid_updates(
        read_event_stream(spark, data_dir, "entity_updates", options)
    ).select(*EXPORT_COLUMNS)
    decisions = History(
        spark,
        f"{folder}/decisions",
        f"{transactions.schema.toDDL()}, {_DECISION_SCHEMA}",
        "event_time",
    )
    version_store = ExportVersionStore(spark, f"{folder}/exports")

    @computed_once
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_exports = batch_df.filter("txn_id IS NULL").select(*EXPORT_COLUMNS)
        version_store.add(new_exports, batch_id)
        new_txns = batch_df.filter("txn_id IS NOT NULL").select(*_LOOKUP_INPUT_COLUMNS)
        with cached(
            new_txns.unionByName(
                _find_stale_decisions(decisions, new_exports), allowMissingColumns=True
            )
        ) as pending_txns:
            (min_event_time,) = pending_txns.agg(F.min("event_time")).first()
            keys = pending_txns.select(
                F.explode(request_keys()).alias(KEY_COL)
            ).distinct()
            with cached(
                version_store.in_force_since(min_event_time or datetime.max, keys)
            ) as effective_exports:
                store = filter_to_requested_keys(
                    read_table(spark, data_dir, "entity_store"), pending_txns
                )
                enriched = pending_txns.join(
                    get_entity_risk_as_of(pending_txns, store, effective_exports),
                    "txn_id",
                )
                changed = enriched.filter(
                    ~F.col("entity_risk").eqNullSafe(F.col("decided_risk"))
                )
                decisions.append(scoring.with_decision(changed, thresholds), batch_id)

    run_foreach_batch(
        transactions.unionByName(exports, allowMissingColumns=True),
        process_batch,
        folder,
        options,
    )
    latest_decisions = get_latest_by_key(
        decisions.read_numbered(decisions.batches()), ["txn_id"], [BATCH]
    )
    return latest_decisions.select("txn_id", "entity_risk", "risk_score", "decision")


def _find_stale_decisions(decisions: History, new_exports: DataFrame) -> DataFrame:
    """Return decided transactions at or after a new export for one of their keys, with their last ``decided_risk``."""
    (min_exported_at,) = new_exports.agg(F.min("exported_at")).first()
    candidates = decisions.within(
        [(min_exported_at, datetime.max)] if min_exported_at else []
    ).withColumn(KEY_COL, F.explode(request_keys()))
    earliest_by_key = new_exports.groupBy(KEY_COL).agg(
        F.min("exported_at").alias("since")
    )
    affected = get_latest_by_key(
        candidates.join(earliest_by_key, KEY_COL).filter("event_time >= since"),
        ["txn_id"],
        [BATCH],
    )
    return affected.select(
        *_LOOKUP_INPUT_COLUMNS, F.col("entity_risk").alias("decided_risk")
    )
