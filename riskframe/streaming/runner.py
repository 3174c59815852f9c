"""Shared streaming helpers: reading a table as a stream, deduplicating events and running micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import session_settings
from riskframe.sources.sinks import KeyedTable
from riskframe.sources.tables import stream_table
from riskframe.sources.workspace import cached

BatchHandler = Callable[[DataFrame, int], None]

# Defaults that the session can override. Deduplication state outgrows the heap, so store it on disk in RocksDB.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options for a streaming job.

    Without ``trigger_interval`` the job processes the available input and stops; with one, such as ``"15 minutes"``,
    it runs until stopped. There is no watermark: late rows are never dropped, so state is retained indefinitely.
    """

    trigger_interval: str | None = None
    files_per_batch: int | None = None


def read_event_stream(
    spark: SparkSession, data_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read a table as a stream, rate limited by ``options.files_per_batch``."""
    return stream_table(spark, data_dir, table_name, options.files_per_batch)


def deduplicate_events(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, and deduplicate by ``key``."""
    return events.select(key, *columns).dropDuplicates([key])


def event_window(duration: str) -> Column:
    """Return a clock-aligned tumbling window over ``event_time``."""
    return F.window("event_time", duration)


def with_window_start(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct produced by ``event_window`` with a ``window_start`` column."""
    return df.select(F.col("window.start").alias("window_start"), "*").drop("window")


def run_foreach_batch(
    stream: DataFrame,
    on_batch: BatchHandler,
    out_dir: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``on_batch`` for each micro-batch, resuming from the checkpoint in ``out_dir``.

    A restart may replay the last batch with the same batch ID, so ``on_batch`` must be idempotent per batch ID.
    """
    trigger = (
        {"processingTime": options.trigger_interval}
        if options.trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    # A query copies the session's settings when it starts.
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONFIG.items()
        },
    ):
        query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def computed_once(on_batch: BatchHandler) -> BatchHandler:
    """Decorate a handler that reads its batch several times: the batch is cached, and skipped if it is empty."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() also runs the stateful operators when the sinks have already committed this batch and skip it.
            if batch_df.count():
                on_batch(batch_df, batch_id)

    return wrapper


def upsert_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    table_name: str,
    options: StreamOptions,
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table, including updates from late events, and return the table."""
    table = KeyedTable(
        aggregates.sparkSession, f"{out_dir}/{table_name}", aggregates.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.holds(batch_id):
            # The batch is already committed, but the aggregation state only advances if its rows are consumed.
            batch_df.count()
        table.upsert(batch_df, batch_id)

    run_foreach_batch(aggregates, upsert_batch, out_dir, options, "update")
    return table.read()
