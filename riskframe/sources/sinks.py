"""Idempotent Parquet sinks that are safe to rerun after a restart.

Each batch is written to a staging directory and then renamed to ``batch=N``, so commits are atomic. Batches that are
already committed are skipped. Nothing is overwritten or deleted. Each table assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riskframe.operators.rows import get_latest_by_key
from riskframe.sources import files

BATCH = "batch"
REMOVED = "is_removed"


class AppendTable:
    """An append-only table, stored as a standard Parquet table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH}=")
        )

    def holds(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Commit ``df`` as ``batch_id`` (default: the next ID) unless that batch already exists, and return the ID."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        if not self.holds(batch_id):
            staging_path = files.make_staging_path(self._folder(batch_id))
            self._write(df.select(*self.schema.names), staging_path, batch_id)
            files.promote(self.spark, staging_path, self._folder(batch_id))
        return batch_id

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose keys are not already in the table, so reruns are idempotent."""
        if not self.batches():
            return self.append(df)
        existing_df = self.read()
        return self.append(
            df.join(
                existing_df,
                [df[key].eqNullSafe(existing_df[key]) for key in keys],
                "left_anti",
            )
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop(BATCH)

    def read_latest(self) -> DataFrame:
        """Read only the latest batch, for tables in which every batch is a full snapshot."""
        return self.read(self.batches()[-1:])

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        return self._read_folders([self._folder(batch_id) for batch_id in batch_ids])

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _write(self, df: DataFrame, staging_path: str, batch_id: int) -> None:
        df.write.parquet(staging_path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, for streams that repeatedly update a few rows of a large result.

    An upsert writes only the changed rows. Every ``compact_every`` batches the changes are compacted into a snapshot,
    which bounds what a reader has to merge. A retention policy can then safely expire older snapshots and changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 24,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType([*schema, StructField(REMOVED, BooleanType())])
        self.columns = schema.names
        self.keys = list(keys)
        self.compact_every = compact_every
        self.changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have unique keys. A row with ``is_removed`` true is a tombstone for its key."""
        self.changes.append(
            df if REMOVED in df.columns else df.withColumn(REMOVED, F.lit(False)),
            batch_id,
        )
        _, pending_ids = self._live_batches()
        if len(pending_ids) >= self.compact_every:
            self.snapshots.append(
                self.read().withColumn(REMOVED, F.lit(False)), pending_ids[-1]
            )

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among``, which has a subset of the key columns.

        ``where`` is applied at the scan, before deduplication, so if it matches one version of a key it must also
        match all newer versions.
        """
        snapshot_ids, pending_ids = self._live_batches()
        df = self.changes.read_numbered(pending_ids)
        if snapshot_ids:
            df = df.unionByName(self.snapshots.read_numbered(snapshot_ids))
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        if len(snapshot_ids) + len(pending_ids) > 1:
            df = get_latest_by_key(df, self.keys, [BATCH])
        return df.filter(~F.col(REMOVED)).select(*self.columns)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows with new keys to the table at ``path`` and return the full table."""
    table = AppendTable(df.sparkSession, path, df.schema)
    table.append_new(df, keys)
    return table.read()
