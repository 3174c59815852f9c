"""Versioned store of the entity risk exports a stream has ingested, laid out to avoid rescanning old versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.entity_store import KEY_COL
from riskframe.operators.rows import get_latest_by_key
from riskframe.sources.history import History
from riskframe.sources.sinks import KeyedTable
from riskframe.sources.workspace import cached

EXPORT_COLUMNS = [KEY_COL, "exported_at", "update_id", "risk_score"]

_EXPORT_SCHEMA = (
    f"{KEY_COL} string, exported_at timestamp_ntz, update_id long, risk_score double"
)


class ExportVersionStore:
    """Stores the latest export per key, plus a history of older ones indexed by a time by which they were superseded."""

    def __init__(self, spark: SparkSession, path: str):
        self.newest = KeyedTable(spark, f"{path}/newest", _EXPORT_SCHEMA, [KEY_COL])
        self.replaced = History(
            spark,
            f"{path}/replaced",
            f"{_EXPORT_SCHEMA}, replaced_by timestamp_ntz",
            "replaced_by",
        )

    def add(self, exports: DataFrame, batch_id: int) -> None:
        """Ingest valid exports, which may arrive out of order. Replaying a batch is idempotent."""
        versions = exports.unionByName(self.newest.read(among=exports.select(KEY_COL)))
        with cached(
            get_latest_by_key(versions, [KEY_COL], ["exported_at", "update_id"])
        ) as latest:
            joined = versions.join(
                latest.select(KEY_COL, F.col("exported_at").alias("replaced_by")),
                KEY_COL,
            )
            self.replaced.append(joined.filter("exported_at < replaced_by"), batch_id)
            self.newest.upsert(latest, batch_id)

    def in_force_since(self, start_time: datetime, keys: DataFrame) -> DataFrame:
        """Return a superset of the exports for ``keys`` that were in effect at or after ``start_time``."""
        recent = self.replaced.within([(start_time, datetime.max)]).join(
            keys, KEY_COL, "left_semi"
        )
        return self.newest.read(among=keys).unionByName(recent.select(*EXPORT_COLUMNS))
