"""Append-only tables read by time range, so a batch's cost depends on the ranges it affects, not on table size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.temporal import timestamp_ntz_literal, period_start
from riskframe.sources import files
from riskframe.sources.sinks import AppendTable

# Half-open interval: [start, end).
TimeRange = tuple[datetime, datetime]

DAY = "day"

_MAX_TIME_RANGES = 64


class History(AppendTable):
    """An append-only table whose batches are partitioned by day and sorted by the ``time`` column.

    An index of empty marker files maps each day to its batches. Reads list only the requested days, and a restart
    does not need to read any data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        super().__init__(spark, path, schema)
        self.time, self._index = time, f"{path}/_days"

    def within(self, time_ranges: Sequence[TimeRange]) -> DataFrame:
        """Return the rows in any of the time ranges, with their batch ID."""
        date_ranges = [
            (start.date().isoformat(), end.date().isoformat())
            for start, end in time_ranges
        ]
        days = [
            day
            for day in files.list_names(self.spark, self._index)
            if any(start <= day <= end for start, end in date_ranges)
        ]
        index_entries = (
            (day, batch_id)
            for day in days
            for batch_id in files.list_names(self.spark, f"{self._index}/{day}")
        )
        # The index is written before the commit, so it may reference an uncommitted batch.
        partition_paths = [
            f"{self._folder(batch_id)}/{DAY}={day}" for day, batch_id in index_entries
        ]
        committed_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return self._read_folders(committed_paths).filter(
            overlaps(time_ranges, self.time)
        )

    def _write(self, df: DataFrame, staging_path: str, batch_id: int) -> None:
        dated_df = df.withColumn(DAY, F.col(self.time).cast("date"))
        dated_df.sortWithinPartitions(DAY, self.time).write.parquet(
            staging_path, partitionBy=DAY
        )
        for name in files.list_names(self.spark, staging_path):
            if name.startswith(f"{DAY}="):
                files.touch(
                    self.spark, f"{self._index}/{name.partition('=')[2]}/{batch_id}"
                )


def get_affected_time_ranges(
    df: DataFrame, time: str, period_s: int, before_s: int = 0, after_s: int = 0
) -> list[TimeRange]:
    """Return the clock-aligned periods that contain rows, padded by ``before_s`` and ``after_s``.

    Overlapping and adjacent ranges are merged. Used as literals, the ranges let scans skip other periods. If there
    are more than ``_MAX_TIME_RANGES``, those separated by the smallest gaps are merged too.
    """
    starts = sorted(
        start
        for (start,) in df.select(period_start(time, period_s)).distinct().collect()
    )
    before = timedelta(seconds=before_s)
    after = timedelta(seconds=period_s + after_s)
    gaps = [
        (start + after, next_start - before)
        for start, next_start in pairwise(starts)
        if start + after < next_start - before
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    bounds = (
        [
            starts[0] - before,
            *(bound for gap in largest_gaps for bound in gap),
            starts[-1] + after,
        ]
        if starts
        else []
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def overlaps(
    time_ranges: Sequence[TimeRange], start_col: str, end_col: str | None = None
) -> Column:
    """Check whether the timestamp ``start_col``, or the interval from it to ``end_col``, overlaps any time range."""
    conditions = (
        (F.col(end_col or start_col) >= timestamp_ntz_literal(start))
        & (F.col(start_col) < timestamp_ntz_literal(end))
        for start, end in time_ranges
    )
    return reduce(or_, conditions, F.lit(False))
