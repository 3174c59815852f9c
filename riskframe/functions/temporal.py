"""Date and time expressions for ``timestamp_ntz`` values. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    ColumnLike,
    as_column,
    bin_index,
    finite_or_default,
)

EPOCH = datetime(1970, 1, 1)

# Reference time for the elapsed seconds in wide transactions.
WIDE_START = datetime(2017, 11, 30)

# Inclusive end hours of the night, morning and afternoon bins.
QUARTER_DAY_ENDS = (6.0, 12.0, 18.0)

_CLIENT_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    return F.expr(f"INTERVAL '{count}' SECOND")


def epoch_micros(timestamp: ColumnLike) -> Column:
    return (
        (as_column(timestamp) - timestamp_ntz_literal(EPOCH)).cast("decimal(18,6)")
        * 1_000_000
    ).cast("long")


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def period_start(timestamp: ColumnLike, duration_s: int) -> Column:
    """Return the start of the timestamp's tumbling window. Spark allows only one window duration per projection."""
    return F.window(timestamp, f"{duration_s} seconds")["start"]


def lookup_hour_band(
    hour: Column, bands: Mapping[tuple[int, int], Any], default: Any = None
) -> Column:
    """Look up the value of the ``(start, end)`` band containing ``hour``. The end hour is exclusive."""
    values_by_hour = [
        next(
            (value for (start, end), value in bands.items() if start <= h < end),
            default,
        )
        for h in range(24)
    ]
    return F.coalesce(F.get(F.lit(values_by_hour), hour), F.lit(default))


def is_night(timestamp: ColumnLike) -> Column:
    """Check whether the time is between 23:00 (inclusive) and 06:00 (exclusive)."""
    return ~F.hour(timestamp).between(6, 22)


def hour_of_day(elapsed_s: ColumnLike) -> Column:
    """Convert seconds since a reference midnight to the fractional hour of day."""
    return F.pmod(finite_or_default(elapsed_s) / 3600, F.lit(24.0))


def elapsed_hours(elapsed_s: ColumnLike) -> Column:
    """Convert seconds to whole hours, truncated towards zero. Returns a double to avoid overflow."""
    hours = finite_or_default(elapsed_s) / 3600
    return hours - hours % 1


def quarter_of_day(hour: ColumnLike) -> Column:
    """Bin the hour into 0 (night), 1 (morning), 2 (afternoon) or 3 (evening)."""
    return bin_index(hour, QUARTER_DAY_ENDS, right_closed=True)


def calendar_parts(
    elapsed_s: ColumnLike, start: datetime = WIDE_START
) -> dict[str, Column]:
    """Return month, week and day indices counted from the start year, plus hour, weekday (Monday 0) and day of month.

    Years count as 52 weeks and 365 days and weeks use ISO numbering, so the week index can decrease at year boundaries.
    """
    timestamp = F.try_add(
        timestamp_ntz_literal(start), F.try_multiply(seconds(1), elapsed_s)
    )
    year_offset = F.year(timestamp) - start.year
    return {
        "dt_m": year_offset * 12 + F.month(timestamp),
        "dt_w": year_offset * 52 + F.weekofyear(timestamp),
        "dt_d": year_offset * 365 + F.dayofyear(timestamp),
        "dt_hour": F.hour(timestamp),
        "dt_day_week": F.weekday(timestamp),
        "dt_day": F.dayofmonth(timestamp),
    }


def client_clock(text: ColumnLike) -> Column:
    """Parse an ISO-style string as ``timestamp_ntz``, ignoring any UTC offset. Invalid input returns null."""
    return F.regexp_extract(text, _CLIENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")
