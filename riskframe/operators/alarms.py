"""Alarms that fire when a statistic exceeds its threshold for several consecutive periods.

Readings are first aggregated to one statistic per series and period, so the size of each window partition is bounded
by the number of periods, regardless of traffic volume.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions.numeric import exceeds, is_finite
from riskframe.functions.temporal import period_start, seconds
from riskframe.functions.text import mapped
from riskframe.operators.metrics import PERIOD_S
from riskframe.operators.quantiles import compute_exact_quantiles
from riskframe.operators.rows import union_all

ALARM, OK = "ALARM", "OK"
STARTED, CLEARED = "started", "cleared"

# SQL for the non-percentile statistics, computed from a period's partial aggregates.
_STATISTIC_SQL = {
    "sum": "sum(total)",
    "mean": "sum(total) / sum(n_readings)",
    "maximum": "max(high)",
    "minimum": "min(low)",
    "count": "double(sum(n_readings))",
}


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when ``statistic`` exceeds ``limit`` for ``periods`` consecutive periods.

    The statistic is sum, mean, maximum, minimum, count, or an exact percentile such as ``p95``.
    """

    statistic: str
    limit: float
    periods: int
    period_s: int = PERIOD_S

    @property
    def share(self) -> float:
        """The quantile probability of a percentile statistic, e.g. 0.95 for ``p95``."""
        return round(float(self.statistic.removeprefix("p")) / 100, 8)


# Service alarm rules, keyed by metric name.
SERVICE_RULES = {
    "Errors": AlarmRule("sum", 5, periods=2),
    "Throttles": AlarmRule("sum", 1, periods=1),
    "Duration": AlarmRule("p95", 200, periods=3),
    "5XXError": AlarmRule("sum", 5, periods=2),
    "4XXError": AlarmRule("sum", 50, periods=2),
    "UserErrors": AlarmRule("sum", 5, periods=2),
    "ErrorCount": AlarmRule("sum", 10, periods=2),
}


@dataclass(frozen=True)
class Alarms:
    """Alarm rules by name, and the key columns of a series. The first key column holds the rule name."""

    rules: Mapping[str, AlarmRule]
    series: Sequence[str] = ("metric_name", "series")

    @property
    def cycle_s(self) -> int:
        """The least common multiple of the rule periods, in seconds."""
        return math.lcm(*(rule.period_s for rule in self.rules.values()))

    @property
    def longest_run(self) -> int:
        return max(rule.periods for rule in self.rules.values())

    def tally(self, readings_df: DataFrame) -> DataFrame:
        """Reduce the monitored series' ``point_time`` and ``metric_value`` to mergeable partial aggregates.

        Each series gets one row per ``tick``, a time bucket whose length is the greatest common divisor of the rule
        periods. Percentile rules get one row per tick and distinct value.
        """
        rule_name = F.col(self.series[0])
        value = F.col("metric_value")
        is_percentile = rule_name.isin(
            [
                key
                for key, rule in self.rules.items()
                if rule.statistic not in _STATISTIC_SQL
            ]
        )
        tick = period_start(
            "point_time", math.gcd(*(rule.period_s for rule in self.rules.values()))
        )
        valid_df = readings_df.filter(
            rule_name.isin(*self.rules) & is_finite(value)
        ).withColumn("tick", tick)
        return valid_df.groupBy(
            *self.series, "tick", F.when(is_percentile, value).alias("value")
        ).agg(
            F.count("*").alias("n_readings"),
            F.sum(value).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    def states(self, aggregates_df: DataFrame) -> DataFrame:
        """Compute ``statistic``, ``breached`` and ``state`` per series and period.

        A period without readings resets the count of consecutive breaches. Materialize ``aggregates_df`` first, as it
        is read several times.
        """
        stat_specs = sorted(
            {(rule.statistic, rule.period_s) for rule in self.rules.values()}
        )
        stats_df = union_all(
            self._statistics(aggregates_df, *spec) for spec in stat_specs
        )
        evaluated_df = stats_df.withColumn(
            "breached", exceeds("statistic", self._setting("limit"))
        )
        is_firing = F.col("breached")
        for lag in range(1, self.longest_run):
            is_firing &= (self._setting("periods") <= lag) | self._holds_at(
                -lag, F.col("breached")
            )
        return evaluated_df.withColumn("state", F.when(is_firing, ALARM).otherwise(OK))

    def notifications(self, states_df: DataFrame) -> DataFrame:
        """Emit a ``started`` row for each alarm's first period and a ``cleared`` row for the period after its last.

        An alarm that is still firing at the end of its series is not cleared.
        """
        is_firing = F.col("state") == ALARM
        start = F.col("period_start")
        has_next = F.lead(start).over(self._in_order()).isNotNull()
        transitions_df = states_df.withColumns(
            {
                "_starts": ~self._holds_at(-1, is_firing),
                "_ends": has_next & ~self._holds_at(1, is_firing),
            }
        )
        events = F.array(
            F.when(
                F.col("_starts"),
                F.struct(start.alias("at"), F.lit(STARTED).alias("event")),
            ),
            F.when(
                F.col("_ends"),
                F.struct(self._shifted(1).alias("at"), F.lit(CLEARED).alias("event")),
            ),
        )
        event_cols = F.inline(F.array_compact(events)).alias("period_start", "event")
        return transitions_df.filter(is_firing).select(
            *self.series, event_cols, F.col("statistic").alias("last_statistic")
        )

    def _statistics(
        self, aggregates_df: DataFrame, statistic: str, period_s: int
    ) -> DataFrame:
        names = [
            name
            for name, rule in self.rules.items()
            if (rule.statistic, rule.period_s) == (statistic, period_s)
        ]
        monitored_df = aggregates_df.filter(F.col(self.series[0]).isin(names))
        keys = [*self.series, "period_start"]
        periods_df = monitored_df.withColumn(
            "period_start", period_start("tick", period_s)
        )
        if statistic in _STATISTIC_SQL:
            return periods_df.groupBy(*keys).agg(
                F.expr(_STATISTIC_SQL[statistic]).alias("statistic")
            )
        probabilities = {"statistic": self.rules[names[0]].share}
        return compute_exact_quantiles(
            periods_df, keys, "value", probabilities, repeats="n_readings"
        ).drop("n_values")

    def _setting(self, name: str) -> Column:
        return mapped(
            self.series[0],
            {key: getattr(rule, name) for key, rule in self.rules.items()},
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.series).orderBy("period_start")

    def _shifted(self, periods: int) -> Column:
        return F.col("period_start") + seconds(periods) * self._setting("period_s")

    def _holds_at(self, offset: int, condition: Column) -> Column:
        """Check whether a row exists ``offset`` periods away and satisfies ``condition``."""
        offset_start = F.lead(F.when(condition, F.col("period_start")), offset).over(
            self._in_order()
        )
        return offset_start.eqNullSafe(self._shifted(offset))
