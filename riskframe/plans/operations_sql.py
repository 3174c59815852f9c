"""DuckDB reference queries for the operations jobs."""

from riskframe.plans.scoring_sql import TRANSACTIONS


def alarm_states(stats_table: str, series_columns: str) -> str:
    """Build the alarm state query for a table with ``statistic``, ``alarm_limit``, ``periods`` and ``minutes``."""
    return f"""
WITH checked AS (SELECT *, [{series_columns}] AS series_key, round(statistic, 6) > alarm_limit AS breached FROM {stats_table})
SELECT {series_columns}, period_start, statistic, breached,
       if(periods = (
           SELECT count(*) FROM checked other
           WHERE other.series_key = own.series_key AND other.breached
             AND other.period_start BETWEEN own.period_start - to_minutes((own.periods - 1) * own.minutes)
                                        AND own.period_start
       ), 'ALARM', 'OK') AS state
FROM checked own
"""


PREDICTION_METRIC_POINTS = f"""
SELECT txn_id, metric_name, event_time AS point_time, metric_value,
       CASE WHEN metric_name = 'Latency' THEN 'Milliseconds' WHEN metric_name LIKE '%Count' THEN 'Count'
            ELSE 'None' END AS unit,
       nullif(channel, '') AS channel, CASE WHEN metric_name = 'DecisionCount' THEN decision END AS decision
FROM (
    SELECT txn_id, event_time, channel, decision, risk_score AS RiskScore, model_score AS ModelScore,
           entity_risk AS EntityRisk, latency_ms AS Latency, 1e0 AS PredictionCount,
           CASE WHEN decision IS NOT NULL THEN 1e0 END AS DecisionCount
    FROM {TRANSACTIONS}
) UNPIVOT (metric_value FOR metric_name IN (RiskScore, ModelScore, EntityRisk, Latency, PredictionCount, DecisionCount))
WHERE isfinite(metric_value)
"""

PERFORMANCE_SUMMARY = """
SELECT metric_name, metric_value,
       CASE WHEN metric_name LIKE 'Total%' THEN 'Count' WHEN metric_name LIKE 'Latency%' THEN 'Milliseconds'
            WHEN metric_name LIKE '%Rate' THEN 'Percent' ELSE 'None' END AS unit
FROM (
    SELECT count(*)::DOUBLE AS TotalPredictions, avg(score) AS RiskScore_Mean, median(score) AS RiskScore_Median,
           quantile_cont(score, 0.95) AS RiskScore_P95, quantile_cont(score, 0.99) AS RiskScore_P99,
           stddev_pop(score) AS RiskScore_Std, avg(latency) AS Latency_Mean, median(latency) AS Latency_Median,
           quantile_cont(latency, 0.95) AS Latency_P95, quantile_cont(latency, 0.99) AS Latency_P99,
           100 * count(*) FILTER (decision = 'pass') / nullif(count(*), 0) AS PassRate,
           100 * count(*) FILTER (decision = 'challenge') / nullif(count(*), 0) AS ChallengeRate,
           100 * count(*) FILTER (decision = 'block') / nullif(count(*), 0) AS BlockRate
    FROM (
        SELECT decision, CASE WHEN isfinite(risk_score) THEN risk_score END AS score,
               CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency
        FROM score_log
    )
) UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
"""

METRIC_SERIES = """
SELECT metric_name,
       coalesce(array_to_string(list_sort(list_transform(
           dimensions, lambda d: coalesce(d.name, '') || '=' || coalesce(d.value, ''))), ','), '') AS series,
       time_bucket(INTERVAL 5 MINUTE, point_time) AS period_start, count(*) AS n_points, sum(metric_value) AS total,
       avg(metric_value) AS mean, max(metric_value) AS maximum, quantile_cont(metric_value, 0.95) AS p95,
       quantile_cont(metric_value, 0.99) AS p99
FROM metric_points WHERE isfinite(metric_value)
GROUP BY ALL
"""

_MONITORED_SERIES = f"""(
    SELECT *, if(metric_name = 'Duration', p95, total) AS statistic, 5 AS minutes
    FROM ({METRIC_SERIES})
    JOIN (VALUES ('Errors', 5, 2), ('Throttles', 1, 1), ('Duration', 200, 3), ('5XXError', 5, 2), ('4XXError', 50, 2),
                 ('UserErrors', 5, 2), ('ErrorCount', 10, 2)) rules(metric_name, alarm_limit, periods)
        USING (metric_name)
)"""

SERVICE_ALARM_STATES = alarm_states(_MONITORED_SERIES, "metric_name, series")

DAILY_LATENCY = """
SELECT *, round(p50_ms, 6) <= 40 AND round(p95_ms, 6) <= 150 AND round(p99_ms, 6) <= 200 AS meets_targets
FROM (
    SELECT event_time::DATE AS event_date, coalesce(channel, '') AS channel, count(*) AS n_rows,
           median(latency_ms) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
           quantile_cont(latency_ms, 0.99) AS p99_ms
    FROM score_log WHERE isfinite(latency_ms)
    GROUP BY ALL
)
"""

RECENT_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY event_time DESC, txn_id DESC))::INTEGER AS feed_rank, feed_rank <= 20 AS shown,
       txn_id, event_time, customer_id, channel, amount, risk_score, decision
FROM {TRANSACTIONS}
QUALIFY feed_rank <= 50
"""

CHANNEL_AND_DECISION_SHARES = """
SELECT dimension, category, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM score_log) AS pct
FROM score_log UNPIVOT (category FOR dimension IN (channel, decision))
GROUP BY dimension, category
"""

SCORE_HISTOGRAM = """
WITH scores AS (
    SELECT 'decision' AS dimension, decision AS category, 20 AS bins, risk_score FROM score_log
    UNION ALL
    SELECT 'class', CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legit' END, 50, risk_score FROM score_log
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY dimension, category) AS share
FROM (
    SELECT dimension, category, bin::INTEGER AS bin, bin / bins AS bin_start,
           count(*) FILTER (risk_score >= bin / bins AND (risk_score < (bin + 1) / bins OR bin = bins - 1)) AS n_rows
    FROM (SELECT *, unnest(range(bins)) AS bin FROM scores WHERE category IS NOT NULL AND risk_score BETWEEN 0 AND 1)
    GROUP BY ALL
)
"""
