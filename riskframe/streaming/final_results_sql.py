"""DuckDB reference queries for the streaming output tables after all input is processed, regardless of batching."""

from riskframe.plans.entities_sql import ENTITY_RISK_SCORES, VALID_UPDATES
from riskframe.plans.operations_sql import alarm_states
from riskframe.plans.quality_sql import PSI_STATUS, psi_sql
from riskframe.plans.scoring_sql import (
    DECISION,
    PARSED_REQUESTS,
    SCORED_REQUESTS,
    TRANSACTIONS,
)

REQUEST_DECISIONS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, received_at, round(model_score, 4) AS model_score, round(entity_risk, 4) AS entity_risk,
       round(risk_score, 4) AS risk_score, decision
FROM scored
"""

REQUEST_ERROR_COUNTS = f"""
WITH {PARSED_REQUESTS}
SELECT window_start, error_type, count(*) AS error_count,
       (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS request_count
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, error_type FROM requests)
GROUP BY window_start, error_type
QUALIFY error_type IS NOT NULL
"""

POINT_IN_TIME_DECISIONS = f"""
WITH lookups AS (
    SELECT txn_id, model_score, event_time,
           unnest(['device_info#' || nullif(device_id, ''), 'id_23#' || nullif(ip_proxy, ''),
                   'p_emaildomain#' || nullif(email_domain, '')]) AS wanted
    FROM {TRANSACTIONS} WHERE isfinite(model_score)
), exports AS (
    SELECT entity_key, exported_at, arg_max(risk_score, update_id) AS risk_score FROM ({VALID_UPDATES}) GROUP BY ALL
), risks AS (
    SELECT txn_id, model_score, greatest(0, max(coalesce(exports.risk_score, entity_store.risk_score))) AS entity_risk
    FROM lookups
    ASOF LEFT JOIN exports ON exports.entity_key = wanted AND event_time >= exported_at
    LEFT JOIN entity_store ON entity_store.entity_key = wanted
    GROUP BY txn_id, model_score
)
SELECT txn_id, entity_risk, 0.7::DOUBLE * model_score + 0.3::DOUBLE * entity_risk AS risk_score, {DECISION} AS decision
FROM risks
"""

CHANNEL_METRICS = """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, coalesce(channel, '') AS channel,
       count(*) AS prediction_count, count(*) FILTER (decision = 'pass') AS pass_count,
       count(*) FILTER (decision = 'challenge') AS challenge_count, count(*) FILTER (decision = 'block') AS block_count,
       avg(risk_score) FILTER (isfinite(risk_score)) AS avg_risk_score,
       avg(model_score) FILTER (isfinite(model_score)) AS avg_model_score,
       avg(entity_risk) FILTER (isfinite(entity_risk)) AS avg_entity_risk,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency_ms
FROM score_log
GROUP BY ALL
"""

_HOURLY_LOG = "(SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, risk_score FROM score_log)"

HOURLY_DRIFT = (
    f"SELECT *, {PSI_STATUS} AS psi_status FROM {psi_sql(_HOURLY_LOG, 'window_start')}"
)

_MODEL_STATISTICS = """(
    SELECT 'HighLatency' AS alarm, 200e0 AS alarm_limit, 3 AS periods, 5 AS minutes,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS period_start, quantile_cont(latency_ms, 0.95) AS statistic
    FROM score_log WHERE isfinite(latency_ms) GROUP BY ALL
    UNION ALL
    SELECT 'HighRiskScore', 0.5, 3, 10, time_bucket(INTERVAL 10 MINUTE, event_time), avg(risk_score)
    FROM score_log WHERE isfinite(risk_score) GROUP BY ALL
    UNION ALL
    SELECT 'HighBlockRate', 10, 2, 10, time_bucket(INTERVAL 10 MINUTE, event_time),
           100 * count(*) FILTER (decision = 'block') / count(*)
    FROM score_log GROUP BY ALL
)"""

MODEL_ALARM_STATES = alarm_states(_MODEL_STATISTICS, "alarm")

VELOCITY_ALERTS = f"""
SELECT customer_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * back) AS window_start,
       count(*) AS txn_count, max(event_time) AS last_event_time
FROM (SELECT customer_id, event_time, unnest(range(12)) AS back FROM {TRANSACTIONS} WHERE customer_id IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 10
"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, count(*) AS txn_count, avg(amount) AS mean_amount,
       if(min(amount) = max(amount), 0, stddev_pop(amount)) AS std_amount, mean_amount + 2 * std_amount AS high_limit,
       mean_amount + 3 * std_amount AS very_high_limit, max(event_time) AS last_event_time,
       last(amount ORDER BY event_time, txn_id) AS last_amount
FROM {TRANSACTIONS}
WHERE customer_id IS NOT NULL AND isfinite(amount)
GROUP BY customer_id
"""

CUSTOMER_SESSIONS = f"""
WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 30 MINUTE
                  AS opens
    FROM {TRANSACTIONS} WHERE customer_id IS NOT NULL
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       max(risk_score) FILTER (isfinite(risk_score)) AS max_risk_score
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS number FROM paused)
GROUP BY customer_id, number
"""

REFRESHED_ENTITY_RISK = f"SELECT entity_type || '#' || entity_id AS entity_key, * FROM ({ENTITY_RISK_SCORES})"
