"""DuckDB reference queries for the behaviour jobs, using regular (unsliced) windows over each full history."""

from riskframe.plans.scoring_sql import TRANSACTIONS

_PRIOR_ROWS_WINDOW = (
    "ORDER BY event_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

CUSTOMER_VELOCITY = f"""
SELECT txn_id, customer_id,
       count(*) OVER (PARTITION BY customer_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS txns_last_hour,
       txns_last_hour > 10 AS velocity_high
FROM {TRANSACTIONS}
WHERE customer_id IS NOT NULL
"""

AMOUNT_DEVIATION = f"""
WITH history AS (
    SELECT txn_id, customer_id, count(spent) OVER earlier AS n_prior, avg(spent) OVER earlier AS prior_mean,
           if(min(spent) OVER earlier = max(spent) OVER earlier, 0, stddev_pop(spent) OVER earlier) AS prior_std, spent
    FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS spent FROM {TRANSACTIONS})
    WHERE customer_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY customer_id {_PRIOR_ROWS_WINDOW})
)
SELECT * EXCLUDE (spent, z), coalesce(z > 2, false) AS amount_high, coalesce(z > 3, false) AS amount_very_high
FROM (SELECT *, round((spent - prior_mean) / nullif(prior_std, 0), 6) AS z FROM history)
"""

DEVICE_FIRST_SEEN = f"""
SELECT txn_id, device_id, min(event_time) OVER device AS first_seen_at, row_number() OVER device = 1 AS device_new
FROM {TRANSACTIONS}
WHERE device_id != ''
WINDOW device AS (PARTITION BY device_id ORDER BY event_time, txn_id)
"""

TIME_HABITS = f"""
SELECT *, n_prior >= 20 AND 100 * n_prior_same_hour < n_prior AS time_pattern_anomaly
FROM (
    SELECT txn_id, customer_id, hour(event_time)::INTEGER AS hour_of_day,
           count(*) OVER (PARTITION BY customer_id {_PRIOR_ROWS_WINDOW}) AS n_prior,
           count(*) OVER (PARTITION BY customer_id, hour(event_time) {_PRIOR_ROWS_WINDOW}) AS n_prior_same_hour
    FROM {TRANSACTIONS}
    WHERE customer_id IS NOT NULL
)
"""

SEQUENCE_GAPS = f"""
WITH gaps AS (
    SELECT txn_id, customer_id,
           (epoch_us(event_time)
            - lag(epoch_us(event_time)) OVER (PARTITION BY customer_id ORDER BY event_time, txn_id))
               / 1e6 AS gap_s
    FROM {TRANSACTIONS}
    WHERE customer_id IS NOT NULL
)
SELECT txn_id, customer_id, gap_s,
       coalesce(min(g) OVER own < max(g) OVER own
                AND round(abs(g - avg(g) OVER own) / nullif(stddev_pop(g) OVER own, 0), 6) > 3, false)
           AS sequence_anomaly
FROM (SELECT *, ln(1 + gap_s) AS g FROM gaps)
WINDOW own AS (PARTITION BY customer_id)
"""

RULE_BACKTEST = f"""
WITH rules AS (
    SELECT is_fraud, coalesce(velocity_high, false) AS velocity_high, coalesce(amount_high, false) AS amount_high,
           coalesce(device_new, false) AS device_new, hour(event_time) = 23 OR hour(event_time) < 6 AS time_unusual,
           coalesce(ip_proxy = '1', false) AS ip_proxy
    FROM {TRANSACTIONS}
    LEFT JOIN ({CUSTOMER_VELOCITY}) USING (txn_id)
    LEFT JOIN ({AMOUNT_DEVIATION}) USING (txn_id)
    LEFT JOIN ({DEVICE_FIRST_SEEN}) USING (txn_id)
    WHERE is_fraud IN (0, 1)
)
SELECT rule_name, count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (flagged AND is_fraud = 1) AS n_fraud_flagged,
       coalesce(n_fraud_flagged / nullif(n_flagged, 0), 0) AS flag_precision,
       coalesce(n_fraud_flagged / nullif(sum(is_fraud), 0), 0) AS flag_recall
FROM (SELECT *, velocity_high OR amount_high OR device_new OR time_unusual OR ip_proxy AS "any" FROM rules)
UNPIVOT (flagged FOR rule_name IN (COLUMNS(* EXCLUDE (is_fraud))))
GROUP BY rule_name
"""
