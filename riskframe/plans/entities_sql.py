"""DuckDB reference queries for the expected output of the entity jobs."""

from riskframe.plans.scoring_sql import DECISION, SCORED_REQUESTS, TRANSACTIONS

_LOG_TOTALS = f"""
SELECT entity_type, entity_id, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count,
       fraud_count / transaction_count AS fraud_rate, avg(amount) FILTER (isfinite(amount)) AS avg_amount,
       avg(anomaly_score) FILTER (isfinite(anomaly_score)) AS avg_anomaly_score,
       max(anomaly_score) FILTER (isfinite(anomaly_score)) AS max_anomaly_score
FROM (
    SELECT is_fraud, amount, anomaly_score, device_id AS device_info, ip_proxy AS id_23, email_domain AS p_emaildomain
    FROM {TRANSACTIONS} WHERE is_fraud IN (0, 1)
) UNPIVOT (entity_id FOR entity_type IN (device_info, id_23, p_emaildomain))
GROUP BY entity_type, entity_id
"""

_FEATURES = {
    "risk": "risk_score",
    "fraud_rate": "fraud_rate",
    "tx_count": "transaction_count",
    "anomaly": "anomaly_score",
}
_FILLED_FEATURES = ", ".join(
    f"coalesce({alias}.{column}::DOUBLE, median({alias}.{column}::DOUBLE) OVER ()) AS {entity}_{suffix}"
    for entity, alias in (("card1", "card"), ("device_info", "device"))
    for suffix, column in _FEATURES.items()
)

VALID_UPDATES = """
SELECT entity_type || '#' || entity_id AS entity_key, entity_type, entity_id, risk_score, fraud_rate, anomaly_score,
       transaction_count, exported_at, update_id
FROM entity_updates
WHERE entity_type IS NOT NULL AND entity_id IS NOT NULL AND transaction_count IS NOT NULL
  AND isfinite(risk_score) AND isfinite(fraud_rate) AND isfinite(anomaly_score)
"""

LOADED_ENTITY_STORE = f"""
WITH winners AS (
    SELECT * EXCLUDE (update_id) FROM ({VALID_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM entity_store ANTI JOIN winners USING (entity_key)
"""

ENTITY_FRAUD_RATES = """
SELECT entity_type, entity_id, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count,
       fraud_count / transaction_count AS fraud_rate, fraud_rate AS risk_score
FROM (
    SELECT is_fraud, id_23, device_info, id_30, id_31, id_33, p_emaildomain, card1::VARCHAR AS card1
    FROM wide_train LEFT JOIN wide_identity USING (transaction_id) WHERE is_fraud IN (0, 1)
) UNPIVOT (entity_id FOR entity_type IN (id_23, device_info, id_30, id_31, id_33, p_emaildomain, card1))
GROUP BY entity_type, entity_id
HAVING count(*) >= 2
"""

ENTITY_RISK_SCORES = f"""
SELECT *, 0.6::DOUBLE * fraud_rate + 0.4::DOUBLE * anomaly_norm AS risk_score
FROM (
    SELECT * EXCLUDE (avg_amount),
           coalesce((avg_anomaly_score - min(avg_anomaly_score) OVER kind)
                    / (max(avg_anomaly_score) OVER kind - min(avg_anomaly_score) OVER kind + 1e-8), 0) AS anomaly_norm
    FROM ({_LOG_TOTALS})
    WHERE transaction_count >= 2
    WINDOW kind AS (PARTITION BY entity_type)
)
"""

ENTITY_PROFILE = f"""
SELECT * EXCLUDE (max_anomaly_score),
       coalesce((fraud_rate - min(fraud_rate) OVER ())
                / nullif(max(fraud_rate) OVER () - min(fraud_rate) OVER (), 0), 0)
           AS risk_score
FROM ({_LOG_TOTALS})
"""

ENTITY_RISK_DISTRIBUTION = """
SELECT if(grouping(entity_type) = 1, 'all', 'type') AS scope, coalesce(entity_type, '') AS entity_type,
       count(*) AS n_entities, min(risk_score) AS minimum, quantile_cont(risk_score, 0.25) AS q25,
       quantile_cont(risk_score, 0.5) AS median, quantile_cont(risk_score, 0.75) AS q75, max(risk_score) AS maximum,
       count(*) FILTER (risk_score > 0.5) AS n_high_risk
FROM entity_store
GROUP BY ROLLUP (entity_type)
"""

TOP_RISKY_ENTITIES = """
SELECT entity_type,
       (row_number() OVER (PARTITION BY entity_type ORDER BY risk_score DESC, entity_key))::INTEGER AS risk_rank,
       entity_id, risk_score, fraud_rate, transaction_count
FROM entity_store
QUALIFY risk_rank <= 5
"""

ENTITY_FEATURES = f"""
SELECT transaction_id, {_FILLED_FEATURES}
FROM wide_train
LEFT JOIN wide_identity USING (transaction_id)
LEFT JOIN entity_store card ON card.entity_key = 'card1#' || card1::VARCHAR
LEFT JOIN entity_store device ON device.entity_key = 'device_info#' || device_info
"""

ENTITY_COVERAGE = f"""
SELECT event_date, kind AS entity_type, count(*) AS n_lookups, count(entity_key) AS n_known,
       n_known / n_lookups AS coverage,
       avg(is_fraud) FILTER (is_fraud IN (0, 1) AND entity_key IS NOT NULL) AS known_fraud_rate,
       avg(is_fraud) FILTER (is_fraud IN (0, 1) AND entity_key IS NULL) AS unknown_fraud_rate
FROM (
    SELECT event_time::DATE AS event_date, is_fraud, device_id AS device_info, ip_proxy AS id_23,
           email_domain AS p_emaildomain
    FROM {TRANSACTIONS}
) UNPIVOT (id FOR kind IN (device_info, id_23, p_emaildomain))
LEFT JOIN entity_store ON entity_key = kind || '#' || id
WHERE id != ''
GROUP BY event_date, kind
"""

RESCORED_DECISIONS = f"""
WITH fresh AS (SELECT entity_type, entity_id, risk_score AS risk FROM ({ENTITY_RISK_SCORES}) WHERE entity_id != ''),
rescored AS (
    SELECT coalesce(channel, '') AS channel, decision AS logged,
           0.7::DOUBLE * model_score + 0.3::DOUBLE * greatest(0, device.risk, proxy.risk, mail.risk) AS risk_score
    FROM {TRANSACTIONS}
    LEFT JOIN fresh device ON device.entity_type = 'device_info' AND device.entity_id = device_id
    LEFT JOIN fresh proxy ON proxy.entity_type = 'id_23' AND proxy.entity_id = ip_proxy
    LEFT JOIN fresh mail ON mail.entity_type = 'p_emaildomain' AND mail.entity_id = email_domain
    WHERE isfinite(model_score)
)
SELECT channel, decision, count(*) AS n_txns, avg(risk_score) AS mean_risk_score,
       count(*) FILTER (decision IS DISTINCT FROM logged) AS n_changed
FROM (SELECT *, {DECISION} AS decision FROM rescored)
GROUP BY channel, decision
"""

REFRESHED_REQUEST_DECISIONS = f"""
WITH {SCORED_REQUESTS},
computed AS (SELECT entity_type || '#' || entity_id AS entity_key, risk_score FROM ({ENTITY_RISK_SCORES})),
refreshed AS (
    SELECT * FROM computed
    UNION ALL SELECT entity_key, risk_score FROM entity_store ANTI JOIN computed USING (entity_key)
),
named AS (
    SELECT request_id, unnest(['device_info#' || nullif(device_id, ''), 'id_23#' || nullif(ip_proxy, ''),
                               'p_emaildomain#' || nullif(email_domain, '')]) AS entity_key
    FROM requests
),
renewed AS (
    SELECT request_id, greatest(0, max(risk_score)) AS entity_risk
    FROM named LEFT JOIN refreshed USING (entity_key) GROUP BY request_id
)
SELECT request_id, old_entity_risk, entity_risk, 0.7::DOUBLE * model_score + 0.3::DOUBLE * entity_risk AS risk_score,
       {DECISION} AS decision
FROM (SELECT request_id, model_score, entity_risk AS old_entity_risk FROM scored) JOIN renewed USING (request_id)
"""

REPLAYED_DECISIONS = f"""
WITH log AS (
    SELECT * EXCLUDE (entity_risk, risk_score, decision), time_bucket(INTERVAL 15 MINUTE, event_time) AS refreshed_at,
           greatest(event_time, logged_at) + INTERVAL 24 HOUR AS usable_at
    FROM {TRANSACTIONS}
),
mentions AS (SELECT * FROM log UNPIVOT (entity_id FOR entity_type IN (device_id, ip_proxy, email_domain))),
totals AS (
    SELECT refreshes.refreshed_at, entity_type, entity_id, avg(is_fraud) AS fraud_rate,
           avg(anomaly_score) FILTER (isfinite(anomaly_score)) AS average
    FROM (SELECT DISTINCT refreshed_at FROM log) refreshes
    JOIN mentions ON usable_at <= refreshes.refreshed_at AND is_fraud IN (0, 1)
    GROUP BY ALL HAVING count(*) >= 2
),
risks AS (
    SELECT *, min(average) OVER peers AS low, max(average) OVER peers AS high,
           0.6::DOUBLE * fraud_rate + 0.4::DOUBLE * coalesce((average - low) / (high - low + 1e-8), 0) AS risk
    FROM totals WINDOW peers AS (PARTITION BY refreshed_at, entity_type)
),
highest AS (
    SELECT txn_id, max(risk) AS risk FROM mentions JOIN risks USING (refreshed_at, entity_type, entity_id)
    WHERE entity_id != '' GROUP BY txn_id
)
SELECT txn_id, is_fraud, refreshed_at, coalesce(risk, 0) AS entity_risk,
       0.7::DOUBLE * model_score + 0.3::DOUBLE * entity_risk AS risk_score, {DECISION} AS decision
FROM log LEFT JOIN highest USING (txn_id) WHERE isfinite(model_score)
"""
