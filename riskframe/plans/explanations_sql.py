"""DuckDB reference queries for the expected output of the explanation jobs."""

from riskframe.plans.behaviour_sql import (
    AMOUNT_DEVIATION,
    CUSTOMER_VELOCITY,
    DEVICE_FIRST_SEEN,
)
from riskframe.plans.explanations import REASON_ORDER
from riskframe.plans.scoring_sql import (
    CARD_CONTRIBUTIONS,
    CONTEXT_DECISIONS,
    SCORED_REQUESTS,
    TRANSACTIONS,
)

TOP_REASONS = f"""
WITH {SCORED_REQUESTS},
reasons AS (
    SELECT *, 1 AS precedence FROM terms
    UNION ALL
    SELECT request_id, 'entity_risk', NULL, 'entity_risk_high', entity_risk, entity_risk, 0
    FROM scored WHERE entity_risk > 0.3::DOUBLE
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id
                           ORDER BY precedence, abs(contribution) DESC, feature_no DESC))::INTEGER
           AS reason_rank,
       feature, reason_code, feature_value, contribution, if(contribution > 0, 'increases', 'decreases') AS impact
FROM reasons
QUALIFY reason_rank <= 5
"""

MEAN_CONTRIBUTIONS = f"""
SELECT feature, avg(abs(contribution)) AS importance,
       coalesce(reason_code, 'pattern_' || lower(feature)) AS reason_code,
       (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature_no DESC))::INTEGER AS importance_rank
FROM ({CARD_CONTRIBUTIONS})
GROUP BY feature, feature_no, reason_code
"""

RULE_REASONS = f"""
SELECT *, reason_codes[1] AS primary_reason
FROM (
    SELECT txn_id, list_filter([
        CASE WHEN isfinite(amount) AND amount > 500 THEN 'amount_high' END,
        CASE WHEN hour(event_time) < 6 OR hour(event_time) > 22 THEN 'time_unusual' END,
        CASE WHEN ip_proxy = '1' THEN 'ip_proxy_detected' END,
        CASE WHEN isfinite(entity_risk) AND entity_risk > 0.3::DOUBLE THEN 'entity_risk_high' END,
        CASE WHEN channel = 'card_not_present' THEN 'card_not_present_risk' END
    ], lambda code: code IS NOT NULL) AS reason_codes
    FROM {TRANSACTIONS}
)
"""

ENTITY_RULE_FLAGS = f"""
WITH txns AS {TRANSACTIONS},
flags AS (
    SELECT txn_id, device.fraud_rate > 0.10::DOUBLE AS device_fraud, proxy.fraud_rate > 0.10::DOUBLE AS ip_fraud,
           mail.fraud_rate > 0.05::DOUBLE AS email_fraud,
           greatest(device.risk_score, proxy.risk_score, mail.risk_score) > 0.5::DOUBLE AS entity_risk_high,
           greatest(device.risk_score, proxy.risk_score, mail.risk_score) > 0.7::DOUBLE AS entity_risk_very_high,
           ip_proxy = '1' AS proxy_used, hour(event_time) = 23 OR hour(event_time) < 6 AS time_unusual,
           isfinite(txns.anomaly_score) AND txns.anomaly_score > (
               SELECT quantile_cont(anomaly_score, 0.95) FROM txns WHERE is_fraud = 0 AND isfinite(anomaly_score)
           ) AS pattern_anomaly
    FROM txns
    LEFT JOIN entity_store device ON device.entity_key = 'device_info#' || nullif(device_id, '')
    LEFT JOIN entity_store proxy ON proxy.entity_key = 'id_23#' || nullif(ip_proxy, '')
    LEFT JOIN entity_store mail ON mail.entity_key = 'p_emaildomain#' || nullif(email_domain, '')
)
SELECT txn_id, coalesce(COLUMNS(* EXCLUDE (txn_id)), false) FROM flags
"""

_CODES = ", ".join(f"CASE WHEN {code} THEN '{code}' END" for code in REASON_ORDER)

EXPLAINED_DECISIONS = f"""
SELECT *, reason_codes[1] AS primary_reason
FROM (
    SELECT txn_id, risk_score, decision, action, list_filter([{_CODES}], lambda code: code IS NOT NULL) AS reason_codes
    FROM ({CONTEXT_DECISIONS})
    JOIN (SELECT txn_id, risk_score FROM {TRANSACTIONS}) USING (txn_id)
    JOIN ({ENTITY_RULE_FLAGS}) USING (txn_id)
    LEFT JOIN ({AMOUNT_DEVIATION}) USING (txn_id)
    LEFT JOIN ({CUSTOMER_VELOCITY}) USING (txn_id)
    LEFT JOIN ({DEVICE_FIRST_SEEN}) USING (txn_id)
)
"""
