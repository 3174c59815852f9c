"""DuckDB reference queries for the expected output of the scoring jobs."""

TRANSACTIONS = "(SELECT DISTINCT * FROM score_log)"

DECISION = """CASE WHEN risk_score < 0.3::DOUBLE THEN 'pass' WHEN risk_score < 0.7::DOUBLE THEN 'challenge'
                   WHEN risk_score >= 0.7::DOUBLE THEN 'block' END"""


def _json_object_sql(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _json_string_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN json_extract_string(doc, '$.{field}') END"


def _stored_risk_sql(entity_type: str, entity_col: str) -> str:
    return f"""CASE WHEN {entity_col} != '' THEN coalesce(
        (SELECT risk_score FROM entity_store WHERE entity_key = '{entity_type}#' || {entity_col}), 0) END"""


PARSED_REQUESTS = rf"""
payloads AS (SELECT DISTINCT request_id, received_at, {_json_object_sql("payload")} AS doc FROM score_requests),
bodies AS (
    SELECT request_id, received_at,
           CASE WHEN json_type(doc, '$.body') IS NULL THEN doc ELSE {_json_string_sql("body")} END AS body
    FROM payloads
),
docs AS (SELECT request_id, received_at, {_json_object_sql("body")} AS doc FROM bodies),
fields AS (
    SELECT request_id, feature, json_type(doc, '$.' || feature) IS NOT NULL AS present,
           json_extract_string(doc, '$.' || feature) AS written,
           CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(written AS DOUBLE) END AS value
    FROM (SELECT *, unnest(list_transform(range(1, 29), lambda n: 'V' || n) || ['Time', 'Amount']) AS feature FROM docs)
),
checks AS (
    SELECT request_id, bool_and(present) AS complete, bool_and(coalesce(isfinite(value), false)) AS usable
    FROM fields GROUP BY request_id
),
requests AS (
    SELECT request_id, received_at, {_json_string_sql("device_id")} AS device_id, {_json_string_sql("ip_proxy")} AS ip_proxy,
           {_json_string_sql("email_domain")} AS email_domain,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN NOT complete THEN 'missing_field'
                WHEN NOT usable THEN 'bad_value' END AS error_type
    FROM docs JOIN checks USING (request_id)
)"""

SCORED_REQUESTS = f"""{PARSED_REQUESTS},
valid AS (
    SELECT request_id, received_at, {_stored_risk_sql("device_info", "device_id")} AS device_risk,
           {_stored_risk_sql("id_23", "ip_proxy")} AS ip_risk, {_stored_risk_sql("p_emaildomain", "email_domain")} AS email_risk
    FROM requests WHERE error_type IS NULL
),
terms AS (
    SELECT request_id, feature, feature_no, coalesce(reason_code, 'pattern_' || lower(feature)) AS reason_code,
           (value - feature_mean) / feature_scale AS feature_value, weight * feature_value AS contribution
    FROM fields JOIN model_weights USING (feature) SEMI JOIN valid USING (request_id)
),
odds AS (
    SELECT request_id, sum(contribution) + (SELECT weight FROM model_weights WHERE feature = 'intercept') AS log_odds
    FROM terms GROUP BY request_id
),
scored AS (
    SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS model_score,
           greatest(0, device_risk, ip_risk, email_risk) AS entity_risk,
           0.7::DOUBLE * model_score + 0.3::DOUBLE * entity_risk AS risk_score, {DECISION} AS decision
    FROM valid JOIN odds USING (request_id)
)"""

CARD_CONTRIBUTIONS = """
SELECT row_id, is_fraud, feature, feature_no, reason_code,
       weight * (if(coalesce(isfinite(value), false), value, 0) - feature_mean) / feature_scale AS contribution
FROM card_txns UNPIVOT INCLUDE NULLS (value FOR input IN (COLUMNS(* EXCLUDE (row_id, is_fraud))))
JOIN model_weights ON lower(feature) = replace(input, 'time_s', 'time')
"""

ANSWERED_REQUESTS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id,
       CASE WHEN error_type IS NULL THEN 200 WHEN error_type = 'missing_field' THEN 400 ELSE 500 END AS status,
       round(model_score, 4) AS model_score, device_risk, ip_risk, email_risk, round(entity_risk, 4) AS entity_risk,
       round(risk_score, 4) AS risk_score, decision
FROM requests LEFT JOIN scored USING (request_id)
"""

CARD_SCORES = f"""
SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS model_score
FROM (
    SELECT row_id, is_fraud,
           sum(contribution) + (SELECT weight FROM model_weights WHERE feature = 'intercept') AS log_odds
    FROM ({CARD_CONTRIBUTIONS}) GROUP BY row_id, is_fraud
)
"""

CONTEXT_DECISIONS = f"""
SELECT txn_id,
       (CASE channel WHEN 'mobile_app' THEN -0.05 WHEN 'atm' THEN 0.05 WHEN 'pos' THEN 0.03
                     WHEN 'card_not_present' THEN 0.10 WHEN 'unknown' THEN 0.02 ELSE 0 END)::DOUBLE AS channel_adj,
       (CASE WHEN clock_hour < 6 THEN 0.10 WHEN clock_hour < 9 THEN 0.05 WHEN clock_hour < 18 THEN 0
             WHEN clock_hour < 22 THEN 0.03 ELSE 0.08 END)::DOUBLE AS time_adj,
       (CASE trust_level WHEN 'trusted' THEN -0.10 WHEN 'suspicious' THEN 0.15
                         WHEN 'high_value' THEN -0.05 ELSE 0 END)::DOUBLE AS trust_adj,
       greatest(0, least(1, 0.3::DOUBLE + ((channel_adj + time_adj) + trust_adj))) AS pass_threshold,
       greatest(0, least(1, 0.7::DOUBLE + ((channel_adj + time_adj) + trust_adj))) AS challenge_threshold,
       CASE WHEN risk_score < pass_threshold THEN 'pass' WHEN risk_score < challenge_threshold THEN 'challenge'
            ELSE 'block' END AS decision,
       CASE decision WHEN 'pass' THEN 'allow' WHEN 'challenge' THEN 'step_up_auth' ELSE 'block_and_review' END AS action
FROM (SELECT * EXCLUDE (decision), hour(event_time) AS clock_hour FROM {TRANSACTIONS})
WHERE isfinite(risk_score)
"""

RECOMMENDED_ACTIONS = f"""
SELECT txn_id, user_action, system_action, monitoring, timeout_s, escalation,
       CASE WHEN isfinite(risk_score) THEN
           CASE {DECISION} WHEN 'pass' THEN 'green' WHEN 'challenge' THEN 'orange' ELSE 'red' END END AS risk_band
FROM {TRANSACTIONS}
JOIN (VALUES ('pass', 'none', 'approve_transaction', 'log_for_analysis', NULL, NULL),
             ('challenge', 'verify_identity', 'request_step_up_auth', 'track_auth_response', 300, NULL),
             ('block', 'contact_support', 'block_transaction', 'create_fraud_case', NULL, 'fraud_team_review')
) actions(handled_as, user_action, system_action, monitoring, timeout_s, escalation)
  ON handled_as = CASE WHEN decision IN ('pass', 'challenge') THEN decision ELSE 'block' END
"""
