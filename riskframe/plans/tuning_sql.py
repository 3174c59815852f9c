"""DuckDB reference queries for the tuning jobs, evaluating every threshold pair against every score."""

from riskframe.plans.scoring_sql import TRANSACTIONS

VALID_SCORE_FILTER = "isfinite(risk_score) AND is_fraud IN (0, 1)"

_PAIRS = """(
    SELECT i::INTEGER AS pass_index, j::INTEGER AS block_index, 0.1::DOUBLE + 0.4::DOUBLE * (i / 19) AS pass_threshold,
           0.5::DOUBLE + 0.4::DOUBLE * (j / 19) AS block_threshold
    FROM (SELECT range // 20 AS i, range % 20 AS j FROM range(400))
    WHERE pass_threshold < block_threshold
)"""
_CURRENT_PAIR = "(SELECT 0.3::DOUBLE AS pass_threshold, 0.7::DOUBLE AS block_threshold)"
_ORDER_BY_COST = "ORDER BY total_cost, pass_threshold, block_threshold"


def _outcomes_sql(scores: str, threshold_pairs: str, group_by: str = "") -> str:
    is_passed = "risk_score < pass_threshold"
    is_blocked = "risk_score >= block_threshold"
    return f"""(
    SELECT *, 500e0 * passed_fraud AS fraud_loss_cost,
           5e0 * (challenged_fraud + challenged_legit) AS investigation_cost,
           20e0 * blocked_legit AS false_decline_cost,
           fraud_loss_cost + investigation_cost + false_decline_cost AS total_cost,
           coalesce((challenged_fraud + blocked_fraud) / nullif(passed_fraud + challenged_fraud + blocked_fraud, 0), 0)
               AS fraud_catch_rate,
           (challenged_legit + blocked_legit) / nullif(passed_legit + challenged_legit + blocked_legit, 0)
               AS false_positive_rate
    FROM (
        SELECT {group_by} pairs.*,
               count(*) FILTER ({is_passed} AND is_fraud = 1) AS passed_fraud,
               count(*) FILTER ({is_passed} AND is_fraud = 0) AS passed_legit,
               count(*) FILTER (NOT {is_passed} AND NOT {is_blocked} AND is_fraud = 1) AS challenged_fraud,
               count(*) FILTER (NOT {is_passed} AND NOT {is_blocked} AND is_fraud = 0) AS challenged_legit,
               count(*) FILTER ({is_blocked} AND is_fraud = 1) AS blocked_fraud,
               count(*) FILTER ({is_blocked} AND is_fraud = 0) AS blocked_legit
        FROM {threshold_pairs} pairs LEFT JOIN {scores} ON {VALID_SCORE_FILTER}
        GROUP BY ALL
    )
)"""


def _decision(pass_threshold: float, block_threshold: float) -> str:
    return f"""CASE WHEN risk_score < {pass_threshold}::DOUBLE THEN 'pass'
                    WHEN risk_score < {block_threshold}::DOUBLE THEN 'challenge' ELSE 'block' END"""


def _cost(decision_col: str) -> str:
    return f"""CASE {decision_col} WHEN 'pass' THEN 500e0 * n_fraud WHEN 'challenge' THEN 5e0 * (n_fraud + n_legit)
                               ELSE 20e0 * n_legit END"""


_DATED_LOG = "(SELECT *, event_time::DATE AS event_date FROM score_log)"

DAILY_OUTCOMES = f"""
SELECT * EXCLUDE (pass_threshold, block_threshold) FROM {_outcomes_sql(_DATED_LOG, _CURRENT_PAIR, "event_date,")}
WHERE event_date IS NOT NULL
"""

THRESHOLD_GRID = f"SELECT * FROM {_outcomes_sql('score_log', _PAIRS)}"

OPTIMAL_THRESHOLDS = f"""
WITH grid AS (
    SELECT *, CASE WHEN max(fraud_catch_rate) OVER () >= 0.6::DOUBLE
                   THEN greatest(0.6::DOUBLE, 0.9::DOUBLE * max(fraud_catch_rate) OVER ()) END AS required_catch_rate,
           (SELECT total_cost FROM {_outcomes_sql("baseline_scores", _CURRENT_PAIR)}) AS baseline_cost
    FROM {_outcomes_sql("baseline_scores", _PAIRS)}
)
SELECT pass_threshold, block_threshold, required_catch_rate, total_cost, fraud_catch_rate, false_positive_rate,
       baseline_cost, baseline_cost - total_cost AS cost_savings,
       100 * cost_savings / nullif(baseline_cost, 0) AS cost_savings_pct
FROM grid
WHERE fraud_catch_rate >= coalesce(required_catch_rate, 0)
{_ORDER_BY_COST} LIMIT 1
"""

THRESHOLDS_PER_GOAL = f"""
SELECT goal, total_cost IS NOT NULL AS feasible, pass_threshold, block_threshold, total_cost, fraud_catch_rate,
       false_positive_rate
FROM (VALUES ('catch_only', 0.80, NULL), ('target', 0.75, 0.03), ('stretch', 0.85, 0.02), ('expected', 0.87, 0.005))
     goals(goal, min_catch, max_false)
LEFT JOIN ({THRESHOLD_GRID})
  ON fraud_catch_rate >= min_catch::DOUBLE AND (max_false IS NULL OR false_positive_rate <= max_false::DOUBLE)
QUALIFY row_number() OVER (PARTITION BY goal {_ORDER_BY_COST}) = 1
"""

THRESHOLDS_PER_SEGMENT = f"""
WITH segments AS (
    SELECT 'channel' AS dimension, channel AS segment, risk_score, is_fraud FROM score_log
    UNION ALL
    SELECT 'hour_band', CASE WHEN h < 6 THEN '0-6' WHEN h < 9 THEN '6-9' WHEN h < 18 THEN '9-18'
                             WHEN h < 22 THEN '18-22' ELSE '22-24' END, risk_score, is_fraud
    FROM (SELECT *, hour(event_time) AS h FROM score_log)
), in_use AS (
    SELECT dimension, segment, total_cost AS baseline_cost
    FROM {_outcomes_sql("segments", _CURRENT_PAIR, "dimension, segment,")}
), sizes AS (SELECT dimension, segment, count(*) AS n_rows FROM segments WHERE {VALID_SCORE_FILTER} GROUP BY ALL)
SELECT dimension, segment, n_rows, pass_threshold, block_threshold, total_cost, fraud_catch_rate, baseline_cost,
       baseline_cost - total_cost AS cost_savings
FROM {_outcomes_sql("segments", _PAIRS, "dimension, segment,")}
JOIN in_use USING (dimension, segment) JOIN sizes USING (dimension, segment)
WHERE n_rows >= 100
QUALIFY row_number() OVER (PARTITION BY dimension, segment {_ORDER_BY_COST}) = 1
"""

_PASS_COLUMNS = ", ".join(
    f"max(value) FILTER (pass_index = {index}) AS pass_{index:02d}"
    for index in range(20)
)

COST_SURFACE = f"""
SELECT metric, block_index, block_threshold, {_PASS_COLUMNS}
FROM ({THRESHOLD_GRID}) UNPIVOT INCLUDE NULLS (value FOR metric IN (total_cost, fraud_catch_rate, false_positive_rate))
GROUP BY ALL
"""

COST_CHANGES = f"""
WITH policies AS (
    SELECT 'current' AS policy, * FROM {_outcomes_sql("score_log", _CURRENT_PAIR)}
    UNION ALL BY NAME
    (SELECT 'optimal' AS policy, * FROM ({THRESHOLD_GRID}) {_ORDER_BY_COST} LIMIT 1)
)
SELECT metric, max(value) FILTER (policy = 'current') AS current_value,
       max(value) FILTER (policy = 'optimal') AS optimal_value, optimal_value - current_value AS delta,
       CASE WHEN metric LIKE '%cost' THEN 100 * delta / nullif(current_value, 0) END AS delta_pct,
       CASE WHEN metric LIKE '%cost' THEN -12 * delta END AS annual_savings
FROM (
    SELECT policy, fraud_loss_cost, investigation_cost, false_decline_cost, total_cost,
           100 * fraud_catch_rate AS fraud_catch_pct, 100 * false_positive_rate AS false_positive_pct
    FROM policies
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (policy))))
GROUP BY metric
"""

COST_PROJECTION = f"""
WITH scores AS (SELECT is_fraud, (risk_score >= 0.3::DOUBLE)::INTEGER AS flagged FROM score_log WHERE {VALID_SCORE_FILTER}),
scenarios(scenario, recall, rate) AS (
    VALUES ('optimistic', 0.85e0, 0.02e0), ('conservative', 0.75e0, 0.03e0), ('low_recall', 0.70e0, 0.03e0),
           ('high_fpr', 0.75e0, 0.04e0), ('rule_based', 0.60e0, NULL)
    UNION ALL
    SELECT 'measured', coalesce(avg(flagged) FILTER (is_fraud = 1), 0), coalesce(avg(flagged) FILTER (is_fraud = 0), 0)
    FROM scores
), months AS (
    SELECT scenario, recall * frauds AS caught,
           coalesce(rate * (1e6 - frauds), greatest(0, 150000 - caught)) AS false_positives,
           500 * (frauds - caught) + 5 * (caught + false_positives) + 20 * false_positives
               + if(scenario = 'rule_based', 75, 11) AS monthly_cost
    FROM (SELECT *, (SELECT 1e6 * coalesce(avg(is_fraud), 0) FROM scores) AS frauds FROM scenarios)
)
SELECT *, 12 * (max(monthly_cost) FILTER (scenario = 'rule_based') OVER () - monthly_cost) AS annual_savings,
       (caught + false_positives) / 1e6 AS challenge_rate,
       caught / nullif(caught + false_positives, 0) AS challenge_precision,
       0.01 * false_positives AS churned_customers, -10 * false_positives AS nps_points
FROM months
"""

SHADOW_COMPARISON = f"""
SELECT *, {_cost("old_decision")} AS old_cost, {_cost("new_decision")} AS new_cost
FROM (
    SELECT {_decision(0.3, 0.7)} AS old_decision, {_decision(0.1, 0.9)} AS new_decision, count(*) AS n_txns,
           count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit
    FROM {TRANSACTIONS} WHERE isfinite(risk_score)
    GROUP BY ALL
)
"""
