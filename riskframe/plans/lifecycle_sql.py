"""DuckDB reference queries for the orchestration jobs."""

from riskframe.plans.quality_sql import DRIFT_VERDICT
from riskframe.plans.scoring_sql import CARD_SCORES, SCORED_REQUESTS
from riskframe.plans.tuning_sql import OPTIMAL_THRESHOLDS

OPTIMIZATION_METRICS = f"""
SELECT unnest(['OptimalPassThreshold', 'OptimalBlockThreshold', 'OptimizationCostSavings']) AS metric_name,
       unnest([pass_threshold, block_threshold, cost_savings]) AS metric_value
FROM ({OPTIMAL_THRESHOLDS})
UNION ALL
SELECT unnest(['PSI', 'CurrentAUC', 'CurrentKS', 'DriftStatus']),
       unnest([psi, current_auc, current_ks, CASE overall_status WHEN 'red' THEN 2 WHEN 'yellow' THEN 1 ELSE 0 END])
FROM ({DRIFT_VERDICT})
"""

TUNED_SAVED_MODEL = f"""
WITH {SCORED_REQUESTS},
baseline_scores AS (SELECT model_score AS risk_score, is_fraud FROM ({CARD_SCORES}) WHERE is_fraud IN (0, 1)),
score_log AS (SELECT model_score AS risk_score, NULL::INTEGER AS is_fraud FROM scored),
verdict AS ({DRIFT_VERDICT})
SELECT (SELECT count(*) FROM baseline_scores) AS n_validation, (SELECT count(*) FROM score_log) AS n_traffic,
       pass_threshold, block_threshold, total_cost, fraud_catch_rate,
       (SELECT psi FROM verdict) AS psi, (SELECT psi_status FROM verdict) AS psi_status
FROM ({OPTIMAL_THRESHOLDS})
"""
