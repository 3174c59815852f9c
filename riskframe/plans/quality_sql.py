"""DuckDB reference queries for the expected output of the model-quality jobs."""

from riskframe.plans.tuning_sql import VALID_SCORE_FILTER

_SCORES = """(
    SELECT 'baseline' AS source, risk_score, is_fraud FROM baseline_scores
    UNION ALL SELECT 'current', risk_score, is_fraud FROM score_log
)"""
_SOURCES = "(VALUES ('baseline'), ('current')) sources(source)"
_DAILY_LOG = """(
    SELECT event_time::DATE AS event_date, coalesce(channel, '') AS channel, risk_score, is_fraud FROM score_log
)"""

PSI_STATUS = "CASE WHEN psi < 0.1::DOUBLE THEN 'green' WHEN psi < 0.25 THEN 'yellow' ELSE 'red' END"


def _auc_sql(scores: str, group_by: str) -> str:
    """Build a subquery for AUC per group, using the rank-sum formula with average ranks for ties."""
    return f"""(
    SELECT {group_by}, (sum(is_fraud * mean_rank) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
                 / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
        FROM {scores} WHERE {VALID_SCORE_FILTER}
        WINDOW ascending AS (PARTITION BY {group_by} ORDER BY risk_score)
    )
    GROUP BY {group_by}
)"""


def _bin_shares_sql(scores: str, group_by: str = "") -> str:
    return f"""(
    SELECT *, (n + 1e-10) / (n_rows + 1e-9) AS share
    FROM (
        SELECT {group_by} bin::INTEGER AS bin, count(*) AS n_rows,
               count(*) FILTER (isfinite(risk_score) AND (bin = 0 OR risk_score >= bin * 0.1::DOUBLE)
                                AND (bin = 9 OR risk_score < (bin + 1) * 0.1::DOUBLE)) AS n
        FROM (SELECT *, unnest(range(10)) AS bin FROM {scores})
        GROUP BY ALL
    )
)"""


def psi_sql(scores: str, group_by: str) -> str:
    """Build a subquery for ``n_rows`` and ``psi`` against the baseline, per group of ``scores``."""
    return f"""(
    SELECT {group_by}, actual.n_rows, sum((actual.share - expected.share) * ln(actual.share / expected.share)) AS psi
    FROM {_bin_shares_sql(scores, group_by + ",")} actual JOIN {_bin_shares_sql("baseline_scores")} expected USING (bin)
    GROUP BY ALL
)"""


def _class_cdfs_sql(scores: str) -> str:
    return f"""(
    SELECT *, fraud / nullif(frauds, 0) AS fraud_cdf, legit / nullif(legits, 0) AS legit_cdf
    FROM (
        SELECT k::INTEGER AS grid_index, k / 999 AS threshold,
               count(*) FILTER (is_fraud = 1 AND risk_score <= k / 999) AS fraud,
               count(*) FILTER (is_fraud = 1) AS frauds,
               count(*) FILTER (is_fraud = 0 AND risk_score <= k / 999) AS legit,
               count(*) FILTER (is_fraud = 0) AS legits
        FROM range(1000) grid(k) LEFT JOIN {scores} ON {VALID_SCORE_FILTER}
        GROUP BY k
    )
)"""


PSI_BREAKDOWN = f"""
SELECT bin, expected.n AS expected_count, actual.n AS actual_count, expected.share AS expected_prop,
       actual.share AS actual_prop, (actual_prop - expected_prop) * ln(actual_prop / expected_prop) AS psi_contribution
FROM {_bin_shares_sql("score_log")} actual JOIN {_bin_shares_sql("baseline_scores")} expected USING (bin)
"""

DRIFT_VERDICT = f"""
WITH aucs AS {_auc_sql(_SCORES, "source")},
figures AS (
    SELECT (SELECT sum(psi_contribution) FROM ({PSI_BREAKDOWN})) AS psi,
           (SELECT auc FROM aucs WHERE source = 'baseline') AS baseline_auc,
           (SELECT auc FROM aucs WHERE source = 'current') AS current_auc,
           (SELECT max(abs(fraud_cdf - legit_cdf)) FROM {_class_cdfs_sql("baseline_scores")}) AS baseline_ks,
           (SELECT max(abs(fraud_cdf - legit_cdf)) FROM {_class_cdfs_sql("score_log")}) AS current_ks
)
SELECT psi, {PSI_STATUS} AS psi_status, baseline_auc, current_auc, current_auc - baseline_auc AS auc_change,
       baseline_ks, current_ks, current_ks - baseline_ks AS ks_change,
       CASE WHEN psi_status = 'red' OR auc_change < -0.05 OR ks_change < -0.10 THEN 'red'
            WHEN psi_status = 'yellow' OR auc_change < -0.02 OR ks_change < -0.05 THEN 'yellow'
            ELSE 'green' END AS overall_status
FROM figures
"""

DAILY_MODEL_QUALITY = f"""
SELECT * EXCLUDE (baseline_auc),
       CASE WHEN psi >= 0.25 OR auc - baseline_auc < -0.05 THEN 'red'
            WHEN psi >= 0.1 OR auc - baseline_auc < -0.02 THEN 'yellow' ELSE 'green' END AS status
FROM (
    SELECT *, (SELECT auc FROM {_auc_sql(_SCORES, "source")} WHERE source = 'baseline') AS baseline_auc
    FROM {psi_sql(_DAILY_LOG, "event_date, channel")}
    LEFT JOIN {_auc_sql(_DAILY_LOG, "event_date, channel")} USING (event_date, channel)
)
"""

FEATURE_DRIFT = rf"""
WITH cells AS (
    SELECT is_new, feature, CASE WHEN isfinite(value) THEN value END AS value
    FROM (SELECT false AS is_new, * FROM wide_train UNION ALL BY NAME SELECT true AS is_new, * FROM wide_test)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(transaction_amt|(dist|c|d|v)\d+)$')))
    WHERE feature NOT LIKE 'v%' OR TRY_CAST(feature[2:] AS INTEGER) BETWEEN 95 AND 137
       OR TRY_CAST(feature[2:] AS INTEGER) BETWEEN 279 AND 321
), trained AS (
    SELECT feature, list(value ORDER BY value) AS sorted, count(*) - 1 AS last, unnest(range(1, 10)) AS k
    FROM cells WHERE NOT is_new AND value IS NOT NULL GROUP BY feature
), deciles AS (
    SELECT feature, list(low + (coalesce(high, low) - low) * (k * last % 10 / 10)) AS edges
    FROM (SELECT *, sorted[k * last // 10 + 1] AS low, sorted[k * last // 10 + 2] AS high FROM trained)
    GROUP BY feature
), shares AS (
    SELECT feature, bin, (old + 1e-10) / (sum(old) OVER own + 1e-9) AS e,
           (new + 1e-10) / (sum(new) OVER own + 1e-9) AS a
    FROM (
        SELECT feature, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new,
               if(value IS NULL, -1, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0)) AS bin
        FROM cells LEFT JOIN deciles USING (feature) GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, sum(if(bin = -1, e, 0)) AS expected_missing_rate, sum(if(bin = -1, a, 0)) AS actual_missing_rate,
       sum((a - e) * ln(a / e)) AS psi, {PSI_STATUS} AS psi_status
FROM shares GROUP BY feature
"""

SCORE_CLASS_STATS = f"""
SELECT source, is_fraud, count(*) AS n_rows, avg(risk_score) AS mean_score, median(risk_score) AS median_score
FROM {_SCORES} WHERE {VALID_SCORE_FILTER}
GROUP BY ALL
"""

CONFUSION_AND_AUC = f"""
SELECT source, threshold_pct, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS flag_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS flag_recall, tp + fp + fn + tn AS n_samples,
       (tp + fn) / nullif(n_samples, 0) AS fraud_rate, auc
FROM (
    SELECT source, threshold_pct,
           count(*) FILTER (risk_score >= threshold_pct / 100 AND is_fraud = 1) AS tp,
           count(*) FILTER (risk_score >= threshold_pct / 100 AND is_fraud = 0) AS fp,
           count(*) FILTER (risk_score < threshold_pct / 100 AND is_fraud = 1) AS fn,
           count(*) FILTER (risk_score < threshold_pct / 100 AND is_fraud = 0) AS tn
    FROM (SELECT source, unnest([30, 50, 70]) AS threshold_pct FROM {_SOURCES})
    LEFT JOIN (SELECT * FROM {_SCORES} WHERE {VALID_SCORE_FILTER}) USING (source)
    GROUP BY ALL
) LEFT JOIN {_auc_sql(_SCORES, "source")} USING (source)
"""

KS_CURVE = f"""
SELECT grid_index, threshold, fraud_cdf, legit_cdf,
       frauds * legits > 0 AND row_number() OVER (ORDER BY abs(gap) DESC, grid_index) = 1 AS is_ks_point,
       frauds * legits > 0 AND row_number() OVER (ORDER BY gap DESC, grid_index) = 1 AS is_signed_ks_point
FROM (SELECT *, fraud * legits - legit * frauds AS gap FROM {_class_cdfs_sql("score_log")})
"""

ROC_PR_CURVE = f"""
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY source), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY source), 0) AS fpr, tp / (tp + fp) AS flag_precision
FROM (
    SELECT DISTINCT source, risk_score AS threshold, (sum(is_fraud) OVER flagged)::BIGINT AS tp,
           (sum(1 - is_fraud) OVER flagged)::BIGINT AS fp
    FROM {_SCORES} WHERE {VALID_SCORE_FILTER}
    WINDOW flagged AS (PARTITION BY source ORDER BY risk_score DESC)
)
"""

RECALL_AT_FPR = f"""
WITH candidates AS (
    SELECT *, max(tp) OVER (PARTITION BY source) AS frauds, max(fp) OVER (PARTITION BY source) AS legits
    FROM (SELECT source, threshold, tp, fp FROM ({ROC_PR_CURVE}) UNION ALL SELECT source, NULL, 0, 0 FROM {_SOURCES})
)
SELECT * FROM {_SOURCES} LEFT JOIN (
    SELECT source, threshold, fp / legits AS actual_fpr, tp / frauds AS recall
    FROM candidates WHERE frauds > 0 AND legits > 0
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY abs(100 * fp - legits), threshold DESC NULLS FIRST) = 1
) USING (source)
"""

RANKING_REPORT = f"""
WITH steps AS (
    SELECT *, tpr - lag(tpr, 1, 0) OVER (PARTITION BY source ORDER BY threshold DESC) AS gained,
           tpr IS NOT NULL AND fpr IS NOT NULL AS defined
    FROM ({ROC_PR_CURVE})
), figures AS (
    SELECT source, max(tp + fp) AS n_rows, max(tp) AS n_fraud,
           sum(gained * flag_precision) FILTER (defined) AS average_precision,
           arg_max(flag_precision, threshold) FILTER (defined AND tpr >= 0.5) AS precision_at_recall,
           max(coalesce(2 * flag_precision * tpr / nullif(flag_precision + tpr, 0), 0)) FILTER (defined) AS best_f1
    FROM steps GROUP BY source
)
SELECT source, coalesce(n_rows, 0) AS n_rows, coalesce(n_fraud, 0) AS n_fraud, auc, threshold, actual_fpr, recall,
       average_precision, precision_at_recall, best_f1
FROM ({RECALL_AT_FPR}) LEFT JOIN figures USING (source) LEFT JOIN {_auc_sql(_SCORES, "source")} USING (source)
"""

SCORE_CDF = f"""
SELECT source, risk_score, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY source ORDER BY risk_score))::BIGINT AS n_at_or_below,
       n_at_or_below / sum(count(*)) OVER (PARTITION BY source) AS cdf
FROM {_SCORES} WHERE isfinite(risk_score)
GROUP BY source, risk_score
"""
