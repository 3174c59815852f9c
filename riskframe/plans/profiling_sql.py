"""DuckDB reference queries for the profiling jobs."""


def _unpivot_sql(table: str, sql_type: str = "VARCHAR", columns: str = "*") -> str:
    """Build a subquery that unpivots ``table`` into ``(feature, value)`` rows, including nulls."""
    return f"""(
    SELECT * FROM (SELECT COLUMNS({columns})::{sql_type} FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)"""


def _column_counts_sql(table: str) -> str:
    return f"""(
    SELECT feature, dtype, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct
    FROM (
        SELECT feature, CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS dtype,
               CASE WHEN column_type != 'DOUBLE' THEN value
                    WHEN value = '-0.0' THEN '0.0'
                    WHEN value NOT LIKE '%nan' THEN value END AS value
        FROM {_unpivot_sql(table)} JOIN (DESCRIBE SELECT * FROM {table}) ON feature = column_name
    )
    GROUP BY ALL
)"""


def _dataset_stats_sql(dataset: str, table: str, time_expr: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS n_samples, (SELECT count(*) - 3 FROM (DESCRIBE {table}))::INTEGER AS n_features,
       count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
       n_fraud / nullif(n_fraud + n_legit, 0) AS fraud_rate, n_legit / nullif(n_fraud, 0) AS positive_weight,
       (SELECT coalesce(sum(n_missing), 0) FROM {_column_counts_sql(table)})::BIGINT AS missing_values,
       (max({time_expr}) FILTER (isfinite({time_expr})) - min({time_expr}) FILTER (isfinite({time_expr}))) / 3600 AS time_span_hours
FROM {table}
"""


_MERGED_COUNTS = _column_counts_sql(
    "wide_train LEFT JOIN wide_identity USING (transaction_id)"
)
_CARD_INPUTS = _unpivot_sql("card_txns", "DOUBLE", "* EXCLUDE (row_id, is_fraud)")
_WIDE_NUMBERS = _unpivot_sql(
    "wide_train", "DOUBLE", r"'^(transaction_.*|card[1235]|(addr|dist|c|d|v)\d+)$'"
)

DATASET_STATS = (
    _dataset_stats_sql("card", "card_txns", "time_s")
    + "UNION ALL"
    + _dataset_stats_sql("wide", "wide_train", "transaction_dt::DOUBLE")
)

COLUMN_PROFILE = rf"""
SELECT feature, regexp_extract(feature, '^[a-z]+') AS family, dtype, 100 * n_missing / n_rows AS missing_pct,
       n_distinct AS unique_values,
       (row_number() OVER (PARTITION BY family ORDER BY n_missing, feature))::INTEGER AS missing_rank
FROM {_MERGED_COUNTS}
WHERE regexp_full_match(feature, '(v|id_)\d+')
"""

CARD_FEATURE_DESCRIPTION = f"""
SELECT feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS x FROM {_CARD_INPUTS})
GROUP BY feature
"""

WIDE_COLUMN_SELECTION = rf"""
WITH grouped AS (
    SELECT feature, n_missing / n_rows AS missing_rate, TRY_CAST(regexp_extract(feature, '\d+$') AS INTEGER) AS number,
           CASE WHEN regexp_full_match(feature, '(v|c|d|m|card|id_)\d+') THEN regexp_extract(feature, '^[a-z]+')
                ELSE 'other' END AS feature_group
    FROM {_MERGED_COUNTS}
), decided AS (
    SELECT feature, feature_group, missing_rate,
           CASE feature_group WHEN 'v' THEN number BETWEEN 95 AND 137 OR number BETWEEN 279 AND 321
                              WHEN 'id' THEN number IN (23, 30, 31, 33) OR missing_rate < 0.5
                              ELSE true END AS kept
    FROM grouped
)
SELECT *, (sum(kept::INTEGER) OVER (PARTITION BY feature_group))::INTEGER AS kept_in_group FROM decided
"""

NARROWEST_TYPES = f"""
SELECT feature, min(value) FILTER (NOT isnan(value)) AS minimum, max(value) FILTER (NOT isnan(value)) AS maximum,
       CASE WHEN column_type = 'DOUBLE'
                THEN CASE WHEN greatest(abs(minimum), abs(maximum)) < 3.4028234663852886e38
                          THEN 'float' ELSE 'double' END
            WHEN minimum > -128 AND maximum < 127 THEN 'tinyint'
            WHEN minimum > -32768 AND maximum < 32767 THEN 'smallint'
            WHEN minimum > -2147483648 AND maximum < 2147483647 OR column_type = 'INTEGER' THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM {_WIDE_NUMBERS} JOIN (DESCRIBE wide_train) ON feature = column_name
GROUP BY feature, column_type
"""
