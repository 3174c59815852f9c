"""DuckDB reference queries for the expected output of the feature jobs."""

_INPUTS = [*(f"v{number}" for number in range(1, 29)), "time_s", "amount"]
_FEATURES = [*_INPUTS, "hour_index", "time_period", "amount_log", "amount_bin"]
_FINITE_INPUTS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _INPUTS
)
_FILLED = ", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in _FEATURES)
_STANDARDISED = ", ".join(
    f"CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0 "
    f"ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"
    for name in _FEATURES
)
_TEXT_COLUMNS = r"^(product_cd|card[46]|._emaildomain|m\d|id_(12|15|16|23|2[789]|3[01]|3[3-8])|device_.*)$"


def _category_counts_sql(table: str) -> str:
    return f"""(
    SELECT feature, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM {table}) AS share
    FROM (
        SELECT coalesce(COLUMNS('{_TEXT_COLUMNS}'), 'nan'),
               coalesce(card1::VARCHAR, 'nan') || '_' || coalesce(addr1::VARCHAR, 'nan') AS card1_addr1,
               card1_addr1 || '_' || coalesce(p_emaildomain, 'nan') AS card1_addr1_email
        FROM {table} LEFT JOIN wide_identity USING (transaction_id)
    ) UNPIVOT (category FOR feature IN (COLUMNS(*)))
    GROUP BY feature, category
)"""


STANDARDISED_CARD_FEATURES = f"""
WITH cards AS (SELECT row_id, is_fraud, {_FINITE_INPUTS} FROM card_txns),
amounts AS (SELECT list(amount ORDER BY amount) AS sorted, count(*) - 1 AS last FROM cards WHERE amount IS NOT NULL),
deciles AS (
    SELECT sorted[k * last // 10 + 1] AS low, coalesce(sorted[k * last // 10 + 2], low) AS high,
           low + (high - low) * (k * last % 10 / 10) AS edge
    FROM (SELECT *, unnest(range(11)) AS k FROM amounts)
), derived AS (
    SELECT *, trunc(time_s / 3600) AS hour_index, (hour_index % 24 + 24) % 24 AS clock_hour,
           CASE WHEN clock_hour <= 6 THEN 0 WHEN clock_hour <= 12 THEN 1 WHEN clock_hour <= 18 THEN 2
                WHEN clock_hour <= 23 THEN 3 ELSE -1 END AS time_period,
           CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
           greatest((SELECT count(DISTINCT edge) FROM deciles WHERE edge < amount) - 1, 0) AS amount_bin
    FROM cards
)
SELECT row_id, is_fraud, {_STANDARDISED} FROM (SELECT row_id, is_fraud, {_FILLED} FROM derived)
"""

CARD_BANDS = f"""
SELECT row_id, time_s / 3600 % 24 + CASE WHEN time_s / 3600 % 24 < 0 THEN 24 ELSE 0 END AS hour_of_day,
       CASE WHEN hour_of_day <= 6 THEN 0 WHEN hour_of_day <= 12 THEN 1 WHEN hour_of_day <= 18 THEN 2
            WHEN hour_of_day > 18 THEN 3 END AS time_period,
       CASE WHEN amount > 300 THEN 3 WHEN amount > 100 THEN 2 WHEN amount > 50 THEN 1
            WHEN amount > 0 THEN 0 END AS amount_band,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log
FROM (SELECT row_id, {_FINITE_INPUTS} FROM card_txns)
"""

CATEGORY_DICTIONARY = f"""
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code, n_rows, share
FROM {_category_counts_sql("wide_train")}
"""

FREQUENCY_TABLES = """
SELECT feature, category, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM (SELECT COLUMNS(['addr1', 'card1', 'card2', 'card3', 'p_emaildomain'])::VARCHAR FROM wide_train)
UNPIVOT (category FOR feature IN (COLUMNS(*)))
GROUP BY feature, category
"""

UNSEEN_CATEGORIES = f"""
SELECT * FROM {_category_counts_sql("wide_test")} ANTI JOIN {_category_counts_sql("wide_train")} USING (feature, category)
"""
