"""DuckDB reference query for the month folds. Random splits and samples are tested against invariants instead."""

MONTH_FOLDS = """
WITH RECURSIVE dated AS (
    SELECT transaction_id, (12 * (year(moment) - 2017) + month(moment))::INTEGER AS dt_m
    FROM (SELECT transaction_id, TIMESTAMP '2017-11-30' + to_seconds(transaction_dt) AS moment FROM wide_train)
), months AS (
    SELECT dt_m, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, dt_m DESC) AS turn
    FROM dated GROUP BY dt_m
), dealt(turn, dt_m, fold, loads) AS (
    SELECT 0::BIGINT, NULL::INTEGER, NULL::INTEGER, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT months.turn, months.dt_m, list_position(loads, list_min(loads)),
           list_transform(loads, lambda held, i: held + if(i = list_position(loads, list_min(loads)), size, 0))
    FROM dealt JOIN months ON months.turn = dealt.turn + 1
)
SELECT transaction_id, dt_m, fold, count(*) OVER (PARTITION BY fold) AS fold_size FROM dated JOIN dealt USING (dt_m)
"""
