"""DuckDB reference queries for the expected output of the ingestion jobs."""

_CARD_VALUES = ["time_s", *(f"v{number}" for number in range(1, 29)), "amount"]
_TYPED_VALUES = ", ".join(
    f"TRY_CAST(fields[{index}] AS DOUBLE) AS {name}"
    for index, name in enumerate(_CARD_VALUES, 1)
)

ACCEPTED_CARD_LINES = rf"""
WITH split AS (
    SELECT file_name,
           list_transform(string_split(line_text, ','), lambda f: trim(regexp_replace(trim(f), '^"([^"]*)"$', '\1')))
               AS fields
    FROM card_lines
)
SELECT file_name, {_TYPED_VALUES}, TRY_CAST(fields[31] AS INTEGER) AS is_fraud
FROM split
WHERE len(fields) = 31 AND fields[31] IN ('0', '1')
  AND len(list_filter(fields[1:30], lambda f: f = '' OR (
          regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(f AS DOUBLE))))) = 30
"""

CLIENT_CLOCK_TIMES = r"""
WITH clocks AS (
    SELECT DISTINCT request_id, client_time,
           TRY_CAST(regexp_extract(
               client_time,
               '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1
           ) AS TIMESTAMP) AS client_clock
    FROM score_requests
)
SELECT request_id, client_clock IS NOT NULL AS parsed, client_clock,
       coalesce(strftime(client_clock, '%H:%M:%S'), client_time) AS clock_text
FROM clocks
"""

TOKENIZED_LOG = """
SELECT DISTINCT txn_id, event_time, amount,
       sha256('demo-salt' || customer_id::VARCHAR) AS customer_token,
       sha256('demo-salt' || device_id) AS device_token,
       sha256('demo-salt' || email_domain) AS email_token
FROM score_log
"""
