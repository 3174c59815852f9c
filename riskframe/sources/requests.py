"""Parse scoring requests from raw JSON payloads and serialize responses to JSON."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.temporal import to_utc_ntz
from riskframe.functions.text import DECIMAL_PATTERN, mapped, empty_to_null
from riskframe.sources.schemas import CARD_INPUTS, REQUEST_FIELDS

ENTITY_FIELDS = ("device_id", "ip_proxy", "email_domain")

OK = 200
ERROR_STATUS = {"malformed": 500, "missing_field": 400, "bad_value": 500}
ERROR_MESSAGES = {
    "malformed": "The payload does not hold a JSON object",
    "missing_field": "Request must include V1-V28, Time, and Amount",
    "bad_value": "V1-V28, Time and Amount must be finite numbers",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse the ``payload`` column and add ``error_type``, the 30 card inputs and the entity IDs.

    The payload is a JSON object, or an envelope whose ``body`` holds that object as a string. ``error_type`` is null
    for a valid request. An entity ID is null unless it is a non-empty JSON string. Supports batch and streaming input.

    Nearly all requests contain 30 unquoted numbers and take a fast path that parses them directly as doubles. The rest
    are reparsed as strings, which is slower but preserves quoted numbers and allows errors to be classified.
    """
    numeric_df = _with_parsed_request(
        requests_df, F.col("payload"), "double", "_numbers"
    )
    flagged_df = numeric_df.withColumn(
        "_plain", _all_finite(f"_numbers.{field}" for field in REQUEST_FIELDS)
    )
    reparsed_df = _with_parsed_request(
        flagged_df, F.when(~F.col("_plain"), F.col("payload")), "string", "_texts"
    )
    values_df = reparsed_df.selectExpr(
        "*",
        *(
            f"if(_plain, _numbers.{field}, try_cast(_texts.{field} AS double)) AS {column}"
            for field, column in REQUEST_FIELDS.items()
        ),
        *(
            f"if(_plain, _numbers.{field}, _texts.{field}) AS {field}"
            for field in ENTITY_FIELDS
        ),
    )

    # Both checks are needed: the cast accepts strings like "1d", and the regex could match one field as two numbers.
    concatenated = F.concat_ws(";", *(f"_texts.{field}" for field in REQUEST_FIELDS))
    all_decimal = concatenated.rlike(
        rf"\A(?:{DECIMAL_PATTERN}(?:;|\z)){{{len(REQUEST_FIELDS)}}}\z"
    )
    missing_fields = F.array_except(
        F.lit(list(REQUEST_FIELDS)), F.json_object_keys("_json")
    )
    error_type = (
        F.when(F.col("_plain") | (all_decimal & _all_finite(CARD_INPUTS)), F.lit(None))
        .when(F.col("_texts").isNull(), "malformed")
        .when(F.size(missing_fields) > 0, "missing_field")
        .otherwise("bad_value")
    )
    entity_ids = [
        empty_to_null(_json_string(F.col(name))).alias(name) for name in ENTITY_FIELDS
    ]
    # Use a generator to block predicate pushdown, which would reparse the payload for each downstream filter.
    parsed_cols = F.inline(
        F.array(F.struct(error_type.alias("error_type"), *CARD_INPUTS, *entity_ids))
    )
    return values_df.select(*requests_df.columns, parsed_cols)


def status_code(error_type: str = "error_type") -> Column:
    return mapped(error_type, ERROR_STATUS, OK).alias("status")


def error_message(error_type: str = "error_type") -> Column:
    return mapped(error_type, ERROR_MESSAGES).alias("message")


def build_response_json() -> Column:
    """Build the JSON response for a scored request. ``entity_risks`` includes only the entities in the request."""
    entity_risks = F.map_from_arrays(
        F.lit(["device", "ip_proxy", "email"]),
        F.array("device_risk", "ip_risk", "email_risk"),
    )
    response = F.struct(
        "risk_score",
        "model_score",
        "entity_risk",
        F.map_filter(entity_risks, lambda _, risk: risk.isNotNull()).alias(
            "entity_risks"
        ),
        "decision",
        to_utc_ntz(F.current_timestamp()).alias("timestamp"),
    )
    return F.to_json(
        response, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    ).alias("response")


def _with_parsed_request(
    df: DataFrame, payload: Column, number_type: str, output_col: str
) -> DataFrame:
    """Parse the request in ``payload`` into the struct column ``output_col``, and add its raw JSON as ``_json``."""
    # Variants preserve the JSON type and distinguish a null value from a missing key.
    field_types = dict.fromkeys(REQUEST_FIELDS, number_type) | dict.fromkeys(
        (*ENTITY_FIELDS, "body"), "variant"
    )
    body = F.col("_outer.body")
    outer_df = _with_parsed_json_object(df, payload, field_types, "_outer").withColumn(
        "_body", _json_string(body)
    )
    unwrapped_df = _with_parsed_json_object(
        outer_df, F.col("_body"), field_types, "_inner"
    ).withColumns(
        {
            "_json": F.when(body.isNull(), payload).otherwise(F.col("_body")),
            output_col: F.when(body.isNull(), F.col("_outer")).otherwise(
                F.col("_inner")
            ),
        }
    )
    return unwrapped_df.drop("_outer", "_body", "_inner")


def _with_parsed_json_object(
    df: DataFrame, json_text: Column, field_types: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse ``json_text`` into the struct column ``output_col``, null unless it is exactly one strict JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array and
    followed by a sentinel built from its hash. The sentinel is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    fields_ddl = ", ".join(
        f"{field}: {data_type}" for field, data_type in field_types.items()
    )
    parsed_df = df.withColumn(
        output_col,
        F.from_json(
            wrapped_json, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON
        ),
    )
    return parsed_df.withColumn(
        output_col,
        F.when(F.get(output_col, 1)["_seal"] == sentinel, F.get(output_col, 0)),
    )


def _all_finite(columns: Iterable[str]) -> Column:
    """Check that all columns are finite. Relies on ``0 * x`` being zero unless ``x`` is null, NaN or infinite."""
    return F.expr(" + ".join(f"0 * {column}" for column in columns)).eqNullSafe(0.0)


def _json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
