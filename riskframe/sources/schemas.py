"""Input table schemas. Timestamps are in UTC and stored without a time zone (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def numbered_columns(prefix: str, first: int, last: int) -> list[str]:
    """Return column names from ``prefix + first`` to ``prefix + last``, inclusive."""
    return [f"{prefix}{number}" for number in range(first, last + 1)]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CARD_COMPONENTS = numbered_columns("v", 1, 28)

# Required scoring request fields, mapped to their card column names.
REQUEST_FIELDS = {
    **{name.upper(): name for name in CARD_COMPONENTS},
    "Time": "time_s",
    "Amount": "amount",
}
CARD_INPUTS = list(REQUEST_FIELDS.values())

# Numeric suffixes of the string-typed identity columns; the rest are doubles.
_TEXT_IDENTITY_NUMBERS = (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)

_CARD_COLUMN_TYPES = dict(
    time_s=_DOUBLE,
    **dict.fromkeys(CARD_COMPONENTS, _DOUBLE),
    amount=_DOUBLE,
    is_fraud=_INT,
)
_WIDE_COLUMN_TYPES = dict(
    transaction_dt=_LONG,
    transaction_amt=_DOUBLE,
    product_cd=_TEXT,
    card1=_LONG,
    card2=_INT,
    card3=_INT,
    card4=_TEXT,
    card5=_INT,
    card6=_TEXT,
    addr1=_INT,
    addr2=_INT,
    dist1=_DOUBLE,
    dist2=_DOUBLE,
    p_emaildomain=_TEXT,
    r_emaildomain=_TEXT,
    **dict.fromkeys(
        numbered_columns("c", 1, 14) + numbered_columns("d", 1, 15), _DOUBLE
    ),
    **dict.fromkeys(numbered_columns("m", 1, 9), _TEXT),
    **dict.fromkeys(numbered_columns("v", 1, 339), _DOUBLE),
)
_ENTITY_COLUMN_TYPES = dict(
    entity_type=_TEXT,
    entity_id=_TEXT,
    risk_score=_DOUBLE,
    fraud_rate=_DOUBLE,
    anomaly_score=_DOUBLE,
    transaction_count=_LONG,
)

CARD_CSV_SCHEMA = _build_schema(**_CARD_COLUMN_TYPES)

TABLE_SCHEMAS: dict[str, StructType] = {
    "card_txns": _build_schema(row_id=_LONG, **_CARD_COLUMN_TYPES),
    "card_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "wide_train": _build_schema(
        transaction_id=_LONG, is_fraud=_INT, **_WIDE_COLUMN_TYPES
    ),
    "wide_test": _build_schema(transaction_id=_LONG, **_WIDE_COLUMN_TYPES),
    "wide_identity": _build_schema(
        transaction_id=_LONG,
        **{
            f"id_{number:02d}": _TEXT if number in _TEXT_IDENTITY_NUMBERS else _DOUBLE
            for number in range(1, 39)
        },
        device_type=_TEXT,
        device_info=_TEXT,
    ),
    "score_requests": _build_schema(
        request_id=_TEXT, received_at=_TIME, client_time=_TEXT, payload=_TEXT
    ),
    "model_weights": _build_schema(
        feature=_TEXT,
        feature_no=_INT,
        feature_mean=_DOUBLE,
        feature_scale=_DOUBLE,
        weight=_DOUBLE,
        reason_code=_TEXT,
    ),
    "entity_store": _build_schema(entity_key=_TEXT, **_ENTITY_COLUMN_TYPES),
    "entity_updates": _build_schema(
        update_id=_LONG, exported_at=_TIME, **_ENTITY_COLUMN_TYPES
    ),
    "score_log": _build_schema(
        txn_id=_LONG,
        event_time=_TIME,
        logged_at=_TIME,
        customer_id=_LONG,
        channel=_TEXT,
        trust_level=_TEXT,
        amount=_DOUBLE,
        device_id=_TEXT,
        ip_proxy=_TEXT,
        email_domain=_TEXT,
        model_score=_DOUBLE,
        entity_risk=_DOUBLE,
        risk_score=_DOUBLE,
        anomaly_score=_DOUBLE,
        decision=_TEXT,
        latency_ms=_DOUBLE,
        is_fraud=_INT,
    ),
    "baseline_scores": _build_schema(row_id=_LONG, risk_score=_DOUBLE, is_fraud=_INT),
    "metric_points": _build_schema(
        metric_name=_TEXT,
        point_time=_TIME,
        metric_value=_DOUBLE,
        unit=_TEXT,
        dimensions=ArrayType(_build_schema(name=_TEXT, value=_TEXT)),
    ),
}
