"""Request scoring: combine the model score with entity risk and apply decision thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.functions.policy import (
    ContextPolicy,
    Thresholds,
    combined_score,
    decision_attribute,
    decide,
)
from riskframe.functions.text import mapped
from riskframe.models.card_scorer import CardModel
from riskframe.operators.entities import LOG_ENTITIES
from riskframe.operators.entity_store import with_entity_risk
from riskframe.sources.requests import (
    ENTITY_FIELDS,
    error_message,
    parse_requests,
    status_code,
)

SCORES = ("model_score", "entity_risk", "risk_score")
REPORTED_DECIMALS = 4

# Maps each entity type to its risk field in the response.
ENTITY_RISKS = {
    "device_info": "device_risk",
    "id_23": "ip_risk",
    "p_emaildomain": "email_risk",
}


def apply_model(requests_df: DataFrame, model: CardModel) -> DataFrame:
    """Parse raw requests and score the valid ones, selecting only the columns needed downstream.

    The payload is kept only for invalid requests, so rows are narrow for the deduplication shuffle.
    """
    is_invalid = F.col("error_type").isNotNull()
    return model.score(parse_requests(requests_df)).select(
        "request_id",
        "received_at",
        "error_type",
        F.when(is_invalid, F.col("payload")).alias("payload"),
        F.when(~is_invalid, F.col("model_score")).alias("model_score"),
        *ENTITY_FIELDS,
    )


def get_rejected_requests(scored_df: DataFrame) -> DataFrame:
    """Return invalid requests with their response status code and error message."""
    invalid_df = scored_df.filter(F.col("error_type").isNotNull())
    return invalid_df.select(
        "request_id",
        "received_at",
        status_code(),
        "error_type",
        error_message(),
        "payload",
    )


def decide_requests(
    scored_df: DataFrame, store_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Assign a decision to each valid request. Scores are rounded for reporting only after thresholds are applied."""
    valid_df = scored_df.filter(F.col("error_type").isNull()).drop(
        "error_type", "payload"
    )
    decisions_df = with_decision(
        with_entity_risk(valid_df, store_df, "request_id"), thresholds
    )
    risk_columns = [
        F.when(
            F.col(LOG_ENTITIES[entity_type]).isNotNull(),
            F.coalesce(f"{entity_type}_risk", F.lit(0.0)),
        ).alias(name)
        for entity_type, name in ENTITY_RISKS.items()
    ]
    rounded_scores = [F.round(name, REPORTED_DECIMALS).alias(name) for name in SCORES]
    return decisions_df.select(
        "request_id", "received_at", *risk_columns, *rounded_scores, "decision"
    )


def with_decision(df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add ``risk_score`` and ``decision`` to rows with ``model_score`` and ``entity_risk``."""
    scored_df = df.withColumn(
        "risk_score", combined_score("model_score", "entity_risk")
    )
    return scored_df.withColumn("decision", thresholds.decide("risk_score"))


def decide_with_context_thresholds(
    df: DataFrame, policy: ContextPolicy = ContextPolicy()
) -> DataFrame:
    """Assign decisions to rows with a finite ``risk_score``, adjusting thresholds for channel, hour and trust level."""
    with_hour_df = df.filter(is_finite("risk_score")).withColumn(
        "hour", F.hour("event_time")
    )
    adjustments_df = with_hour_df.withColumns(
        policy.adjustments("channel", F.col("hour"), "trust_level")
    )
    total_adjustment = (F.col("channel_adj") + F.col("time_adj")) + F.col("trust_adj")
    thresholds_df = adjustments_df.withColumn(
        "total_adj", total_adjustment
    ).withColumns(policy.thresholds(F.col("total_adj")))
    decision = decide(
        "risk_score", F.col("pass_threshold"), F.col("challenge_threshold")
    )
    decisions_df = thresholds_df.withColumn("decision", decision)
    attribute_columns = [
        decision_attribute("decision", name)
        for name in ("action", "auth_methods", "colour")
    ]
    return decisions_df.select(
        "*", *attribute_columns, mapped("decision", policy.messages).alias("message")
    )
