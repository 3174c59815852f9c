"""The pass / challenge / block policy: thresholds, their context adjustments, costs and follow-up actions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numeric import ColumnLike, as_column, clamp, is_finite
from riskframe.functions.temporal import lookup_hour_band
from riskframe.functions.text import mapped

PASS, CHALLENGE, BLOCK = DECISIONS = ("pass", "challenge", "block")

# Weights of the model score and entity risk in the combined risk score.
MODEL_WEIGHT, ENTITY_WEIGHT = 0.7, 0.3

# Offsets added to both thresholds. A positive offset raises them, making the policy more lenient.
CHANNEL_ADJUSTMENTS = {
    "online_banking": 0.0,
    "mobile_app": -0.05,
    "atm": 0.05,
    "pos": 0.03,
    "card_not_present": 0.10,
    "unknown": 0.02,
}
HOUR_ADJUSTMENTS = {
    (0, 6): 0.10,
    (6, 9): 0.05,
    (9, 18): 0.0,
    (18, 22): 0.03,
    (22, 24): 0.08,
}
TRUST_ADJUSTMENTS = {
    "new_user": 0.0,
    "trusted": -0.10,
    "suspicious": 0.15,
    "high_value": -0.05,
}

CUSTOMER_MESSAGES = {
    PASS: "Your payment went through.",
    CHALLENGE: "To finish this payment, confirm that it is you.",
    BLOCK: "We have stopped this payment to protect your account. Our support team can help.",
}

# Follow-up actions and metadata for each decision, ordered as (pass, challenge, block).
DECISION_ATTRIBUTES = {
    "action": ("allow", "step_up_auth", "block_and_review"),
    "colour": ("green", "yellow", "red"),
    "user_action": ("none", "verify_identity", "contact_support"),
    "system_action": (
        "approve_transaction",
        "request_step_up_auth",
        "block_transaction",
    ),
    "monitoring": ("log_for_analysis", "track_auth_response", "create_fraud_case"),
    "auth_methods": (
        None,
        ["otp_sms", "otp_email", "biometric", "security_question"],
        None,
    ),
    "timeout_s": (None, 300, None),
    "escalation": (None, None, "fraud_team_review"),
}
RISK_BANDS = {PASS: "green", CHALLENGE: "orange", BLOCK: "red"}


def combined_score(model_score: ColumnLike, entity_risk: ColumnLike) -> Column:
    return MODEL_WEIGHT * as_column(model_score) + ENTITY_WEIGHT * as_column(
        entity_risk
    )


def decide(
    score: ColumnLike, pass_below: Column | float, block_from: Column | float
) -> Column:
    """Return the decision for a score, or null if the score is null or non-finite."""
    score = as_column(score)
    decision = (
        F.when(score < pass_below, PASS)
        .when(score < block_from, CHALLENGE)
        .otherwise(BLOCK)
    )
    return F.when(is_finite(score), decision)


def decision_attribute(decision: ColumnLike, name: str) -> Column:
    """Look up ``name`` in ``DECISION_ATTRIBUTES``. Null and unknown decisions are treated as a block."""
    pass_value, challenge_value, block_value = map(F.lit, DECISION_ATTRIBUTES[name])
    return mapped(
        decision, {PASS: pass_value, CHALLENGE: challenge_value}, block_value
    ).alias(name)


@dataclass(frozen=True)
class Thresholds:
    """Scores below ``pass_below`` pass, scores at or above ``block_from`` are blocked and the rest are challenged."""

    pass_below: float = 0.3
    block_from: float = 0.7

    def decide(self, score: ColumnLike) -> Column:
        return decide(score, self.pass_below, self.block_from)

    def band(self, score: ColumnLike) -> Column:
        """Return the score's risk band colour for dashboards."""
        return mapped(self.decide(score), RISK_BANDS)


@dataclass(frozen=True)
class Costs:
    """Unit costs of missed fraud, a challenge investigation and a false decline."""

    fraud_loss: float = 500.0
    investigation: float = 5.0
    false_decline: float = 20.0

    def of(self, decision: ColumnLike, label: ColumnLike) -> Column:
        """Return the cost of a decision, or zero if the decision or label is missing."""
        decision = as_column(decision)
        label = as_column(label)
        return (
            F.when((decision == PASS) & (label == 1), float(self.fraud_loss))
            .when((decision == CHALLENGE) & label.isin(0, 1), float(self.investigation))
            .when((decision == BLOCK) & (label == 0), float(self.false_decline))
            .otherwise(0.0)
        )


@dataclass(frozen=True)
class ContextPolicy:
    """Thresholds adjusted by channel, hour of day and customer trust level."""

    base: Thresholds = Thresholds()
    channels: Mapping[str, float] = field(default_factory=CHANNEL_ADJUSTMENTS.copy)
    hours: Mapping[tuple[int, int], float] = field(
        default_factory=HOUR_ADJUSTMENTS.copy
    )
    trust_levels: Mapping[str, float] = field(default_factory=TRUST_ADJUSTMENTS.copy)
    messages: Mapping[str, str] = field(default_factory=CUSTOMER_MESSAGES.copy)
    fallback_challenge_width: float = 0.1

    def adjustments(
        self, channel: ColumnLike, hour: Column, trust_level: ColumnLike
    ) -> dict[str, Column]:
        return {
            "channel_adj": mapped(channel, self.channels, 0.0),
            "time_adj": lookup_hour_band(hour, self.hours, 0.0),
            "trust_adj": mapped(trust_level, self.trust_levels, 0.0),
        }

    def thresholds(self, total_adjustment: Column) -> dict[str, Column]:
        """Return adjusted thresholds clamped to [0, 1], using the fallback width if the challenge range is empty."""
        lower = clamp(self.base.pass_below + total_adjustment, 0.0, 1.0)
        upper = clamp(self.base.block_from + total_adjustment, 0.0, 1.0)
        fallback_upper = F.least(F.lit(1.0), lower + self.fallback_challenge_width)
        return {
            "pass_threshold": lower,
            "challenge_threshold": F.when(lower < upper, upper).otherwise(
                fallback_upper
            ),
        }
