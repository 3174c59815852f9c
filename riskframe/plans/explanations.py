"""Jobs that explain transaction risk with reason codes and feature contributions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.policy import ContextPolicy, Thresholds
from riskframe.models.anomaly import ANOMALY_SCORE, anomaly_threshold
from riskframe.models.card_features import CardFeatures
from riskframe.models.card_scorer import CardModel, CardScorer, load_card_model
from riskframe.models.linear import LinearModel
from riskframe.operators import explain
from riskframe.operators.behaviour import with_history_flags
from riskframe.operators.entity_store import (
    join_entity_features,
    request_entities,
    with_entity_risk,
)
from riskframe.operators.explain import RuleThresholds
from riskframe.operators.rows import LABEL, labelled, deduplicate_transactions
from riskframe.operators.scoring import (
    REPORTED_DECIMALS,
    SCORES,
    decide_with_context_thresholds,
    get_rejected_requests,
    with_decision,
)
from riskframe.sources.requests import ENTITY_FIELDS, parse_requests
from riskframe.sources.schemas import CARD_INPUTS
from riskframe.sources.store import read_store
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import materialize, resolve_output_folder, write_table

# Reason codes for explained decisions, highest priority first.
REASON_ORDER = (
    "entity_risk_very_high",
    "entity_risk_high",
    "device_fraud",
    "ip_fraud",
    "email_fraud",
    "amount_very_high",
    "amount_high",
    "velocity_high",
    "pattern_anomaly",
    "device_new",
    "proxy_used",
    "time_unusual",
)

_ENTITY_RULE_INPUTS = ("event_time", ANOMALY_SCORE, LABEL, *ENTITY_FIELDS)


def top_reason_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int = 5,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write an explanation for each valid request and return its top-ranked reasons, one per row.

    ``model_dir`` and ``store_dir`` select the model and entity store used for scoring, as in ``score_request_batch``.
    """
    model = load_card_model(spark, model_dir or data_dir)
    parsed = parse_requests(read_table(spark, data_dir, "score_requests")).filter(
        F.col("error_type").isNull()
    )
    valid_requests = materialize(
        parsed.select("request_id", *CARD_INPUTS, *ENTITY_FIELDS).distinct()
    )
    scored = model.score(
        with_entity_risk(
            valid_requests, read_store(spark, data_dir, store_dir), "request_id"
        )
    )
    explanations = explain.with_reasons(scored, model, top).select(
        "request_id", "model_score", "entity_risk", "reasons"
    )
    saved_explanations = write_table(
        explanations,
        f"{resolve_output_folder(spark, 'explanations', out_dir)}/explanations",
    )
    reasons = saved_explanations.select("request_id", F.posexplode("reasons"))
    return reasons.select(
        "request_id", (F.col("pos") + 1).alias("reason_rank"), "col.*"
    ).drop("description")


def serve_explained_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
    top: int = 5,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each request's decision and top reason codes, both computed from the same saved model and entity store.

    If ``model_dir`` is omitted, first fit and save the 34-feature model, keeping the deployed model's reason codes.
    """
    folder = resolve_output_folder(spark, "explained-scores", out_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        _refit_with_deployed_codes(spark, data_dir, model_dir)
    requests = read_table(spark, data_dir, "score_requests")
    store = read_store(spark, data_dir, store_dir)
    return answer_with_reasons(
        requests, load_card_model(spark, model_dir), store, folder, thresholds, top
    )


def answer_with_reasons(
    requests: DataFrame,
    model: CardModel,
    store: DataFrame,
    out_dir: str,
    thresholds: Thresholds = Thresholds(),
    top: int = 5,
) -> DataFrame:
    """Score and explain requests, write the ``responses`` and ``rejects`` tables and return the unrounded results.
    The feature contributions and intercept sum to the log-odds of the model score."""
    parsed = parse_requests(requests).withColumn(
        "payload", F.when(F.col("error_type").isNotNull(), F.col("payload"))
    )
    deduplicated = materialize(parsed.distinct())
    get_rejected_requests(deduplicated).write.parquet(f"{out_dir}/rejects")

    scored = model.score(
        with_entity_risk(deduplicated.filter("error_type IS NULL"), store, "request_id")
    )
    results = explain.with_reasons(
        with_decision(scored, thresholds), model, top
    ).select(
        "request_id",
        F.lit(model.intercept).alias("intercept"),
        "contributions",
        *SCORES,
        "decision",
        F.col("reasons.reason_code").alias("reason_codes"),
    )
    rounded_scores = [F.round(name, REPORTED_DECIMALS).alias(name) for name in SCORES]
    response = F.struct(
        *rounded_scores,
        "decision",
        "reason_codes",
        F.get("reason_codes", 0).alias("primary_reason"),
    )
    return write_table(
        results.withColumn("response", F.to_json(response)), f"{out_dir}/responses"
    ).drop("response")


def global_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank a saved model's features by their mean absolute contribution over all card transactions."""
    model = load_card_model(spark, model_dir or data_dir)
    return explain.compute_mean_contributions(
        read_table(spark, data_dir, "card_txns"), model
    )


def rule_reason_codes(
    spark: SparkSession, data_dir: str, limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return the rule-based reason codes and primary reason for each logged transaction."""
    columns = ("amount", "event_time", "ip_proxy", "entity_risk", "channel")
    transactions = deduplicate_transactions(
        read_table(spark, data_dir, "score_log"), *columns
    )
    reasons = transactions.select(
        "txn_id", explain.build_rule_reason_codes(limits).alias("reason_codes")
    )
    return reasons.withColumn("primary_reason", F.get("reason_codes", 0))


def entity_rule_flags(
    spark: SparkSession,
    data_dir: str,
    limits: RuleThresholds = RuleThresholds(),
    store_dir: str | None = None,
) -> DataFrame:
    """Flag transactions whose entities have a fraud history or that are anomalous relative to legitimate ones."""
    transactions = materialize(
        deduplicate_transactions(
            read_table(spark, data_dir, "score_log"), *_ENTITY_RULE_INPUTS
        )
    )
    flags = explain.build_entity_flags(anomaly_threshold(transactions), limits)
    store = read_store(spark, data_dir, store_dir)
    return (
        _with_entity_risk_stats(transactions, store, like=transactions)
        .withColumns(flags)
        .select("txn_id", *flags)
    )


def explained_decisions(
    spark: SparkSession,
    data_dir: str,
    policy: ContextPolicy = ContextPolicy(),
    limits: RuleThresholds = RuleThresholds(),
    store_dir: str | None = None,
) -> DataFrame:
    """Return each scored transaction's context-aware decision and all matching reason codes for analyst review."""
    context_columns = ("customer_id", "amount", "channel", "trust_level", "risk_score")
    transactions = materialize(
        deduplicate_transactions(
            read_table(spark, data_dir, "score_log"),
            *_ENTITY_RULE_INPUTS,
            *context_columns,
        )
    )
    enriched = _with_entity_risk_stats(
        with_history_flags(transactions),
        read_store(spark, data_dir, store_dir),
        like=transactions,
    )
    flagged = enriched.withColumns(
        explain.build_entity_flags(anomaly_threshold(transactions), limits)
    )
    reason_codes = explain.get_matching_codes(
        {code: F.col(code) for code in REASON_ORDER}
    ).alias("reason_codes")
    decisions = decide_with_context_thresholds(flagged, policy).select(
        "txn_id", "risk_score", "decision", "action", reason_codes
    )
    return decisions.withColumn("primary_reason", F.get("reason_codes", 0))


def _refit_with_deployed_codes(
    spark: SparkSession, data_dir: str, model_dir: str
) -> None:
    card_txns = labelled(read_table(spark, data_dir, "card_txns"))
    scorer = CardScorer.fit(card_txns, CardFeatures.fit(card_txns))
    code_by_feature = {
        term.feature: term.reason_code
        for term in (*scorer.terms, *LinearModel.load(spark, data_dir).terms)
    }
    terms = tuple(
        replace(term, reason_code=code_by_feature[term.feature])
        for term in scorer.terms
    )
    scorer.features.save(spark, model_dir)
    LinearModel(terms, scorer.intercept).save(spark, model_dir)


def _with_entity_risk_stats(
    transactions: DataFrame, store: DataFrame, like: DataFrame
) -> DataFrame:
    suffix_by_column = {"risk_score": "risk", "fraud_rate": "fraud_rate"}
    return join_entity_features(
        transactions, store, request_entities(), suffix_by_column, "txn_id", like
    )
