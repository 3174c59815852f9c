"""Jobs that score transactions and apply the decision policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.policy import ContextPolicy, Thresholds, decision_attribute
from riskframe.models.card_scorer import CardModel, load_card_model
from riskframe.operators import scoring
from riskframe.operators.rows import LABEL, deduplicate_transactions, union_all
from riskframe.session import run_concurrently
from riskframe.sources.requests import OK, build_response_json
from riskframe.sources.sinks import AppendTable
from riskframe.sources.store import read_store
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import materialize, resolve_output_folder, write_table


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Parse, validate and score the raw requests, then apply the decision thresholds.

    The model and entity store are read from ``data_dir`` by default. Set ``model_dir`` to use the output of a training
    job, or ``store_dir`` to use the output of ``load_entity_store``.
    """
    requests = read_table(spark, data_dir, "score_requests")
    store = read_store(spark, data_dir, store_dir)
    model = load_card_model(spark, model_dir or data_dir)
    return answer_requests(
        requests,
        model,
        store,
        resolve_output_folder(spark, "request-scoring", out_dir),
        thresholds,
    )


def answer_requests(
    requests: DataFrame,
    model: CardModel,
    store: DataFrame,
    out_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Append unprocessed requests to ``responses`` or ``rejects``, and return all stored statuses and scores."""
    spark = requests.sparkSession
    paths = [f"{out_dir}/responses", f"{out_dir}/rejects"]
    scored_df = materialize(
        scoring.apply_model(
            _filter_unanswered_requests(requests, paths), model
        ).distinct()
    )

    def append_and_read(df: DataFrame, path: str) -> DataFrame:
        table = AppendTable(spark, path, df.schema)
        table.append(df)
        return table.read()

    responses, rejects = run_concurrently(
        spark,
        lambda: append_and_read(
            scoring.decide_requests(scored_df, store, thresholds).select(
                "*", build_response_json()
            ),
            paths[0],
        ),
        lambda: append_and_read(scoring.get_rejected_requests(scored_df), paths[1]),
    )
    result_cols = [
        "model_score",
        *scoring.ENTITY_RISKS.values(),
        "entity_risk",
        "risk_score",
        "decision",
    ]
    successful_df = responses.select(
        "request_id", F.lit(OK).alias("status"), *result_cols
    )
    return successful_df.unionByName(
        rejects.select("request_id", "status"), allowMissingColumns=True
    )


def score_card_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every card transaction with the deployed model and write the scores with their labels, for tuning."""
    scored_df = load_card_model(spark, model_dir or data_dir).score(
        read_table(spark, data_dir, "card_txns")
    )
    output_folder = resolve_output_folder(spark, "card-scores", out_dir)
    return write_table(
        scored_df.select("row_id", LABEL, "log_odds", "model_score"),
        f"{output_folder}/card_scores",
    )


def context_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ContextPolicy = ContextPolicy(),
) -> DataFrame:
    """Assign each logged transaction a decision using thresholds adjusted for its channel, hour and trust level.

    The output table also includes the context columns, the customer message and the decision colour.
    """
    score_log = deduplicate_transactions(
        read_table(spark, data_dir, "score_log"),
        "event_time",
        "channel",
        "trust_level",
        "risk_score",
    )
    output_folder = resolve_output_folder(spark, "context-decisions", out_dir)
    decisions = write_table(
        scoring.decide_with_context_thresholds(score_log, policy),
        f"{output_folder}/decisions",
    )
    adjustment_cols = ["channel_adj", "time_adj", "trust_adj"]
    return decisions.select(
        "txn_id",
        *adjustment_cols,
        "pass_threshold",
        "challenge_threshold",
        "decision",
        "action",
    )


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-up actions and risk band for each logged decision."""
    score_log = deduplicate_transactions(
        read_table(spark, data_dir, "score_log"), "decision", "risk_score"
    )
    action_cols = (
        "user_action",
        "system_action",
        "monitoring",
        "timeout_s",
        "escalation",
    )
    risk_band = Thresholds().band("risk_score").alias("risk_band")
    return score_log.select(
        "txn_id",
        *(decision_attribute("decision", name) for name in action_cols),
        risk_band,
    )


def _filter_unanswered_requests(requests: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Drop already processed requests. Duplicates share ``received_at``, so only the batch's time range is read."""
    key_schema = requests.select("request_id", "received_at").schema
    tables = [AppendTable(requests.sparkSession, path, key_schema) for path in paths]
    if not any(table.batches() for table in tables):
        return requests
    min_time, max_time = (
        requests.agg(agg_fn("received_at")).scalar() for agg_fn in (F.min, F.max)
    )
    processed_df = union_all(table.read() for table in tables).filter(
        F.col("received_at").between(min_time, max_time)
    )
    return requests.join(processed_df, "request_id", "left_anti")
