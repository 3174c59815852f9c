"""Ingestion jobs that parse, normalize and tokenize raw input for storage, display or sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.temporal import client_clock
from riskframe.functions.text import token
from riskframe.operators.rows import deduplicate_transactions
from riskframe.session import run_concurrently
from riskframe.sources.card_csv import (
    ACCEPTED,
    QUARANTINED,
    SKIPPED,
    parse_card_lines,
    read_card_lines,
)
from riskframe.sources.schemas import CARD_CSV_SCHEMA
from riskframe.sources.sinks import append_new
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)

# Maps each token column in the tokenized log to its source identifier column.
TOKEN_SOURCE_COLUMNS = {
    "customer_token": "customer_id",
    "device_token": "device_id",
    "email_token": "email_domain",
}


def ingest_card_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV lines in ``card_lines``, quarantine invalid lines and return the card table."""
    return ingest_card_lines(
        read_table(spark, data_dir, "card_lines"),
        resolve_output_folder(spark, "card-ingest", out_dir),
    )


def ingest_card_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a folder of card CSV files, quarantine invalid lines and return the card table."""
    return ingest_card_lines(
        read_card_lines(spark, data_dir),
        resolve_output_folder(spark, "card-ingest", out_dir),
    )


def ingest_card_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse lines, append them to the ``cards`` or ``quarantine`` table and report the count per outcome.

    Reruns are idempotent: they skip lines already ingested, or whole files if the input has no ``line_id``.
    """
    spark = lines.sparkSession
    key_columns = [name for name in ("file_name", "line_id") if name in lines.columns]
    outcome = F.col("outcome")
    quarantined_text = F.when(outcome == QUARANTINED, F.col("line_text"))
    parsed = materialize(
        parse_card_lines(lines).withColumn("line_text", quarantined_text)
    )
    accepted = parsed.filter(outcome == ACCEPTED).select(
        *key_columns, *CARD_CSV_SCHEMA.names
    )
    quarantined = parsed.filter(outcome == QUARANTINED).select(
        *key_columns, "line_text", "reason"
    )
    card_txns, _, counts = run_concurrently(
        spark,
        lambda: append_new(accepted, f"{out_dir}/cards", key_columns),
        lambda: append_new(quarantined, f"{out_dir}/quarantine", key_columns),
        lambda: dict(parsed.groupBy(outcome).count().collect()),
    )
    write_report(
        spark,
        out_dir,
        "ingest",
        {name: counts.get(name, 0) for name in (ACCEPTED, SKIPPED, QUARANTINED)},
    )
    return card_txns.drop("line_id")


def normalize_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's client timestamp as local wall-clock time, keeping unparseable values for display."""
    requests = (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", "client_time")
        .distinct()
    )
    is_parsed = F.col("client_clock").isNotNull()
    return requests.withColumn("client_clock", client_clock("client_time")).select(
        "request_id",
        is_parsed.alias("parsed"),
        "client_clock",
        F.when(is_parsed, F.substring("client_time", 12, 8))
        .otherwise(F.col("client_time"))
        .alias("clock_text"),
    )


def tokenize_identifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    salt: str = "demo-salt",
) -> DataFrame:
    """Write the score log with its identifiers replaced by salted hashes, so that it can be shared.

    The default salt is public and only suitable for testing. The salt appears in Spark's query plans, so redact a
    secret one with ``spark.sql.redaction.string.regex``.
    """
    transactions = deduplicate_transactions(
        read_table(spark, data_dir, "score_log"),
        "event_time",
        "amount",
        *TOKEN_SOURCE_COLUMNS.values(),
    )
    token_columns = [
        token(source_column, salt).alias(name)
        for name, source_column in TOKEN_SOURCE_COLUMNS.items()
    ]
    folder = resolve_output_folder(spark, "tokenize", out_dir)
    return write_table(
        transactions.select("txn_id", "event_time", "amount", *token_columns),
        f"{folder}/tokenized_log",
    )
