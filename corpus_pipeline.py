"""Corpus preprocessing: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, reads the previous stage's full output, and is materialized as Parquet, so
executor loss only reruns tasks of the current stage. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bpe, decontamination, jobs, language, secret_scan, simhash
from riskframe.sources.workspace import resolve_output_folder, write_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches too few n-grams of any corpus language.

    A document is never filtered on its own ``lang``, which may be null. If there are no languages to train on, every
    text with a letter is kept. A shared alphabet alone does not count as a match. All columns pass through unchanged.
    """
    filters = jobs.train_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    nested_df = docs.select(F.struct("*").alias("row"))
    scored_df = language.identify_language(
        nested_df, filters, "row.text", single_letters=False
    )
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Exact duplicate rows are also removed."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and set ``n_chars`` to the redacted length. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs, secret_scan.bootstrap_secret_classifier(docs)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, decoded)`` for each document. A null or empty text has no tokens."""
    encoded_df = bpe.round_trip(docs, jobs.load_vocabulary())
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to its own subfolder of ``out_dir``."""
    folder = resolve_output_folder(spark, "corpus_pipeline", out_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
