"""Jobs that run the corpus operators on a directory of tables. Each returns a compact, auditable row per input row."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError
from riskframe.llm import (
    bpe,
    decontamination,
    language,
    pii,
    secret_scan,
    simhash,
    toxicity,
    wrappers,
)
from riskframe.llm.spans import Rule
from riskframe.llm.vocabulary import Vocabulary, read_vocabulary
from riskframe.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(
        files.require_path(spark, f"{data_dir}/{name}.parquet", f"input table {name}")
    )


def load_vocabulary(
    name: str = WORD_TOKENIZER, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return read_vocabulary(os.path.join(directory, name))


def is_held_out(n_folds: int, test_fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to the test fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(test_fold)


def train_language_filters(docs: DataFrame) -> language.LanguageFilters:
    """Train language filters on the two thirds of the documents that are not held out."""
    return language.fit_language_filters(docs.filter(~is_held_out(3, 1)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        pii.find_pii(docs, pii.bootstrap_pii_tagger(docs)), "pii", pii.RULES
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels of three quarters of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using filters trained on two thirds of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, train_language_filters(docs))
    return predictions.select(
        "doc_id",
        is_held_out(3, 1).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.bootstrap_secret_classifier(docs)
    )
    return _build_span_report(findings, "secrets", secret_scan.RULES)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    articles = wrappers.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every (document, benchmark item) pair where the document contains the item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count with checksums of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_vocabulary(tokenizer_dir=tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    findings: DataFrame, spans_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return each document's match count per rule, a checksum of those matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(spans_col, lambda span: span.by_rule)
    counts = [count_spans(rule.kind) for rule in rules]
    checksum = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, checksum, format_spans(F.col(spans_col)).alias("spans")
    )
