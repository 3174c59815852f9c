"""Contract tests for row-wise text operators: nulls, duplicates, column name collisions and empty tables."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import (
    bpe,
    fingerprints,
    language,
    pii,
    secret_scan,
    simhash,
    toxicity,
)
from riskframe.llm.batches import iter_chunk_slices
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# Maps each operator to its required fixture and its output columns.
OPERATORS = {
    fingerprints.add_fingerprints: (None, ["fingerprint"]),
    simhash.add_simhash: (None, ["fingerprint"]),
    pii.find_pii: ("tagger", ["pii"]),
    secret_scan.find_secrets: ("classifier", ["secrets"]),
    language.identify_language: ("filters", ["lang_pred", "lang_score"]),
    toxicity.score_toxicity: (
        "toxicity_model",
        ["ordinary_log_likelihood", "toxic_log_likelihood", "toxicity"],
    ),
    bpe.encode: ("vocabulary", ["token_ids"]),
    bpe.round_trip: ("vocabulary", ["token_ids", "decoded"]),
}


@pytest.fixture(params=OPERATORS, ids=lambda operator: operator.__name__)
def operator(request):
    model_fixture, output_columns = OPERATORS[request.param]
    args = [request.getfixturevalue(model_fixture)] if model_fixture else []
    return lambda docs: request.param(docs, *args), output_columns


def test_edge_case_and_duplicate_rows_preserve_columns_and_get_non_null_results(
    spark, operator
):
    transform, output_columns = operator
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 100_000)]
    rows = [
        (doc_id, text, "kept")
        for doc_id, ordered_texts in ((None, texts), (7, texts[::-1]))
        for text in ordered_texts
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, row string"
    ).coalesce(3)
    docs_with_collisions = docs.withColumns(
        {name: F.lit("stale") for name in output_columns}
    )

    actual = transform(docs_with_collisions).collect()
    assert [row[:3] for row in actual] == rows and list(
        actual[0].asDict()
    ) == docs_with_collisions.columns
    results = [row[3:] for row in actual]
    assert results == results[::-1] and results[0] == results[1]
    assert not any(
        value is None or value == "stale" for result in results for value in result
    )
    assert transform(docs.filter("row = 'none'")).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_character(spark, operator):
    transform, output_columns = operator
    texts = spark.sql(
        "SELECT explode(array(cast(X'61FF62' AS string), 'a\ufffdb')) AS text"
    )
    invalid_result, replacement_result = (
        transform(texts).select(*output_columns).collect()
    )
    assert invalid_result == replacement_result


def test_filter_on_output_evaluates_udf_once_without_shuffle(
    plain_docs, operator, capsys
):
    transform, output_columns = operator
    transform(plain_docs).filter(F.col(output_columns[0]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_chunks_cover_all_rows_without_splitting_any():
    texts = pa.array(["a" * 500, "b" * 5000, "", "c" * 10])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 1000)] == [
        ["a" * 500, "b" * 5000],
        ["", "c" * 10],
    ]
    assert list(iter_chunk_slices(texts[:0])) == []
