"""Tests that each corpus pipeline stage applies its filter or transformation and leaves clean documents unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm.jobs import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text, write_tables


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    clean_texts = {
        doc_id: generate_text(rng, 300, ("ka", "or")[doc_id % 2])
        for doc_id in range(30)
    }
    dirty_texts = {
        100: None,
        101: "12345 !!!",
        102: "这是一种没有人学过的语言",
        103: clean_texts[0].upper(),
        104: f"{generate_text(rng, 5000)} {benchmark_text} {generate_text(rng, 10)}",
        # Fake password for testing.
        105: f"{generate_text(rng, 200)} password = Zq81xw0pLm {generate_text(rng, 5)}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": ("ka", "or")[doc_id % 2]}
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[1],
        *({"doc_id": doc_id, "text": text} for doc_id, text in dirty_texts.items()),
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    tokenized = {
        row.doc_id: row
        for row in corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    }
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(SCHEMAS["documents"]) for df in stage_dfs)
    extra_ids_by_stage = [[1, 103, 104, 105], [104, 105], [105], [105]]
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs] == [
        sorted([*clean_texts, *ids]) for ids in extra_ids_by_stage
    ]
    redacted_texts = clean_texts | {
        105: dirty_texts[105].replace("password = Zq81xw0pLm", "[REDACTED]")
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_dfs[-1].collect()} == {
        doc_id: (text, len(text)) for doc_id, text in redacted_texts.items()
    }
    assert set(tokenized) == set(redacted_texts) and all(
        row.n_tokens == len(row.token_ids) for row in tokenized.values()
    )
    assert (
        tokenized[0].decoded.replace(" ", "").replace("</w>", " ").strip()
        == clean_texts[0]
    )


def test_drops_unknown_languages_written_in_known_script(spark, small_dir, tmp_path):
    # Synthetic sentences in Finnish, Indonesian and Swahili.
    texts = [
        "Huomenna lähdemme aikaisin aamulla järvelle kalastamaan, jos sää pysyy kauniina koko päivän.",
        "Besok pagi kami akan pergi ke pasar untuk membeli sayuran dan buah yang masih segar.",
        "Kesho asubuhi tutakwenda sokoni kununua mboga na matunda kwa ajili ya watoto wetu.",
    ]
    data_dir = write_tables(
        tmp_path, documents=[{"doc_id": -1, "text": text} for text in texts]
    )
    known_df, unknown_df = (
        read_corpus_table(spark, directory, "documents")
        for directory in (small_dir, data_dir)
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, known_df.unionByName(unknown_df), data_dir
    )
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        known_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(
        tmp_path,
        documents=[{"text": text} for text in EDGE_CASE_TEXTS * 2],
        benchmark=[{}],
    )
    colliding_columns = (
        "row",
        "lang_pred",
        "lang_score",
        "fingerprint",
        "matches",
        "redacted",
        "token_ids",
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        {column: F.lit("own") for column in colliding_columns}
    )
    result_df = stage(spark, docs, data_dir)
    rows = result_df.collect()
    assert len(rows) == {"language_id": 6, "simhash_near_dedup": 6}.get(name, 16)
    if name != "bpe_encoding":
        assert result_df.columns == docs.columns and {
            row[column] for row in rows for column in colliding_columns
        } == {"own"}
    assert stage(spark, docs.limit(0), data_dir).collect() == []
