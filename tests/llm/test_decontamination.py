"""Tests for the containment search against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs
from riskframe.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from riskframe.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_doc_id,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_containment_pairs(docs, items) -> list[tuple]:
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in docs]
    pairs = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    ]
    return [pair for pair in pairs if pair[2] >= 0.8]


@pytest.fixture(scope="module")
def planted():
    """Items of many sizes injected into short and long documents: verbatim, uppercased, truncated, edited and split."""
    rng = random.Random(0)
    items = [
        generate_text(rng, size, "or")
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 150, 700)
        for _ in range(2)
    ]
    texts = [*EDGE_CASE_TEXTS, items[0]]
    for words in map(str.split, items):
        mid = len(words) // 2
        variants = [
            words,
            [f"{word.upper()}," for word in words],
            [*words[:mid], "edit", *words[mid + 1 :]],
        ]
        variants += [words[: len(words) * percent // 100] for percent in (50, 82, 90)]
        variants.append([*words[:mid], generate_text(rng, 3000), *words[mid:]])
        for variant in variants:
            prefix = generate_text(rng, rng.choice([0, 7, 300, 5000]))
            suffix = generate_text(rng, rng.randrange(40))
            texts.append(" ".join([prefix, *variant, suffix]))
    return texts, list(enumerate([*items, None, "", "?!"]))


@pytest.mark.parametrize("block_characters", [8_000_000, 8_000])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, planted, block_characters
):
    texts, items = planted
    docs = documents(spark, texts)
    benchmark = create_local_dataframe(spark, items + items[:5], ITEM_SCHEMA)
    settings = ContainmentSettings(block_characters=block_characters)
    expected = brute_force_containment_pairs(enumerate(texts), items)
    assert len({containment for _, _, containment in expected}) > 10
    assert_same_rows(
        find_contamination(docs, benchmark, settings=settings).collect(), expected
    )
    clean_ids = sorted(set(range(len(texts))) - {doc_id for doc_id, _, _ in expected})
    assert (
        collect_ordered_by_doc_id(
            drop_contaminated(docs, benchmark, settings=settings), "doc_id"
        )
        == clean_ids
    )


def test_benchmark_leaks_match_brute_force(spark, small_dir):
    docs, items = (
        pd.read_parquet(f"{small_dir}/{name}.parquet").values[:, :2]
        for name in ("documents", "benchmark")
    )
    assert_same_rows(
        jobs.benchmark_leaks(spark, small_dir).collect(),
        brute_force_containment_pairs(docs, items),
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_tables(spark):
    leaked_text = "one two three four five six"
    docs = create_local_dataframe(
        spark,
        [(None, leaked_text), (1, leaked_text), (1, leaked_text), (1, "clean")],
        "doc_id long, text string",
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("matches", "item_id", "row")}
    )
    benchmark = create_local_dataframe(spark, [(None, leaked_text)], ITEM_SCHEMA)
    assert find_contamination(docs, benchmark).collect() == [
        (None, None, 1.0),
        (1, None, 1.0),
        (1, None, 1.0),
    ]
    assert drop_contaminated(docs, benchmark).collect() == [
        (1, "clean", "matches", "item_id", "row")
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
    assert find_contamination(docs.limit(0), benchmark).collect() == []
