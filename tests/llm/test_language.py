"""Tests for language filters: held-out accuracy, and false-positive correction checked against random n-grams."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import jobs, language
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    documents,
    collect_ordered_by_doc_id,
    generate_text,
    write_tables,
)


def test_identifies_language_of_held_out_documents(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    result = jobs.document_languages(spark, small_dir).toPandas().merge(docs)
    assert (
        result.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id]
    ).all()
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.99 and result.score.between(0, 1).all()


def test_training_excludes_held_out_rows_and_null_languages(spark, tmp_path):
    rng, rows = random.Random(0), []
    for doc_id in range(30):
        held_out = zlib.crc32(str(doc_id).encode()) % 3 == 1
        lang = "or" if held_out else rng.choice(["ka", None])
        rows.append(
            {
                "doc_id": doc_id,
                "text": generate_text(rng, 50, lang or "él"),
                "lang": lang,
            }
        )
    assert set(
        collect_ordered_by_doc_id(
            jobs.document_languages(spark, write_tables(tmp_path, documents=rows)),
            "lang_pred",
        )
    ) == {"ka"}


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rng = random.Random(4)
    mixed_text = generate_text(rng, 2000) + " " + generate_text(rng, 3000, "or").upper()
    result = language.identify_language(
        documents(spark, [None, "", "42 + \u0301!", "中文", mixed_text]), filters
    )
    assert collect_ordered_by_doc_id(result, "lang_pred") == [
        "und",
        "und",
        "und",
        filters.languages[0],
        "or",
    ]
    assert collect_ordered_by_doc_id(result, "lang_score")[:4] == [0, 0, 0, 0]


def test_supports_more_than_eight_languages(spark):
    alphabets = {
        f"l{index:02d}": [chr(0x4E00 + 5 * index + offset) for offset in range(5)]
        for index in range(19)
    }
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices(letters, k=300)), lang)
        for lang, letters in alphabets.items()
    ]
    filters = language.fit_language_filters(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    unseen_docs = documents(
        spark, ["".join(rng.choices(letters, k=30)) for letters in alphabets.values()]
    )
    assert collect_ordered_by_doc_id(
        language.identify_language(unseen_docs, filters), "lang_pred"
    ) == list(alphabets)


def test_corrects_for_false_positives_of_saturated_filter(spark, filters):
    noise = (
        np.random.default_rng(0).random(filters.cells.shape) < 0.95
    ) << filters.languages.index("or")
    saturated = replace(filters, cells=filters.cells | noise.astype(np.uint8))
    ngrams = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    hit_rates = np.unpackbits(saturated.masks(ngrams), axis=0, bitorder="little")[
        :3
    ].mean(axis=1)
    assert hit_rates == pytest.approx(saturated.false_positive_rates(), abs=0.01)
    rng = random.Random(5)
    noisy_text = (
        generate_text(rng, 500)
        + " "
        + "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    )
    (result,) = language.identify_language(
        documents(spark, [noisy_text]), saturated
    ).collect()
    assert result.lang_pred == "ka" and result.lang_score < hit_rates.max()


def test_all_texts_are_undetermined_without_training_labels(spark, tmp_path):
    assert (
        jobs.document_languages(spark, write_tables(tmp_path / "none")).collect() == []
    )
    data_dir = write_tables(
        tmp_path / "one", documents=[{"doc_id": 0, "text": "words"}]
    )
    assert jobs.document_languages(spark, data_dir).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
