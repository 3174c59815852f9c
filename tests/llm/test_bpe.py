"""Tests for BPE encoding and decoding: parity with the tokenizers library and lossless round trips."""

import hashlib
import json
import os
import random
import string
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.errors import UnusableDataError
from riskframe.llm import bpe, jobs
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_doc_id,
    write_tables,
)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += ["\x85", "aaaaa", "\U00011935\U00011930", "٣", "²", "</w>"]
EDGE_CASE_FRAGMENTS += [
    "Σ",
    "İ",
    "e\u0301",
    "\u212b",
    "ß",
    "\u180e",
    "\u200b",
    "\ua7cb",
]


def library(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, BYTE_TOKENIZER_FILE])
def both(request):
    return jobs.load_vocabulary(request.param), library(request.param)


def assert_matches_reference_tokenizer(
    vocabulary_and_tokenizer, texts: list[str]
) -> None:
    vocabulary, tokenizer = vocabulary_and_tokenizer
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = bpe.encode_texts(texts, vocabulary)
    assert [
        text
        for text, actual_ids, expected_ids in zip(
            texts, ids.to_pylist(), expected, strict=True
        )
        if actual_ids != expected_ids
    ] == []
    assert bpe.decode_ids(ids, vocabulary) == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_first_two_unicode_planes_match_reference_tokenizer(both):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        both, [f"a{char}\u0301 {char}!" for char in characters]
    )


def test_very_long_words_match_reference_tokenizer(both):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    assert_matches_reference_tokenizer(
        both, [letters, "a" * 100_001, "ab" * 5000, "!" * 777, " " * 999]
    )


def test_token_digests_match_reference_tokenizer(spark, tiny_dir, tmp_path):
    texts = [*pd.read_parquet(f"{tiny_dir}/documents.parquet").text, *EDGE_CASE_TEXTS]
    tokenizer = library(jobs.WORD_TOKENIZER)
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        results = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(result.encode()).hexdigest() for result in results),
            )
        )
    assert sorted(jobs.token_digests(spark, data_dir).collect()) == expected


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = jobs.load_vocabulary(BYTE_TOKENIZER_FILE)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_FRAGMENTS]
    encoded = bpe.encode(documents(spark, texts), vocabulary, match_special=False)
    assert collect_ordered_by_doc_id(bpe.decode(encoded, vocabulary), "decoded") == [
        text or "" for text in texts
    ]
    assert not any(
        vocabulary.special_ids["<|endoftext|>"] in ids
        for ids in collect_ordered_by_doc_id(encoded, "token_ids")
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = create_local_dataframe(
        spark, [(None,), ([],), ([0, None, -5, 10**6, 1],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        '! "',
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "stripping.json").write_text(
        json.dumps(config | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(UnusableDataError, match="StripAccents"):
        jobs.load_vocabulary("stripping.json", str(tmp_path))
