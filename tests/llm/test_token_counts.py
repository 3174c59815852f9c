"""Tests that the separator scan recovers document boundaries regardless of block size."""

import random

import numpy as np
import pytest

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.llm.token_counts import count_tokens

# The same two bytes also occur, unaligned, across the boundary between tokens 0x0200 and 0x0001.
SEPARATOR_TOKEN_ID = 0x0102


def write_tokens(
    path, doc_lengths: list[int], dtype: str, tail: int = 0
) -> list[tuple]:
    """Write documents of the given lengths followed by ``tail`` unterminated tokens, and return the expected rows."""
    rng = random.Random(0)
    tokens = []
    expected_rows = []
    for doc_index, length in enumerate([*doc_lengths, *[tail] * bool(tail)]):
        expected_rows.append(
            (path.name, doc_index, len(tokens), length, doc_index < len(doc_lengths))
        )
        tokens += rng.choices([0x0200, 0x0001, 60_000], k=length) + [
            SEPARATOR_TOKEN_ID
        ] * (doc_index < len(doc_lengths))
    np.array(tokens, dtype).tofile(path)
    return expected_rows


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "ranged_reads"),
    [("<u2", 1, None), ("<u2", 8, None), (">u4", 7, False), ("<u2", 10**6, None)],
)
def test_documents_are_recovered_across_blocks(
    spark, tmp_path, dtype, block_tokens, ranged_reads
):
    expected = [
        *write_tokens(tmp_path / "mixed.bin", [7, 0, 0, 5, 100, 1, 7, 7, 15], dtype),
        *write_tokens(tmp_path / "cut off 100%.bin", [0, 3], dtype, tail=43),
        *write_tokens(tmp_path / "no-separator.bin", [], dtype, tail=16),
        *write_tokens(tmp_path / "empty.bin", [], dtype),
    ]
    counts = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens, ranged_reads
    ).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in counts) == sorted(
        expected
    )


def test_handles_empty_missing_and_truncated_inputs(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect() == []
    with pytest.raises(MissingInputError, match="token files"):
        count_tokens(spark, str(tmp_path / "absent"), SEPARATOR_TOKEN_ID)
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(UnusableDataError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)
