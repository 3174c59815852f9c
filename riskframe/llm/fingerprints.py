"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Two texts that would compress well together share many dictionary phrases. The smallest hashes of a text's phrases
form a bottom-k sketch of the whole set, so texts can be compared without compressing or rereading them.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import apply_kernel, text_of

SIGNATURE_SIZE = 256

_CHUNK_BYTES = 1 << 23


def extract_lz_phrases(text: str) -> set[str]:
    """Parse ``text`` left to right into phrases, each the shortest continuation not yet in the dictionary."""
    dictionary: set[str] = set()
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def add_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the ``size`` smallest 32-bit hashes of each text's phrases, in ascending order, as a Base64 string.

    ``columns`` maps text columns to output columns and defaults to ``{"text": "fingerprint"}``. Identical texts have
    identical fingerprints, and duplicates within a batch are parsed only once. Null and empty texts get an empty
    fingerprint. All rows and columns pass through, except that existing columns with an output name are replaced.
    """
    columns = columns or {"text": "fingerprint"}

    def fingerprint_text(text: str) -> str:
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, extract_lz_phrases(text))),
            np.uint32,
        )
        return base64.b64encode(
            _deduplicate_sorted(hashes)[:size].astype(">u4").tobytes()
        ).decode()

    def fingerprint_batch(batch: pa.StructArray) -> list[list[str]]:
        texts_by_column = [texts.to_pylist() for texts in batch.flatten()]
        fingerprints = {
            text: fingerprint_text(text) for text in set().union(*texts_by_column)
        }
        return [[fingerprints[text] for text in texts] for texts in texts_by_column]

    schema = ", ".join(f"`{name}` string" for name in columns.values())
    return apply_kernel(
        docs, F.struct(*map(text_of, columns)), fingerprint_batch, schema, _CHUNK_BYTES
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints computed with this ``size``.

    The estimate is the fraction of the union's ``size`` smallest hashes that appear in both, and is exact for small
    sets. Two empty fingerprints score 1, an empty and a non-empty one score 0, and null is treated as empty.
    """

    def compare(left_fp: str | None, right_fp: str | None) -> float:
        hash_bytes = base64.b64decode(left_fp or "") + base64.b64decode(right_fp or "")
        _, counts = np.unique(
            np.frombuffer(hash_bytes, ">u4").astype(np.uint32), return_counts=True
        )
        return (
            np.count_nonzero(counts[:size] == 2) / len(counts[:size])
            if hash_bytes
            else 1.0
        )

    def compare_all(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(compare, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return F.arrow_udf(compare_all, "double")(left, right)


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
