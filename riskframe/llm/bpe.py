"""Byte-pair encoding (BPE) and decoding of a corpus, with merges vectorised across thousands of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import lookup_sorted, segment_offsets, segment_ids
from riskframe.llm.batches import apply_kernel, text_of
from riskframe.llm.vocabulary import Vocabulary

# Words are deduplicated per chunk before merging, so larger chunks avoid more repeated work.
CHUNK_BYTES = 1 << 21


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    match_special: bool = True,
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output for each full text with no special tokens added.

    Special tokens in the text map to their ids, or are encoded as plain text if ``match_special`` is false. Null or
    empty text yields no ids. All rows and other columns are preserved; an existing ``token_ids`` is overwritten.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(texts.to_pylist(), vocabulary, match_special)]

    return apply_kernel(
        docs, text_of(text_col), kernel, "token_ids array<int>", CHUNK_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, including special tokens. Tokens are space-separated if the tokenizer file has no decoder.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD. All rows and
    other columns are preserved; an existing ``decoded`` is overwritten.
    """
    ids = F.coalesce(F.col(ids_col), F.array()).cast("array<long>")
    return apply_kernel(
        df, ids, lambda id_lists: [decode_ids(id_lists, vocabulary)], "decoded string"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text in a single Python UDF."""

    def kernel(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = encode_texts(texts.to_pylist(), vocabulary)
        return ids, decode_ids(ids, vocabulary)

    return apply_kernel(
        docs,
        text_of(text_col),
        kernel,
        "token_ids array<int>, decoded string",
        CHUNK_BYTES,
    )


def encode_texts(
    texts: Sequence[str], vocabulary: Vocabulary, match_special: bool = True
) -> pa.ListArray:
    """Encode each distinct word once, then assemble the token ids for each text."""
    words: list[str | None] = []
    special_ids, word_offsets = [], [0]
    for text in texts:
        for segment, special_id in (
            vocabulary.segments(text) if match_special else [(text, None)]
        ):
            words += vocabulary.split_words(segment)
            if special_id is not None:
                words.append(None)
                special_ids.append([special_id])
        word_offsets.append(len(words))

    distinct = pa.array(words, pa.string()).dictionary_encode()
    id_lists = pa.concat_arrays(
        [
            merge_words(distinct.dictionary, vocabulary),
            pa.array(special_ids, pa.list_(pa.int32())),
        ]
    )
    indices = distinct.indices.fill_null(-1).to_numpy().copy()
    indices[indices < 0] = np.arange(len(distinct.dictionary), len(id_lists))
    encoded = id_lists.take(indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(word_offsets), encoded.values)


def merge_words(words: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of non-empty words by applying BPE merges to one flat symbol array.

    Each iteration merges all occurrences of each word's lowest-ranked pair. Only pairs adjacent to a merge are looked
    up again, and fully merged words leave the working set, so later iterations are cheaper.
    """
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
    word_ids = segment_ids(lengths).astype(np.int32)
    no_merge_rank = len(vocabulary.merged_ids)
    symbols = vocabulary.byte_ids[_is_segment_end(word_ids).view(np.uint8), word_bytes]
    ranks = np.empty(len(symbols), np.int32)
    stale_indices = np.arange(len(symbols))
    finished = [(word_ids[:0], symbols[:0])]

    while len(symbols):
        keys = symbols[stale_indices] * len(vocabulary.tokens) + symbols.take(
            stale_indices + 1, mode="clip"
        )
        ranks[stale_indices] = vocabulary.pair_ranks[
            lookup_sorted(vocabulary.pair_keys, keys)
        ]
        last_indices = np.flatnonzero(_is_segment_end(word_ids))
        ranks[last_indices] = no_merge_rank
        symbol_counts = np.diff(last_indices, prepend=-1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, last_indices - symbol_counts + 1), symbol_counts
        )
        is_active = min_ranks != no_merge_rank
        finished.append((word_ids[~is_active], symbols[~is_active]))

        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_indices] = vocabulary.merged_ids[ranks[merge_indices]]
        ranks[merge_indices] = ranks[merge_indices - 1] = -1
        is_active[merge_indices + 1] = False
        active_indices = np.flatnonzero(is_active)
        symbols = symbols[active_indices]
        word_ids = word_ids[active_indices]
        ranks = ranks[active_indices]
        stale_indices = np.flatnonzero(ranks < 0)

    word_ids, symbols = map(np.concatenate, zip(*finished, strict=True))
    offsets = segment_offsets(np.bincount(word_ids, minlength=len(words)))
    return pa.ListArray.from_arrays(
        offsets, symbols[np.argsort(word_ids, kind="stable")].astype(np.int32)
    )


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    valid_prefix_counts = segment_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = valid_prefix_counts[
        segment_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()),
        vocabulary.token_separator,
    )
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def _is_segment_end(word_ids: np.ndarray) -> np.ndarray:
    return np.diff(word_ids, append=np.int32(-1)) != 0


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs in runs of identical symbols by keeping every other position, from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[(positions - run_starts) & 1 == 0]
