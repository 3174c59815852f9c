"""Find benchmark items in documents using size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by size, and each partition is compared with overlapping document windows twice as long
as its items. These sizes convert the containment threshold into a Jaccard threshold, which determines how many hash
functions the partition needs. Candidates are then verified against all shingles of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    FlatText,
    SpanHasher,
    expand_segments,
    mix64,
    segment_offsets,
)
from riskframe.llm.batches import apply_kernel, text_of
from riskframe.operators.rows import union_all
from riskframe.sources.workspace import materialize

_MIN_PARTITION_SIZE = 16
_PREFILTER_CELLS_PER_KEY = 32
_PROBE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ContainmentSettings:
    """Containment search settings. A document contains an item if it has at least a ``threshold`` fraction of the
    item's distinct shingles. The search misses such a passage with probability at most ``miss_rate``. Tasks hold about
    ``block_characters`` of item text at a time; a larger benchmark takes one pass over the documents per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_characters: int = 8_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``(id, item_id, containment)`` for each item of ``benchmark(item_id, text)`` that a document contains.

    Words are case-insensitive runs of letters and digits. A text shorter than a shingle is treated as one shingle, so
    it only matches a text with exactly the same words. Null texts and texts without words match nothing. Null ids are
    reported as null. Duplicate documents are reported separately, while duplicate items are deduplicated. Other columns
    are ignored, and the result is empty if either input is. Documents are never shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    block_results = []
    for index, is_last in _iter_item_indexes(benchmark, settings):
        matches = _with_matches(texts, "text", index).select(
            F.col("id").alias(id_col), F.inline("matches")
        )
        block_results.append(matches if is_last else materialize(matches))
    return union_all(block_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches, keeping all columns. Each row is checked on its text alone."""
    clean_df = docs.select(F.struct("*").alias("row"))
    for index, is_last in _iter_item_indexes(benchmark, settings):
        clean_df = (
            _with_matches(clean_df, f"row.`{text_col}`", index)
            .filter("size(matches) = 0")
            .select("row")
        )
        clean_df = clean_df if is_last else materialize(clean_df)
    return clean_df.select("row.*")


class _Shingles:
    """The 64-bit shingle hashes of a batch of texts, in text order."""

    def __init__(self, texts: Sequence[str], shingle_words: int):
        words, word_text_ids = FlatText(texts).words()
        n_words = np.bincount(word_text_ids, minlength=len(texts))
        self.counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
        self.owners, positions = expand_segments(self.counts)
        starts = segment_offsets(n_words)[self.owners] + positions
        self.hashes = SpanHasher(words)(
            starts, starts + np.minimum(n_words, shingle_words)[self.owners]
        )

    def keys(self) -> np.ndarray:
        """Return each shingle's hash salted with the index of its text."""
        return _salt_hashes(self.hashes, self.owners)

    def minima(self, starts: np.ndarray, n_hashes: int) -> np.ndarray:
        """Return MinHash signatures for the consecutive segments beginning at ``starts``, one row per hash function."""
        hashes32 = (self.hashes >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        return np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )


class _Partition:
    """An inverted index from MinHash signature values to items with at most ``size`` shingles."""

    def __init__(self, size: int, items: np.ndarray, signatures: np.ndarray):
        self.size, self.n_hashes = size, len(signatures)
        keys = (
            signatures.astype(np.int64) << 16 | np.arange(self.n_hashes)[:, None]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items.astype(np.int32)[order % len(items)]
        self._sieve = np.zeros(
            1 << min((_PREFILTER_CELLS_PER_KEY * len(keys)).bit_length(), 23), bool
        )
        self._sieve[signatures & (len(self._sieve) - 1)] = True

    def collisions(
        self, signatures: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows and items whose signatures collide under at least one hash function."""
        hash_indices, windows = np.nonzero(
            self._sieve.take(signatures & (len(self._sieve) - 1))
        )
        keys = signatures[hash_indices, windows].astype(np.int64) << 16 | hash_indices
        starts = np.searchsorted(self._keys, keys)
        for probe, offset in _expand_segments_batched(
            np.searchsorted(self._keys, keys, side="right") - starts
        ):
            yield windows[probe], self._items[starts[probe] + offset]


class ItemIndex:
    """A search index for one block of items: signatures by partition, and distinct shingles for exact verification."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: Sequence[str],
        id_type: str,
        settings: ContainmentSettings,
    ):
        self.item_ids = item_ids
        self.id_type = id_type
        self.settings = settings
        shingles = _Shingles(texts, settings.shingle_words)
        distinct = np.sort(np.unique(shingles.keys(), return_index=True)[1])
        self._shingles = shingles.hashes[distinct]
        self._sizes = np.bincount(shingles.owners[distinct], minlength=len(texts))

        items = np.flatnonzero(self._sizes)
        bounds = np.maximum(
            2 ** np.ceil(np.log2(self._sizes[items])).astype(int), _MIN_PARTITION_SIZE
        )
        hash_counts = {
            size: self._hashes_needed(self._sizes[items[bounds == size]].min(), size)
            for size in set(bounds)
        }
        signatures = shingles.minima(
            segment_offsets(shingles.counts)[items],
            max(hash_counts.values(), default=0),
        )
        self.partitions = [
            _Partition(
                size, items[bounds == size], signatures[:n_hashes, bounds == size]
            )
            for size, n_hashes in sorted(hash_counts.items())
        ]

    def search(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the ids and exact containment scores of the items found in each text."""
        shingles = _Shingles(texts, self.settings.shingle_words)
        text_ids, items = np.divmod(
            self._candidates(shingles), max(len(self._sizes), 1)
        )
        containment = (
            self._shared_shingles(shingles, text_ids, items) / self._sizes[items]
        )
        is_match = containment >= self.settings.threshold
        columns = [self.item_ids.take(items[is_match]), containment[is_match]]
        matches = pa.StructArray.from_arrays(columns, ["item_id", "containment"])
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids[is_match], np.arange(len(texts) + 1)), matches
        )

    def _hashes_needed(self, min_item_size: int, size: int) -> int:
        overlap = self.settings.threshold * min_item_size
        jaccard = overlap / (2 * size + min_item_size - overlap)
        return math.ceil(math.log(self.settings.miss_rate) / math.log1p(-jaccard))

    def _candidates(self, shingles: _Shingles) -> np.ndarray:
        """Return the colliding pairs in ascending order, encoded as ``text * n_items + item``."""
        pairs = np.empty(0, np.int64)
        if not self.partitions or not len(shingles.hashes):
            return pairs
        # Compute signatures once, over short blocks. A longer window's signature is the minimum over its blocks.
        block_size = self.partitions[0].size
        text_ids, positions = expand_segments(-(-shingles.counts // block_size))
        n_hashes = max(partition.n_hashes for partition in self.partitions)
        signatures = shingles.minima(
            segment_offsets(shingles.counts)[text_ids] + positions * block_size,
            n_hashes,
        )
        for partition in self.partitions:
            starts = np.flatnonzero(positions % (partition.size // block_size) == 0)
            half_windows = np.minimum.reduceat(
                signatures[: partition.n_hashes], starts, axis=1
            )
            next_half = np.arange(len(starts)) + (
                np.diff(text_ids[starts], append=-1) == 0
            )
            for windows, items in partition.collisions(
                np.minimum(half_windows, half_windows.take(next_half, axis=1))
            ):
                pairs = np.union1d(
                    pairs, text_ids[starts[windows]] * len(self._sizes) + items
                )
        return pairs

    def _shared_shingles(
        self, shingles: _Shingles, text_ids: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        text_keys = np.sort(shingles.keys()[np.isin(shingles.owners, text_ids)])
        starts = segment_offsets(self._sizes)[items]
        shared_counts = np.zeros(len(items))
        for pair, offset in _expand_segments_batched(self._sizes[items]):
            item_keys = _salt_hashes(
                self._shingles[starts[pair] + offset], text_ids[pair]
            )
            hits = (
                text_keys.take(np.searchsorted(text_keys, item_keys), mode="clip")
                == item_keys
            )
            shared_counts += np.bincount(pair, hits, len(items))
        return shared_counts


def _iter_item_indexes(
    benchmark: DataFrame, settings: ContainmentSettings
) -> Iterator[tuple[ItemIndex, bool]]:
    """Yield ``(index, is_last)`` for each block of items. Callers should materialize the results of all but the last
    block, so that no task has to hold two indexes."""
    items = benchmark.select("item_id", text_of("text").alias("text")).distinct()
    (total_chars,) = items.agg(F.zeroifnull(F.sum(F.length("text") + 64))).first()
    n_blocks = max(math.ceil(total_chars / settings.block_characters), 1)
    id_type = items.schema["item_id"].dataType.simpleString()
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        index = ItemIndex(
            block["item_id"].combine_chunks(),
            block["text"].to_pylist(),
            id_type,
            settings,
        )
        yield index, block_id == n_blocks - 1


def _with_matches(df: DataFrame, text_col: str, index: ItemIndex) -> DataFrame:
    schema = f"matches array<struct<item_id: {index.id_type}, containment: double>>"
    return apply_kernel(
        df, text_of(text_col), lambda texts: [index.search(texts.to_pylist())], schema
    )


def _salt_hashes(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    return hashes + text_ids.astype(np.uint64)


def _expand_segments_batched(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run ``expand_segments`` in bounded batches, since one common phrase can produce many candidate items."""
    split_points = (
        np.flatnonzero(np.diff(segment_offsets(lengths)[:-1] // _PROBE_BATCH_SIZE)) + 1
    )
    for segments in np.split(np.arange(len(lengths)), split_points):
        indices, offsets = expand_segments(lengths[segments])
        yield segments[indices], offsets
