"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same hash functions and one array, with one bit
per language in every cell. The bitwise AND of an n-gram's cells therefore gives all languages that contain it.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.llm.arrays import FlatText, fold, segment_ids, window_hashes
from riskframe.llm.batches import apply_kernel, iter_chunk_slices, text_of
from riskframe.sources.workspace import create_local_dataframe, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_CELLS_PER_NGRAM = 8
_MIN_CELLS = 1 << 16


@dataclass(frozen=True)
class FilterSettings:
    """Bloom filter settings. An n-gram is added to a language's filter if its relative frequency is at least
    ``min_rate`` and no other language uses it more than ``max_lead`` times as often. ``min_rate`` caps each filter at
    ``1 / min_rate`` entries regardless of corpus size. ``max_lead`` prevents quotations and boilerplate from adding
    the same n-grams to every language."""

    orders: tuple[int, ...] = (1, 3, 5)
    min_rate: float = 2e-6
    max_lead: float = 8.0
    n_hashes: int = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. ``cells[b, i]`` packs bit ``i`` of the eight filters starting at language index
    ``8 * b``. Languages are ordered by amount of training text, descending."""

    languages: tuple[str, ...]
    cells: np.ndarray
    settings: FilterSettings

    def places(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-grams' cell indices for each hash function, using double hashing."""
        step = (ngrams >> 32) | 1
        for hash_idx in range(self.settings.n_hashes):
            yield (
                (ngrams + np.uint64(hash_idx) * step)
                & np.uint64(self.cells.shape[1] - 1)
            ).view(np.int64)

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages whose filters contain each n-gram, as one column of bytes per n-gram."""
        return np.bitwise_and.reduce(
            [self.cells.take(indices, axis=1) for indices in self.places(ngrams)]
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        n_set_bits = [
            np.count_nonzero(self.cells[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(n_set_bits) / self.cells.shape[1]) ** self.settings.n_hashes


def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    settings: FilterSettings = FilterSettings(),
) -> LanguageFilters:
    """Count the n-grams in labelled rows and build a Bloom filter of the frequent ones for each language.

    Rows with a null or ``und`` language, or with no letters, are ignored, so the result may contain no languages.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    )
    partial_counts = labelled.filter(F.col("lang") != UNDETERMINED).mapInArrow(
        lambda batches: _count_ngrams(batches, settings.orders),
        "lang string, ngram long, n long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    sorted_totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = sorted_totals.limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise UnusableDataError(f"{lang_col} names more than {MAX_LANGUAGES} languages")

    indexed_totals = [(lang_idx, *row) for lang_idx, row in enumerate(totals)]
    lang_totals = create_local_dataframe(
        docs.sparkSession, indexed_totals, "number int, lang string, total long"
    )
    rates = counts.join(F.broadcast(lang_totals), "lang").selectExpr(
        "number", "ngram", "n / total AS rate"
    )
    frequent_ngrams = rates.filter(F.col("rate") >= settings.min_rate)
    rate_ratio = F.max("rate").over(Window.partitionBy("ngram")) / F.col("rate")
    selected_ngrams = frequent_ngrams.withColumn("lead", rate_ratio).filter(
        F.col("lead") <= settings.max_lead
    )
    ngrams_by_lang = (
        selected_ngrams.groupBy("number")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
    )

    required_cells = max(
        [
            _MIN_CELLS,
            *(_CELLS_PER_NGRAM * len(ngrams) for ngrams in ngrams_by_lang["ngrams"]),
        ]
    )
    cells = np.zeros(
        (math.ceil(len(totals) / 8), 1 << (required_cells - 1).bit_length()), np.uint8
    )
    filters = LanguageFilters(tuple(row.lang for row in totals), cells, settings)
    for lang_idx, ngrams in zip(
        ngrams_by_lang["number"].to_pylist(), ngrams_by_lang["ngrams"], strict=True
    ):
        for indices in filters.places(ngrams.values.to_numpy().view(np.uint64)):
            cells[lang_idx // 8, indices] |= 1 << lang_idx % 8
    return filters


def identify_language(
    docs: DataFrame,
    filters: LanguageFilters,
    text_col: str = "text",
    single_letters: bool = True,
) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams, and ``lang_score``, the fraction it matches.

    Scores are corrected for each filter's false positive rate, and ties go to the language with more training text.
    Null texts and texts with no letters get ``und`` and 0, as do all texts if ``filters`` has no languages. Existing
    columns with these two names are overwritten; all rows and other columns are preserved.

    Languages with the same alphabet share unigrams, so set ``single_letters=False`` when using the score to detect
    unknown languages. East Asian unigrams represent words or syllables and are always counted.
    """
    labels = np.array([*filters.languages, UNDETERMINED], dtype=object)
    fp_rates = filters.false_positive_rates()

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hits = np.zeros((len(texts), len(filters.languages)))
        n_ngrams = np.zeros(len(texts))
        for ngrams, text_ids in _hash_ngrams(
            texts.to_pylist(), filters.settings.orders, single_letters
        ):
            hits += _count_set_bits(filters.masks(ngrams), text_ids, len(texts))[
                :, : len(filters.languages)
            ]
            n_ngrams += np.bincount(text_ids, minlength=len(texts))
        scores = (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / (1 - fp_rates)
        scores = np.column_stack([scores.clip(0, 1), np.zeros(len(texts))])
        return labels[np.where(n_ngrams > 0, scores.argmax(axis=1), -1)], scores.max(
            axis=1
        )

    return apply_kernel(
        docs, text_of(text_col), predict, "lang_pred string, lang_score double"
    )


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int], single_letters: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Normalize texts to single-spaced lowercase words and yield n-gram hashes and text indices for each order."""
    flat = FlatText([f" {text}" for text in texts])
    letters = flat.mapped(
        lambda char: fold(char) if unicodedata.category(char)[0] in "LM" else _SPACE,
        np.uint64,
    )
    in_word = letters != _SPACE
    lengths = np.diff(flat.offsets)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[flat.offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(flat.mapped(str.isalpha, bool), flat.offsets[:-1]),
        lengths,
    )
    text_ids = segment_ids(lengths)
    unigram_mask = in_word
    if not single_letters:
        unigram_mask = in_word & flat.mapped(
            lambda char: unicodedata.east_asian_width(char) == "W", bool
        )
    for order in orders:
        mask = keep_mask & unigram_mask if order == 1 else keep_mask
        yield window_hashes(letters[mask], text_ids[mask], order)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per chunk. Summing is left to Spark's partial aggregation, which can spill to disk."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(texts):
                for ngrams, _ in _hash_ngrams(texts[chunk].to_pylist(), orders):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "ngram": distinct,
                            "n": counts,
                        }
                    )


def _count_set_bits(
    masks: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count how many masks have each bit set, grouped by text."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    counts = np.empty((n_texts, len(masks), 8))
    for i, byte in enumerate(masks):
        counts[:, i] = (
            np.bincount(text_ids * 256 + byte, minlength=256 * n_texts).reshape(-1, 256)
            @ byte_to_bits
        )
    return counts.reshape(n_texts, 8 * len(masks))
