"""Score toxicity with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Words are split into short subword pieces so that inflections and compounds share counts. A unigram (piece) or bigram
(pair) keeps class-specific counts only if its frequency differs significantly between the classes. All other n-grams
are pruned and their counts moved to the next lower order (Siivola, Hirsimäki and Virpioja, 2007), ending in a
backoff distribution shared by both models. This stops a rare word from counting as evidence for whichever class
happened to contain it.

The model is a set of materialized tables that grow with the training data. Tasks load one block of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clamp, sigmoid
from riskframe.llm.arrays import FlatText, lookup_sorted
from riskframe.llm.batches import apply_kernel, iter_chunk_slices, text_of
from riskframe.llm.frames import join_lookup
from riskframe.llm.training import PlattCalibration
from riskframe.operators.rows import union_all
from riskframe.sources.workspace import cached, materialize

_CLASSES = ("ordinary", "toxic")
_SHARED_CELLS = 1 << 20
_PIECE_MASK = 2**32 - 1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring settings for the toxicity model.

    An n-gram is distinctive if it is at least ``min_ratio`` times as frequent in one class as in the other, with a G
    statistic of at least ``min_evidence`` (p = 0.001 by default). The model keeps every distinctive n-gram. Tasks load
    about ``block_entries`` model entries at a time; a larger model takes one pass over the documents per block and
    produces the same scores.
    """

    piece_length: int = 5
    discount: float = 0.75
    min_ratio: float = 3.0
    min_evidence: float = 10.83
    block_entries: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.block_entries > 0):
            raise ValueError("discount must be in (0, 1) and block_entries positive")


@dataclass(frozen=True)
class ClassLookupTable:
    """Maps sorted ``keys`` to one value per class. The extra last row of ``values`` is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, small_df: DataFrame, default: float) -> ClassLookupTable:
        keys, *values = (
            column.to_numpy()
            for column in small_df.toArrow().sort_by(small_df.columns[0]).columns
        )
        return cls(keys, np.vstack([np.column_stack(values), [default] * len(values)]))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(lookup_sorted(self.keys, keys), axis=0)


@dataclass(frozen=True)
class ModelBlock:
    """One shard of the model, partitioned by piece id modulo ``n_blocks``. With one block, this is the whole model."""

    number: int
    n_blocks: int
    pairs: ClassLookupTable
    backoff: ClassLookupTable
    pieces: ClassLookupTable
    shared: np.ndarray
    rest: np.ndarray

    def factors(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a factor per piece (row) and class (column). The product over all blocks is the probability."""
        unigram_probs = (
            self.pieces[pieces]
            + self.shared.take(pieces % len(self.shared))[:, None] * self.rest
        )
        in_block = (pieces % self.n_blocks == self.number)[:, None]
        return self.backoff[previous] * np.where(
            in_block, self.pairs[previous << 32 | pieces] + unigram_probs, 1.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted bigram models for both classes, stored as ``(key, ordinary, toxic)`` tables.

    ``P(piece | previous) = backoff[previous] * (pairs[previous, piece] + pieces[piece] + rest * shared[piece])``,
    where ``rest`` is the class's probability mass not assigned to distinctive pieces.
    """

    pairs: DataFrame
    backoff: DataFrame
    pieces: DataFrame
    shared: np.ndarray
    rest: np.ndarray
    n_blocks: int
    piece_length: int
    calibration: PlattCalibration = PlattCalibration()

    def block(self, index: int) -> ModelBlock:
        def load_lookup(table: DataFrame, default: float) -> ClassLookupTable:
            last_piece = F.col(table.columns[0]).bitwiseAND(_PIECE_MASK)
            return ClassLookupTable.of(
                table.filter(last_piece % self.n_blocks == index), default
            )

        lookups = (
            load_lookup(self.pairs, 0.0),
            load_lookup(self.backoff, 1.0),
            load_lookup(self.pieces, 0.0),
        )
        return ModelBlock(index, self.n_blocks, *lookups, self.shared, self.rest)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit and calibrate the n-gram models on all documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and an id with conflicting labels is treated as toxic. If either class is
    missing, the two models are identical and every text is scored with the smoothed fraction of toxic labels.
    """
    targets = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    targets = (
        targets.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    train_df = (
        join_lookup(texts, materialize(targets), "id", "text")
        .filter("label IS NOT NULL")
        .select("label", "text")
    )

    with cached(_continuation_counts(train_df, settings.piece_length)) as pairs:
        model = _estimate_model(pairs, settings)
    log_ratio = F.round(
        clamp(F.expr("toxic_log_likelihood - ordinary_log_likelihood"), -10.0, 10.0), 3
    )
    bins = (
        score_toxicity(train_df, model)
        .groupBy(log_ratio.alias("contrast"), "label")
        .count()
        .toArrow()
    )
    bins = bins.sort_by([("contrast", "ascending"), ("label", "ascending")])
    return replace(
        model,
        calibration=PlattCalibration.fit(
            *(column.to_numpy() for column in bins.columns)
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``ordinary_log_likelihood``, ``toxic_log_likelihood`` and ``toxicity`` columns.

    The log-likelihoods are averaged over all pieces of the text, so length alone does not affect the score.
    ``toxicity`` is the calibrated probability derived from their difference.

    Null texts and texts without words are neutral: both log-likelihoods are 0. All input rows and columns are
    preserved, except existing columns with those three names, which are overwritten.
    """
    rows = docs.select(
        F.struct("*").alias("row"), *(F.lit(0.0).alias(name) for name in _CLASSES)
    )
    for block_index in range(model.n_blocks):
        input_df = materialize(rows) if block_index else rows
        rows = _add_log_factors(
            input_df, f"row.`{text_col}`", model.block(block_index), model.piece_length
        )

    log_odds = F.expr("toxic - ordinary") * float(model.calibration.slope) + float(
        model.calibration.intercept
    )
    scored = F.col("row")
    for name in _CLASSES:
        scored = scored.withField(f"{name}_log_likelihood", F.col(name))
    return rows.select(
        scored.withField("toxicity", sigmoid(log_odds)).alias("row")
    ).select("row.*")


def _add_log_factors(
    df: DataFrame, text_col: str, block: ModelBlock, piece_length: int
) -> DataFrame:
    """Accumulate one block's contribution to each text's mean log-probability for both classes."""

    def compute_mean_logs(texts: pa.Array) -> list[np.ndarray]:
        pieces, text_indices = _pieces(texts.to_pylist(), piece_length)
        log_factors = np.log(
            block.factors(_previous_pieces(pieces, text_indices), pieces)
        )
        lengths = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return [
            np.bincount(text_indices, column, len(texts)) / lengths
            for column in log_factors.T
        ]

    partial_scores = apply_kernel(
        df,
        text_of(text_col),
        compute_mean_logs,
        "ordinary_part double, toxic_part double",
    )
    return partial_scores.selectExpr(
        "row", *(f"{name} + {name}_part AS {name}" for name in _CLASSES)
    )


def _pieces(texts: Sequence[str], piece_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's id and the index of its text. Ids are 32-bit so that a pair fits in one long."""
    hashes, text_indices = FlatText(texts).words(piece_length)
    return (hashes >> 32).view(np.int64), text_indices


def _previous_pieces(pieces: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the piece preceding each piece, or 0 at the start of a text."""
    return np.where(np.diff(text_indices, prepend=-1) == 0, np.roll(pieces, 1), 0)


def _continuation_counts(train_df: DataFrame, piece_length: int) -> DataFrame:
    """Compute each pair's continuation count per class: the number of distinct pieces that precede it.

    Unlike raw counts, these are not inflated by duplicate texts. They are exact at any data size.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                partials = [
                    _extract_pair_contexts(texts[part].to_pylist(), piece_length)
                    for part in iter_chunk_slices(texts)
                ]
                pairs, contexts = _deduplicate_pair_contexts(
                    *map(np.concatenate, zip(*partials, strict=True))
                )
                starts = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
                lists = pa.ListArray.from_arrays(
                    np.append(starts, len(pairs)).astype(np.int32), contexts
                )
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(starts)),
                        "pair": pairs[starts],
                        "before": lists,
                    }
                )

    contexts_df = train_df.mapInArrow(
        extract_contexts, "label int, pair long, before array<int>"
    ).repartition("pair")
    trigrams = contexts_df.withColumn("before", F.explode("before")).distinct()
    counts = [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(_CLASSES)
    ]
    return trigrams.groupBy("pair").agg(*counts)


def _extract_pair_contexts(
    texts: Sequence[str], piece_length: int
) -> tuple[np.ndarray, np.ndarray]:
    pieces, text_indices = _pieces(texts, piece_length)
    previous = _previous_pieces(pieces, text_indices)
    return _deduplicate_pair_contexts(
        previous << 32 | pieces,
        _previous_pieces(previous, text_indices).astype(np.int32),
    )


def _deduplicate_pair_contexts(
    pairs: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (pair, preceding piece) combinations, sorted by pair."""
    unique_pairs, ranks = np.unique(pairs, return_inverse=True)
    trigrams = np.sort(ranks << 32 | contexts.view(np.uint32))
    trigrams = trigrams[np.diff(trigrams, prepend=-1) != 0]
    return unique_pairs[trigrams >> 32], trigrams.astype(np.int32)


def _estimate_model(pairs: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    distinctive_pairs = _filter_distinctive(
        pairs, pairs.agg(*_sums()).first(), settings
    )
    pair_weights, backoff = _estimate_pair_weights(
        pairs, distinctive_pairs, settings.discount
    )

    piece = F.col("pair").bitwiseAND(_PIECE_MASK).alias("piece")
    with cached(
        _lower_order_counts(pairs, distinctive_pairs, "pair")
        .groupBy(piece)
        .agg(*_sums())
    ) as pieces:
        totals = pieces.agg(*_sums()).first()
        distinctive_pieces = _filter_distinctive(pieces, totals, settings)
        shared = _shared_distribution(
            _lower_order_counts(pieces, distinctive_pieces, "piece"), settings.discount
        )
    discounted = distinctive_pieces.withColumns(_discounted_counts(settings.discount))
    piece_probs = discounted.withColumns(
        {name: F.col(name) / max(totals[name], 1) for name in _CLASSES}
    )
    residual_mass = 1 - np.array(discounted.agg(*_sums()).first()) / np.maximum(
        totals, 1
    )

    tables = pair_weights, backoff, piece_probs
    n_blocks = max(
        -(
            -union_all([table.select("toxic") for table in tables]).count()
            // settings.block_entries
        ),
        1,
    )
    return ToxicityModel(
        *tables, shared, residual_mass, n_blocks, settings.piece_length
    )


def _sums(prefix: str = "") -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(prefix + name) for name in _CLASSES]


def _discounted_counts(discount: float) -> dict[str, Column]:
    return {name: F.greatest(F.col(name) - discount, F.lit(0.0)) for name in _CLASSES}


def _estimate_pair_weights(
    pairs: DataFrame, distinctive: DataFrame, discount: float
) -> tuple[DataFrame, DataFrame]:
    """Return the weights of the distinctive pairs and the backoff weights of their contexts.

    A pair's weight is its discounted count divided by the count mass that its context reserves for backoff.
    """
    previous = F.shiftrightunsigned("pair", 32)
    discounted = distinctive.withColumns(
        {"previous": previous, **_discounted_counts(discount)}
    )
    retained_mass = materialize(discounted.groupBy("previous").agg(*_sums("kept_")))
    joined_df = join_lookup(
        pairs.withColumn("previous", previous), retained_mass, "previous", "pair"
    )
    totals = [
        F.greatest(F.sum(name), F.lit(1)).alias(f"all_{name}") for name in _CLASSES
    ]
    contexts = materialize(
        joined_df.filter("kept_toxic IS NOT NULL")
        .groupBy(*retained_mass.columns)
        .agg(*totals)
    )

    weight_exprs = [
        f"{name} / (all_{name} - kept_{name}) AS {name}" for name in _CLASSES
    ]
    weights = materialize(
        join_lookup(discounted, contexts, "previous", "pair").selectExpr(
            "pair", *weight_exprs
        )
    )
    return weights, contexts.selectExpr(
        "previous", *(f"1 - kept_{name} / all_{name} AS {name}" for name in _CLASSES)
    )


def _shared_distribution(pieces: DataFrame, discount: float) -> np.ndarray:
    """Pool both classes by hash bucket, spreading the discounted mass uniformly to cover unseen pieces."""
    pooled = pieces.groupBy(F.col("piece") % _SHARED_CELLS).agg(
        F.expr("sum(ordinary + toxic)")
    )
    buckets, counts = (column.to_numpy() for column in pooled.toArrow().columns)
    shared = np.full(_SHARED_CELLS, discount * max(len(buckets), 1) / _SHARED_CELLS)
    shared[buckets] += counts - discount
    return (shared / shared.sum()).astype(np.float32)


def _filter_distinctive(
    counts: DataFrame, totals: Sequence[int], settings: ToxicitySettings
) -> DataFrame:
    """Materialize the rows that meet the G-test and frequency ratio thresholds, given the class totals."""
    if not all(totals):
        return counts.limit(0)
    expected_counts = [
        F.expr("ordinary + toxic") * (total / sum(totals)) for total in totals
    ]
    ratios = [
        F.col(name) / expected
        for name, expected in zip(_CLASSES, expected_counts, strict=True)
    ]
    g_stat = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(ratio))
        for name, ratio in zip(_CLASSES, ratios, strict=True)
    )
    is_distinctive = (g_stat >= settings.min_evidence) & (
        F.greatest(*ratios) >= settings.min_ratio * F.least(*ratios)
    )
    return materialize(counts.filter(is_distinctive))


def _lower_order_counts(
    counts: DataFrame, distinctive: DataFrame, key: str
) -> DataFrame:
    """Return counts for the next lower order: capped at 1 for distinctive n-grams and unchanged for the others."""
    flagged_df = join_lookup(
        counts, distinctive.select(key, F.lit(1).alias("once")), key, key
    )
    return flagged_df.select(
        key, *(F.least(name, "once").alias(name) for name in _CLASSES)
    )
