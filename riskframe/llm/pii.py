"""PII detection using regex rules for fixed formats and a skip-chain CRF for entities such as names and addresses.

Often only one mention of a person has a context cue, such as a title. Skip edges between repeated or similar tokens
propagate that evidence to all other mentions in the document, and propagate rule matches to repeats of a number that
have no context.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskframe.llm import pii_examples
from riskframe.llm.arrays import (
    FlatText,
    SpanHasher,
    lookup_sorted,
    fold,
    is_word_character,
)
from riskframe.llm.batches import apply_kernel, text_of
from riskframe.llm.crf import UNLABELLED, Graph, SkipChainCrf
from riskframe.llm.frames import bounded_sample, sample_passages
from riskframe.llm.spans import SPAN_FIELDS, Rule, Span, find_rule_spans

LABELS = ("other", "email", "ip", "card", "phone", "person", "address", "id")

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_BREAK = 16
_WORD = _LOWER | _UPPER | _DIGIT
_LENGTH_CLASSES = np.array([0, 0, 1, 2, 3, 4, 4, 4, 5, 5, 5, 5, 6])
_NUM_FORMS = 32
_NUM_SHAPES = _NUM_FORMS * 7 * 3
_WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_PADDING = 3
_STEM_LENGTH = 6
_MIN_WORD_TEXTS = 5
_TEXTS_PER_BATCH = 100
_CHUNK_BYTES = 1 << 17


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_ip(match: regex.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card(match: regex.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# ``(*SKIP)`` does not change the matches. It avoids retrying at every position in a long run of letters or digits.
RULES = (
    Rule(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ),
    Rule("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    Rule("card", regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    Rule(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)


class Tokens:
    """Word and symbol tokens for a batch of texts. ``places`` holds their graph node indices, with each text padded."""

    def __init__(self, texts: Sequence[str]):
        flat = FlatText(texts)
        classes = flat.mapped(_character_class, np.uint8)
        in_word = classes & _WORD != 0
        self.starts = np.flatnonzero(
            (classes == _SIGN) | (in_word & ~np.roll(in_word, 1))
        )
        self.ends = (
            np.flatnonzero((classes == _SIGN) | (in_word & ~np.roll(in_word, -1))) + 1
        )
        self.offsets, self.owners = flat.offsets, flat.owners(self.starts)
        self.places = np.arange(len(self.starts)) + _PADDING * (self.owners + 1)
        self._size = len(self.starts) + _PADDING * (len(texts) + 1)

        self._hasher = SpanHasher(flat.mapped(fold, np.uint64))
        self.hashes = self._hasher(self.starts, self.ends)
        # A form is a bitmask of the token's character classes, plus 16 if the token is capitalized.
        class_masks = np.bitwise_or.reduceat(classes & (_WORD | _SIGN), self.starts)
        self.forms = class_masks + 16 * (classes[self.starts] == _UPPER)
        prev_classes = classes[self.starts - 1]
        spacing = np.where(prev_classes == _BREAK, 2, prev_classes != 0)
        self.shapes = (
            self.forms * 7 + _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip")
        ) * 3 + spacing

    def graph(
        self, vocabulary: np.ndarray, known_spans: Iterable[Sequence[Span]]
    ) -> Graph:
        """Build the CRF graph from the words and shapes in each token's context window. Capitalized tokens get
        separate word features."""
        n_words = len(vocabulary) + 2
        words = self._padded(lookup_sorted(vocabulary, self.hashes), n_words - 1)
        shapes = self._padded(self.shapes, 0)
        is_capitalized = self._padded(self.forms >= 16, 0)
        templates = [
            (2 * np.roll(words, -offset) + is_capitalized, 2 * n_words)
            for offset in _WORD_OFFSETS
        ]
        templates += [
            (np.roll(shapes, -offset), _NUM_SHAPES) for offset in _SHAPE_OFFSETS
        ]
        feature_offsets = np.cumsum([0, *(size for _, size in templates)])
        features = [
            feature_ids + offset
            for (feature_ids, _), offset in zip(templates, feature_offsets)
        ]
        return Graph(features, self.labels(known_spans, UNLABELLED), *self._repeats())

    def labels(
        self, spans_by_text: Iterable[Sequence[Span]], default: int
    ) -> np.ndarray:
        """Return the label of the span each token overlaps, or ``default``. Padding is always labelled ``other``."""
        labels = np.full(len(self.starts), default)
        for offset, spans in zip(self.offsets.tolist(), spans_by_text):
            for kind, start, end in spans:
                first_token = np.searchsorted(self.ends, offset + start, side="right")
                labels[first_token : np.searchsorted(self.starts, offset + end)] = (
                    LABELS.index(kind)
                )
        return self._padded(labels, 0)

    def _repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges from each capitalized word or long number to the next with the same stem in its text."""
        lengths = self.ends - self.starts
        has_digit = self.forms & _DIGIT != 0
        candidates = np.flatnonzero(
            np.where(has_digit, lengths >= 4, (self.forms >= 16) & (lengths >= 3))
        )
        stem_ends = np.where(
            has_digit, self.ends, np.minimum(self.ends, self.starts + _STEM_LENGTH)
        )
        stems = self._hasher(self.starts[candidates], stem_ends[candidates])
        order = np.argsort(stems, kind="stable")
        stems = stems[order]
        candidates = candidates[order]
        is_repeat = (stems[1:] == stems[:-1]) & (np.diff(self.owners[candidates]) == 0)
        return (
            self.places[candidates[:-1][is_repeat]],
            self.places[candidates[1:][is_repeat]],
        )

    def _padded(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        padded = np.full(self._size, fill_value)
        padded[self.places] = values
        return padded


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF and its vocabulary, stored as word hashes in ascending order."""

    vocabulary: np.ndarray
    crf: SkipChainCrf

    @classmethod
    def train(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 8
    ) -> PiiTagger:
        """Train on ``(text, spans)`` pairs. Rule matches are treated as observed labels, as they are at inference."""
        tokens = Tokens([text for text, _ in examples])
        no_digits = tokens.forms & _DIGIT == 0
        _, dedup_indices = np.unique(
            (tokens.hashes + tokens.owners.astype(np.uint64))[no_digits],
            return_index=True,
        )
        words, doc_freqs = np.unique(
            tokens.hashes[no_digits][dedup_indices], return_counts=True
        )
        vocabulary = words[doc_freqs >= _MIN_WORD_TEXTS]

        batches = []
        for start in range(0, len(examples), _TEXTS_PER_BATCH):
            texts, gold_spans = zip(
                *examples[start : start + _TEXTS_PER_BATCH], strict=True
            )
            tokens, rule_spans = Tokens(texts), [
                find_rule_spans(text, RULES) for text in texts
            ]
            targets = tokens.labels(
                (
                    [*gold, *matches]
                    for gold, matches in zip(gold_spans, rule_spans, strict=True)
                ),
                0,
            )
            batches.append((tokens.graph(vocabulary, rule_spans), targets))
        n_features = (
            len(_WORD_OFFSETS) * 2 * (len(vocabulary) + 2)
            + len(_SHAPE_OFFSETS) * _NUM_SHAPES
        )
        return cls(
            vocabulary, SkipChainCrf.fit(batches, n_features, len(LABELS), epochs)
        )

    def tag(
        self, texts: Sequence[str], min_confidence: float
    ) -> list[list[tuple[str, int, int, bool]]]:
        """Return ``(kind, start, end, by_rule)`` spans per text, sorted by start. CRF and rule spans never overlap."""
        rule_spans = [find_rule_spans(text, RULES) for text in texts]
        tokens = Tokens(texts)
        graph = tokens.graph(self.vocabulary, rule_spans)
        marginals = self.crf.infer(graph).marginals
        pii_nodes = np.flatnonzero(
            (graph.known == UNLABELLED) & (marginals[:, 0] < 0.5)
        )
        labels = marginals[pii_nodes].argmax(axis=1)
        confidences = marginals[pii_nodes].max(axis=1)
        run_starts = np.flatnonzero(
            (np.diff(pii_nodes, prepend=-2) > 1) | (np.diff(labels, prepend=0) != 0)
        )
        token_indices = np.searchsorted(tokens.places, pii_nodes)

        spans_by_text = [[(*span, True) for span in spans] for spans in rule_spans]
        for run_start, run_end in zip(run_starts, [*run_starts[1:], len(pii_nodes)]):
            if (
                labels[run_start]
                and confidences[run_start:run_end].max() >= min_confidence
            ):
                text_id = tokens.owners[token_indices[run_start]]
                start = tokens.starts[token_indices[run_start]]
                end = tokens.ends[token_indices[run_end - 1]]
                offset = tokens.offsets[text_id]
                spans_by_text[text_id].append(
                    (
                        LABELS[labels[run_start]],
                        int(start - offset),
                        int(end - offset),
                        False,
                    )
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def fit_pii_tagger(labelled: DataFrame, max_texts: int = 20_000) -> PiiTagger:
    """Fit a tagger on up to ``max_texts`` short annotated passages with ``text`` and ``spans`` columns.

    Each span is a ``(kind, start, end)`` struct. Null spans and kinds not in ``LABELS`` are ignored. If the input is
    empty, the tagger returns only rule matches.
    """

    def parse_valid_spans(spans: Sequence | None) -> list[Span]:
        parsed = (Span(span.kind, span.start, span.end) for span in spans or () if span)
        return [span for span in parsed if span.kind in LABELS and None not in span]

    rows = bounded_sample(
        labelled.select(text_of("text").alias("text"), "spans"), max_texts
    )
    return PiiTagger.train([(text, parse_valid_spans(spans)) for text, spans in rows])


def bootstrap_pii_tagger(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_examples: int = 3_000,
    seed: int = 0,
) -> PiiTagger:
    """Fit a tagger without annotations by injecting synthetic PII into ``n_examples`` passages from ``docs``.

    The original words are treated as non-PII, so annotated data gives a better tagger for a corpus with many names.
    """
    passages = sample_passages(docs, n_examples, 140, id_col, text_col)
    return PiiTagger.train(
        list(pii_examples.generate_labelled_examples(passages, n_examples, seed))
    )


def find_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    text_col: str = "text",
    min_confidence: float = 0.8,
) -> DataFrame:
    """Add a ``pii`` column with the ``(kind, start, end, by_rule)`` spans detected in each full text.

    Offsets are in code points, and spans are sorted by start, then by rule. The result includes every ``RULES`` match
    plus CRF spans that meet ``min_confidence``. Null or empty texts have no spans. An existing ``pii`` column is
    overwritten; all rows and other columns are preserved.
    """

    def kernel(texts: pa.Array) -> list[list]:
        return [tagger.tag(texts.to_pylist(), min_confidence)]

    schema = f"pii array<struct<{SPAN_FIELDS}, by_rule: boolean>>"
    return apply_kernel(docs, text_of(text_col), kernel, schema, _CHUNK_BYTES)


def _character_class(char: str) -> int:
    if char.isspace():
        return _BREAK if char == "\n" else 0
    if not is_word_character(char):
        return _SIGN
    return _DIGIT if char.isdigit() else _UPPER if char.isupper() else _LOWER
