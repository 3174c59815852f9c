"""Load a BPE tokenizer file into arrays and pre-tokenise text into words."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from riskframe.errors import UnusableDataError

# The ByteLevel pre-tokenizer's built-in word pattern, used when the tokenizer file sets ``use_regex``.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_OTHER_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_BYTE_SYMBOLS = [
    chr(byte if byte in _VISIBLE_BYTES else 256 + _OTHER_BYTES.index(byte))
    for byte in range(256)
]
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(_BYTE_SYMBOLS)}
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xff]")


@dataclass(frozen=True)
class WordSplitter:
    """Normalises text and splits it into words. ``library`` is a fallback with the same steps and no vocabulary."""

    normalisers: Sequence[Callable[[str], str]]
    words: regex.Pattern
    library: tokenizers.Tokenizer

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_depends_on_unicode_version, set(_NON_LATIN1_PATTERN.findall(text)))
        ):
            return self._split_by_library(text)
        for normalise in self.normalisers:
            text = normalise(text)
        return self.words.findall(text, concurrent=False)

    def _split_by_library(self, text: str) -> list[str]:
        """Split with the ``tokenizers`` library, which is several times slower but has the reference Unicode tables."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [
            _token_to_bytes(word).decode()
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merges as lookup arrays.

    ``pair_keys`` holds the sorted merge keys, ``left id * len(tokens) + right id``. ``pair_ranks`` holds their ranks,
    plus a sentinel for pairs that never merge. ``byte_ids`` has one row for non-final and one for word-final bytes.
    """

    split_words: WordSplitter
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    tokens: pa.Array
    token_separator: bytes

    def segments(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Split on special tokens into ``(segment, next special token id)`` pairs. The last id is ``None``."""
        if not any(token in text for token in self.special_ids):
            return iter([(text, None)])
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        parts = regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)
        return zip(
            parts[::2], [*map(self.special_ids.get, parts[1::2]), None], strict=True
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a local JSON file in the ``tokenizers`` format.

    Truncation, padding and post-processor settings are ignored. Other unsupported features that would change the token
    ids raise ``UnusableDataError``.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config["decoder"]
    _raise_if_unsupported(model["type"] != "BPE", f"{model['type']} models")
    for option in (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ):
        _raise_if_unsupported(model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        _raise_if_unsupported(
            any(token[option] for token in added_tokens), f"added tokens with {option}"
        )
    _raise_if_unsupported(
        decoder and decoder["type"] != "ByteLevel", "decoders other than ByteLevel"
    )

    ids = model["vocab"]
    word_suffix = model["end_of_word_suffix"] or ""
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    tokens = [None] * (max((ids | special_ids).values()) + 1)
    for token, token_id in ids.items():
        tokens[token_id] = _token_to_bytes(token) if decoder else token.encode()
    for token, token_id in special_ids.items():
        tokens[token_id] = token.encode()

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        .reshape(-1, 3)
        .T
    )
    ranks = np.arange(len(merged))
    max_rank = np.full(len(tokens), -1)
    np.maximum.at(max_rank, merged, ranks)
    _raise_if_unsupported(
        (np.maximum(max_rank[left], max_rank[right]) >= ranks).any(),
        "merges that rank before their parts",
    )
    keys = left * len(tokens) + right
    return Vocabulary(
        _build_word_splitter(config),
        special_ids,
        np.array(
            [
                [ids[symbol + suffix] for symbol in _BYTE_SYMBOLS]
                for suffix in ("", word_suffix)
            ]
        ),
        np.sort(keys),
        np.append(np.argsort(keys), len(keys)).astype(np.int32),
        merged,
        pa.array(tokens, pa.binary()),
        b"" if decoder else b" ",
    )


def _build_word_splitter(config: dict) -> WordSplitter:
    overrides = {
        "added_tokens": [],
        "post_processor": None,
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return WordSplitter(
        [
            _build_normaliser(step)
            for step in _steps(config["normalizer"], "normalizers")
        ],
        regex.compile(
            _get_word_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        ),
        tokenizers.Tokenizer.from_str(json.dumps(config | overrides)),
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _raise_if_unsupported(is_present: object, feature: str) -> None:
    if is_present:
        raise UnusableDataError(
            f"the tokenizer file uses {feature}, which is not supported"
        )


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.sub, pattern, content.replace("\\", r"\\"), concurrent=False
            )
    _raise_if_unsupported(step["type"] != "Lowercase", f"the normalizer {step}")
    # ``tokenizers`` lowercases each character separately, so a capital sigma never takes the word-final form.
    return lambda text: text.replace("Σ", "σ").lower()


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise UnusableDataError(
        f"the tokenizer file uses the pre-tokenizer {steps}, which is not supported"
    )


def _depends_on_unicode_version(char: str) -> bool:
    """Return whether ``char`` is unassigned, or is a letter, mark or number whose category differs in Unicode 3.2."""
    category = unicodedata.category(char)
    return category == "Cn" or (
        category[0] in "LMN" and category != unicodedata.ucd_3_2_0.category(char)
    )
