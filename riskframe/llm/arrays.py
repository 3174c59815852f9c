"""Vectorised hashing and search utilities for batches of text stored as flat code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# The multipliers of the SplitMix64 finaliser, and its odd increment, which serves as the base of polynomial hashes.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


class FlatText:
    """A batch of texts as one code point array. Each text is newline-terminated so that no word spans two texts."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.offsets = segment_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return lookup_table.take(self.points)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. ``positions`` must be sorted in ascending order."""
        return segment_ids(np.diff(np.searchsorted(positions, self.offsets)))

    def words(self, chunk_length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each lowercased alphanumeric word, optionally split into chunks."""
        lowercased = self.mapped(
            lambda char: fold(char) if is_word_character(char) else 0, np.uint64
        )
        starts, ends = runs(lowercased != 0)
        if chunk_length:
            word_ids, chunk_indices = expand_segments(
                -(-(ends - starts) // chunk_length)
            )
            starts = starts[word_ids] + chunk_indices * chunk_length
            ends = np.minimum(ends[word_ids], starts + chunk_length)
        return SpanHasher(lowercased)(starts, ends), self.owners(starts)


class SpanHasher:
    """Polynomial rolling hash with O(1) cost per array span. Equal spans have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def fold(char: str) -> int:
    return ord(char.lower()[0])


def is_word_character(char: str) -> bool:
    """Check whether ``char`` is a letter, a digit or a combining mark."""
    return unicodedata.category(char)[0] in "LMN"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and group id of each sliding window of ``width`` values that lies within a single group."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[offset : offset + num_windows]
    within_group = (
        group_ids[:num_windows] == group_ids[width - 1 : width - 1 + num_windows]
    )
    return mix64(hashes[within_group]), group_ids[:num_windows][within_group]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def segment_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and index within that segment, given the lengths of consecutive segments."""
    ids = segment_ids(lengths)
    return ids, np.arange(len(ids)) - segment_offsets(lengths)[ids]


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending ``keys``, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(len(queries), np.intp)
    positions = np.searchsorted(keys, queries)
    return np.where(keys.take(positions, mode="clip") == queries, positions, len(keys))
