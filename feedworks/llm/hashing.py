"""Vectorized Karp-Rabin hashing of words and word n-grams for batches of texts, using NumPy."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_POLYNOMIAL_BASE = 0x9E3779B97F4A7C15
_SEGMENT_CHARS = 1 << 19
_WORD_SEPARATOR_PATTERN = re.compile(r"[\s,.;，。]")


class RaggedArray(NamedTuple):
    """Flattened per-text values, where text ``i`` maps to ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of values per text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``values[start:end]`` in constant time using polynomial prefix sums."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _POLYNOMIAL_BASE, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[size - starts] * np.uint64(
        pow(_POLYNOMIAL_BASE, -size, 1 << 64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def map_characters(text: str, map_fn: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """Map each character of ``text`` to a value, calling ``map_fn`` once on the distinct characters."""
    code_points = np.frombuffer(
        text.encode("utf-32-le", "surrogatepass"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    values = map_fn(list(map(chr, distinct_code_points.tolist())))
    lookup_table = np.zeros(len(counts), values.dtype)
    lookup_table[distinct_code_points] = values
    return lookup_table.take(code_points)


def word_hashes(texts: Sequence[str], max_chars: int | None = None) -> RaggedArray:
    """Hash each word, optionally truncated to its first ``max_chars`` characters.

    A word is a case-insensitive run of letters, combining marks and digits.
    """
    hashes = [np.empty(0, np.uint64)]
    word_starts = [np.empty(0, np.intp)]
    for offset, segment in _iter_segments(" ".join(texts)):
        char_hashes = map_characters(segment, _hash_characters)
        boundaries = np.flatnonzero(
            np.diff(char_hashes != 0, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        if max_chars:
            ends = np.minimum(ends, starts + max_chars)
        hashes.append(range_hashes(char_hashes, starts, ends))
        word_starts.append(starts + offset)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return RaggedArray(
        np.concatenate(hashes),
        np.searchsorted(np.concatenate(word_starts), text_starts),
    )


def ngram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each word n-gram. A text with fewer than ``n`` words gets one hash of all its words."""
    counts = np.maximum(words.counts() - n + 1, 1)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    ends = np.minimum(starts + n, np.repeat(words.offsets[1:], counts))
    return RaggedArray(range_hashes(words.values, starts, ends), offsets)


def _hash_characters(characters: list[str]) -> np.ndarray:
    """Return a case-insensitive hash for each word character and zero for any other character."""
    is_word_char = [unicodedata.category(char)[0] in "LMN" for char in characters]
    code_points = np.array([ord(char.lower()[0]) for char in characters], np.uint64)
    return mix64(code_points * is_word_char)


def _iter_segments(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, segment)`` pairs split at word boundaries, to limit array sizes on long texts."""
    start = 0
    while start < len(text):
        separator = _WORD_SEPARATOR_PATTERN.search(text, start + _SEGMENT_CHARS)
        end = separator.start() if separator else len(text)
        yield start, text[start:end]
        start = end
