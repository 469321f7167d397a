"""Minimizer-based suffix sampling for exact detection of duplicate windows.

A window is any substring of ``length`` bytes. Each window selects an anchor position based only on
its content, so equal windows select the same offset. Adjacent windows usually share an anchor, and
only the suffixes at anchors are sorted. Two windows are equal if and only if the common prefix of
their anchors' suffixes and the common suffix of their left contexts together cover the window.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from feedworks.llm.sorted_runs import common_prefix

_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# (anchor, suffix up to the end of its last window, left context from the start of its first window).
# The suffix is prefixed with a split level byte: the number of times its windows were halved, usually 0.
SuffixSample = tuple[int, bytes, bytes]


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for windows of ``length`` bytes.

    Suffixes can only represent equal windows if they share a ``key``, so each key must be merged by
    a single task. Keys shared by many distinct suffixes, such as those around a boilerplate line,
    cause skew and should be listed in ``hot_keys``. Their windows are then split between two anchors
    with longer keys that include more of the surrounding text. This affects only partitioning, not
    which windows match.
    """

    length: int
    hot_keys: frozenset[bytes] = frozenset()

    @cached_property
    def _reaches(self) -> list[int]:
        """Number of leading window positions that may hold the anchor, by split level."""
        reaches = [self.length - self.length // 8]
        while reaches[-1] > 1:
            reaches.append((reaches[-1] + 1) // 2)
        return reaches

    @cached_property
    def key_sizes(self) -> list[int]:
        """Key size by split level: the level byte plus the suffix bytes within all its windows."""
        return [2 + self.length - reach for reach in self._reaches]

    def key(self, suffix: bytes) -> bytes:
        return suffix[: self.key_sizes[suffix[0]]]

    def samples(self, text: bytes) -> Iterator[SuffixSample]:
        """Yield samples that together represent each window of ``text`` exactly once."""
        length, key_size = self.length, self.key_sizes[0]
        for anchor, first_window, last_window in self._anchors(text):
            sample = (
                anchor,
                b"\0" + text[anchor : last_window + length],
                text[first_window:anchor],
            )
            if sample[1][:key_size] in self.hot_keys:
                yield from self._cooled(sample)
            else:
                yield sample

    def can_halve(self, suffix: bytes) -> bool:
        return suffix[0] + 1 < len(self._reaches)

    def halves(self, sample: SuffixSample) -> Iterator[SuffixSample]:
        """Split a sample: windows starting near the anchor keep it, the rest get an earlier one."""
        anchor, suffix, left_context = sample
        level = bytes([suffix[0] + 1])
        reach = self._reaches[suffix[0] + 1]
        text = left_context + suffix[1:]
        split_pos = len(left_context) - reach
        if len(text) - self.length > split_pos:
            yield anchor, level + suffix[1:], left_context[max(split_pos + 1, 0) :]
        if split_pos >= 0:
            yield anchor - reach, level + text[
                split_pos : split_pos + self.length
            ], text[:split_pos]

    def _cooled(self, sample: SuffixSample) -> Iterator[SuffixSample]:
        for half in self.halves(sample):
            if self.key(half[1]) in self.hot_keys:
                yield from self._cooled(half)
            else:
                yield half

    def _anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each anchor with the start offsets of its first and last window.

        A window's anchor is its minimizer: the leftmost candidate position with the lowest n-gram hash.
        """
        reach = self._reaches[0]
        ngram_size = max(size for size in (1, 2, 4, 8) if size < self.key_sizes[0])
        num_windows = len(text) - self.length + 1
        for start in range(0, num_windows, _WINDOWS_PER_BATCH):
            batch_size = min(_WINDOWS_PER_BATCH, num_windows - start)
            ngrams = np.ndarray(
                batch_size + reach - 1, f"<u{ngram_size}", text, start, (1,)
            )
            positions = np.arange(start, start + len(ngrams), dtype=np.uint64)
            minimizers = (ngrams * _HASH_MULTIPLIER) & ~_POSITION_MASK | positions
            covered = 1
            while covered < reach:
                step = min(covered, reach - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            last_indices = [
                *np.flatnonzero(minimizers[1:] != minimizers[:-1]).tolist(),
                batch_size - 1,
            ]
            first_window = start
            for anchor, last_index in zip(
                (minimizers[last_indices] & _POSITION_MASK).tolist(), last_indices
            ):
                yield anchor, first_window, start + last_index
                first_window = start + last_index + 1


def find_duplicate_extents(
    left_contexts: Sequence[bytes], lcps: Sequence[int], min_length: int
) -> dict[int, tuple[int, int]]:
    """Map suffix indices in a key group to how far duplicates extend left and right of the anchor.

    The suffixes must be sorted, with ``lcps[i]`` the longest common prefix (LCP) length of suffixes
    ``i - 1`` and ``i``. Adjacent ranges are merged in descending LCP order, and each is kept sorted
    by its reversed ``left_contexts``. An anchor's best match at that LCP is then adjacent to it,
    which avoids an all-pairs comparison and keeps the running time close to linear.
    """
    ranges = [[(context[::-1], index)] for index, context in enumerate(left_contexts)]
    range_starts = list(range(len(left_contexts)))
    extents = {}
    for boundary in sorted(
        range(1, len(left_contexts)), key=lcps.__getitem__, reverse=True
    ):
        right_extent = lcps[boundary]
        start = range_starts[boundary - 1]
        smaller, merged = sorted((ranges[start], ranges[boundary]), key=len)
        for entry in smaller:
            insert_pos = bisect_left(merged, entry)
            for neighbour in merged[max(insert_pos - 1, 0) : insert_pos + 1]:
                left_extent = common_prefix(entry[0], neighbour[0])
                if left_extent + right_extent >= min_length:
                    for index in (entry[1], neighbour[1]):
                        best_left, best_right = extents.get(
                            index, (left_extent, right_extent)
                        )
                        extents[index] = max(left_extent, best_left), best_right
            merged.insert(insert_pos, entry)
        ranges[start], range_starts[start + len(merged) - 1] = merged, start
    return extents
