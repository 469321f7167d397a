"""Greedy string tiling of two token sequences using running Karp-Rabin matching.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching".
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE = 0x5BD1E9955BD1E995
_MODULUS = (1 << 61) - 1
_INITIAL_SEARCH_LENGTH = 16

# None represents a token that is unmatchable or already marked by a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``item_start`` in a test item and ``text_start`` in a text."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest run of unmarked tokens common to both sequences.

    Stops when no match of at least ``min_match`` tokens remains. Ties are broken by the earliest
    position in the item, then in the text. Tiles need not be in the same order in both sequences.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(_find_maximal_matches(item, text, search_length))
        while heap:
            negative_length, item_start, text_start = heapq.heappop(heap)
            match = Tile(item_start, text_start, -negative_length)
            for part in _split_unmarked_tiles(match, item, text):
                if part == match:
                    tiles.append(match)
                    item[item_start : item_start + match.length] = [None] * match.length
                    text[text_start : text_start + match.length] = [None] * match.length
                elif part.length >= search_length:
                    heapq.heappush(
                        heap, (-part.length, part.item_start, part.text_start)
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: Tokens, text: Tokens, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) for maximal matches of ``search_length`` or more tokens."""
    starts_by_hash = defaultdict(list)
    for start, fingerprint in _rolling_hashes(item, search_length):
        starts_by_hash[fingerprint].append(start)

    def tokens_match(item_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and item[item_pos] is not None
            and item[item_pos] == text[text_pos]
        )

    for text_start, fingerprint in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(fingerprint, ()):
            if not tokens_match(item_start - 1, text_start - 1):
                length = 0
                while tokens_match(item_start + length, text_start + length):
                    length += 1
                if length >= search_length:
                    yield -length, item_start, text_start


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and rolling hash of every window of ``length`` unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    fingerprint = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_term = tokens[i - length] * base_power if run_length > length else 0
        fingerprint = (fingerprint * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= length:
            yield i - length + 1, fingerprint


def _split_unmarked_tiles(match: Tile, item: Tokens, text: Tokens) -> list[Tile]:
    """Return the parts of a match that are still unmarked in both sequences."""

    def is_unmarked(offset: int) -> bool:
        return None not in (
            item[match.item_start + offset],
            text[match.text_start + offset],
        )

    runs = (
        list(offsets)
        for unmarked, offsets in groupby(range(match.length), is_unmarked)
        if unmarked
    )
    return [
        Tile(match.item_start + run[0], match.text_start + run[0], len(run))
        for run in runs
    ]
