"""Tests that sequence packing preserves every token, with minimal padding and balanced steps."""

import zlib
from collections import defaultdict
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pytest
from feedworks.llm.packing import PackingPlan
from tests.brute_force import table
from tests.comparing import records, rows
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df, generate_text

SMALL_PLAN = PackingPlan(tiers=(32, 64, 256), ranks=2, pool_bytes=60_000)
MAX_WORD_COUNTS = [11] * 8 + [23, 171]
ROWS = [
    (number, generate_text(number, 1 + number % MAX_WORD_COUNTS[number % 10]))
    for number in range(2000)
]


def group_contiguous_pieces(pieces: list[dict], key: str, offset_field: str) -> dict:
    """Group pieces by key and assert that each group's offsets are contiguous from zero."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=itemgetter(offset_field)):
        groups[piece[key]].append(piece)
    for group in groups.values():
        expected_offsets = accumulate(
            (piece["length"] for piece in group[:-1]), initial=0
        )
        assert [piece[offset_field] for piece in group] == list(expected_offsets)
    return groups


@pytest.mark.parametrize("tiers", [(), (64, 32), (48, 64), (0, 64)])
def test_tiers_must_be_ascending_divisors_of_longest_tier(tiers):
    with pytest.raises(ValueError, match="Tiers must"):
        PackingPlan(tiers)
