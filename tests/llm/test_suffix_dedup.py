"""Tests for substring deduplication against brute-force window counts, and for its suffix sort."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm import sorted_runs, suffix_dedup
from feedworks.llm.sorted_runs import decode_run, encode_run, merge_runs
from feedworks.llm.suffix_dedup import remove_duplicate_substrings
from feedworks.llm.suffix_sampling import SuffixSampler
from tests.brute_force import table
from tests.comparing import assert_rows_equal
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df, generate_text

BYTE_STRINGS = st.text("ab", max_size=40).map(str.encode)


def brute_force_remove_duplicates(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text: bytes):
        return (
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        )

    counts = Counter(window for _, text in texts for window in hash_windows(text))
    results = []
    for doc_id, text in texts:
        spans = []
        for offset in (
            i for i, window in enumerate(hash_windows(text)) if counts[window] > 1
        ):
            start = (
                spans.pop()["start"] if spans and spans[-1]["end"] >= offset else offset
            )
            spans.append({"start": start, "end": offset + length})
        deduplicated = bytearray(text)
        for span in reversed(spans):
            del deduplicated[span["start"] : span["end"]]
        results.append((doc_id, len(text), spans, bytes(deduplicated)))
    return results


def round_trip_runs(runs: list[list[bytes]]) -> list:
    return [
        decode_run(encode_run([(string, string[::-1]) for string in sorted(run)]))
        for run in runs
    ]


@given(st.lists(st.lists(BYTE_STRINGS), max_size=9))
@settings(deadline=None)
def test_merge_runs_yields_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    expected = [
        (len(commonprefix([a, b])), b, b[::-1])
        for a, b in pairwise([b"", *sorted_strings])
    ]
    assert list(merge_runs(round_trip_runs(runs))) == expected


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    strings = [b"x" * 300 + b"%04d" % number for number in range(800)]
    runs = round_trip_runs([strings[start::8] for start in range(8)])
    matched_lengths = []

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        matched_lengths.append(len(commonprefix([left, right])) - known_length)
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert [string for _, string, _ in merge_runs(runs)] == strings
    assert sum(matched_lengths) <= 7 * 300 + 4 * len(strings)


@given(st.text("abc", max_size=200).map(str.encode), st.integers(1, 70))
@settings(deadline=None)
def test_samples_cover_each_window_exactly_once_after_hot_key_splits(text, length):
    sampler = SuffixSampler(length)
    for _ in range(4):
        samples = list(sampler.samples(text))
        starts = []
        for anchor, suffix, left_context in samples:
            start = anchor - len(left_context)
            end = anchor + len(suffix) - 1
            assert left_context + suffix[1:] == text[start:end]
            starts += range(start, end - length + 1)
        assert sorted(starts) == list(range(len(text) - length + 1))
        new_hot_keys = {
            sampler.key(suffix)
            for _, suffix, _ in samples[::2]
            if sampler.can_halve(suffix)
        }
        sampler = SuffixSampler(length, sampler.hot_keys | new_hot_keys)


@pytest.mark.parametrize("length", [1, 13, 64])
def test_removal_matches_brute_force_on_overlapping_duplicates(spark, length):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, 2 * length))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)]
    rows = list(enumerate([*texts, "z" * (length + 1), "y" * length, "xw" * length]))
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, run_bytes=5000
    )
    assert_rows_equal(result, brute_force_remove_duplicates(rows, length))


def test_common_passage_does_not_skew_partitions_or_lose_matches(spark):
    passage = generate_text("boilerplate", 50)
    texts = [
        f"{generate_text(n % 700, 40)} {passage} {generate_text(-n % 650 - 1000, 40)}"
        for n in range(900)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    plan = suffix_dedup._build_sort_plan(
        docs.selectExpr("binary(text) AS text"), 400, run_bytes=20_000
    )
    samples = (
        sample for text in texts for sample in plan.sampler.samples(text.encode())
    )
    partition_sizes = Counter(plan.target(suffix) for _, suffix, _ in samples)
    assert (
        plan.sampler.hot_keys
        and max(partition_sizes.values()) < partition_sizes.total() / 15
    )
    assert_rows_equal(
        remove_duplicate_substrings(docs),
        brute_force_remove_duplicates(list(enumerate(texts)), 400),
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows_equal(
        remove_duplicate_substrings(odd_docs),
        brute_force_remove_duplicates(EDGE_CASE_ROWS, 400),
    )
    assert remove_duplicate_substrings(no_docs).isEmpty()
