"""Tests for greedy string tiling against a brute-force reference, and for benchmark leak detection."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from feedworks.llm.decontamination import (
    TilingConfig,
    contamination_report,
    decontaminate,
    find_leaks,
)
from feedworks.llm.tiling import Tile, greedy_string_tiling
from feedworks.runtime import create_local_df
from tests.brute_force import table
from tests.comparing import assert_rows_equal, records
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)

TOKEN_LISTS = st.lists(st.integers(-1, 1), max_size=45)


def brute_force_tiles(item: list, text: list, min_match: int) -> list[Tile]:
    item, text, tiles = (
        [str(token) for token in item],
        [str(token) for token in text],
        [],
    )
    while item and text:
        matches = (
            Tile(i, j, len(commonprefix([item[i:], text[j:]])))
            for i in range(len(item))
            for j in range(len(text))
        )
        i, j, length = longest = max(matches, key=lambda match: match.length)
        if length < min_match:
            break
        tiles.append(longest)
        item[i : i + length], text[j : j + length] = ["<"] * length, [">"] * length
    return tiles


def items(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 20))
@settings(deadline=None, max_examples=300)
def test_running_karp_rabin_tiling_matches_brute_force(item, text, min_match):
    text = [*text, *item[5:], *item[:25]]
    assert greedy_string_tiling(item, text, min_match) == brute_force_tiles(
        item, text, min_match
    )


@pytest.mark.parametrize("stock_phrase_items", [2, 16])
def test_seed_filtering_preserves_all_tiles(spark, stock_phrase_items):
    rng = random.Random(2)
    item_tokens = [rng.choices("abcd", k=rng.randrange(3, 25)) for _ in range(8)]
    doc_tokens = [rng.choices("abcd", k=rng.randrange(50)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(doc_tokens):
        for item_id, item in enumerate(item_tokens):
            tiles = brute_force_tiles(item, text, 3)
            if (coverage := sum(tile.length for tile in tiles) / len(item)) >= 0.4:
                expected.append(
                    (doc_id, item_id, [tile._asdict() for tile in tiles], coverage)
                )
    docs = create_documents_df(spark, enumerate(map(" ".join, doc_tokens)))
    benchmark = map(" ".join, item_tokens)
    config = TilingConfig(3, 0.4, stock_phrase_items=stock_phrase_items)
    leaks = find_leaks(docs, items(spark, benchmark), config)
    assert len(expected) > 50
    assert_rows_equal(leaks.select("doc_id", "item_id", "tiles", "coverage"), expected)


def test_flags_reordered_and_reformatted_passages_but_not_short_overlaps(spark):
    item = words_of(generate_text("item", 40))
    long_item = words_of(generate_text("long item", 400))
    shuffled = [
        word
        for start in (32, 8, 24, 0, 16)
        for word in [*item[start : start + 8], "zz"]
    ]
    passages = [
        item,
        shuffled,
        [f"{word.upper()}," for word in item],
        item[:20],
        long_item[:50],
    ]
    passages += [item[:19], item[:8] * 9, item[::-1], long_item[:49]]
    texts = [
        f"{generate_text(n, 80)} zz {' '.join(passage)} zz"
        for n, passage in enumerate(passages)
    ]
    benchmark = items(spark, map(" ".join, (item, long_item, item)))
    report = contamination_report(
        create_documents_df(spark, enumerate(texts)), benchmark
    )
    leaks = [(0, 1.0, 1), (0, 1.0, 5), (0, 1.0, 1), (0, 0.5, 1), (1, 0.125, 1)]
    outcomes = [(True, 1, *leak) for leak in leaks] + [(False, 0, None, 0.0, 0)] * 4
    assert_rows_equal(
        report, [(doc_id, *outcome) for doc_id, outcome in enumerate(outcomes)]
    )


def test_stock_phrase_adds_to_coverage_but_leaks_alone_only_if_it_dominates_item(spark):
    stock_phrase = "which of the following is true of"
    questions = [f"{stock_phrase} {generate_text(n, 12)}" for n in range(40)] + [
        f"{stock_phrase} it"
    ]
    docs = create_documents_df(spark, [(0, f"{stock_phrase} zz"), (1, questions[7])])
    leaks = find_leaks(docs, items(spark, questions)).select(
        "doc_id", "item_id", "coverage"
    )
    assert_rows_equal(leaks, [(0, 40, 7 / 8), (1, 7, 1.0), (1, 40, 7 / 8)])


def test_handles_edge_case_rows_and_items_and_empty_input(spark, odd_docs, no_docs):
    leaked_passages = [
        LONG_TEXT[-300:],
        generate_text("no id", 90),
        generate_text("repeated row", 90),
    ]
    benchmark = items(spark, [None, "", "?!", "it s", *leaked_passages])
    expected = [
        (i, any(passage in (text or "") for passage in leaked_passages))
        for i, text in EDGE_CASE_ROWS
    ]
    report = contamination_report(odd_docs, benchmark)
    assert_rows_equal(report.select("doc_id", "contaminated"), expected)

    clean_df = decontaminate(odd_docs, benchmark)
    assert clean_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "row_key"),
        [(i, "mine") for i, has_leak in expected if not has_leak],
    )
    assert decontaminate(odd_docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert contamination_report(no_docs, benchmark).isEmpty()
