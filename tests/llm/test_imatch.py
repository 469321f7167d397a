"""Tests that I-Match fingerprints ignore out-of-lexicon terms and lose similarity with other edits."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from feedworks.llm.imatch import (
    SUBSET_FRACTIONS,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from feedworks.runtime import create_local_df
from tests.comparing import assert_rows_equal, get_physical_plan, rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)

TEXTS = [f"the {generate_text(number, 150)} serial{number}" for number in range(200)]
IDF_RANGE = (math.log(5), math.log(150))
DOCUMENT_FREQUENCIES = Counter(word for text in TEXTS for word in set(words_of(text)))
WORDS_IN_IDF_RANGE = {
    word
    for word, n in DOCUMENT_FREQUENCIES.items()
    if IDF_RANGE[0] <= math.log(200 / n) <= IDF_RANGE[1]
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, enumerate(TEXTS)), IDF_RANGE)


def collect_fingerprints(spark, lexicon, texts) -> list[list]:
    fingerprinted_df = add_fingerprints(
        create_documents_df(spark, enumerate(texts)), lexicon
    )
    return [row.fingerprint for row in sorted(fingerprinted_df.collect())]


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark, lexicon):
    expected = create_local_df(spark, zip(WORDS_IN_IDF_RANGE), "word string").select(
        xxhash64("word")
    )
    assert rows(lexicon.terms) == rows(expected) and lexicon.size == len(
        WORDS_IN_IDF_RANGE
    )


def test_fingerprint_ignores_order_case_repeats_and_out_of_lexicon_terms(
    spark, lexicon
):
    terms = sorted(WORDS_IN_IDF_RANGE.intersection(words_of(TEXTS[0])))
    variant_text = "THE serial7 unheard " + ", ".join(terms * 2).upper()
    original, variant, truncated = collect_fingerprints(
        spark, lexicon, [TEXTS[0], variant_text, " ".join(terms[1:])]
    )
    assert original == variant and original[0] != truncated[0]
    assert sum(a == b for a, b in zip(original, truncated)) > len(original) * 0.7


def test_each_subset_covers_expected_fraction_of_lexicon(spark, lexicon):
    _, *subsets = zip(*collect_fingerprints(spark, lexicon, WORDS_IN_IDF_RANGE))
    fractions = [
        sum(signature is not None for signature in subset) / len(subset)
        for subset in subsets
    ]
    assert fractions == pytest.approx(SUBSET_FRACTIONS, abs=0.04)
    assert len(
        {tuple(signature is None for signature in subset) for subset in subsets}
    ) == len(subsets)


def test_similarity_decreases_as_more_text_is_replaced(spark, lexicon):
    def splice_texts(fraction: float) -> list[str]:
        return [
            a[: int(len(a) * fraction)] + b[int(len(b) * fraction) :]
            for a, b in pairwise(TEXTS)
        ]

    versions = [
        collect_fingerprints(spark, lexicon, splice_texts(fraction))
        for fraction in (1, 0.95, 0.6, 0)
    ]
    means = [
        create_local_df(
            spark, zip(versions[0], version), "a array<long>, b array<long>"
        )
        .agg(avg(fingerprint_similarity(col("a"), col("b"))))
        .first()[0]
        for version in versions
    ]
    assert 1 == means[0] > means[1] > 0.4 > means[2] > 0.05 > means[3]


def test_broadcast_and_joined_lexicons_agree_on_edge_case_rows(odd_docs, lexicon):
    broadcast_df = add_fingerprints(odd_docs, lexicon)
    joined_df = add_fingerprints(odd_docs, lexicon, max_broadcast_terms=0)
    assert broadcast_df.columns == odd_docs.columns
    assert_rows_equal(joined_df, rows(broadcast_df))
    distinct_texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert broadcast_df.select("fingerprint").distinct().count() == len(distinct_texts)


def test_plan_has_no_shuffle_python_udf_or_per_row_lexicon_copy(odd_docs, lexicon):
    plan = get_physical_plan(add_fingerprints(odd_docs.select("text"), lexicon))
    assert not re.search("Exchange|Python|Arrow| AS table_", plan)


def test_empty_input_yields_empty_lexicon_and_no_fingerprints(no_docs):
    lexicon = build_lexicon(no_docs)
    assert lexicon.size == 0 and add_fingerprints(no_docs, lexicon).isEmpty()
