"""I-Match fingerprints, which stay the same when a document changes only a little.

Only terms of middling rarity count: common ones say nothing about a document, and the rarest are
typing errors and serial numbers. A document's distinct terms from that lexicon are sorted and
hashed. One changed term breaks that signature, so more are taken from random subsets of the
lexicon, some of which miss the change (Kołcz, Chowdhury and Alspector, "Improved Robustness of
Signature-Based Near-Replica Detection via Lexicon Randomization"). All of it is SQL expressions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    ln,
    lower,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedworks.llm.corpus import digest, temp_column_name, text_or_empty
from feedworks.llm.expressions import HashBuckets, let, words
from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize_with_count

MAX_BROADCAST_TERMS = 2_000_000
# The terms of between one document in 20 and one in 20,000.
IDF_BAND = (math.log(20), math.log(20_000))
# The share of the lexicon in each random subset. Large subsets are specific, and small ones outlast
# heavy edits, so that the share of equal signatures falls gradually as texts drift apart.
SUBSET_FRACTIONS = (
    (2 / 3,) * 3 + (1 / 4,) * 2 + (1 / 16,) * 6 + (1 / 64,) * 10 + (1 / 256,) * 10
)


@dataclass(frozen=True)
class Lexicon:
    """The hashes of the ``size`` terms that count, in the column ``term``."""

    terms: DataFrame
    size: int


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """The terms whose inverse document frequency, ln(rows / rows with the term), is in the band.

    Every row counts, also one that is empty or repeated. Each task sums its own counts first, so
    frequent words make no hot keys.
    """
    counts = (
        docs.select(explode(_hash_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    in_band = ln(docs.count() / col("count")).between(*idf_band)
    return Lexicon(*materialize_with_count(counts.where(in_band).select("term")))


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    shares: Sequence[float] = SUBSET_FRACTIONS,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """``docs`` with a ``fingerprint`` of each whole text, which replaces any column of that name.

    It lists the signature under the whole lexicon, and then one per subset, null where the text has
    no term of that subset. A text without any term of the lexicon is signed by its own content, and
    so resembles only its copies; null counts as empty. Every row stays, whatever its id.

    A lexicon within ``max_broadcast_terms`` goes to every task, and nothing is shuffled. A larger
    one is joined, with the same result.
    """
    text = text_or_empty()
    if lexicon.size > max_broadcast_terms:
        blob = temp_column_name("blob")
        kept = temp_column_name("terms")
        per_text = _join_lexicon_terms(docs, lexicon).toDF(blob, kept)
        joined = lookup_join(docs.withColumn(blob, digest(text)), per_text, [blob])
        fingerprint = _compute_signatures(coalesce(kept, array()), text, shares)
        return joined.withColumn("fingerprint", fingerprint).drop(blob, kept)

    def looked_up(bucket: Callable[[Column], Column]) -> Column:
        in_lexicon = F.filter(
            _hash_terms(text), lambda term: array_contains(bucket(term), term)
        )
        return _compute_signatures(in_lexicon, text, shares)

    table = HashBuckets.of(
        lexicon.terms, col("term"), col("term"), lexicon.size // 4 + 1
    )
    return table.with_column(docs, "fingerprint", looked_up)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of equal signatures among those that either fingerprint has."""
    agreements = zip_with(
        one, other, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return let(array_compact(agreements), lambda each: _count_true(each) / F.size(each))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """The signatures in hexadecimal, joined by colons."""
    return lower(array_join(transform(fingerprint, F.hex), ":", ""))


def _count_true(flags: Column) -> Column:
    return F.size(array_remove(flags, False))


def _hash_terms(text: Column) -> Column:
    return array_distinct(transform(words(text), lambda word: xxhash64(word)))


def _join_lexicon_terms(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The digest of each distinct text, and its terms from the lexicon."""
    text = text_or_empty()
    terms = docs.select(
        digest(text).alias("blob"), explode(_hash_terms(text)).alias("term")
    )
    return (
        terms.join(lexicon.terms, "term", "semi")
        .groupBy("blob")
        .agg(collect_set("term"))
    )


def _compute_signatures(kept: Column, text: Column, shares: Sequence[float]) -> Column:
    def signature(terms: Column) -> Column:
        return when(F.size(terms) > 0, xxhash64(terms))

    def subset(terms: Column, seed: int, share: float) -> Column:
        highest = int(share * 2**64) - 2**63 - 1
        return F.filter(terms, lambda term: xxhash64(term, lit(seed)) <= highest)

    def signatures(terms: Column) -> Column:
        of_subsets = (
            let(subset(terms, *each), signature) for each in enumerate(shares)
        )
        return array(coalesce(signature(terms), xxhash64(text)), *of_subsets)

    return let(sort_array(kept), signatures)
