"""Tests that word and n-gram hashes depend only on the words, not on position, batch or case."""

from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm.hashing import ngram_hashes, word_hashes
from tests.llm.documents import LONG_TEXT, words_of


def assert_one_to_one(values: list, hashes: list) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(st.lists(st.text("aAé1 _.😀\n", max_size=30), min_size=1), st.integers(1, 4))
@settings(deadline=None)
def test_ngrams_map_one_to_one_to_hashes(texts, n):
    ngrams_per_text = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
        for words in map(words_of, texts)
    ]
    hashes = ngram_hashes(word_hashes(texts), n)
    assert hashes.counts().tolist() == list(map(len, ngrams_per_text))
    assert_one_to_one(
        [ngram for ngrams in ngrams_per_text for ngram in ngrams],
        hashes.values.tolist(),
    )


def test_long_text_is_split_only_at_word_boundaries():
    assert_one_to_one(words_of(LONG_TEXT), word_hashes([LONG_TEXT]).values.tolist())


def test_combining_vowel_signs_do_not_split_words():
    assert_one_to_one(["किताब", "कुतुब"], word_hashes(["किताब कुतुब"]).values.tolist())
