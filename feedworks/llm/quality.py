"""Document quality scoring with an additive model over dictionary-free text features.

Executors extract features from a bounded sample of labelled texts, and only numeric values are
collected to the driver to fit the model. Scoring is a single pass without a shuffle.
"""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedworks.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from feedworks.llm.batches import to_list_array, iter_text_slices
from feedworks.llm.hashing import RaggedArray, map_characters, ngram_hashes, word_hashes
from feedworks.llm.training import sample_labelled_documents, score_in_batches

FEATURES = (
    "log_characters",
    "characters_per_word",
    "upper_case_share",
    "digit_share",
    "space_share",
    "sentence_end_share",
    "pause_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_word_pair_share",
    "top_word_pair_share",
    "distinct_five_word_share",
    "log_words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
_CharClass = IntEnum(
    "_Kind", "LETTER UPPER DIGIT SPACE SENTENCE_END PAUSE SYMBOL", start=0
)
_SENTENCE_ENDS = tuple(".!?…。！？")
_PAUSE_PUNCTUATION = tuple(",;:'\"()-–—‘’“”«»，、")
_CHARS_PER_BATCH = 1 << 19
_TEXT_INDEX_SHIFT = 40


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    max_rows: int = 30_000,
) -> AdditiveModel:
    """Fit a quality model on at most ``max_rows`` texts from ``sample_labelled_documents``.

    Model terms refer to ``FEATURES`` by index. Without labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.concatenate(list(map(text_features, iter_text_slices(texts))))
        )

    features = arrow_udf(extract_features, "array<double>")("text").alias("features")
    sample_df = sample_labelled_documents(docs, labels, max_rows)
    feature_table = (
        sample_df.select("row_key", "label", features).toArrow().sort_by("row_key")
    )
    feature_matrix = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, feature_table["label"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1 to ``docs``, replacing any existing column of that name.

    The score depends only on the text, which is never truncated, so identical texts get identical
    scores. Null text is scored as empty. All rows are preserved regardless of id. Empty input
    returns an empty DataFrame.
    """
    score = score_in_batches(lambda texts: model.probabilities(text_features(texts)))
    return docs.withColumn("score", score)


def text_features(texts: Sequence[str]) -> np.ndarray:
    """Compute ``FEATURES`` for each of one or more texts. Values are finite even for empty text."""
    words = word_hashes(texts)
    class_counts = _count_char_classes(texts)
    char_count = class_counts.sum(axis=1)
    word_count = np.maximum(words.counts(), 1)
    class_ratios = class_counts / np.maximum(char_count, 1)[:, None]
    line_count, distinct_line_count, terminated_line_count = np.array(
        list(map(_count_lines, texts))
    ).T
    line_count = np.maximum(line_count, 1)
    return np.column_stack(
        [
            np.log1p(char_count),
            class_counts[:, : _CharClass.SPACE].sum(axis=1) / word_count,
            class_ratios[:, _CharClass.UPPER :],
            *_ngram_repetition_ratios(ngram_hashes(words, 1)),
            *_ngram_repetition_ratios(ngram_hashes(words, 2)),
            _ngram_repetition_ratios(ngram_hashes(words, 5))[0],
            np.log(word_count / line_count),
            distinct_line_count / line_count,
            terminated_line_count / line_count,
        ]
    )


def _classify_char(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return _CharClass.UPPER if character.isupper() else _CharClass.LETTER
    if character.isalnum():
        return _CharClass.DIGIT
    if character.isspace():
        return _CharClass.SPACE
    if character in _SENTENCE_ENDS:
        return _CharClass.SENTENCE_END
    return _CharClass.PAUSE if character in _PAUSE_PUNCTUATION else _CharClass.SYMBOL


def _count_char_classes(texts: Sequence[str]) -> np.ndarray:
    """Count the characters of each class in each text."""
    joined_text = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    bin_offsets = np.arange(len(texts)) * len(_CharClass)
    counts = np.zeros(len(texts) * len(_CharClass), np.int64)
    for start in range(0, len(joined_text), _CHARS_PER_BATCH):
        chunk = joined_text[start : start + _CHARS_PER_BATCH]
        classes = map_characters(
            chunk, lambda chars: np.fromiter(map(_classify_char, chars), np.uint8)
        )
        bins = (
            np.repeat(
                bin_offsets, np.diff(text_offsets.clip(start, start + len(chunk)))
            )
            + classes
        )
        counts += np.bincount(bins, minlength=len(counts))
    return counts.reshape(len(texts), -1)


def _ngram_repetition_ratios(ngrams: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ratio and the relative frequency of its top n-gram."""
    text_indices = ngrams.owners().astype(np.uint64)
    sorted_keys = np.sort(
        text_indices << _TEXT_INDEX_SHIFT | ngrams.values >> (64 - _TEXT_INDEX_SHIFT)
    )
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    run_offsets = np.searchsorted(run_starts, ngrams.offsets)
    max_counts = np.maximum.reduceat(
        np.diff(run_starts, append=len(sorted_keys)), run_offsets[:-1]
    )
    return np.diff(run_offsets) / ngrams.counts(), max_counts / ngrams.counts()


def _count_lines(text: str) -> tuple[int, int, int]:
    """Count non-blank lines: total, distinct, and ending in terminal punctuation."""
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    return (
        len(lines),
        len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )
