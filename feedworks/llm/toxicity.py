"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of labelled texts. Scoring is a single pass over the
documents with no shuffle. Scores depend only on the text; the ``lang`` column selects the threshold.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from feedworks.llm.batches import iter_text_slices
from feedworks.llm.expressions import nested_literal
from feedworks.llm.text_cnn import CnnConfig, TextCnn, train_cnn
from feedworks.llm.training import (
    sample_labelled_documents,
    score_in_batches,
    sigmoid,
    clean_labels,
)
from feedworks.runtime import collect_bounded

DEFAULT_THRESHOLD = 0.5
# Minimum calibration examples of each label required for a language to get its own threshold.
MIN_CALIBRATION_EXAMPLES = 10
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its per-language rejection thresholds."""

    network: TextCnn
    thresholds: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. Null is scored as empty text."""
        network = self.network
        return score_in_batches(
            lambda texts: sigmoid(network.logits(network.shape.encode(texts)))
        )

    def threshold(self) -> Column:
        """Return the threshold for ``lang``, or ``DEFAULT_THRESHOLD`` if null or uncalibrated."""
        lang_threshold = try_element_at(
            nested_literal(self.thresholds, "map<string, double>"), col("lang")
        )
        return coalesce(lang_threshold, lit(DEFAULT_THRESHOLD))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    shape: CnnConfig = CnnConfig(),
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Fit a model on a ``sample_labelled_documents`` sample capped at ``max_rows`` and ``max_bytes``.

    One fifth of the ids are held out for threshold calibration. All their labelled rows, sampled or
    not, are scored by a network trained without them. The final network is trained on the full
    sample. If there are no toxic examples, nothing is rejected.
    """
    is_holdout = xxhash64(col("doc_id").cast("long")) % _CALIBRATION_FOLDS == 0
    sample_df = sample_labelled_documents(docs, labels, max_rows, max_bytes).withColumn(
        "is_aside", is_holdout
    )
    encoded, sample = _collect_encoded_sample(sample_df, shape)
    is_toxic = sample["label"].to_numpy()
    train_indices = np.flatnonzero(~sample["is_aside"].to_numpy())

    calibration_model = ToxicityModel(
        train_cnn([encoded[i] for i in train_indices], is_toxic[train_indices], shape),
        {},
    )
    scored = docs.where(is_holdout).select(
        "doc_id", "lang", calibration_model.score().alias("score")
    )
    thresholds = calibrate_thresholds(scored.join(clean_labels(labels), "doc_id"))
    return ToxicityModel(train_cnn(encoded, is_toxic, shape), thresholds)


def _collect_encoded_sample(
    sample: DataFrame, config: CnnConfig
) -> tuple[list[np.ndarray], pa.Table]:
    """Collect the encoded texts and the other columns in ``row_key`` order, dropping the raw text.

    The encoded texts are views into one large buffer, which is released to the OS after training.
    Memory for thousands of small arrays would be retained for the lifetime of the process.
    """
    table = sample.toArrow()
    (padding,) = config.encode([""])
    max_words = table["text"].nbytes // 2 + len(table) * (len(padding) + 1)
    free_buffer = np.empty_like(padding, shape=(max_words, padding.shape[1]))
    encoded = []
    for text in (
        text
        for texts in iter_text_slices(table["text"])
        for text in config.encode(texts)
    ):
        view = free_buffer[: len(text)]
        free_buffer = free_buffer[len(text) :]
        view[...] = text
        encoded.append(view)
    order = pc.sort_indices(table["row_key"])
    return [encoded[i] for i in order.to_pylist()], table.drop_columns("text").take(
        order
    )


def calibrate_thresholds(examples: DataFrame) -> dict[str, float]:
    """Return the ``score`` threshold per ``lang``, in steps of 0.01, that maximizes F1 on ``label``.

    Ties go to the threshold nearest ``DEFAULT_THRESHOLD``, then to the lower one. Languages with
    fewer than ``MIN_CALIBRATION_EXAMPLES`` of either label are omitted.
    """
    percent = floor(100 * col("score")).alias("percent")
    counts = examples.dropna(subset="lang").groupBy("lang", "label", percent).count()
    is_toxic = col("label") == 1
    is_rejected = col("percent") >= col("cut")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = (
        counts.withColumn("cut", explode(sequence(lit(5), lit(95))))
        .groupBy("lang", "cut")
        .agg(
            try_divide(
                2 * count_where(is_toxic & is_rejected),
                count_where(is_toxic) + count_where(is_rejected),
            ),
            least(count_where(is_toxic), count_where(~is_toxic))
            >= MIN_CALIBRATION_EXAMPLES,
        )
        .toDF("lang", "cut", "f1", "has_enough")
    )
    sort_key = struct(-col("f1"), F.abs(col("cut") - 100 * DEFAULT_THRESHOLD), "cut")
    thresholds = (
        metrics.where("has_enough").groupBy("lang").agg(min_by("cut", sort_key) / 100)
    )
    return dict(collect_bounded(thresholds, "languages"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score``, ``threshold`` and ``rejected`` columns of ``docs``.

    A score equal to the threshold is rejected. All rows are kept regardless of id, and identical
    texts get identical scores. Texts are never truncated. Empty input produces empty output.
    """
    scored = docs.withColumns({"score": model.score(), "threshold": model.threshold()})
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not reject, with their columns unchanged."""
    return docs.where(model.score() < model.threshold())
