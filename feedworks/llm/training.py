"""Shared helpers for document classifiers: held-out folds, bounded training samples and scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, octet_length

from feedworks.llm.batches import iter_text_slices
from feedworks.llm.corpus import (
    sample_by_hash,
    select_id_and_text,
    prepare_join_side,
    row_key,
    text_or_empty,
)
from feedworks.runtime import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids are not in any fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Normalize a two-column DataFrame of ids and binary labels to ``doc_id`` and ``label``.

    Labels other than 0 or 1 are dropped. Conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.toDF("doc_id", "label").where(
        col("label").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Return a deterministic labelled sample with ``row_key``, ``doc_id``, ``text`` and ``label``.

    The sample holds at most ``max_rows`` untruncated texts totalling at most ``max_bytes``; texts
    larger than a tenth of ``max_bytes`` are excluded. Labels go through ``clean_labels``. Rows are
    deduplicated by id and text, and null ids are treated as unlabelled.
    """
    keyed_docs = select_id_and_text(docs).withColumn("row_key", row_key())
    doc_sizes = keyed_docs.select(
        "doc_id", "row_key", octet_length("text").alias("size")
    )
    if max_bytes:
        doc_sizes = doc_sizes.where(col("size") <= max_bytes // 10)
    labelled = materialize(doc_sizes.distinct().join(clean_labels(labels), "doc_id"))
    sample = sample_by_hash(labelled, "row_key", max_rows)
    if max_bytes:
        # The unpartitioned window is safe because it only covers the sampled rows.
        cumulative_bytes = F.sum("size").over(Window.orderBy("row_key"))
        sample = sample.withColumn("so_far", cumulative_bytes).where(
            col("so_far") <= max_bytes
        )
    sampled_docs = keyed_docs.join(
        prepare_join_side(sample.select("row_key", "label")), "row_key"
    )
    return sampled_docs.dropDuplicates(["row_key"])


def score_in_batches(score_fn: Callable[[list[str]], np.ndarray]) -> Column:
    """Return a column that applies ``score_fn`` to the untruncated texts in small batches."""

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(score_fn, iter_text_slices(texts))])
        )

    return arrow_udf(score_texts, "double")(text_or_empty())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1: finite for a single class, and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
