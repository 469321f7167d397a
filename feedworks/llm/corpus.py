"""Helpers for reading document tables, computing row keys and joining results back by key."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from feedworks.runtime import materialize, materialize_with_count

KEY_BYTES = 16
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column_name).cast("string"), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def digest(content: Column) -> Column:
    """Return the first ``KEY_BYTES`` bytes of the SHA-256 hash; collision risk is negligible."""
    # Keep this non-nullable, or a join would hash every text a second time to filter out nulls.
    return coalesce(substring(unhex(sha2(content, 256)), 1, KEY_BYTES), lit(b""))


def row_key() -> Column:
    """Return a hash key computed from a row's ID and text.

    The key is never null and is evenly distributed, even with null IDs, duplicate IDs or duplicate
    texts. Rows share a key only if both their ID and text match.
    """
    doc_id = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return digest(concat(doc_id, lit(":"), text_or_empty()))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs_df.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows with distinct keys, by lowest key hash.

    Prefilters to about twice the sample size, because a plain top-k would send ``sample_size``
    rows from every task to a single task.
    """
    fraction = 2 * (sample_size + 16) / max(df.count(), 1)
    candidates_df = df.where(
        xxhash64(key) / 2.0**64 + 0.5 <= fraction
    ).dropDuplicates([key])
    return candidates_df.orderBy(xxhash64(key)).limit(sample_size)


def prepare_join_side(keys: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns for a join with the documents.

    Broadcasts it if it has at most ``MAX_BROADCAST_ROWS`` rows, to avoid shuffling the texts.
    Larger inputs use a shuffle join.
    """
    materialized_df, row_count = materialize_with_count(keys)
    return (
        broadcast(materialized_df)
        if row_count <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def anti_join_by_row_key(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in the single-column DataFrame ``keys``."""
    return _filter_rows(docs_df, keys, "anti")


def semi_join_by_row_key(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep only the documents whose ``row_key`` is in the single-column DataFrame ``keys``."""
    return _filter_rows(docs_df, keys, "semi")


def join_document_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, left-joined to ``results_df`` on ``row_key``."""
    ids_df = select_id_and_text(docs_df).select("doc_id", row_key().alias("row_key"))
    return ids_df.join(materialize(results_df), "row_key", "left").drop("row_key")


def _filter_rows(docs_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_key = temp_column_name("row_key")
    return (
        docs_df.withColumn(join_key, row_key())
        .join(prepare_join_side(keys.toDF(join_key)), join_key, how)
        .drop(join_key)
    )
