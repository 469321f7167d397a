"""Schema matching: match a new vendor's columns to known columns by their values.

Inputs are cells in long format: rows of ``column_name`` and a non-null string ``value``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, sqrt, xxhash64

from feedworks.functions.text import clean_text, pattern_outline, value_pattern
from feedworks.runtime import materialize


def format_features(pattern: Column) -> list[Column]:
    """Return a value's format features: its exact pattern, then that pattern's outline."""
    return [pattern, pattern_outline(pattern)]


def score_column_similarity(
    new_cells_df: DataFrame, known_cells_df: DataFrame
) -> DataFrame:
    """Score each ``vendor_column`` of each new ``source_name`` against each ``known_column``.

    ``similarity`` ranges from 0 to 1. It is the overlap (Bhattacharyya coefficient) of the columns'
    distributions of patterns, outlines and cleaned values, weighted equally. Formats distinguish a
    phone number from a date, and shared values distinguish codes that have the same format.
    """
    new_counts_df = _count_features(
        new_cells_df, ["source_name", "column_name"]
    ).withColumnsRenamed({"column_name": "vendor_column", "count": "new"})
    known_counts_df = _count_features(
        known_cells_df, ["column_name"]
    ).withColumnsRenamed({"column_name": "known_column", "count": "known"})
    # Features are unique per column, so each join key yields at most one row per column pair.
    overlap_df = (
        new_counts_df.join(known_counts_df, ["kind", "feature"])
        .groupBy("source_name", "vendor_column", "known_column")
        .agg(F.sum(sqrt("new") * sqrt("known")).alias("overlap"))
    )
    new_totals_df = new_counts_df.groupBy("source_name", "vendor_column").agg(
        F.sum("new").alias("new")
    )
    known_totals_df = known_counts_df.groupBy("known_column").agg(
        F.sum("known").alias("known")
    )
    similarity = col("overlap") / (sqrt("new") * sqrt("known"))
    return (
        overlap_df.join(new_totals_df, ["source_name", "vendor_column"])
        .join(known_totals_df, "known_column")
        .select(
            "source_name",
            "vendor_column",
            "known_column",
            similarity.alias("similarity"),
        )
    )


def _count_features(cells_df: DataFrame, id_columns: list[str]) -> DataFrame:
    value = col("value")
    features = posexplode(
        array(*format_features(value_pattern(value)), clean_text(value))
    )
    value_counts_df = cells_df.groupBy(*id_columns, "value").count()
    return materialize(
        value_counts_df.select(*id_columns, "count", features.alias("kind", "feature"))
        .groupBy(*id_columns, "kind", xxhash64("feature").alias("feature"))
        .agg(F.sum("count").alias("count"))
    )
