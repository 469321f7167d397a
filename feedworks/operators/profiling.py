"""Profile raw columns to help write mappings and choose keys.

Values are partially aggregated before the shuffle, so a heavily skewed value costs no more than any
other.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    length,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from feedworks.functions.names import column, quoted
from feedworks.functions.text import value_pattern
from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize

# 2^14 registers per sketch give a standard error of about 0.8 percent.
_SKETCH_PRECISION = 14
_TASKS_PER_MERGE = 1000


def cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and ``value``."""
    return df.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "value"
    )


def count_values(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    *,
    scan_each: bool = False
) -> DataFrame:
    """Count the ``rows`` with each ``value``, including null, per group and ``column_name``.

    A task holds the distinct values of every column it reads. ``scan_each`` scans each column
    separately, so a task holds at most one value per row. This suits wide columnar tables, where
    only ``group_cols`` are read more than once.
    """
    column_batches = [[name] for name in columns] if scan_each else [columns]
    cells_df = reduce(
        DataFrame.union, (cells(df, group_cols, batch) for batch in column_batches)
    )
    return cells_df.groupBy(*group_cols, "column_name", "value").agg(
        count("*").alias("rows")
    )


def count_rows_where(condition: Column) -> Column:
    """Sum the ``rows`` column of pre-aggregated counts where ``condition`` is true."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return row, null, blank and exact distinct counts and min/max length per group and string column."""
    return (
        count_values(df, [group_col], columns, scan_each=True)
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count_rows_where(trim("value") == "").alias("blank_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and exact ``distinct_count`` per column of any type."""
    column_stats = [
        struct(
            count("*").alias("row_count"),
            count_if(column(name).isNull()).alias("null_count"),
            count_distinct(column(name)).alias("distinct_count"),
        ).alias(name)
        for name in df.columns
    ]
    return cells(df.agg(*column_stats), [], df.columns).select("column_name", "value.*")


def profile_formats(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return each format ``pattern`` per group and column, with its share and smallest example."""
    group_keys = [group_col, "column_name"]
    patterns_df = materialize(
        cells(df, [group_col], columns)
        .dropna(subset="value")
        .groupBy(value_pattern(col("value")).alias("pattern"), *group_keys)
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )
    totals_df = patterns_df.groupBy(group_keys).agg(F.sum("row_count").alias("total"))
    share = col("row_count") / col("total")
    return lookup_join(patterns_df, totals_df, group_keys).select(
        *group_keys, "pattern", "row_count", share.alias("share"), "example"
    )


def profile_candidate_keys(
    df: DataFrame, group_col: str, candidates: Sequence[str]
) -> DataFrame:
    """Report, per group, the effect of deduplicating on each non-empty subset of ``candidates``.

    Each subset is aggregated separately from a materialized copy of the columns. A task therefore
    holds at most one key per row, whereas grouping sets would need one per row and subset.
    """
    key_sets = [
        key_cols
        for size in range(len(candidates))
        for key_cols in combinations(candidates, size + 1)
    ]
    materialized_df = materialize(df.select(*dict.fromkeys([group_col, *candidates])))

    def count_rows_per_key(key_cols: Sequence[str]) -> DataFrame:
        counts_df = materialized_df.groupBy(*dict.fromkeys([group_col, *key_cols])).agg(
            count("*").alias("rows")
        )
        label = lit(",".join(key_cols))
        has_null = reduce(or_, map(isnull, key_cols))
        return counts_df.select(
            group_col, label.alias("key_columns"), "rows", has_null.alias("has_null")
        )

    key_counts_df = reduce(DataFrame.union, map(count_rows_per_key, key_sets))
    return key_counts_df.groupBy(group_col, "key_columns").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("key_count"),
        F.max("rows").alias("largest_group"),
        count_rows_where(col("has_null")).alias("null_key_rows"),
    )


def approx_cardinality(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per group and column, plus overall totals with a null ``group_col``.

    HyperLogLog sketches are built in one pass and merged in two stages, so that no single task has
    to merge a sketch from every partition of a large table.
    """

    def build_sketch_agg(name: str) -> Column:
        value = column(name)
        # Hash first, because the sketch supports few types and ignores empty strings.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION
        )
        return struct(count(value).alias("values"), sketch.alias("sketch")).alias(name)

    shard = floor(spark_partition_id() / _TASKS_PER_MERGE)
    shards_df = (
        df.withColumn("_shard", shard)
        .groupBy(group_col, "_shard")
        .agg(*map(build_sketch_agg, columns))
    )
    sketches_df = cells(shards_df, [group_col], columns)
    return sketches_df.groupingSets(
        [[group_col, "column_name"], ["column_name"]], group_col, "column_name"
    ).agg(
        F.sum("value.values").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("value.sketch")).alias("distinct_estimate"),
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Return ``value_count`` and the named quantiles per group, within 0.05 percent rank error."""
    estimates = percentile_approx(value_col, list(quantiles.values()), 2000)
    return df.groupBy(*group_cols).agg(
        count(value_col).alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values, including null, that make up at least ``min_share`` of a column.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second pass counts only those, so the long tail of rare values is never shuffled.
    """
    hashed_df = df.select([xxhash64(column(name)).alias(name) for name in columns])
    candidate_hashes = set().union(
        *hashed_df.freqItems(list(columns), min_share / 2).first()
    )
    candidate = when(xxhash64("value").isin(*candidate_hashes), struct("value"))
    counts_df = (
        cells(df, [], columns)
        .groupBy("column_name", candidate.alias("candidate"))
        .count()
    )
    totals_df = counts_df.withColumn(
        "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
    )
    is_frequent = col("count") / col("total_rows") >= min_share
    return totals_df.where(col("candidate").isNotNull() & is_frequent).selectExpr(
        "column_name",
        "candidate.value AS key_value",
        "count AS row_estimate",
        "total_rows",
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` random rows per stratum, adding ``sample_no`` and ``stratum_rows``.

    The sample depends only on ``seed`` and the unique ``id_col``, not on input order. Each task
    shuffles at most ``sample_size`` rows per stratum.
    """
    window = Window.partitionBy(*strata).orderBy(xxhash64(lit(seed), id_col), id_col)
    sampled_df = df.withColumn("sample_no", row_number().over(window)).where(
        col("sample_no") <= sample_size
    )
    return lookup_join(
        sampled_df, df.groupBy(*strata).agg(count("*").alias("stratum_rows")), strata
    )
