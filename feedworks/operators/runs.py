"""Compact, compare and upsert runs of silver data using the lineage columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from feedworks.operators.dedup import latest_per_key, hash_sort_prefix
from feedworks.operators.lineage import Run
from feedworks.runtime import materialize


def compact_runs(silver_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per source and key, with a ``copies`` count and ``first_seen`` time."""
    latest_df = latest_per_key(
        silver_df,
        [*keys, "source_name"],
        ["ingestion_timestamp", "run_id"],
        copies=count("*"),
        first_seen=F.min("ingestion_timestamp"),
    )
    return latest_df.select(*silver_df.columns, "copies", "first_seen")


def count_run_changes(
    silver_df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Count each run's added, removed, changed and unchanged keys since the source's previous run.

    A key appears at most once per run, so its window partition is bounded by the source's run count.
    """
    run_cols = ["source_name", "run_id"]
    key_cols = ["source_name", *keys]
    run_window = Window.partitionBy("source_name").orderBy("run_at", "run_id")
    runs_df = materialize(
        silver_df.groupBy(run_cols)
        .agg(F.max("ingestion_timestamp").alias("run_at"), count("*").alias("rows"))
        .withColumn("previous_run_id", lag("run_id").over(run_window))
        .withColumn("previous_rows", lag("rows", default=0).over(run_window))
    )
    key_window = Window.partitionBy(hash_sort_prefix(key_cols), *key_cols).orderBy(
        "run_at", "run_id"
    )
    compared_values = struct(*compare_cols)
    flagged_df = silver_df.join(runs_df, run_cols).select(
        *runs_df.columns,
        (lag("run_id").over(key_window) == col("previous_run_id")).alias("stayed"),
        equal_null(lag(compared_values).over(key_window), compared_values).alias(
            "same"
        ),
    )
    counts_df = flagged_df.groupBy(runs_df.columns).agg(
        count_if("stayed").alias("stayed"),
        expr("count_if(stayed AND same) AS unchanged"),
    )
    return counts_df.selectExpr(
        *run_cols,
        "run_at",
        "previous_run_id",
        "rows - stayed AS added",
        "previous_rows - stayed AS removed",
        "stayed - unchanged AS changed",
        "unchanged",
    )


def upsert(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], run: Run
) -> DataFrame:
    """Merge ``incoming_df`` into ``target_df`` by source and key, treating null keys as equal.

    Both inputs must have one row per source and key. Inserted and updated rows get the run's
    lineage, and all others keep their own. ``action`` is ``inserted``, ``updated``, ``unchanged``,
    or ``kept`` for target rows with no incoming match.
    """
    key_cols = [*keys, "source_name"]
    value_cols = [name for name in incoming_df.columns if name not in key_cols]
    # Structs compare null fields as equal, and distinguish a missing row from one with null values.
    join_keys = [
        hash_sort_prefix(key_cols).alias("prefix"),
        struct(*key_cols).alias("key"),
    ]
    old_df = target_df.select(
        *join_keys,
        struct(*value_cols).alias("old"),
        struct("ingestion_timestamp", "run_id").alias("lineage"),
    )
    new_df = incoming_df.select(*join_keys, struct(*value_cols).alias("new"))
    joined_df = old_df.join(new_df, ["prefix", "key"], "full")
    action = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .when(equal_null("old", "new"), "unchanged")
        .otherwise("updated")
    )
    is_modified = col("action").isin("inserted", "updated")
    return joined_df.withColumn("action", action).select(
        "key.*",
        *(coalesce("new", "old")[name].alias(name) for name in value_cols),
        *(
            when(is_modified, lit(value)).otherwise(col("lineage")[name]).alias(name)
            for name, value in [
                ("ingestion_timestamp", run.started_at),
                ("run_id", run.run_id),
            ]
        ),
        "action",
    )
