"""Merge batches into a table, reading and rewriting only the affected partitions.

This suits batches that cover most of each affected partition, such as a full delivery from a
source. For small batches of scattered keys, use ``MergedTable``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from feedworks.operators import runs
from feedworks.operators.dedup import latest_per_key
from feedworks.operators.lineage import Run, add_lineage
from feedworks.runtime import cached, collect_bounded
from feedworks.warehouse.table import MAX_PARTITIONS, Table

MAX_FILES_PER_TASK = 16

# Computes a partition's new contents from its existing rows and the batch.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(table: Table, batch_df: DataFrame, combine_fn: CombineFn) -> None:
    """Rewrite the partitions of an existing table for which ``batch_df`` has rows.

    The table must have a single partition column that is determined by the key. If ``combine_fn``
    is idempotent, an interrupted merge can safely be rerun.
    """
    (partition_column,) = table.partition_by
    partition_value = coalesce(col(partition_column).cast("string"), lit(""))
    with cached(batch_df):
        affected_partitions = collect_bounded(
            batch_df.select(partition_value).distinct(), "partitions", MAX_PARTITIONS
        )
        if affected_partitions:
            existing_df = table.read().where(
                partition_value.isin([value for (value,) in affected_partitions])
            )
            table.put_partitions(
                combine_fn(existing_df, batch_df),
                gather=len(affected_partitions) > MAX_FILES_PER_TASK,
            )


def merge_latest(
    table: Table, batch_df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> None:
    """Keep the row with the greatest ``version`` per key, regardless of batch arrival order."""
    table.accept(batch_df.schema)
    merge_into(
        table,
        batch_df,
        lambda existing_df, new_df: latest_per_key(
            existing_df.unionByName(new_df), keys, version
        ),
    )


def upsert_run(
    table: Table, incoming_df: DataFrame, keys: Sequence[str], run: Run
) -> DataFrame:
    """Upsert ``incoming_df`` into a current-state table partitioned by ``source_name``.

    Returns the whole table, with the ``action`` that this run took on each row.
    """
    table.accept(to_upsert_target(add_lineage(incoming_df, run)).schema)

    def upsert_batch(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return runs.upsert(existing_df, new_df, keys, run).withColumn(
            "action_run_id", lit(run.run_id)
        )

    merge_into(table, incoming_df, upsert_batch)
    action = when(col("action_run_id") == run.run_id, col("action")).otherwise("kept")
    return table.read().withColumn("action", action).drop("action_run_id")


def to_upsert_target(current_df: DataFrame) -> DataFrame:
    """Add the null columns in which ``upsert_run`` records its last action on each silver row."""
    null_string = lit(None).cast("string")
    return current_df.withColumns({"action": null_string, "action_run_id": null_string})


def rebuild_month(table: Table, df: DataFrame, year: int, month: int) -> int:
    """Overwrite one year/month partition of ``table`` with the matching rows of ``df``."""
    in_month = (col("record_year") == year) & (col("record_month") == month)
    return table.put(df.where(in_month), {"record_year": year, "record_month": month})
