"""Streaming updates to silver tables, at a cost proportional to the size of each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedworks.config.mapping import EntityMapping
from feedworks.functions.names import catalog_identifier
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.lineage import Run, add_lineage
from feedworks.streaming.running import (
    get_batch_name,
    for_each_batch,
    for_each_deduplicated_batch,
)
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.merged import MergedTable
from feedworks.warehouse.table import Table


def upsert_latest(
    stream_df: DataFrame, table: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert each micro-batch into ``table``, adding the batch's lineage columns."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            add_lineage(batch_df, Run(get_batch_name(checkpoint, batch_id))), batch_id
        )

    return for_each_batch(stream_df, checkpoint, merge_batch)


def get_latest_changes_table(
    table: Table, keys: Sequence[str], version: Sequence[str]
) -> MergedTable:
    """Return a table of each key's latest change by ``version`` and its total ``change_count``."""
    return MergedTable.of_latest(
        table, keys, version, change_count=F.sum("change_count")
    )


def merge_counted_changes(
    changes: DataFrame, table: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Merge ``changes`` into a table from ``get_latest_changes_table``. Replays are idempotent."""
    counted_df = changes.withColumn("change_count", lit(1).cast("long"))
    return for_each_batch(counted_df, checkpoint, table.merge)


def append_new_keys(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    mappings: Sequence[EntityMapping],
    checkpoint: str,
) -> list[DataStreamWriter]:
    """Return one writer per entity that appends previously unseen keys from a multi-source stream.

    Silver is never read. Each writer has its own checkpoint under ``checkpoint``, so stopping
    between two entities neither loses nor duplicates rows.
    """
    if keyless_entities := [
        mapping.entity_name for mapping in mappings if not mapping.keys
    ]:
        raise ValueError(
            f"These entities have no key by which to tell new rows: {keyless_entities}."
        )

    def build_writer(mapping: EntityMapping) -> DataStreamWriter:
        silver = warehouse.silver(mapping.entity_name)
        entity_checkpoint = f"{checkpoint}/{catalog_identifier(mapping.entity_name)}"
        entity_df = conform_to_mapping(
            bronze_df, mapping, keep=[col("source_name").alias("_source")]
        )
        entity_df = entity_df.withColumn("source_name", col("_source")).drop("_source")
        silver.accept(entity_df)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            silver.append_sources(
                batch_df, Run(get_batch_name(entity_checkpoint, batch_id))
            )

        return for_each_deduplicated_batch(
            entity_df, ["source_name", *mapping.keys], entity_checkpoint, append_batch
        )

    return [build_writer(mapping) for mapping in mappings]
