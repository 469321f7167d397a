"""Helpers for running streaming queries, naming micro-batches and deduplicating by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct
from pyspark.sql.streaming import DataStreamWriter

from feedworks.functions.names import fingerprint, quoted


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer. Spark may replay the last micro-batch after a restart."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume each writer from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def get_batch_name(checkpoint: str, batch_id: int) -> str:
    """Return a deterministic batch name, so that a replay overwrites its earlier write."""
    return f"stream-{fingerprint(checkpoint)}-{batch_id}"


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    keys: Sequence[str],
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Like ``for_each_batch``, but deduplicate by ``keys`` within and across micro-batches.

    Keys are tracked in Spark's state store, and each batch looks up only its own. An aggregation is
    used because it pre-aggregates each task's rows before the shuffle, whereas ``dropDuplicates``
    would send all rows of a hot key to one task. A key is new if it has been seen at only one batch
    timestamp.
    """
    timestamped_df = stream_df.withColumns(
        {"_row": struct("*"), "_time": current_timestamp()}
    )
    updated_keys_df = timestamped_df.groupBy(*map(quoted, keys)).agg(
        first("_row").alias("_row"), (F.min("_time") == F.max("_time")).alias("_is_new")
    )
    new_rows_df = updated_keys_df.where("_is_new").select("_row.*")
    return for_each_batch(new_rows_df, checkpoint, process_batch).outputMode("update")
