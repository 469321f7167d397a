"""Streaming jobs. Each replays its input in batches and restarts its queries between them."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from feedworks.jobs.extract import (
    ARRIVAL_COLUMNS,
    CHANGE_ORDER,
    MAIN_SOURCE,
    SALE_KEY,
    VENDOR_COLUMNS,
    conform_feed,
    conform_policy_changes,
    landing_folder,
    read_feed,
    stock_mapping,
)
from feedworks.jobs.sandbox import Sandbox, StreamWriterFactory
from feedworks.operators.validation import amount_rules
from feedworks.plans.quality import thresholds
from feedworks.sources.files import FileStore
from feedworks.streaming import ingest, silver, totals
from feedworks.streaming.running import run_available_now
from feedworks.warehouse.merged import MergedTable

RESTART_TIMES = (datetime(2024, 5, 1, tzinfo=UTC), datetime(2024, 9, 1, tzinfo=UTC))
ENTITIES = ("customers", "policies", "sales_transactions")
SALE_COLUMNS = ["prod_id", "sub_category", "sales_amt", "transaction_date"]


def stream_ingest_files(
    spark: SparkSession, data_dir: str, source_name: str = MAIN_SOURCE, batches: int = 3
) -> DataFrame:
    """Ingest a source's CSV files into bronze as they arrive, exactly once across restarts.

    Returns the bronze table, which includes each record's source file path.
    """
    sandbox = Sandbox(spark, data_dir)
    folder = landing_folder(source_name)
    sandbox.land_csv_files(folder, FileStore(spark, sandbox.files.location("/held")))
    pending_paths = [file.path for file in sandbox.files.list_files(f"/held{folder}")]
    sandbox.files.make_folder(folder)

    bronze = sandbox.warehouse.bronze(source_name)
    for batch_index in range(batches):
        for path in pending_paths[batch_index::batches]:
            sandbox.files.move(path, path.removeprefix("/held"))
        run_available_now(
            ingest.ingest_folder(
                sandbox.files, folder, VENDOR_COLUMNS, bronze, sandbox.checkpoint
            )
        )
    return bronze.read()


def stream_standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming sales and corrections into a silver table and return it.

    Keeps the highest ``row_id`` per sale, regardless of arrival order. Each micro-batch writes
    only the sales it contains.
    """
    sandbox = Sandbox(spark, data_dir)
    # Duplicates of a row differ only in their lineage columns, so use those as tiebreakers.
    version_columns = ["row_id", "ingestion_timestamp", "run_id"]
    backing_table = sandbox.warehouse.table("silver", "current_sales")
    table = MergedTable.of_latest(backing_table, SALE_KEY, version_columns)
    columns = [*SALE_KEY, "product_category", "sales_amount", "row_id"]

    def build_writers(bronze_df: DataFrame) -> list[DataStreamWriter]:
        sales_df = conform_feed(bronze_df, "sales_transactions").select(columns)
        return [silver.upsert_latest(sales_df, table, sandbox.checkpoint)]

    _replay_feed(sandbox, SALE_COLUMNS, build_writers)
    return table.read().select(columns)


def stream_fan_out_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first occurrence of each customer, policy and sale in the stream to silver.

    Returns one row per source and entity, with its final row count.
    """
    sandbox = Sandbox(spark, data_dir)
    mappings = [stock_mapping(name) for name in ENTITIES]

    def build_writers(bronze_df: DataFrame) -> list[DataStreamWriter]:
        return silver.append_new_keys(
            bronze_df, sandbox.warehouse, mappings, sandbox.checkpoint
        )

    _replay_feed(sandbox, VENDOR_COLUMNS, build_writers)
    entity_dfs = [
        sandbox.warehouse.silver(name).read().withColumn("entity_name", lit(name))
        for name in ENTITIES
    ]
    group_columns = ["source_name", "entity_name"]
    combined_df = reduce(
        DataFrame.union, (df.select(group_columns) for df in entity_dfs)
    )
    return combined_df.groupBy(group_columns).agg(count("*").alias("record_count"))


def stream_merge_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the database's CDC events, which may arrive out of order, into a policy table.

    Returns the latest state of each policy, including deleted ones, with its ``change_count``.
    """
    sandbox = Sandbox(spark, data_dir)
    backing_table = sandbox.warehouse.table("silver", "policy_states")
    table = silver.get_latest_changes_table(backing_table, ["policy_id"], CHANGE_ORDER)

    def build_writers(stream_df: DataFrame) -> list[DataStreamWriter]:
        changes_df = conform_policy_changes(stream_df).drop("policy_start_date")
        return [silver.merge_counted_changes(changes_df, table, sandbox.checkpoint)]

    sandbox.replay(
        sandbox.table("policy_changes"), "committed_at", RESTART_TIMES, build_writers
    )
    return table.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a gold table of sales totals per source and transaction date, and return it.

    Duplicates from retried appends are counted once. Late-arriving rows count toward their
    transaction date and are included in that date's ``late_rows``.
    """
    sandbox = Sandbox(spark, data_dir)

    def build_writers(bronze_df: DataFrame) -> list[DataStreamWriter]:
        sales_df = conform_feed(bronze_df, "sales_transactions")
        return [
            totals.maintain_daily_sales(sales_df, sandbox.warehouse, sandbox.checkpoint)
        ]

    _replay_feed(sandbox, SALE_COLUMNS, build_writers)
    return totals.get_daily_sales_table(sandbox.warehouse).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each source's data quality per micro-batch and quarantine invalid rows.

    Returns one row per source and delivery date, with its row counts and whether it ``passed``
    its quality threshold.
    """
    sandbox = Sandbox(spark, data_dir)
    mapping = stock_mapping("sales_transactions")
    quality_thresholds = thresholds(sandbox.table("control_table"), mapping.entity_name)

    def build_writers(bronze_df: DataFrame) -> list[DataStreamWriter]:
        return totals.monitor_quality(
            bronze_df,
            mapping,
            amount_rules(),
            quality_thresholds,
            sandbox.warehouse,
            sandbox.checkpoint,
        )

    _replay_feed(sandbox, VENDOR_COLUMNS, build_writers)
    return (
        totals.daily_quality_table(sandbox.warehouse).read().drop("valid_share", "year")
    )


def _replay_feed(
    sandbox: Sandbox, vendor_columns: list[str], build_writers: StreamWriterFactory
) -> None:
    feed_df = read_feed(sandbox.spark, sandbox.data_dir).select(
        *ARRIVAL_COLUMNS, *vendor_columns
    )
    sandbox.replay(feed_df, "delivered_at", RESTART_TIMES, build_writers)
