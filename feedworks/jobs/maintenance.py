"""Maintenance jobs for existing silver tables: appends, reloads, merges and repairs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from feedworks.functions.numbers import finite_sum
from feedworks.jobs.extract import (
    CHANGE_ORDER,
    CUSTOMER_DETAIL_COLUMNS,
    DRIFTING_SOURCE,
    MAIN_SOURCE,
    QUARTER_STARTS,
    conform_policy_changes,
    get_latest_sales,
    build_period_filters,
    read_feed,
    read_table,
    stock_mapping,
)
from feedworks.jobs.sandbox import KEEP_LATEST_DELIVERY, Sandbox
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.lineage import Run
from feedworks.operators.runs import compact_runs, count_run_changes
from feedworks.operators.standardize import Treatment, add_year_month, standardize
from feedworks.operators.validation import amount_rules
from feedworks.plans import merge
from feedworks.plans.replay import QuarantinedEntity
from feedworks.warehouse.merged import MergedTable

logger = logging.getLogger(__name__)

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
MIDYEAR = datetime(2024, 7, 1, tzinfo=UTC)


def append_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one source's new run to the shared customers table and return the whole table.

    Existing rows are not modified, so an existing customer gets an additional row, distinguished by
    its lineage columns.
    """
    sandbox = Sandbox(spark, data_dir)
    silver_table = sandbox.prior_customers()
    run = Run("Run#2025-01", NEW_YEAR)
    silver_table.append(
        _standardize_source_customers(sandbox, DRIFTING_SOURCE), DRIFTING_SOURCE, run
    )
    return silver_table.read()


def full_load(
    spark: SparkSession, data_dir: str, source_name: str = MAIN_SOURCE
) -> DataFrame:
    """Overwrite one source's customers with a new run and return the whole shared table.

    Customers that the source no longer sends are removed. Other sources are unaffected.
    """
    sandbox = Sandbox(spark, data_dir)
    silver_table = sandbox.prior_customers()
    run = Run("full-2025-01", NEW_YEAR)
    silver_table.replace_source(
        _standardize_source_customers(sandbox, source_name), source_name, run
    )
    return silver_table.read()


def rollback_run(
    spark: SparkSession,
    data_dir: str,
    source_name: str = DRIFTING_SOURCE,
    run_id: str | None = None,
) -> DataFrame:
    """Roll back a run, by default the source's latest, and return the remaining customers.

    Logs the number of rows removed.
    """
    silver_table = Sandbox(spark, data_dir).prior_customers()
    if run_id is None:
        run_id = silver_table.latest_run_id(source_name)
    if run_id is not None:
        removed_count = silver_table.roll_back(source_name, run_id)
        logger.info(
            "%s: undoing run %s removed %d rows", source_name, run_id, removed_count
        )
    return silver_table.read()


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customers table across runs, keeping each customer's latest row.

    Returns one row per source and customer, with its ``copies`` count and ``first_seen`` timestamp.
    """
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.warehouse.table("silver", "current_customers")
    table.put(compact_runs(sandbox.table("prior_customers"), ["customer_id"]))
    return table.read()


def run_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in each past run, to help detect truncated deliveries.

    Returns one row per source and run, with the number of customers added, removed, changed and
    unchanged since ``previous_run_id``.
    """
    customers_df = read_table(spark, data_dir, "prior_customers")
    return count_run_changes(customers_df, ["customer_id"], CUSTOMER_DETAIL_COLUMNS)


def upsert_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the current customers table without deleting any customers.

    Returns one row per source and customer. ``action`` is inserted, updated, unchanged, or kept if
    the customer is absent from the feed.
    """
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.warehouse.table(
        "silver", "current_customers", partition_by=["source_name"]
    )
    current_df = compact_runs(sandbox.table("prior_customers"), ["customer_id"])
    table.put_partitions(
        merge.to_upsert_target(current_df.drop("copies", "first_seen"))
    )

    incoming_df = standardize(
        read_feed(spark, data_dir),
        stock_mapping("customers"),
        Treatment(arrival_column="row_id"),
        within=["source_name"],
    )
    merged_df = merge.upsert_run(table, incoming_df, ["customer_id"], Run())
    return merged_df.select(
        "source_name", "customer_id", *CUSTOMER_DETAIL_COLUMNS, "action"
    )


def merge_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge policy CDC records into silver in quarterly batches and return non-deleted policies.

    The change with the latest ``updated_at`` takes precedence, regardless of arrival order. Deleted
    policies are kept as tombstones so that a late-arriving older change cannot restore them.
    """
    sandbox = Sandbox(spark, data_dir)
    changes_df = sandbox.table("policy_changes")
    state_table = sandbox.warehouse.table("silver", "policy_states")
    merged_table = MergedTable.of_latest(state_table, ["policy_id"], CHANGE_ORDER)
    for quarter_filter in build_period_filters("committed_at", QUARTER_STARTS):
        merged_table.merge(conform_policy_changes(changes_df.where(quarter_filter)))
    return merged_table.read().where("NOT is_deleted").drop("is_deleted")


def replay_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales, then replay the quarantined rows with a corrected mapping.

    The corrected mapping defaults a missing amount to 0. Returns the silver rows, with ``state``
    LOADED (initial load) or REPLAYED, and the rows that are still QUARANTINED.
    """
    warehouse = Sandbox(spark, data_dir).warehouse
    entity = QuarantinedEntity(warehouse, amount_rules(), "row_id")
    initial_run = Run()
    fixed_mapping = stock_mapping("sale_amounts_mended")
    entity.load(read_feed(spark, data_dir), stock_mapping("sale_amounts"), initial_run)
    logger.info("Replayed the quarantine: %s", entity.replay(fixed_mapping, Run()))

    state = when(col("run_id") == initial_run.run_id, "LOADED").otherwise("REPLAYED")
    accepted_df = entity.silver(fixed_mapping).read().withColumn("state", state)
    rejected_df = conform_to_mapping(
        entity.quarantine(fixed_mapping).read(),
        fixed_mapping,
        keep=["row_id", "source_name"],
    )
    output_columns = [
        "row_id",
        "source_name",
        "state",
        "product_id",
        "transaction_date",
        "sales_amount",
    ]
    quarantined_df = rejected_df.withColumn("state", lit("QUARANTINED"))
    return accepted_df.select(output_columns).union(
        quarantined_df.select(output_columns)
    )


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6
) -> DataFrame:
    """Backfill one month with late and corrected sales, without rewriting other partitions.

    The table is seeded with the sales delivered before midyear. Returns the sale count and total
    amount per source and month after the backfill.
    """
    sandbox = Sandbox(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    partition_columns = ["record_year", "record_month"]
    table = sandbox.warehouse.table(
        "silver", "sales_by_month", partition_by=partition_columns
    )

    def prepare_sales(df: DataFrame) -> DataFrame:
        return add_year_month(get_latest_sales(df), "transaction_date")

    table.put_partitions(prepare_sales(feed_df.where(col("delivered_at") < MIDYEAR)))
    merge.rebuild_month(table, prepare_sales(feed_df), year, month)
    return (
        table.read()
        .groupBy("source_name", *partition_columns)
        .agg(
            count("*").alias("sale_count"),
            finite_sum(col("sales_amount")).alias("total_amount"),
        )
    )


def _standardize_source_customers(sandbox: Sandbox, source_name: str) -> DataFrame:
    bronze_df = sandbox.bronze_view(source_name).read()
    return standardize(bronze_df, stock_mapping("customers"), KEEP_LATEST_DELIVERY)
