"""Bronze-to-silver jobs for individual entities, using the built-in mappings."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from feedworks.config.control import collect_configs, resolve_entity_configs
from feedworks.jobs.extract import (
    BROKER_SOURCE,
    MAIN_SOURCE,
    read_feed,
    read_table,
    stock_mapping,
)
from feedworks.jobs.sandbox import KEEP_LATEST_DELIVERY, Sandbox
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.dedup import deduplicate
from feedworks.operators.hooks import DEFAULT_HOOKS, Hooks
from feedworks.operators.lineage import LINEAGE_COLUMNS, Run
from feedworks.operators.standardize import Treatment, standardize
from feedworks.operators.validation import amount_rules
from feedworks.plans.entities import EntityLoad, RunOptions, execute_steps

logger = logging.getLogger(__name__)


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver customers table for the main source.

    Deduplicates on the normalized customer ID, keeping the latest delivered record.
    """
    return _load_entity(Sandbox(spark, data_dir), "customers")


def standardize_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver policies table for the main source.

    Keeps the latest delivered record for each policy. An unparseable start date becomes null and
    the row is retained.
    """
    return _load_entity(Sandbox(spark, data_dir), "policies")


def standardize_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver sales table for the main source.

    Deduplicates on the normalized product ID and timestamp, keeping the latest delivered record.
    Currency and quantity are not supplied by the feed and use the mapping's defaults.
    """
    return _load_entity(Sandbox(spark, data_dir), "sales_transactions")


def standardize_product_days(
    spark: SparkSession, data_dir: str, derive_year_month: bool = True
) -> DataFrame:
    """Build and return a silver table with the latest valid sale per product and day.

    Missing amounts default to 0. Unparseable and negative amounts are rejected before
    deduplication, so they never displace a valid row.
    """
    options = replace(
        KEEP_LATEST_DELIVERY,
        rules=amount_rules(),
        calendar_column="date" if derive_year_month else None,
    )
    return _load_entity(Sandbox(spark, data_dir), "product_days", options).drop(
        *LINEAGE_COLUMNS
    )


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping one intact row per source and raw customer ID.

    The configured key also includes ``region``, which is ignored because the feed lacks it.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    selected_df = feed_df.select(
        "source_name", "cust_id", "row_id", "cust_name", "policy_id", "sales_amt"
    )
    return deduplicate(selected_df, ["source_name", "cust_id", "region"])


def conform_vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the CSV feeds and the broker's typed feed into one sales table for analysts.

    Each source schema has its own mapping. Returns the latest delivered record per source, product
    and timestamp.
    """
    sandbox = Sandbox(spark, data_dir)
    mapping = stock_mapping("broker_sales")
    broker_df = conform_to_mapping(
        sandbox.table("broker_feed"),
        mapping,
        keep=[
            lit(BROKER_SOURCE).alias("source_name"),
            col("booking_id").alias("row_id"),
        ],
    )
    carrier_df = conform_to_mapping(
        read_feed(spark, data_dir),
        stock_mapping("carrier_sales"),
        keep=["source_name", "row_id"],
    )
    sales_df = deduplicate(
        broker_df.unionByName(carrier_df),
        [*mapping.keys, "source_name"],
        prefer=[desc("row_id")],
    ).drop("row_id")
    silver_table = sandbox.warehouse.silver(mapping.entity_name)
    silver_table.append_sources(sales_df, Run())
    return silver_table.read().select(sales_df.columns)


def custom_transform(
    spark: SparkSession, data_dir: str, hooks: Hooks = DEFAULT_HOOKS
) -> DataFrame:
    """Apply configured per-source transformation hooks, such as phone number masking.

    Returns the silver customers after applying the hook named in each source's control row. A
    source whose hook is not in ``hooks`` produces no rows and is marked failed in the run summary.
    """
    sandbox = Sandbox(spark, data_dir)
    feed_df = sandbox.table("carrier_feed")
    mapping = stock_mapping("customers")
    configs_df = resolve_entity_configs(sandbox.table("control_table")).where(
        "entity_name = 'customers'"
    )
    bronze_by_source = {
        name: feed_df.where(feed_df.source_name == name)
        for name in sandbox.delivering_sources()
    }
    loads = [
        EntityLoad(
            config, "customers.json", mapping, bronze_by_source[config.source_name]
        )
        for config in collect_configs(configs_df)
        if config.source_name in bronze_by_source
    ]
    silver_table = sandbox.warehouse.silver(mapping.entity_name)
    silver_table.accept(conform_to_mapping(feed_df, mapping))
    execute_steps(
        sandbox.warehouse, loads, RunOptions(arrival_column="row_id", hooks=hooks)
    )
    return silver_table.read().select(
        "source_name", *(spec.name for spec in mapping.columns)
    )


def _load_entity(
    sandbox: Sandbox, mapping_name: str, options: Treatment = KEEP_LATEST_DELIVERY
) -> DataFrame:
    mapping = stock_mapping(mapping_name)
    standardized_df = standardize(
        sandbox.bronze_view(MAIN_SOURCE).read(), mapping, options
    )
    silver_table = sandbox.warehouse.silver(mapping.entity_name)
    row_count = silver_table.append(standardized_df, MAIN_SOURCE, Run())
    logger.info("%s: %d rows to %s", MAIN_SOURCE, row_count, silver_table.table.name)
    return silver_table.read()
