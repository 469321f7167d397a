"""Jobs that build gold-layer analytics tables from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from feedworks.functions.numbers import finite_sum, is_finite
from feedworks.jobs.extract import (
    CUSTOMER_DETAIL_COLUMNS,
    conform_feed,
    conform_policy_changes,
    get_latest_sales,
    read_feed,
    read_table,
)
from feedworks.jobs.sandbox import Sandbox
from feedworks.operators.components import group_linked_members
from feedworks.operators.dedup import build_golden_records, latest_per_key
from feedworks.operators.similarity import find_similar_pairs
from feedworks.operators.standardize import add_year_month
from feedworks.operators.timeline import as_of_join, build_scd2_versions

# Require at least seven digits, not all the same. Shorter numbers and placeholders such as
# 000-000-0000 cannot identify a customer.
_VALID_PHONE_PATTERN = r"^(?!(\d)\1*+$)\d{7}"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of sales per source and UTC month.

    Redelivered sales are deduplicated, keeping the latest amount. ``priced_count`` and
    ``total_amount`` include only finite amounts. Sales without a timestamp fall under a null month.
    """
    sandbox = Sandbox(spark, data_dir)
    sales_df = add_year_month(
        get_latest_sales(read_feed(spark, data_dir)), "transaction_date"
    )
    amount = col("sales_amount")
    monthly_df = sales_df.groupBy("source_name", "record_year", "record_month").agg(
        count("*").alias("sale_count"),
        count_if(is_finite(amount)).alias("priced_count"),
        finite_sum(amount).alias("total_amount"),
    )
    table = sandbox.warehouse.table("gold", "monthly_sales")
    table.put(monthly_df)
    return table.read()


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of policy counts, sale counts and revenue per source and customer.

    The three entities are unioned and aggregated rather than joined, to avoid skew from large
    group accounts.
    """
    sandbox = Sandbox(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    customer_key = ["source_name", "customer_id"]
    policies_df = latest_per_key(
        conform_feed(feed_df, "policies"), ["policy_id", "source_name"], ["row_id"]
    )
    sales_df = get_latest_sales(feed_df, "customer_id")
    facts_df = (
        sales_df.selectExpr(
            *customer_key, "1 AS sale", "sales_amount", "transaction_date"
        )
        .unionByName(
            policies_df.selectExpr(*customer_key, "1 AS policy"),
            allowMissingColumns=True,
        )
        .unionByName(
            conform_feed(feed_df, "customers").select(customer_key),
            allowMissingColumns=True,
        )
    )
    summary_df = facts_df.groupBy(customer_key).agg(
        count("policy").alias("policy_count"),
        count("sale").alias("sale_count"),
        finite_sum(col("sales_amount")).alias("total_amount"),
        F.max("transaction_date").alias("last_sale_at"),
    )
    table = sandbox.warehouse.table("gold", "customer_summary")
    table.put(summary_df.where("customer_id != ''"))
    return table.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and contact details.

    Returns one row per source, customer and version. A version is valid from its delivery time
    until the next delivery that changes the details.
    """
    customer_key = ["source_name", "customer_id"]
    customers_df = _read_customer_rows(spark, data_dir)
    snapshots_df = latest_per_key(
        customers_df, ["delivered_at", *customer_key], ["row_id"]
    )
    return build_scd2_versions(
        snapshots_df, customer_key, "delivered_at", CUSTOMER_DETAIL_COLUMNS
    )


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's records from all sources into one golden record.

    Each field takes its latest non-blank value, so a later blank never overwrites existing data.
    """
    return build_golden_records(
        _read_customer_rows(spark, data_dir),
        "customer_id",
        CUSTOMER_DETAIL_COLUMNS,
        "row_id",
        source_count=count_distinct("source_name"),
        last_delivered_at=F.max("delivered_at"),
    )


def sales_with_policy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales booked against a policy that did not exist at the time of sale.

    Returns one row per delivered sale, as-of joined to the policy's latest change at that time.
    ``policy_state`` is LIVE, DELETED or UNKNOWN.
    """
    sales_df = conform_feed(read_feed(spark, data_dir), "customer_sales")
    changes_df = conform_policy_changes(read_table(spark, data_dir, "policy_changes"))
    joined_df = as_of_join(
        sales_df.selectExpr(
            "row_id", "policy_id", "transaction_date AS sold_at"
        ).distinct(),
        changes_df.select(
            "policy_id", "updated_at", "change_id", "premium", "is_deleted"
        ),
        key="policy_id",
        event_time="sold_at",
        change_time="updated_at",
        change_order="change_id",
    )
    policy_state = when(isnull("change_id"), "UNKNOWN").when(
        col("is_deleted"), "DELETED"
    )
    return joined_df.withColumn("policy_state", policy_state.otherwise("LIVE")).select(
        "row_id", "policy_id", "sold_at", "policy_state", "change_id", "premium"
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers with different IDs by fuzzy matching on name.

    Returns one row per pair of customers with the same non-placeholder postal code and names within
    an edit distance (``edits``) of two.
    """
    customers_df = latest_per_key(
        _read_customer_rows(spark, data_dir), ["customer_id"], ["row_id"]
    )
    is_matchable = col("customer_name").rlike("[a-z]") & col("postal_code").rlike(
        "[1-9]"
    )
    return find_similar_pairs(
        customers_df.where(is_matchable), "customer_id", "customer_name", "postal_code"
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs into identities using connected components over shared phone numbers.

    Returns one row per customer, with the smallest customer ID in its component and the component's
    size. Links are transitive.
    """
    phone_number = col("phone_number")
    customer_phones_df = _read_customer_rows(spark, data_dir).select(
        "customer_id",
        when(phone_number.rlike(_VALID_PHONE_PATTERN), phone_number).alias("number"),
    )
    components_df = group_linked_members(customer_phones_df, "customer_id", "number")
    return components_df.toDF("customer_id", "identity_id", "identity_size")


def _read_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize all feed rows that have a customer ID."""
    customers_df = conform_feed(read_feed(spark, data_dir), "customers")
    return customers_df.where("customer_id != ''")
