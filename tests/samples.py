"""Mapping documents and control rows shared across tests."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from feedworks import FeedConfig
from feedworks.config.control import CONTROL_SCHEMA
from feedworks.runtime import create_local_df


def make_mapping_document(
    entity_name: str, column_mappings: dict[str, str], **sections
) -> dict:
    """Build a complete mapping document. Omitted sections default to empty."""
    defaults = {
        "data_types": {},
        "default_values": {},
        "primary_keys": [],
        "semantic_types": {},
    }
    return (
        {"entity_name": entity_name, "column_mappings": column_mappings}
        | defaults
        | sections
    )


def make_control_df(spark: SparkSession, *configs: FeedConfig) -> DataFrame:
    return create_local_df(spark, map(astuple, configs), CONTROL_SCHEMA.toDDL())


CUSTOMERS_DOCUMENT = make_mapping_document(
    "customers",
    {"cust_id": "customer_id", "cust_name": "customer_name", "phone": "phone_number"},
    data_types={
        "customer_id": "string",
        "customer_name": "string",
        "phone_number": "string",
    },
    primary_keys=["customer_id"],
    semantic_types={"phone_number": "phone"},
)

POLICIES_DOCUMENT = make_mapping_document(
    "policies",
    {"policy_id": "policy_id", "start_date": "policy_start_date"},
    data_types={
        "policy_id": "string",
        "policy_start_date": "date",
        "source_name": "string",
    },
    primary_keys=["policy_id"],
)

SALES_DOCUMENT = make_mapping_document(
    "sales_transactions",
    {
        "prod_id": "product_id",
        "sales_amt": "sales_amount",
        "transaction_date": "transaction_date",
    },
    data_types={
        "product_id": "string",
        "sales_amount": "double",
        "transaction_date": "timestamp",
    },
    primary_keys=["product_id", "transaction_date"],
    semantic_types={"sales_amount": "currency", "transaction_date": "date"},
)

ACME_FEED_CONFIG = FeedConfig(
    "acme",
    "customers",
    source_type="csv",
    source_path="/in",
    load_type="full",
    mapping_config_path="/m",
    schedule_type="daily",
)

# Six records, some of which Spark's CSV reader would skip: a tab-only line and rows in hidden files.
EDGE_CASE_CSV_FILES = {
    "/lost/a.csv": "v\n1\n\t\n2\n",
    "/lost/_b.csv": "v\n3\n",
    "/lost/.c.csv": "v\n4\nv\n",
}
