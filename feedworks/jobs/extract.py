"""Schemas, readers and built-in mappings for the tables in an extract."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache
from importlib.resources import files
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedworks.config.control import CONTROL_SCHEMA
from feedworks.config.mapping import EntityMapping
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.dedup import latest_per_key

# The columns that the CSV vendors deliver, in their usual order.
VENDOR_COLUMNS = [
    "cust_id",
    "cust_name",
    "phone",
    "postal",
    "policy_id",
    "product_id",
    "start_date",
    "prod_id",
    "sub_category",
    "sales_amt",
    "transaction_date",
    "qty",
    "auto_renew",
    "notes",
]

_LINES_SCHEMA = "file_path string, line_no long, line_text string, landed_at timestamp"

SCHEMAS = {
    # Bronze rows from the CSV sources. row_id increases with arrival order; duplicates share one.
    "carrier_feed": "row_id long, source_name string, delivered_at timestamp, "
    + ", ".join(f"{name} string" for name in VENDOR_COLUMNS),
    # CSV files awaiting ingestion, one row per line.
    "landing_lines": _LINES_SCHEMA,
    # The broker's typed Parquet feed.
    "broker_feed": """booking_id long, holder_ref string, holder_name string, tel string,
        zip string, plan_code string, plan_group string, gross double, units int, ccy string,
        booked_at timestamp, paperless boolean, riders array<string>,
        agent struct<code: string, office: string>""",
    # Change log from the database source: one row per write to a policy.
    "policy_changes": """change_id long, policy_id string, cust_id string, product_id string,
        start_date date, premium decimal(12, 2), is_deleted boolean, updated_at timestamp,
        committed_at timestamp""",
    # Snapshot of the shared silver customers table after previous runs.
    "prior_customers": """customer_id string, customer_name string, phone_number string,
        postal_code string, source_name string, ingestion_timestamp timestamp, run_id string""",
    "control_table": CONTROL_SCHEMA,
    "control_overrides": """rule_no long, env string, source_name string, entity_name string,
        source_path string, mapping_config_path string""",
    "mapping_files": "file_path string, content string",
    # Exports from the incremental CSV source, and configuration for the hourly loads.
    "hourly_lines": _LINES_SCHEMA,
    "hourly_control": CONTROL_SCHEMA,
    "hourly_mappings": "file_path string, content string",
}

MAIN_SOURCE = "velmora_crm"
DRIFTING_SOURCE = "tarnwick_life"
BROKER_SOURCE = "sundrel_broker"
DATABASE_SOURCE = "brenmoor_db"

# Time zone of each vendor's local timestamps. Unlisted vendors use UTC.
SOURCE_ZONES = {
    "velmora_crm": "America/New_York",
    "tarnwick_life": "America/New_York",
    "ostrela_auto": "Europe/Berlin",
    "quillby_home": "Asia/Kolkata",
    "zembrook_pet": "utc",
}

ARRIVAL_COLUMNS = ["row_id", "source_name", "delivered_at"]
CODE_COLUMNS = ["cust_id", "policy_id", "prod_id"]
SALE_KEY = ["source_name", "product_id", "transaction_date"]
CUSTOMER_DETAIL_COLUMNS = ["customer_name", "phone_number", "postal_code"]
# Ordering columns that determine a policy's latest change.
CHANGE_ORDER = ["updated_at", "change_id"]

QUARTER_STARTS = [datetime(2024, month, 1, tzinfo=UTC) for month in (4, 7, 10)]


def landing_folder(source_name: str) -> str:
    return f"/landing/{source_name}/"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the extract using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows from the CSV sources."""
    return read_table(spark, data_dir, "carrier_feed")


def build_period_filters(
    time_column: str, boundaries: Sequence[datetime]
) -> list[Column]:
    """Return one filter per period split at ``boundaries``; the first and last are unbounded."""
    timestamp = col(time_column)
    bounded_filters = [
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(boundaries)
    ]
    return [timestamp < boundaries[0], *bounded_filters, timestamp >= boundaries[-1]]


@cache
def stock_mapping(name: str) -> EntityMapping:
    """Load a built-in mapping from the package's ``mappings`` directory."""
    mapping_file = files(__package__).joinpath("mappings", f"{name}.json")
    return EntityMapping.from_json(mapping_file.read_text(encoding="utf-8"))


def conform_feed(feed_df: DataFrame, mapping_name: str) -> DataFrame:
    """Apply a built-in mapping to the carrier feed, keeping row ID, source and delivery time."""
    return conform_to_mapping(
        feed_df, stock_mapping(mapping_name), keep=ARRIVAL_COLUMNS
    )


def get_latest_sales(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest delivered record for each sale, with its amount and ``extra_columns``."""
    sales_df = conform_feed(feed_df, "customer_sales").select(
        *SALE_KEY, "row_id", "sales_amount", *extra_columns
    )
    return latest_per_key(sales_df, SALE_KEY, ["row_id"])


def conform_policy_changes(changes_df: DataFrame) -> DataFrame:
    """Normalize the IDs in the policy changes and drop rows without a policy ID."""
    return conform_to_mapping(changes_df, stock_mapping("policy_changes")).where(
        col("policy_id") != ""
    )
