"""Jobs that apply row-wise column transformations to a whole feed, without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedworks.config.mapping import EntityMapping
from feedworks.functions.numbers import parse_money
from feedworks.functions.times import parse_instant, lookup_source_timezone
from feedworks.jobs.extract import SOURCE_ZONES, read_table, stock_mapping
from feedworks.operators.conform import conform_to_mapping, project_columns


def project_mapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the broker's bookings onto a mapping's columns without casting or cleaning values.

    Renames are applied simultaneously, so two columns can swap names. Missing columns are added,
    and nulls and NaNs are filled with defaults.
    """
    return project_columns(
        read_table(spark, data_dir, "broker_feed"), stock_mapping("broker_bookings")
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast quantities, plain amounts and start dates without failing the load on invalid values.

    Returns one row per input row, with null for values that cannot be cast to the declared type.
    """
    return _apply_mapping_to_feed(
        spark,
        data_dir,
        column_mappings={
            "qty": "quantity",
            "sales_amt": "plain_amount",
            "start_date": "start_day",
        },
        data_types={"quantity": "int", "plain_amount": "double", "start_day": "date"},
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the columns declared as strings so that variants of a code or name match.

    Returns one row per input row. ``sub_category`` has no declared type and shows that untyped
    columns pass through unchanged.
    """
    return _apply_mapping_to_feed(
        spark,
        data_dir,
        column_mappings={
            name: name for name in ("cust_id", "cust_name", "notes", "sub_category")
        },
        data_types={"cust_id": "string", "cust_name": "STR", "notes": "varchar"},
    )


def apply_semantic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize phone numbers, postal codes, booleans, currency amounts and timestamps.

    Returns one row per input row. A semantic type is ignored if it has no rule or its column is
    missing.
    """
    semantic_types = {
        "phone": "phone",
        "postal": "POSTAL",
        "auto_renew": "Boolean",
        "sales_amt": "currency",
        "transaction_date": "date",
        "cust_name": "email",
    }
    return _apply_mapping_to_feed(
        spark,
        data_dir,
        column_mappings={name: name for name in semantic_types},
        semantic_types={**semantic_types, "fax": "phone"},
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's transaction time into the timestamp column ``parsed_at``.

    Strings without an offset are treated as UTC. Invalid dates become null, as do slash-separated
    dates because they are ambiguous.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return feed_df.select(
        "row_id", parse_instant(col("transaction_date")).alias("parsed_at")
    )


def convert_to_utc(
    spark: SparkSession, data_dir: str, zones: dict[str, str] = SOURCE_ZONES
) -> DataFrame:
    """Convert transaction times to UTC using each vendor's time zone from ``zones``.

    Returns one row per input row, with the timestamp in ``utc_at``. Strings with an explicit offset
    are not converted twice.
    """
    utc_ts = parse_instant(
        col("transaction_date"), lookup_source_timezone(col("source_name"), zones)
    )
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return feed_df.select("row_id", "source_name", utc_ts.alias("utc_at"))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's currency string into the numeric column ``sales_amount``.

    Dollar signs and commas are stripped. Values with other currencies, brackets or words become
    null.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return feed_df.select("row_id", parse_money(col("sales_amt")).alias("sales_amount"))


def _apply_mapping_to_feed(
    spark: SparkSession, data_dir: str, **sections: dict[str, str]
) -> DataFrame:
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return conform_to_mapping(
        feed_df, EntityMapping.from_document(sections), keep=["row_id"]
    )
