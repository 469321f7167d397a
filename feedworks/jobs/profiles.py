"""Jobs that profile raw feeds and monitor their deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedworks.config.control import get_active_configs, filter_by_settings
from feedworks.functions.numbers import is_finite, parse_money
from feedworks.functions.text import clean_text
from feedworks.functions.times import parse_instant, utc_month
from feedworks.jobs.extract import CODE_COLUMNS, VENDOR_COLUMNS, read_feed, read_table
from feedworks.operators import monitoring, profiling
from feedworks.operators.validation import amount_rules, is_valid


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of the active daily CSV sources.

    Returns one row per source, with its last delivery and missed days. ``status`` is FRESH,
    NO_DATA, or LATE after 24 hours without a delivery.
    """
    configs_df = get_active_configs(read_table(spark, data_dir, "control_table"))
    daily_configs_df = filter_by_settings(
        configs_df, source_type="csv", schedule_type="daily"
    )
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return monitoring.check_freshness(
        feed_df, daily_configs_df.dropna(subset="source_name")
    )


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect replayed and truncated deliveries from their row counts.

    Returns one row per source and day. ``verdict`` is HIGH above three times the median of the
    previous seven days, LOW below a third of it, and otherwise NORMAL. It is null during a source's
    first week.
    """
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, "carrier_feed")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's raw columns, to check their contents before mapping them.

    Returns one row per source and column, with null, blank and exact distinct counts, and the
    minimum and maximum length.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return profiling.profile_columns(feed_df, "source_name", VENDOR_COLUMNS)


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the phone, postal code, date and currency formats that parsing rules must handle.

    Returns one row per source, column and ``pattern``, such as ``$999.99``, with its share and an
    example.
    """
    feed_df = read_feed(spark, data_dir)
    columns = ["phone", "postal", "start_date", "sales_amt", "transaction_date"]
    return profiling.profile_formats(feed_df, "source_name", columns)


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate primary keys by how many rows deduplicating on each would remove.

    Returns one row per source and set of ``key_columns``, with the distinct key count, the largest
    group size and the number of rows with a null in the key.
    """
    key_exprs = {name: clean_text(col(name)) for name in CODE_COLUMNS}
    key_exprs["transaction_date"] = parse_instant(col("transaction_date"))
    feed_df = read_table(spark, data_dir, "carrier_feed")
    keys_df = (
        feed_df.select("row_id", "source_name", *key_exprs)
        .distinct()
        .withColumns(key_exprs)
    )
    return profiling.profile_candidate_keys(keys_df, "source_name", list(key_exprs))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts to within a few percent, without shuffling the values.

    Returns one row per source and raw column, plus one row per column with a null source for the
    estimate across all sources.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    return profiling.approx_cardinality(feed_df, "source_name", VENDOR_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles to reveal distribution shifts, such as a vendor switching to cents.

    Returns one row per source and delivery month, with the approximate 1st, 50th and 99th
    percentiles.
    """
    amounts_df = read_table(spark, data_dir, "carrier_feed").select(
        "source_name",
        utc_month(col("delivered_at")).alias("delivery_month"),
        parse_money(col("sales_amt")).alias("amount"),
    )
    quantiles_df = profiling.approx_quantiles(
        amounts_df.where(is_finite(col("amount"))),
        ["source_name", "delivery_month"],
        "amount",
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
    )
    return quantiles_df.withColumnRenamed("value_count", "amount_count")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys, such as group accounts and placeholders, that deduplication would collapse.

    Returns one row per column and cleaned code that accounts for at least ``share`` of the feed,
    with its estimated row count.
    """
    feed_df = read_table(spark, data_dir, "carrier_feed")
    codes_df = feed_df.select(
        [clean_text(col(name)).alias(name) for name in CODE_COLUMNS]
    )
    return profiling.find_frequent_values(codes_df, CODE_COLUMNS, share)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``size`` valid and ``size`` rejected rows per source for manual review.

    Each row includes the raw and parsed amount. The sample is deterministic for a given ``seed``.
    """
    validated_df = (
        read_table(spark, data_dir, "carrier_feed")
        .select("row_id", "source_name", "sales_amt")
        .distinct()
        .withColumn("sales_amount", parse_money(col("sales_amt")))
        .withColumn("is_valid", is_valid(amount_rules()))
    )
    strata = ["source_name", "is_valid"]
    sample_df = profiling.stratified_sample(validated_df, strata, "row_id", size, seed)
    return sample_df.select(
        *strata, "sample_no", "stratum_rows", "row_id", "sales_amt", "sales_amount"
    )
