"""Streaming jobs that incrementally maintain daily sales and data quality aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, year
from pyspark.sql.streaming import DataStreamWriter

from feedworks.config.mapping import EntityMapping
from feedworks.functions.numbers import finite_sum
from feedworks.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.validation import (
    Rules,
    add_validation_flags,
    is_valid,
    count_valid_rows,
    add_quality_verdict,
)
from feedworks.plans.merge import merge_latest
from feedworks.streaming.running import for_each_batch, for_each_deduplicated_batch
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.merged import MergedTable
from feedworks.warehouse.table import Table

_DAILY_SALES_KEYS = ["source_name", "sale_day"]


def get_daily_sales_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable.of(warehouse.table("gold", "daily_sales"), _merge_daily_totals)


def daily_quality_table(warehouse: Warehouse) -> Table:
    return warehouse.table("audit", "daily_quality", partition_by=["year"])


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine", "streamed_rows", partition_by=["batch_id"])


def maintain_daily_sales(
    sales_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    late_after_hours: int = 48,
) -> DataStreamWriter:
    """Maintain sales totals per source and transaction day.

    Rows are deduplicated on ``row_id`` and counted no matter how late they arrive.
    """
    totals_table = get_daily_sales_table(warehouse)
    delay_micros = micros_between(col("transaction_date"), col("delivered_at"))
    dated_sales_df = sales_df.select(
        "row_id",
        "source_name",
        utc_day(col("transaction_date")).alias("sale_day"),
        (delay_micros > late_after_hours * MICROS_PER_HOUR).alias("is_late"),
        "sales_amount",
    ).dropna(subset="sale_day")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(_aggregate_daily_totals(batch_df), batch_id)

    return for_each_deduplicated_batch(
        dated_sales_df, ["row_id"], checkpoint_dir, merge_batch
    )


def monitor_quality(
    bronze_df: DataFrame,
    mapping: EntityMapping,
    rules: Rules,
    thresholds_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
) -> list[DataStreamWriter]:
    """Return two stream writers: one quarantines invalid rows, the other upserts quality metrics.

    Counts are kept in Spark's streaming state, with one small row per source and delivery day.
    """
    extra_columns = ["source_name", utc_day(col("delivered_at")).alias("delivery_day")]
    keys = ["source_name", "delivery_day"]
    counts_df = count_valid_rows(
        conform_to_mapping(bronze_df, mapping, keep=extra_columns), rules, keys
    )
    with_raw_df = conform_to_mapping(
        bronze_df, mapping, keep=[*extra_columns, struct("*").alias("raw")]
    )
    invalid_df = with_raw_df.where(~is_valid(rules))
    rejected_df = add_validation_flags(invalid_df, rules).select(
        *keys, "failed_rules", "raw"
    )

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table(warehouse).put(batch_df, {"batch_id": batch_id})

    def upsert_metrics(updated_counts_df: DataFrame, _batch_id: int) -> None:
        metrics_df = add_quality_verdict(
            updated_counts_df.join(thresholds_df, "source_name", "left")
        )
        with_year_df = metrics_df.withColumn("year", year("delivery_day"))
        merge_latest(
            daily_quality_table(warehouse), with_year_df, keys, version=["total_rows"]
        )

    return [
        for_each_batch(rejected_df, f"{checkpoint_dir}/quarantine", quarantine_batch),
        for_each_batch(
            counts_df, f"{checkpoint_dir}/figures", upsert_metrics
        ).outputMode("update"),
    ]


def _aggregate_daily_totals(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(_DAILY_SALES_KEYS).agg(
        count("*").alias("row_count"),
        count_if("is_late").alias("late_rows"),
        finite_sum(col("sales_amount")).alias("total_amount"),
    )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "late_rows", "total_amount")
    ]
    return totals.groupBy(_DAILY_SALES_KEYS).agg(*sum_exprs)
