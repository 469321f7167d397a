"""Freshness and volume checks for deliveries: rows with ``source_name`` and ``delivered_at``.

Both checks first aggregate to one row per source and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    get,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from feedworks.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from feedworks.runtime import materialize


def check_freshness(
    deliveries_df: DataFrame, sources_df: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Report the last delivery, missed days and status of each expected source in ``sources_df``.

    Age is measured against the latest delivery from any source, so the report does not depend on
    when it is run.
    """
    daily_df = deliveries_df.groupBy(
        "source_name", utc_day(col("delivered_at")).alias("day")
    ).agg(F.max("delivered_at").alias("last_delivery"))
    source_stats_df = materialize(
        daily_df.groupBy("source_name").agg(
            F.max("last_delivery").alias("last_delivery"),
            F.min("day").alias("first_day"),
            F.count("*").alias("delivery_days"),
        )
    )
    reference_time = source_stats_df.agg(F.max("last_delivery")).scalar()
    age_micros = micros_between(col("last_delivery"), col("now"))
    status = (
        when(age_micros.isNull(), "NO_DATA")
        .when(age_micros > max_age_hours * MICROS_PER_HOUR, "LATE")
        .otherwise("FRESH")
    )
    expected_days = datediff(utc_day(col("now")), "first_day") + 1
    report_df = (
        sources_df.select("source_name")
        .distinct()
        .join(source_stats_df, "source_name", "left")
    )
    return report_df.withColumn("now", reference_time).select(
        "source_name",
        status.alias("status"),
        "last_delivery",
        zeroifnull("delivery_days").alias("delivery_days"),
        (expected_days - col("delivery_days")).alias("missed_days"),
    )


def detect_volume_anomalies(
    deliveries_df: DataFrame, lookback_days: int = 7, factor: int = 3
) -> DataFrame:
    """Compare each source's daily record count with the median of the previous ``lookback_days``.

    Days with no records between two deliveries are included with a count of zero.
    """
    day = col("delivery_day")
    window = Window.partitionBy("source_name").orderBy(day)
    daily_counts_df = deliveries_df.groupBy(
        "source_name", utc_day(col("delivered_at")).alias("delivery_day")
    ).count()
    days_until_next = sequence(day, coalesce(date_sub(lead(day).over(window), 1), day))
    gap_filled_df = (
        daily_counts_df.withColumn("days", days_until_next)
        .select(
            "source_name",
            "count",
            posexplode("days").alias("days_later", "delivery_day"),
        )
        .selectExpr(
            "source_name",
            "delivery_day",
            "if(days_later = 0, count, 0) AS record_count",
        )
    )
    recent_counts = collect_list("record_count").over(
        window.rowsBetween(-lookback_days, -1)
    )
    median = when(
        size(recent_counts) == lookback_days,
        get(sort_array(recent_counts), lookback_days // 2),
    )
    count = col("record_count")
    baseline = col("usual_count")
    status = (
        when(count > factor * baseline, "HIGH")
        .when(factor * count < baseline, "LOW")
        .when(baseline.isNotNull(), "NORMAL")
    )
    return gap_filled_df.withColumn("usual_count", median).withColumn("verdict", status)
