"""Outlier limits for amounts, computed by sigma clipping so that outliers do not widen them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, log

from feedworks.functions.numbers import is_finite
from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize, materialize_with_count

# Prevents floating-point error from dropping a value that lies exactly on a limit.
_TOLERANCE = 1e-12


def compute_sigma_clip_limits(
    df: DataFrame, group_col: str, amount_col: str, sigma: float = 3.0
) -> DataFrame:
    """Compute outlier limits for each group by iterative sigma clipping on a log scale.

    Each pass permanently drops amounts more than ``sigma`` standard deviations from the mean of the
    remaining amounts, until a pass drops nothing. Only finite, positive amounts are considered.
    Passes read only each group's distinct amounts, and skip groups that have converged.

    Returns ``group_col``, ``kept_rows``, ``outlier_rows``, ``low_limit`` and ``high_limit``.
    """
    log_amounts_df = df.select(group_col, log(amount_col).alias("value")).where(
        is_finite(col("value"))
    )
    value_counts_df = materialize(
        log_amounts_df.groupBy(group_col, "value").agg(count("*").alias("weight"))
    )
    active_groups_df = value_counts_df.groupBy(group_col).agg(
        F.sum("weight").alias("total_rows"),
        expr("sum(weight * value) / sum(weight)").alias("mean"),
        F.min("value").alias("keep_from"),
        F.max("value").alias("keep_to"),
    )
    converged_dfs = []
    while True:
        state_df = _run_clipping_pass(
            value_counts_df, active_groups_df, group_col, sigma
        )
        state_df, active_count = materialize_with_count(state_df, ~col("settled"))
        converged_dfs.append(state_df.where("settled"))
        active_groups_df = state_df.where("NOT settled")
        if not active_count:
            break
    return reduce(DataFrame.union, converged_dfs).select(
        group_col,
        "kept_rows",
        (col("total_rows") - col("kept_rows")).alias("outlier_rows"),
        exp(col("mean") - col("reach")).alias("low_limit"),
        exp(col("mean") + col("reach")).alias("high_limit"),
    )


def _run_clipping_pass(
    value_counts_df: DataFrame, state_df: DataFrame, group_col: str, sigma: float
) -> DataFrame:
    """Recompute each group's statistics from its inliers and narrow the bounds for the next pass."""
    inliers_df = lookup_join(value_counts_df, state_df, [group_col], "inner").where(
        "value BETWEEN keep_from AND keep_to"
    )
    # Center moments on the previous mean to avoid catastrophic cancellation when variance is small.
    moments_df = inliers_df.groupBy(group_col, "total_rows", "mean").agg(
        expr("sum(weight) AS kept_rows"),
        expr("sum(weight * (value - mean)) / sum(weight) AS drift"),
        expr("sum(weight * pow(value - mean, 2)) / sum(weight) AS square"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    )
    stddev = expr("if(lowest = highest, 0, sqrt(greatest(square - drift * drift, 0)))")
    stats_df = moments_df.withColumns(
        {"mean": expr("mean + drift"), "reach": stddev * sigma}
    )
    return stats_df.selectExpr(
        "*",
        f"greatest(lowest, mean - reach - {_TOLERANCE}) AS keep_from",
        f"least(highest, mean + reach + {_TOLERANCE}) AS keep_to",
        "keep_from = lowest AND keep_to = highest AS settled",
    )
