"""Row-level validation rules and the quality gate applied before writing to silver."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nanvl,
    try_divide,
    when,
)

from feedworks.errors import QualityGateError

# Maps each rule name to a condition. A row fails the rule if the condition is false or null.
Rules = Mapping[str, Column]


def amount_rules(amount_column: str = "sales_amount") -> Rules:
    """Return the default rule for monetary amounts: not null, not NaN and non-negative."""
    return {"amount": nanvl(amount_column, lit(-1)) >= 0}


def sale_rules() -> Rules:
    """Return the default rules for standardized sales: a valid amount, a product and a date."""
    return {
        **amount_rules(),
        "product": col("product_id") != "",
        "time": col("transaction_date").isNotNull(),
    }


def is_valid(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return reduce(and_, rules.values(), lit(True)).eqNullSafe(True)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that are true."""
    return array_compact(
        array([when(condition, name) for name, condition in conditions.items()])
    )


def add_validation_flags(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules`` (comma-separated rule names) and ``is_valid``."""
    failed_rules = [
        when(condition, None).otherwise(name) for name, condition in rules.items()
    ]
    flagged_df = df.withColumn("failed_rules", concat_ws(",", *failed_rules))
    return flagged_df.withColumn("is_valid", col("failed_rules") == "")


def count_valid_rows(
    df: DataFrame, rules: Rules, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``total_rows`` and ``valid_rows`` per group."""
    return df.groupBy(*group_by).agg(
        count("*").alias("total_rows"), count_if(is_valid(rules)).alias("valid_rows")
    )


def add_quality_verdict(counts_df: DataFrame) -> DataFrame:
    """Add ``valid_share`` and ``passed`` to ``count_valid_rows`` output with a ``threshold``.

    A group with a null threshold or no rows passes.
    """
    valid_share = try_divide("valid_rows", "total_rows")
    passed = coalesce(valid_share >= col("threshold"), lit(True))
    return counts_df.withColumns({"valid_share": valid_share, "passed": passed})


def enforce_quality_threshold(df: DataFrame, rules: Rules, threshold: float) -> None:
    """Raise if the fraction of valid rows is below ``threshold``. Reads only the rules' columns."""
    counts_df = count_valid_rows(df, rules).withColumn("threshold", lit(threshold))
    verdict = add_quality_verdict(counts_df).first()
    if not verdict.passed:
        raise QualityGateError(
            f"Only {verdict.valid_rows:,} of {verdict.total_rows:,} rows are valid, "
            f"which is below the threshold of {threshold}."
        )
