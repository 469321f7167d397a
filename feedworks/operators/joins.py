"""Joins between a large, possibly skewed DataFrame and a much smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of an aggregate joined on its own grouping keys. Null-safe join keys
    force a separate shuffle of that small side, so skew join optimization can still apply.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
