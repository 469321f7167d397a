"""Deduplicate rows by key. Null keys are treated as equal.

Every operator reduces each input partition to one row per key before the shuffle, so even a heavily
skewed key contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct, to_json, trim, when
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from feedworks.functions.names import column, quoted

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def hash_sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash of ``keys`` to use as the leading key in sort-based grouping.

    Spark's fast sort comparison uses only the first eight bytes of the key, and identifiers tend to
    share a common prefix.
    """
    return F.hash(*map(quoted, keys))


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this rank filter as a window group limit on both sides of the shuffle.
    """
    window = Window.partitionBy(hash_sort_prefix(keys), *map(quoted, keys)).orderBy(
        *order_by
    )
    return (
        rows.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus any named ``aggregates``.

    Nulls sort lowest. Rows with the same key and ``version`` must be exact duplicates, and the last
    ``version`` column must never be null.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    # Hash aggregation needs fixed-width values; for other types, a ranking window is faster.
    supports_hash_agg = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    )
    if not aggregates and not supports_hash_agg:
        return keep_first_per_key(rows, keys, [column(name).desc() for name in version])
    sort_key = struct(*map(quoted, version)) if len(version) > 1 else column(version[0])
    latest_values = {
        field.name: max_by(column(field.name), sort_key) for field in value_fields
    }
    return _aggregate_by_keys(rows, keys, latest_values | aggregates)


def deduplicate(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep one whole row per key, ignoring any ``keys`` that are not in the schema.

    If no key column exists, all rows are kept. Duplicates are ranked by ``prefer`` and then by the
    other columns, nulls last, so the result does not depend on input order or partitioning.
    """
    existing_keys = [key for key in keys if key in rows.columns]
    if not existing_keys:
        return rows
    tiebreakers = [
        _to_sortable_column(name, data_type).asc_nulls_last()
        for name, data_type in rows.dtypes
        if name not in existing_keys
    ]
    return (
        keep_first_per_key(rows, existing_keys, [*prefer, *tiebreakers])
        if tiebreakers
        else rows.distinct()
    )


def build_golden_records(
    rows: DataFrame, key: str, fields: Sequence[str], version: str, **aggregates: Column
) -> DataFrame:
    """Build one record per key from the latest non-null, non-blank value of each string field."""
    latest_values = {
        name: max_by(name, when(trim(name) != "", col(version))) for name in fields
    }
    return _aggregate_by_keys(rows, [key], latest_values | aggregates)


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], agg_exprs: dict[str, Column]
) -> DataFrame:
    grouped = rows.groupBy(hash_sort_prefix(keys).alias("_prefix"), *map(quoted, keys))
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).drop(
        "_prefix"
    )


def _to_sortable_column(name: str, data_type: str) -> Column:
    """Serialize the column to JSON if its type contains a map, since maps are not orderable."""
    return to_json(column(name)) if "map<" in data_type else column(name)
