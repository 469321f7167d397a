"""Skew-tolerant ordered window scans per key, used for SCD2 history and as-of joins.

A regular window sends all rows of a key to one task, which is fine for most keys. Rows of hot keys
are instead range-partitioned on (key, order) into equal-sized slices. Their windows run within each
slice, and state is carried across slices through a summary with one row per key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from feedworks.operators.dedup import hash_sort_prefix
from feedworks.operators.joins import lookup_join
from feedworks.runtime import collect_bounded, materialize, materialize_with_count

# A key is hot if its estimated size reaches both this row count and this fraction of all rows.
HOT_KEY_ROWS = 50_000
HOT_KEY_SHARE = 1e-4

_SAMPLES_PER_HOT_KEY = 50
_SLICES_PER_TASK = 4
_KEY_HASH_COLUMN = "_key_hash"
_SLICE_COLUMN = "_slice"
_WHOLE_KEY_SLICE = -1
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class WindowScan(NamedTuple):
    """A window computation over a key's ordered rows, which may be split into slices."""

    # Computes the result within a slice, given the window over its rows.
    local: Callable[[WindowSpec], Column]
    # Aggregates a slice into its summary, given each row's sort position.
    summary: Callable[[Column], Column]
    # Computes the value from other slices, given the summary column name and a window over slices.
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_scan(value_column: str) -> WindowScan:
    """Build a scan for the last non-null ``value_column`` in the key's preceding rows."""

    def last_preceding_value(name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(window.rowsBetween(*_PRECEDING_FRAME))

    return WindowScan(
        local=partial(last_preceding_value, value_column),
        summary=lambda position: max_by(
            value_column, when(isnotnull(value_column), position)
        ),
        carried=last_preceding_value,
    )


def lead_scan(value_column: str) -> WindowScan:
    """Build a scan for ``value_column`` in the key's next row. The column must not be null."""
    return WindowScan(
        local=lead(value_column).over,
        summary=partial(min_by, value_column),
        carried=lambda name, window: lead(name).over(window),
    )


def row_number_scan() -> WindowScan:
    """Build a scan for the 1-based row number within each key."""
    return WindowScan(
        local=F.row_number().over,
        summary=lambda _: count("*"),
        carried=lambda name, window: F.sum(name).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda row_number, offset: (row_number + zeroifnull(offset)).cast(
            "int"
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Skew handling never affects results."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_key_rows: int,
    ) -> "Timeline":
        """Detect the hot keys in ``df`` and range-partition their rows into slices."""
        df, total_rows = materialize_with_count(
            df.withColumn(_KEY_HASH_COLUMN, hash_sort_prefix(keys))
        )
        df = df.withColumn(_SLICE_COLUMN, lit(_WHOLE_KEY_SLICE))
        hot_hashes = _find_hot_key_hashes(df, total_rows, hot_key_rows)
        if hot_hashes:
            is_hot = col(_KEY_HASH_COLUMN).isin(hot_hashes)
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            hot_df = df.where(is_hot).repartitionByRange(
                _SLICES_PER_TASK * shuffle_partitions, *keys, *order_by
            )
            # Spark samples the range boundaries, so materialize to keep the slice IDs stable.
            sliced_df = materialize(
                hot_df.withColumn(_SLICE_COLUMN, spark_partition_id())
            )
            df = df.where(~is_hot).union(sliced_df)
        return cls(df, keys, order_by, bool(hot_hashes))

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows used by subsequent scans."""
        return replace(self, rows=self.rows.where(condition))

    def add(self, **scans: WindowScan) -> "Timeline":
        """Add a column for each of the named ``scans``."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(_KEY_HASH_COLUMN, *slice_keys).orderBy(
            *self.order
        )
        columns = {name: scan.local(slice_window) for name, scan in scans.items()}
        df = self.rows
        if self.has_hot_keys:
            # Safe to broadcast: slices are ranges, so this has fewer rows than hot keys + slices.
            df = lookup_join(df, broadcast(self._carried(scans)), slice_keys)
            columns = {
                name: scans[name].combine(columns[name], col(name)) for name in scans
            }
        return replace(self, rows=df.withColumns(columns))

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        position = struct(*self.order)
        summaries_df = (
            self.rows.where(col(_SLICE_COLUMN) != _WHOLE_KEY_SLICE)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(scan.summary(position).alias(name) for name, scan in scans.items()))
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return summaries_df.withColumns(
            {name: scans[name].carried(name, key_window) for name in scans}
        )


def _find_hot_key_hashes(
    df: DataFrame, total_rows: int, hot_key_rows: int
) -> list[int]:
    """Detect hot keys by sampling and return their hashes (at most about 1 / HOT_KEY_SHARE)."""
    threshold = max(hot_key_rows, total_rows * HOT_KEY_SHARE)
    if total_rows < threshold:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts_df = df.sample(fraction, seed=0).groupBy(_KEY_HASH_COLUMN).count()
    hot_keys_df = counts_df.where(col("count") >= threshold * fraction)
    return [key_hash for key_hash, _ in collect_bounded(hot_keys_df, "hot keys")]


def as_of_join(
    events_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    event_time: str,
    change_time: str,
    change_order: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each event to the attributes of its key's latest change at or before the event time.

    The integer column ``change_order`` breaks ties between simultaneous changes. Null keys and
    times never match. Events and changes are unioned into one timeline, so an event is never
    paired with more than one change.
    """
    state_columns = [
        name for name in changes_df.columns if name not in (key, change_time)
    ]
    change_points_df = changes_df.dropna(subset=[key, change_time]).select(
        key,
        col(change_time).alias(event_time),
        lit(False).alias("_is_event"),
        col(change_order).alias("_tie"),
        struct(*state_columns).alias("_state"),
    )
    # The hash is only a salt that spreads events with the same key and time across slices.
    event_points_df = events_df.withColumns(
        {"_is_event": lit(True), "_tie": F.hash(*events_df.columns)}
    )
    points_df = event_points_df.unionByName(change_points_df, allowMissingColumns=True)
    timeline = Timeline.of(
        points_df, [key], [event_time, "_is_event", "_tie"], hot_key_rows
    )
    matched_df = timeline.add(_match=lag_scan("_state")).rows
    return matched_df.where("_is_event").select(*events_df.columns, "_match.*")


def build_scd2_versions(
    states_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build numbered SCD Type 2 versions from one state per key and time.

    A new version starts whenever any of ``tracked_columns`` changes, using null-safe comparison.
    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    state = struct(*tracked_columns).alias("state")
    points_df = states_df.select(*keys, col(time_column).alias("valid_from"), state)
    versions = (
        Timeline.of(points_df, keys, ["valid_from"], hot_key_rows)
        .add(before=lag_scan("state"))
        .where(~equal_null("state", "before"))
        .add(version_no=row_number_scan(), valid_to=lead_scan("valid_from"))
    )
    return versions.rows.select(
        *keys, "version_no", "state.*", "valid_from", "valid_to"
    )
