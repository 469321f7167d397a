"""A merge-on-read table with one row per key, whose write cost scales with the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from feedworks.functions.names import quoted
from feedworks.operators.dedup import latest_per_key
from feedworks.warehouse.table import Table

_BATCH_RANGE_COLUMNS = ("first_batch", "last_batch")


@dataclass(frozen=True)
class MergedTable:
    """A table that appends each reduced batch as a partition and merges partitions on read.

    ``reduce`` aggregates to one row per key and must be associative, so that it can be reapplied
    to partial results. Compaction is tiered: whenever ``fan_in`` partitions cover the same number
    of batches, they are compacted into one. Over n batches, each row is rewritten O(log n) times
    and a read scans a few partitions per tier. Reads skip partitions whose batch range is
    contained in a wider one, so compaction can safely be interrupted at any point.
    """

    table: Table
    reduce: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    @classmethod
    def of(
        cls, table: Table, reduce: Callable[[DataFrame], DataFrame]
    ) -> "MergedTable":
        return cls(replace(table, partition_by=_BATCH_RANGE_COLUMNS), reduce)

    @classmethod
    def of_latest(
        cls,
        table: Table,
        keys: Sequence[str],
        version: Sequence[str],
        **aggregates: Column,
    ) -> "MergedTable":
        """Return a table that keeps the highest ``version`` per key, regardless of batch order."""
        return cls.of(
            table, partial(latest_per_key, keys=keys, version=version, **aggregates)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to the scan."""
        return self._reduced(_find_maximal_ranges(self._spans()))

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> int:
        """Merge a batch into the table and return the batch's row count after reduction.

        Streaming callers pass ``batch_id`` so that a replay of the last batch is not written twice.
        """
        stored_ranges = self._spans()
        latest_batch_id = max((last for _, last in stored_ranges), default=-1)
        current_batch_id = latest_batch_id + 1 if batch_id is None else batch_id
        if current_batch_id < latest_batch_id:
            # A stream whose checkpoint was reset would double-count every row.
            raise ValueError(f"{self.table.name} is ahead of the stream's checkpoint.")
        reduced_df = self.reduce(batch_df).select(*map(quoted, batch_df.columns))
        if current_batch_id == latest_batch_id:
            # Evaluate the replayed batch anyway, or the streaming state will not advance.
            row_count = reduced_df.count()
        else:
            row_count = self.table.put(
                reduced_df, _range_to_partition((current_batch_id, current_batch_id))
            )
            stored_ranges.append((current_batch_id, current_batch_id))
        self._compact(stored_ranges)
        return row_count

    def _compact(self, stored_ranges: list[tuple[int, int]]) -> None:
        while True:
            candidates = _find_maximal_ranges(stored_ranges)[-self.fan_in :]
            if (
                len(candidates) < self.fan_in
                or len({last - first for first, last in candidates}) > 1
            ):
                break
            stored_ranges.append((candidates[0][0], candidates[-1][1]))
            self.table.put(
                self._reduced(candidates), _range_to_partition(stored_ranges[-1])
            )
        self.table.drop_partitions(
            map(
                _range_to_partition,
                set(stored_ranges) - set(_find_maximal_ranges(stored_ranges)),
            )
        )

    def _spans(self) -> list[tuple[int, int]]:
        return [
            tuple(int(spec[name]) for name in _BATCH_RANGE_COLUMNS)
            for spec in self.table.partitions()
        ]

    def _reduced(self, ranges: list[tuple[int, int]]) -> DataFrame:
        range_filter = concat_ws("-", *_BATCH_RANGE_COLUMNS).isin(
            [f"{first}-{last}" for first, last in ranges]
        )
        df = self.table.read().where(range_filter).drop(*_BATCH_RANGE_COLUMNS)
        return (
            self.reduce(df).select(*map(quoted, df.columns)) if len(ranges) > 1 else df
        )


def _range_to_partition(span: tuple[int, int]) -> dict[str, int]:
    return dict(zip(_BATCH_RANGE_COLUMNS, span))


def _find_maximal_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the batch ranges that are not contained in another range, in ascending order."""
    maximal_ranges = []
    for first, last in sorted(ranges, key=lambda span: (span[0], -span[1])):
        if not maximal_ranges or first > maximal_ranges[-1][1]:
            maximal_ranges.append((first, last))
    return maximal_ranges
