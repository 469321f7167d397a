"""Silver layer: one table per entity, shared by all sources and partitioned by source and run."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from feedworks.operators.lineage import Run, add_lineage, move_lineage_last
from feedworks.warehouse.table import PartitionSpec, Table

RUN_PARTITION_COLUMNS = ("source_name", "run_id")
# Sentinel source name for tombstones: empty partitions whose run_id identifies a replaced run.
_REPLACED_RUN_MARKER = "(replaced run)"


@dataclass(frozen=True)
class SilverTable:
    """An entity table where appending, replacing or rolling back a run never rewrites others."""

    table: Table

    def read(self) -> DataFrame:
        """Return the rows of all runs that have not been replaced by a full load."""
        df = move_lineage_last(self.table.read())
        for marker in self._markers():
            df = df.where(~_run_predicate(*json.loads(marker["run_id"])))
        return df

    def accept(self, df: DataFrame) -> None:
        """Create the table for ``df``, or raise if it exists with other column names or types."""
        self.table.accept(add_lineage(df, Run(), source_name="").schema)

    def append(self, df: DataFrame, source_name: str, run: Run) -> int:
        """Append ``df`` with lineage columns as a single run and return the row count.

        Columns are matched by name. Mismatched names or types raise ``SchemaMismatchError``.
        """
        return self.append_all([df], source_name, run)[0]

    def append_all(
        self, dfs: Sequence[DataFrame], source_name: str, run: Run
    ) -> list[int]:
        """Like ``append``, for a run of several DataFrames. Writing a run again overwrites it."""
        dfs_with_lineage = [add_lineage(df, run, source_name) for df in dfs]
        return self.table.put_all(
            dfs_with_lineage, {"source_name": source_name, "run_id": run.run_id}
        )

    def append_sources(self, df: DataFrame, run: Run) -> int:
        """Like ``append``, for a multi-source DataFrame that has a ``source_name`` column."""
        return self.table.put_partitions(add_lineage(df, run))

    def replace_source(self, df: DataFrame, source_name: str, run: Run) -> int:
        """Replace all rows of the source with ``df`` (a full load).

        A single statement publishes the new run and tombstones the old ones. Even if the load is
        interrupted, ``read`` returns either the old rows or the new rows, never both or neither.
        """
        return self.replace_source_by_all([df], source_name, run)[0]

    def replace_source_by_all(
        self, dfs: Sequence[DataFrame], source_name: str, run: Run
    ) -> list[int]:
        """Like ``replace_source``, for a run of several DataFrames."""
        self.drop_replaced_runs(source_name)
        markers = [
            {
                "source_name": _REPLACED_RUN_MARKER,
                "run_id": json.dumps([source_name, old_run_id]),
            }
            for old_run_id in self.run_ids(source_name) - {run.run_id}
        ]
        dfs_with_lineage = [add_lineage(df, run, source_name) for df in dfs]
        partition = {"source_name": source_name, "run_id": run.run_id}
        row_counts = self.table.put_all(dfs_with_lineage, partition, markers)
        self._drop_marked(markers)
        return row_counts

    def drop_replaced_runs(self, source_name: str) -> None:
        """Drop tombstoned runs left by a full load that was interrupted after publishing."""
        self._drop_marked(
            [m for m in self._markers() if json.loads(m["run_id"])[0] == source_name]
        )

    def run_ids(self, source_name: str) -> set[str]:
        """Return the source's run IDs. A run is listed only once it is fully written."""
        return {
            spec["run_id"] or ""
            for spec in self.table.partitions({"source_name": source_name})
        }

    def read_run(self, source_name: str, run_id: str) -> DataFrame:
        return self.read().where(_run_predicate(source_name, run_id))

    def latest_run_id(self, source_name: str) -> str | None:
        """Return the ID of the source's most recently ingested run, or None if it has no rows."""
        source_df = self.read().where(col("source_name") == source_name)
        return source_df.agg(
            F.max(struct("ingestion_timestamp", "run_id"))["run_id"]
        ).first()[0]

    def roll_back(self, source_name: str, run_id: str) -> int:
        """Roll back a run in a single catalog statement and return the number of rows removed."""
        row_count = self.read_run(source_name, run_id).count()
        self.table.drop_partitions([{"source_name": source_name, "run_id": run_id}])
        return row_count

    def _markers(self) -> list[PartitionSpec]:
        return self.table.partitions({"source_name": _REPLACED_RUN_MARKER})

    def _drop_marked(self, markers: list[PartitionSpec]) -> None:
        run_partitions = [
            dict(zip(RUN_PARTITION_COLUMNS, json.loads(marker["run_id"])))
            for marker in markers
        ]
        self.table.drop_partitions([*run_partitions, *markers])


def _run_predicate(source_name: str, run_id: str) -> Column:
    return (col("source_name") == source_name) & (col("run_id") == run_id)
