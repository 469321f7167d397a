"""A catalog table with atomic write-then-publish updates.

Every write goes to a new directory. Once it completes, a single catalog statement points the
table or partition at that location. As a result, readers never see partial writes, an interrupted
job leaves each partition in either its old or its new state, a table can be overwritten from a
query that reads it, and no file is ever deleted.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from feedworks.errors import SchemaMismatchError
from feedworks.functions.names import column, quoted, sql_literal
from feedworks.runtime import collect_bounded, observe_row_count
from feedworks.sources.files import FileStore

PartitionSpec = Mapping[str, object]

MAX_PARTITIONS = 1_000_000

# Spark's placeholder for a null or empty partition value in paths and partition listings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROUTE_COLUMN = "split_route"

# Prevents concurrent loads from creating or adding columns to the same table at the same time.
SCHEMA_LOCK = threading.RLock()


@dataclass(frozen=True)
class Table:
    """The catalog table ``name``, with its data files stored under ``folder``."""

    spark: SparkSession
    name: str
    folder: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, replacing nulls in string partition columns with empty strings."""
        df = self.spark.table(self.name)
        partition_columns = [name for name in self.partition_by if name in df.columns]
        return df.fillna("", partition_columns) if partition_columns else df

    def create(self, schema: StructType, comment: str | None = None) -> None:
        """Create the table and its namespace if they do not exist."""
        clauses = [f"({schema.toNullable().toDDL()}) USING {self.file_format}"]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if comment:
            clauses.append(f"COMMENT {sql_literal(comment)}")
        location = self.new_folder()
        FileStore(self.spark).make_folder(location)
        clauses.append(f"LOCATION {sql_literal(location)}")
        self.create_namespace()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {' '.join(clauses)}")

    def create_namespace(self) -> None:
        """Create the table's namespace if it does not exist."""
        namespace = self.name.rpartition(".")[0]
        location = sql_literal(self.folder.rpartition("/")[0])
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )

    def create_view(self, query: str) -> None:
        """Create or replace a view of ``query`` under this table's name."""
        self.create_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def accept(self, schema: StructType) -> None:
        """Create the table with ``schema``, or raise if it has other column names or types."""
        with SCHEMA_LOCK:
            if not self.exists():
                self.create(schema)
                return
        table_fields = _schema_signature(self.spark.table(self.name).schema)
        input_fields = _schema_signature(schema)
        if table_fields != input_fields:
            raise SchemaMismatchError(
                f"The rows do not fit {self.name}: only they have {sorted(input_fields - table_fields)}, "
                f"only the table has {sorted(table_fields - input_fields)}."
            )

    def accept_for(self, df: DataFrame, partition: PartitionSpec) -> None:
        """Like ``accept``, for a single-partition write where ``df`` may omit partition columns."""
        if set(partition) != set(self.partition_by):
            raise ValueError(
                f"A write to {self.name} must give values for {self.partition_by}."
            )
        missing_columns = [name for name in partition if name not in df.columns]
        self.accept(
            df.withColumns(
                {name: lit(partition[name]) for name in missing_columns}
            ).schema
        )

    def add_columns(self, columns: StructType) -> None:
        """Add columns to the table schema. Existing rows are null in the new columns."""
        self._alter(f"ADD COLUMNS ({columns.toNullable().toDDL()})")

    def put(self, df: DataFrame, partition: PartitionSpec | None = None) -> int:
        """Overwrite one partition, or an unpartitioned table, with ``df``.

        Returns the row count observed during the write.
        """
        return self.put_all([df], partition)[0]

    def put_all(
        self,
        dfs: Sequence[DataFrame],
        partition: PartitionSpec | None = None,
        markers: Iterable[PartitionSpec] = (),
    ) -> list[int]:
        """Like ``put``, for several DataFrames that are published atomically.

        ``markers`` are new, empty partitions that are added in the same statement.
        """
        partition = partition or {}
        for df in dfs:
            self.accept_for(df, partition)
        location = self.new_folder()
        row_counts = [self._write(df.drop(*partition), location) for df in dfs]
        self.point_at(location, partition, markers)
        return row_counts

    def put_partitions(self, df: DataFrame, *, gather: bool = False) -> int:
        """Overwrite only the partitions present in ``df``, each one atomically.

        Each task writes one file per partition it has rows for, which can produce many small files.
        ``gather`` adds a rebalance shuffle that writes a small partition as one file and splits a
        large one.
        """
        self.accept(df.schema)
        location = self.new_folder()
        output_df = df.hint("rebalance", *self.partition_by) if gather else df
        row_count = self._write(output_df, location, self.partition_by)
        partition_paths = FileStore(self.spark).find(
            location, "/".join("*=*" for _ in self.partition_by)
        )
        if specs_by_location := {
            f"{location}/{path}": _parse_partition_path(path)
            for path in partition_paths
        }:
            common_values = set.intersection(
                *(set(spec.items()) for spec in specs_by_location.values())
            )
            self._publish(
                specs_by_location,
                self.partitions({key: value for key, value in common_values if value}),
            )
        return row_count

    def point_at(
        self,
        location: str,
        partition: PartitionSpec,
        markers: Iterable[PartitionSpec] = (),
    ) -> None:
        """Set the location of a partition, or of an unpartitioned table."""
        if partition:
            specs_by_location = {location: partition} | {
                self.new_folder(): marker for marker in markers
            }
            self._publish(specs_by_location, existing=self.partitions(partition))
        else:
            self._alter(f"SET LOCATION {sql_literal(location)}")

    def new_folder(self) -> str:
        """Return a unique, unused path under the table's directory."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def partitions(
        self, partial_spec: PartitionSpec | None = None
    ) -> list[dict[str, str | None]]:
        """List the published partitions that match ``partial_spec``, with values as strings."""
        if not self.exists():
            return []
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(partial_spec) if partial_spec else ''}"
        )
        return [
            _parse_partition_path(path)
            for (path,) in collect_bounded(partitions_df, "partitions", MAX_PARTITIONS)
        ]

    def drop_partitions(self, partitions: Iterable[PartitionSpec]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self._alter(f"DROP IF EXISTS {clauses}")

    def superseded_files(self, written_before: datetime) -> DataFrame:
        """Return the ``path`` and ``length`` of files under ``folder`` that hold no live rows.

        These files are safe to delete. ``written_before`` must precede the start of any running
        load, because that load's files are not published yet.
        """
        files_df = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        uri_path = expr("parse_url(_metadata.file_path, 'PATH')").alias("uri_path")
        live_files_df = self.spark.table(self.name).select(uri_path).distinct()
        old_files_df = files_df.where(col("modificationTime") < written_before)
        orphan_files_df = old_files_df.select("path", "length", uri_path).join(
            live_files_df, "uri_path", "anti"
        )
        return orphan_files_df.drop("uri_path")

    def insert(self, df: DataFrame) -> int:
        """Append to a table created by another tool, in its own format, and return the row count.

        Columns are matched by name, case-insensitively. Columns missing from ``df`` are set to
        null, and extra columns raise an error. Unlike ``put``, this is not idempotent.
        """
        input_columns = {name.lower(): name for name in df.columns}
        table_columns = [name.lower() for name in self.spark.table(self.name).columns]
        if extra_columns := [
            input_columns[name] for name in input_columns if name not in table_columns
        ]:
            raise SchemaMismatchError(f"{self.name} lacks the columns {extra_columns}.")
        select_exprs = [
            quoted(input_columns[name]) if name in input_columns else "NULL"
            for name in table_columns
        ]
        aligned_df, get_row_count = observe_row_count(
            df.selectExpr(select_exprs).toDF(*table_columns)
        )
        aligned_df.write.insertInto(self.name)
        return get_row_count()

    def _write(
        self, df: DataFrame, location: str, partition_by: Sequence[str] = ()
    ) -> int:
        df, get_row_count = observe_row_count(df)
        df.write.save(location, self.file_format, "append", list(partition_by) or None)
        return get_row_count()

    def _publish(
        self,
        specs_by_location: Mapping[str, PartitionSpec],
        existing: Iterable[PartitionSpec],
    ) -> None:
        existing_clauses = set(map(_partition_clause, existing))
        add_clauses = []
        for location, partition in specs_by_location.items():
            if _partition_clause(partition) in existing_clauses:
                self._alter(
                    f"{_partition_clause(partition)} SET LOCATION {sql_literal(location)}"
                )
            else:
                add_clauses.append(
                    f"{_partition_clause(partition)} LOCATION {sql_literal(location)}"
                )
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
        self.spark.catalog.refreshTable(self.name)


def write_routed_partition(
    df: DataFrame,
    route: Column,
    targets: Sequence[tuple[Table, list[str]]],
    partition: PartitionSpec,
) -> None:
    """Write one ``partition`` of several tables, each with its own columns, in a single pass.

    ``route`` must evaluate to the index in ``targets`` of each row's destination table.
    """
    for table, column_names in targets:
        table.accept_for(df.select(*map(quoted, column_names)), partition)
    routes_by_column = defaultdict(list)
    for index, (_, column_names) in enumerate(targets):
        for name in column_names:
            routes_by_column[name].append(index)
    routed_columns = [
        when(col(_ROUTE_COLUMN).isin(indices), column(name)).alias(name)
        for name, indices in routes_by_column.items()
    ]
    first_table, _ = targets[0]
    staging_dir = first_table.new_folder()
    routed_df = (
        df.withColumn(_ROUTE_COLUMN, route)
        .select(_ROUTE_COLUMN, *routed_columns)
        .drop(*partition)
    )
    routed_df.write.save(
        staging_dir, first_table.file_format, partitionBy=_ROUTE_COLUMN
    )
    file_store = FileStore(first_table.spark)
    for index, (table, _) in enumerate(targets):
        route_dir = f"{staging_dir}/{_ROUTE_COLUMN}={index}"
        target_dir = table.new_folder()
        file_store.make_folder(route_dir)
        file_store.move(route_dir, target_dir)
        table.point_at(target_dir, partition)


def _schema_signature(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}


def _partition_clause(partition: PartitionSpec) -> str:
    assignments = (
        f"{quoted(name)} = {sql_literal(None if value == '' else value)}"
        for name, value in sorted(partition.items())
    )
    return f"PARTITION ({', '.join(assignments)})"


def _parse_partition_path(path: str) -> dict[str, str | None]:
    """Parse a partition path such as ``year=2024/month=6`` into a partition spec."""
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        unquote(name): None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }
