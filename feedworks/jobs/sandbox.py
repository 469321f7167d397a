"""An isolated, empty environment for restoring an extract to its original delivery formats."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedworks.environment import Environment
from feedworks.functions.names import quoted, sql_literal
from feedworks.functions.paths import is_covered_by
from feedworks.jobs.extract import VENDOR_COLUMNS, read_table, table_path
from feedworks.operators.standardize import Treatment
from feedworks.runtime import collect_bounded, map_concurrently, new_scratch_path
from feedworks.sources.database import DatabaseTable
from feedworks.sources.files import FileStore
from feedworks.streaming.running import run_available_now
from feedworks.warehouse.bronze import BronzeTable
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.silver import SilverTable

StreamWriterFactory = Callable[[DataFrame], Sequence[DataStreamWriter]]

# Alias for row_id in the bronze views, so that mappings cannot mistake it for a vendor column.
ARRIVAL_ORDER_COLUMN = "bronze_row_id"
KEEP_LATEST_DELIVERY = Treatment(arrival_column=ARRIVAL_ORDER_COLUMN)


class Sandbox:
    """An environment with its own namespaces and scratch directory. Rows are loaded unchanged."""

    def __init__(
        self, spark: SparkSession, data_dir: str, env_name: str = "dev"
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_scratch_path(spark, "sandbox")
        self.checkpoint = f"{self.root}/checkpoint"
        self.files = FileStore(spark, f"{self.root}/files")
        self.warehouse = Warehouse(
            spark, f"{self.root}/tables", f"{env_name}_{self.root[-12:]}_"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the extract."""
        return read_table(self.spark, self.data_dir, name)

    def delivering_sources(self) -> set[str]:
        """Return the sources in the control table that have rows in the carrier feed."""
        feed_sources_df = self.table("carrier_feed").select("source_name").distinct()
        configured_df = feed_sources_df.join(self.table("control_table"), "source_name")
        return {
            row.source_name for row in collect_bounded(configured_df, "control rows")
        }

    def environment(
        self, databases: dict[str, DatabaseTable] | None = None
    ) -> Environment:
        """Build an ``Environment`` for this sandbox, driven by the extract's control table."""
        control_df = self.table("control_table")
        return Environment(
            self.warehouse, control_df, self.files, databases or {}, VENDOR_COLUMNS
        )

    def land_csv_files(
        self, path_filter: str | None = None, store: FileStore | None = None
    ) -> None:
        """Recreate the CSV files from the landing lines, optionally filtered by file or folder."""
        lines_df = self.table("landing_lines")
        if path_filter is not None:
            lines_df = lines_df.where(is_covered_by(col("file_path"), path_filter))
        self.land_lines(lines_df, store)

    def land_lines(self, lines_df: DataFrame, store: FileStore | None = None) -> None:
        """Write lines to their original files, using one task per file and a spillable sort."""
        store = store or self.files
        staging_dir = f"/_unpacked-{uuid.uuid4().hex}"
        (
            lines_df.repartition("file_path")
            .sortWithinPartitions("file_path", "line_no")
            .select("file_path", "line_text")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_path")
            .text(store.location(staging_dir))
        )

        def move_part_file(part_path: str) -> None:
            file_path = unquote(posixpath.dirname(part_path).removeprefix("file_path="))
            store.move(f"{staging_dir}/{part_path}", file_path)

        map_concurrently(
            self.spark, move_part_file, store.find(staging_dir, "file_path=*/part-*")
        )

    def land_mapping_files(self, table_name: str = "mapping_files") -> None:
        """Write the mapping documents to the file store."""
        documents = collect_bounded(self.table(table_name), "mapping files")
        map_concurrently(self.spark, lambda row: self.files.write_text(*row), documents)

    def land_broker_files(self, folder: str) -> None:
        """Write the broker feed to ``folder`` as Parquet files."""
        self.table("broker_feed").write.parquet(self.files.location(folder))

    def fill_database(self, url: str | None = None) -> DatabaseTable:
        """Copy the policy changes into a new table in the database at ``url``.

        Defaults to an embedded Derby database, which only a single-process session can access.
        """
        if url is None:
            root_uri = urlparse(self.root)
            if root_uri.scheme not in ("", "file"):
                raise ValueError(
                    "Give the address of a database that all executors can reach."
                )
            url = f"jdbc:derby:{root_uri.path}/database;create=true"
        table_name = f"policy_changes_{uuid.uuid4().hex[:8]}"
        self.table("policy_changes").write.option("batchsize", 10_000).jdbc(
            url, table_name
        )
        return DatabaseTable(url, table_name, split_column='"change_id"')

    def bronze_view(self, source_name: str) -> BronzeTable:
        """Create a source's bronze table as a view over its carrier feed rows, avoiding a copy."""
        feed_path = quoted(table_path(self.data_dir, "carrier_feed"))
        bronze = self.warehouse.bronze(source_name)
        bronze.table.create_view(
            f"SELECT row_id AS {ARRIVAL_ORDER_COLUMN}, * EXCEPT (row_id, source_name, delivered_at) "
            f"FROM parquet.{feed_path} WHERE source_name = {sql_literal(source_name)}"
        )
        return bronze

    def after_ingestion(self, source_names: Iterable[str]) -> Environment:
        """Build an environment with the mapping files and a ``bronze_view`` for each source."""
        self.land_mapping_files()
        map_concurrently(self.spark, self.bronze_view, source_names)
        env = self.environment()
        control_df = env.control.withColumn("target_table", lit(None).cast("string"))
        return replace(env, control=control_df)

    def prior_customers(self) -> SilverTable:
        """Seed the shared silver customers table with data from prior runs and return it."""
        silver = self.warehouse.silver("customers")
        silver.table.put_partitions(self.table("prior_customers"))
        return silver

    def replay(
        self,
        df: DataFrame,
        time_column: str,
        restart_times: Sequence[datetime],
        build_writers: StreamWriterFactory,
    ) -> None:
        """Replay ``df`` as a file stream that stops and resumes at each of ``restart_times``."""
        period = sum((col(time_column) >= ts).cast("int") for ts in restart_times)
        df.withColumn("period", period).write.parquet(
            self.files.location("/held"), partitionBy="period"
        )
        # Seed the stream with an empty file so its tables are created even if no data arrives.
        df.limit(0).write.parquet(self.files.location("/arrived/start"))
        (input_dir,) = self.files.reader_paths(["/arrived"])
        writers = build_writers(
            self.spark.readStream.schema(df.schema).parquet(f"{input_dir}/*")
        )
        for index in range(len(restart_times) + 1):
            if self.files.list_files(f"/held/period={index}"):
                self.files.move(f"/held/period={index}", f"/arrived/{index}")
            run_available_now(*writers)
