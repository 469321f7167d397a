"""Ingest each landed file exactly once, using a ledger that also detects resent duplicates."""

import posixpath
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)

from feedworks.errors import SourceError
from feedworks.functions.names import fingerprint
from feedworks.functions.paths import parent_folder
from feedworks.operators.joins import lookup_join
from feedworks.operators.lines import compute_file_fingerprints
from feedworks.runtime import create_local_df, map_concurrently, materialize, union_all
from feedworks.sources.csv_files import read_csv, scan_lines
from feedworks.sources.files import FileStore
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.table import Table

# Spark keeps the paths of scanned files in memory, so a larger backlog is split across runs.
MAX_FILES_PER_RUN = 1_000_000

_LEDGER_SCHEMA = (
    "file_path string, landed_at timestamp, fingerprint string, status string, same_as string, "
    "record_count long, run_no int"
)


def get_ledger_table(warehouse: Warehouse) -> Table:
    """Return the audit table that records every processed file and its status."""
    return warehouse.table("audit", "file_ledger", partition_by=["run_no"])


def ingest_new_files(
    warehouse: Warehouse, file_store: FileStore, arrivals_df: DataFrame
) -> DataFrame:
    """Load the CSV files in ``arrivals_df`` that are not in the ledger, and return the full ledger.

    ``arrivals_df`` has one row per file, as returned by ``FileStore.arrivals``. Each file is loaded
    into the bronze table named after its folder, unless its lines duplicate an earlier file there.
    The ledger is written last, so the next run overwrites the output of an interrupted one.
    """
    ledger = get_ledger_table(warehouse)
    ledger.accept(create_local_df(warehouse.spark, [], _LEDGER_SCHEMA).schema)
    while (
        _ingest_next_batch(warehouse, file_store, arrivals_df, ledger)
        == MAX_FILES_PER_RUN
    ):
        pass
    return ledger.read()


def _ingest_next_batch(
    warehouse: Warehouse, file_store: FileStore, arrivals_df: DataFrame, ledger: Table
) -> int:
    """Process the oldest files not yet in the ledger, and return the number of files processed."""
    run_no = len(ledger.partitions()) + 1
    unprocessed_df = arrivals_df.join(ledger.read(), "file_path", "anti").select(
        "file_path", "landed_at"
    )
    oldest_files = (
        unprocessed_df.orderBy("landed_at", "file_path")
        .limit(MAX_FILES_PER_RUN)
        .toArrow()
    )
    entries_df = create_local_df(warehouse.spark, [], _LEDGER_SCHEMA)
    if paths := oldest_files["file_path"].to_pylist():
        new_files_df = warehouse.spark.createDataFrame(oldest_files).withColumn(
            "run_no", lit(run_no)
        )
        fingerprinted_df = _attach_fingerprints(
            new_files_df, compute_file_fingerprints(scan_lines(file_store, paths))
        )
        entries_df = materialize(_build_ledger_entries(fingerprinted_df, ledger.read()))
        for path in _collect_paths(entries_df.where("fingerprint IS NULL")):
            if not file_store.is_empty(path):
                raise SourceError(f"{path} has lines, but none of them could be read.")
        counts_df = _load_to_bronze(
            warehouse,
            file_store,
            _collect_paths(entries_df.where("status = 'LOADED'")),
            run_no,
        )
        entries_df = entries_df.join(counts_df, "file_path", "left").fillna(
            0, "record_count"
        )
    ledger.put(entries_df, {"run_no": run_no})
    return len(paths)


def _collect_paths(entries_df: DataFrame) -> list[str]:
    return sorted(entries_df.select("file_path").toArrow()["file_path"].to_pylist())


def _attach_fingerprints(
    new_files_df: DataFrame, fingerprints_df: DataFrame
) -> DataFrame:
    """Join fingerprints to new files, failing if a fingerprint's path matches no file.

    Only empty files may lack a fingerprint; unmatched files would all look like duplicates.
    """
    error_message = concat(
        lit("Arrivals must be spelt as the store lists them: "), "file_path"
    )
    run_no = coalesce("run_no", raise_error(error_message))
    return new_files_df.join(fingerprints_df, "file_path", "full").withColumn(
        "run_no", run_no
    )


def _build_ledger_entries(new_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build entries for new files. The earliest file per folder and fingerprint is the original."""
    dedup_keys = ["folder", "fingerprint"]
    folder = parent_folder(col("file_path"))
    originals_df = (
        ledger_df.unionByName(new_files_df, allowMissingColumns=True)
        .withColumn("folder", folder)
        .groupBy(dedup_keys)
        .agg(
            min_by("file_path", struct("run_no", "landed_at", "file_path")).alias(
                "original"
            )
        )
    )
    is_duplicate = col("original") != col("file_path")
    return lookup_join(
        new_files_df.withColumn("folder", folder), originals_df, dedup_keys
    ).select(
        "file_path",
        "landed_at",
        "fingerprint",
        when(is_duplicate, "RESENT").otherwise("LOADED").alias("status"),
        when(is_duplicate, col("original")).alias("same_as"),
        "run_no",
    )


def _load_to_bronze(
    warehouse: Warehouse, file_store: FileStore, paths: list[str], run_no: int
) -> DataFrame:
    """Append the files to bronze and return per-file record counts, read back from bronze."""
    paths_by_folder = defaultdict(list)
    for path in paths:
        paths_by_folder[posixpath.dirname(path)].append(path)

    def load_folder(folder: str) -> DataFrame:
        records_df = read_csv(
            file_store, paths_by_folder[folder], path_column="file_path"
        )
        load_id = f"files-{run_no}-{fingerprint(folder)}"
        bronze = warehouse.bronze(posixpath.basename(folder))
        bronze.append(records_df, load_id)
        return bronze.read(load_id).select("file_path")

    written_dfs = map_concurrently(warehouse.spark, load_folder, paths_by_folder)
    record_paths_df = union_all(warehouse.spark, written_dfs, "file_path string")
    return record_paths_df.groupBy("file_path").agg(count("*").alias("record_count"))
