"""Streaming ingestion from a landing folder into bronze."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedworks.functions.names import fingerprint
from feedworks.runtime import MAX_METADATA_ROWS, collect_bounded
from feedworks.sources.csv_files import read_csv, text_schema
from feedworks.sources.files import FileStore
from feedworks.streaming.running import get_batch_name, for_each_batch
from feedworks.warehouse.bronze import BronzeTable

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_folder(
    files: FileStore,
    folder: str,
    columns: Sequence[str],
    bronze: BronzeTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Append each new CSV file to bronze once, with ``file_path`` and fields mapped by position.

    Spark's file source discovers new files, and each micro-batch parses them by the same rules as a
    batch load. Each micro-batch is one bronze load, so a replay overwrites its earlier write.

    The file source ignores hidden files, whose names start with ``_`` or a dot. A notice file is
    written for each one when the writer is created and after every micro-batch, so hidden files are
    picked up after the next visible file arrives or on restart.
    """
    notice_store = FileStore(files.spark, f"{checkpoint}/notices")

    def read_records(paths: list[str]) -> DataFrame:
        return read_csv(
            files, paths, expected=columns, path_column="file_path", by_position=True
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [
            path for (path,) in collect_bounded(batch_df.distinct(), "files in a batch")
        ]
        bronze.append(read_records(paths), get_batch_name(checkpoint, batch_id))
        _write_hidden_file_notices(files, folder, notice_store)

    def read_file_stream(
        store: FileStore, path: str, file_format: str, schema: str
    ) -> DataFrame:
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d", "maxFilesPerTrigger": MAX_METADATA_ROWS // 2}
        (location,) = store.reader_paths([path])
        return files.spark.readStream.load(location, file_format, schema, **options)

    bronze.create(text_schema(["file_path", *columns]))
    _write_hidden_file_notices(files, folder, notice_store)
    visible_paths_df = read_file_stream(
        files, folder, "binaryFile", _LISTING_SCHEMA
    ).select(files.path_column())
    hidden_paths_df = read_file_stream(notice_store, "given", "text", "value string")
    return for_each_batch(
        visible_paths_df.union(hidden_paths_df), checkpoint, append_batch
    )


def _write_hidden_file_notices(
    files: FileStore, folder: str, notice_store: FileStore
) -> None:
    """Write a notice file containing the path of each hidden file that doesn't have one yet."""
    notice_store.make_folder("given")
    existing_notices = set(notice_store.find("given", "*"))
    for file in files.list_files(folder, names="[_.]*"):
        if fingerprint(file.path) not in existing_notices:
            temp_path = f"drafts/{uuid.uuid4().hex}"
            notice_store.write_text(temp_path, file.path)
            notice_store.move(temp_path, f"given/{fingerprint(file.path)}")
