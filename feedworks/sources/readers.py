"""Reader selection based on a control row's source type."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from feedworks.config.control import FeedConfig
from feedworks.errors import BlankPathError, NoFilesError, UnsupportedSourceTypeError
from feedworks.sources.csv_files import read_csv
from feedworks.sources.database import DatabaseTable
from feedworks.sources.files import FileStore

FileReader = Callable[[FileStore, list[str]], DataFrame]


def read_parquet(files: FileStore, paths: list[str]) -> DataFrame:
    """Read Parquet files, merging schemas to keep columns that only some files have."""
    locations = [location for group, _ in files.readable(paths) for location in group]
    return files.spark.read.option("mergeSchema", True).parquet(*locations)


def read_source(
    config: FeedConfig,
    files: FileStore,
    databases: Mapping[str, DatabaseTable] | None = None,
    csv_reader: FileReader = read_csv,
) -> DataFrame:
    """Read a control row's source, including every file at its location regardless of name.

    A ``db`` source must have an entry in ``databases`` under its name, which keeps credentials out
    of the control table. Raises an error if the location has no files, or if all of them have the
    extension of another format.
    """
    if not config.location:
        raise BlankPathError(f"Source {config.source_name!r} has a blank source_path.")
    if config.kind == "db" and config.source_name in (databases or {}):
        high_water_mark = config.last_processed_value if config.is_incremental else None
        return databases[config.source_name].read(
            files.spark, config.watermark_column, high_water_mark
        )
    readers = {"csv": csv_reader, "parquet": read_parquet}
    if config.kind not in readers:
        raise UnsupportedSourceTypeError(
            f"No reader is set up for type {config.source_type!r} of source {config.source_name!r}."
        )
    other_extensions = tuple(
        f".{file_format}" for file_format in readers if file_format != config.kind
    )
    paths = [file.path for file in files.list_files(config.location)]
    if all(path.lower().endswith(other_extensions) for path in paths):
        raise NoFilesError(
            f"Source {config.source_name!r} has no {config.kind} files at {config.location}."
        )
    return readers[config.kind](files, paths)
