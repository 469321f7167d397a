"""File access on any storage that Spark supports, using the paths given in configuration."""

import posixpath
import re
from codecs import BOM_UTF8
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)

from feedworks.runtime import create_local_df, new_scratch_path

# Marker and metadata files written by Hadoop, Spark and file managers, plus in-progress uploads.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..*\.crc|\.DS_Store|.*\._COPYING_"
)


class StoredFile(NamedTuple):
    """File metadata from a directory listing."""

    path: str
    size: int
    modified_millis: int


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers would silently skip the file because of its name."""
    return posixpath.basename(path).startswith(("_", "."))


@dataclass(frozen=True)
class FileStore:
    """Resolves configured paths relative to ``root``, or uses them as is if there is no root."""

    spark: SparkSession
    root: str = ""

    def location(self, path: str) -> str:
        """Resolve ``path`` to its storage location."""
        if self.root and ".." in path.split("/"):
            raise ValueError(f"The path {path!r} leads out of {self.root}.")
        return f"{self.root}/{path.removeprefix('/')}" if self.root else path

    def absolute(self, location: str) -> str:
        """Return the fully qualified form of ``location``, including its scheme."""
        fs, hadoop_path = self._resolve(location)
        return fs.makeQualified(hadoop_path).toString()

    def reader_paths(self, paths: Iterable[str]) -> list[str]:
        """Return locations with glob characters escaped, so a Spark reader won't expand them."""
        return [_escape_glob(self.location(path)) for path in paths]

    def readable(self, paths: Iterable[str]) -> list[tuple[list[str], Column]]:
        """Group files for scanning, returning each group's reader paths and file path column.

        Hidden files (see ``is_hidden``) are first staged in the shared folder under a visible name.
        """
        paths = list(paths)
        visible_paths = self.reader_paths(path for path in paths if not is_hidden(path))
        staged_groups = [
            ([self._staged(path)], lit(path)) for path in paths if is_hidden(path)
        ]
        return (
            [(visible_paths, self.path_column()), *staged_groups]
            if visible_paths
            else staged_groups
        )

    def block_reader(self) -> DataFrameReader:
        """Return a reader that assigns one file block per task, so each can number its lines."""
        block_size = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        conf = {
            "spark.sql.files.openCostInBytes": block_size,
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        }
        cloned_session = self.spark._jsparkSession.cloneSession()
        return SparkSession(self.spark.sparkContext, cloned_session, conf).read

    def path_column(self) -> Column:
        """Return a column with each scanned row's file path, in the form used by configuration."""
        # The scan returns a URI. Escape plus signs so that they are not decoded as spaces.
        uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
        return substr(url_decode(uri), lit(len(self._root_prefix) + 1))

    def list_files(self, path: str, names: str | None = None) -> list[StoredFile]:
        """List the file at ``path``, or the files directly in that folder, sorted by name.

        Excludes marker files and, if the glob pattern ``names`` is given, files that don't match.
        """
        fs, hadoop_path = self._resolve(self.location(path))
        if not fs.exists(hadoop_path):
            return []
        statuses = self._matching(path, names) if names else fs.listStatus(hadoop_path)
        files = (
            StoredFile(
                status.getPath().toString().removeprefix(self._root_prefix),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
            if status.isFile()
        )
        return sorted(
            file
            for file in files
            if not _MARKER_FILE_PATTERN.fullmatch(file.path.split("/")[-1])
        )

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match the glob ``pattern``, relative to ``folder``."""
        prefix = self.absolute(self.location(folder)) + "/"
        matches = self._matching(folder, pattern)
        return [status.getPath().toString().removeprefix(prefix) for status in matches]

    def arrivals(self, paths: Iterable[str]) -> DataFrame:
        """Return ``file_path`` and ``landed_at`` (modification time) for the files at ``paths``."""
        files = {file for path in paths for file in self.list_files(path)}
        listing_df = create_local_df(
            self.spark, files, "file_path string, size long, modified long"
        )
        return listing_df.select(
            "file_path", timestamp_millis("modified").alias("landed_at")
        )

    def read_documents(self, files: list[StoredFile]) -> DataFrame:
        """Read ``file_path`` and full ``content`` of small files, including those Spark skips."""
        skipped_paths = {
            file.path for file in files if file.size == 0 or is_hidden(file.path)
        }
        contents = [(path, self.read_text(path)) for path in skipped_paths]
        documents_df = create_local_df(
            self.spark, contents, "file_path string, content string"
        )
        locations = self.reader_paths(
            file.path for file in files if file.path not in skipped_paths
        )
        if not locations:
            return documents_df
        scanned_df = self.spark.read.text(locations, wholetext=True)
        return documents_df.union(scanned_df.select(self.path_column(), "value"))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._resolve(self.location(path))
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def is_empty(self, path: str) -> bool:
        """Return whether a plain or compressed file is empty, ignoring a byte order mark."""
        fs, hadoop_path = self._resolve(self.location(path))
        codec = self._codecs.getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            return not stream.readNBytes(len(BOM_UTF8) + 1).removeprefix(BOM_UTF8)

    def write_text(self, path: str, content: str) -> None:
        """Create a small text file. Raise rather than overwrite if it already exists."""
        fs, hadoop_path = self._resolve(self.location(path))
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content.encode())

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they don't exist."""
        fs, hadoop_path = self._resolve(self.location(path))
        fs.mkdirs(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder. Raise if the destination already exists."""
        fs, source = self._resolve(self.location(path))
        _, target = self._resolve(self.location(new_path))
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Cannot move {path} to {new_path}.")

    def _matching(self, folder: str, pattern: str) -> Iterable[JavaObject]:
        fs, glob_path = self._resolve(
            f"{_escape_glob(self.location(folder))}/{pattern}"
        )
        return fs.globStatus(glob_path) or []

    def _staged(self, path: str) -> str:
        """Copy a file to the shared folder, keeping its extension for compression detection."""
        staged_path = f"{new_scratch_path(self.spark, 'staged')}/copy{posixpath.splitext(path)[1]}"
        source = self._resolve(self.location(path))
        target = self._resolve(staged_path)
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            *source, *target, False, self._settings
        )
        return _escape_glob(staged_path)

    @cached_property
    def _root_prefix(self) -> str:
        return self.absolute(self.root).removesuffix("/") if self.root else ""

    @cached_property
    def _settings(self) -> JavaObject:
        """The Hadoop configuration with session overrides applied, as used by Spark's readers."""
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )

    def _java(self, name: str) -> JavaObject:
        return _resolve_jvm_name(self.spark._jvm, name)

    def _resolve(self, location: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(location)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


@cache
def _resolve_jvm_name(jvm: JVMView, name: str) -> JavaObject:
    """Look up a JVM class by name.

    PySpark has no file system API, so this module calls Hadoop's directly. No other module does.
    """
    return getattr(jvm, name)


def _escape_glob(location: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
