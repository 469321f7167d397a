"""CSV reader that parses each file using its own header."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_csv,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedworks.functions.delimited import parse_header_names
from feedworks.functions.names import quoted, resolve_column_names
from feedworks.runtime import create_local_df, materialize, union_all
from feedworks.sources.files import FileStore

_LINES_SCHEMA = "file_path string, block long, position long, line_text string"


class Header(NamedTuple):
    """A file's first non-blank line and the ``scan_lines`` block that contains it."""

    text: str
    block: int


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def read_csv(
    files: FileStore,
    paths: list[str],
    *,
    expected: Sequence[str] = (),
    rename: Callable[[str], str] = str,
    path_column: str | None = None,
    order_column: str | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Read CSV files as untrimmed strings, matching columns by header name.

    Spark's built-in reader would apply the first file's header to all files by position. Here,
    files with the same header are scanned together, and a column is null for files that lack it.
    Empty and missing fields are null and extra fields are dropped. Every line after the header is a
    record unless it is empty or contains only spaces.

    The ``expected`` columns come first and exist even if no file has them; ``by_position`` assigns
    fields to them in order, ignoring the header names. ``rename`` maps header names to column
    names. ``path_column`` names an extra column holding each record's file path, and
    ``order_column`` names one that orders the records by file and then by line.
    """
    layouts = {
        header: (
            (
                expected
                if by_position
                else [*map(rename, parse_header_names(header.text))]
            ),
            group,
        )
        for header, group in sorted(group_by_header(files, paths).items())
    }
    metadata_columns = {
        path_column: "file_path",
        order_column: "struct(file_path, block, position)",
    }
    metadata_exprs = [
        f"{expr} AS {quoted(name)}" for name, expr in metadata_columns.items() if name
    ]
    header_names = {name for names, _ in layouts.values() for name in names}
    columns = resolve_column_names(
        [*expected, *sorted(header_names, reverse=True)], filter(None, metadata_columns)
    )

    def parse_lines(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
        positional_schema = text_schema(f"field_{index}" for index in range(len(names)))
        field_exprs = [
            f"fields.field_{names.index(name)} AS {quoted(columns[name])}"
            for name in dict.fromkeys(names)
        ]
        parsed_df = lines_df.withColumn(
            "fields", from_csv("line_text", positional_schema.simpleString())
        )
        # Files without a header have no columns, but a table needs at least one.
        return parsed_df.selectExpr([*metadata_exprs, *field_exprs] or ["file_path"])

    scans = [
        parse_lines(_read_data_lines(files, group, header), names)
        for header, (names, group) in layouts.items()
    ]
    if expected or not scans:
        scans.insert(
            0, parse_lines(create_local_df(files.spark, [], _LINES_SCHEMA), expected)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def group_by_header(files: FileStore, paths: list[str]) -> dict[Header, list[str]]:
    """Group file paths by header, omitting files that contain only blank lines.

    Headers are read on the executors, and each task stops at the first non-blank line of its block,
    regardless of block size. A file is treated as blank only after a full scan.
    """
    first_lines = _collect_first_row_per_task(scan_lines(files, paths, skip_blank=True))
    if missing_paths := sorted(set(paths) - {line.file_path for line in first_lines}):
        first_lines += (
            scan_lines(files, missing_paths, skip_blank=True)
            .where("position = 0")
            .collect()
        )
    paths_by_header = defaultdict(list)
    for path, (header_line, *_) in groupby(
        sorted(first_lines), lambda line: line.file_path
    ):
        paths_by_header[Header(header_line.line_text, header_line.block)].append(path)
    return dict(paths_by_header)


def scan_lines(
    files: FileStore, paths: list[str], *, skip_blank: bool = False
) -> DataFrame:
    """Read each line's ``file_path``, ``line_text`` and 0-based ``position`` in its ``block``.

    Large files are still split across tasks. A block is identified by its starting byte offset.
    """
    reader, scans = files.block_reader(), []
    for locations, file_path in files.readable(paths):
        lines_df = reader.text(locations)
        filtered_df = lines_df.where("trim(value) != ''") if skip_blank else lines_df
        # The lower 33 bits of the ID hold the row number within the partition.
        position = monotonically_increasing_id() % 2**33
        scans.append(
            filtered_df.select(
                file_path, "_metadata.file_block_start", position, "value"
            )
        )
    return union_all(files.spark, scans, _LINES_SCHEMA)


def read_numbered_lines(files: FileStore, paths: list[str]) -> DataFrame:
    """Read ``file_path``, 1-based ``line_no`` and ``line_text`` for all lines, even blank ones."""
    lines_df = scan_lines(files, paths)
    block_counts_df = lines_df.groupBy("file_path", "block").count()
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = block_counts_df.select(
        "file_path", "block", (running_total - col("count")).alias("offset")
    )
    return lines_df.join(materialize(offsets_df), ["file_path", "block"]).select(
        "file_path", F.expr("offset + position + 1 AS line_no"), "line_text"
    )


def _collect_first_row_per_task(lines_df: DataFrame) -> list[Row]:
    """Collect each task's first row by observing it before ``limit(1)`` stops the task."""
    # Spark drops the observation of an empty stage, so always include a placeholder row.
    placeholder_df = create_local_df(
        lines_df.sparkSession, [("", 0, 0, "")], _LINES_SCHEMA
    )
    observation = Observation()
    observed_df = lines_df.union(placeholder_df).observe(
        observation, collect_list(struct("*")).alias("lines")
    )
    observed_df.limit(1).write.save(format="noop", mode="append")
    return [line for line in observation.get["lines"] if line.file_path]


def _read_data_lines(files: FileStore, paths: list[str], header: Header) -> DataFrame:
    """Read non-blank lines except the header. Spark's CSV reader would also drop tab-only lines."""
    is_header = (col("block") == header.block) & (col("position") == 0)
    return scan_lines(files, paths, skip_blank=True).where(~is_header)
