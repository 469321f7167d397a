"""Column functions for paths. A path *covers* the file it names, or a folder's direct children."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat,
    lit,
    regexp_extract,
    substr,
    when,
)


def parent_folder(file_path: Column) -> Column:
    """Return a file's parent folder without the trailing slash."""
    return regexp_extract(file_path, "(?s)^(.*)/", 1)


def covering_paths(file_path: Column) -> Column:
    """Return an array of all paths that cover the file, for use as equi-join keys."""
    folder = when(file_path.contains("/"), parent_folder(file_path))
    candidate_paths = array(file_path, folder, concat(folder, lit("/")))
    return array_distinct(array_remove(array_compact(candidate_paths), ""))


def is_covered_by(file_path: Column, path: str) -> Column:
    """Return whether ``path`` covers the file, in a form that supports predicate pushdown."""
    folder = path.removesuffix("/") + "/"
    in_subfolder = substr(file_path, lit(len(folder) + 1)).contains("/")
    return (file_path == path) | (file_path.startswith(folder) & ~in_subfolder)


def is_json_file(file_path: Column) -> Column:
    """Return whether the path ends in ``.json`` (case-insensitive)."""
    return file_path.rlike(r"(?i)\.json\z")
