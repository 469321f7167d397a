"""Operators for CSV files loaded as rows of ``file_path``, ``line_no`` and ``line_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sha2,
    size,
    trim,
    when,
    xxhash64,
)

from feedworks.functions.delimited import field_count, split_fields
from feedworks.runtime import materialize

_HASH_MODULUS = 2**31 - 1
# Primitive roots modulo the prime _HASH_MODULUS.
_HASH_BASES = (16_807, 48_271, 69_621, 630_360_016)


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``header`` and its line number as ``header_no``."""
    return (
        lines_df.where(_is_non_blank())
        .groupBy("file_path")
        .agg(
            min_by("line_text", "line_no").alias("header"),
            F.min("line_no").alias("header_no"),
        )
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines with a ``reason`` for each malformed line, or null if it is valid."""
    headers_df = extract_file_headers(lines_df).withColumn(
        "header_count", field_count(col("header"))
    )
    reason = (
        when(col("line_text") == col("header"), "REPEATED_HEADER")
        .when(col("field_count") < col("header_count"), "TOO_FEW_FIELDS")
        .when(col("field_count") > col("header_count"), "TOO_MANY_FIELDS")
    )
    records_df = _filter_data_lines(lines_df, headers_df).withColumn(
        "field_count", field_count(col("line_text"))
    )
    return records_df.select(
        "file_path",
        "line_no",
        reason.alias("reason"),
        "field_count",
        "header_count",
        "line_text",
    )


def explode_cells(
    lines_df: DataFrame, headers_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Explode well-formed records into one row per non-empty field.

    Returns ``id_columns``, ``column_name`` and ``value``. Only the files in ``headers_df``, a subset
    of the output of ``extract_file_headers``, are included.
    """
    parsed_headers_df = headers_df.withColumn(
        "column_name", split_fields(col("header"))
    )
    records_df = (
        _filter_data_lines(lines_df, parsed_headers_df)
        .where(col("line_text") != col("header"))
        .where(field_count(col("line_text")) == size("column_name"))
        .withColumn("value", split_fields(col("line_text")))
    )
    cells_df = records_df.select(
        *id_columns, inline(arrays_zip("column_name", "value"))
    )
    return cells_df.where(col("value") != "")


def compute_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``fingerprint`` per file in one pass over ``scan_lines`` output.

    This is a polynomial hash with the line hashes as coefficients. Each block computes a partial
    hash, which is then shifted by the number of preceding lines, so the result does not depend on
    block boundaries. Four such hashes give 124 bits.
    """
    hashed_df = lines_df.withColumn("digest", sha2("line_text", 256))
    partial_hashes = [
        F.sum(_shift_hash(xxhash64("digest", lit(base)), "position", base)).alias(
            f"at_{base}"
        )
        for base in _HASH_BASES
    ]
    blocks_df = hashed_df.groupBy("file_path", "block").agg(
        count("*").alias("lines"), *partial_hashes
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    file_hashes = [
        F.sum(_shift_hash(col(f"at_{base}"), "before", base)) % _HASH_MODULUS
        for base in _HASH_BASES
    ]
    return (
        blocks_df.withColumn("before", cumulative_lines - col("lines"))
        .groupBy("file_path")
        .agg(concat_ws("-", *map(F.hex, file_hashes)).alias("fingerprint"))
    )


def _shift_hash(value: Column, exponent_col: str, base: int) -> Column:
    """Compute ``value * base ** exponent_col`` modulo ``_HASH_MODULUS``.

    Uses a lookup table of precomputed powers for every six bits of the exponent.
    """
    result = pmod(value, lit(_HASH_MODULUS))
    for bit_offset in range(0, 36, 6):
        powers = ", ".join(
            str(pow(base, digit << bit_offset, _HASH_MODULUS)) for digit in range(64)
        )
        power = expr(
            f"array({powers})[int(shiftright({exponent_col}, {bit_offset}) % 64)]"
        )
        result = result * power % _HASH_MODULUS
    return result


def _is_non_blank() -> Column:
    return trim("line_text") != ""


def _filter_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = lines_df.where(_is_non_blank()).join(
        materialize(headers_df), "file_path"
    )
    return joined_df.where(col("line_no") > col("header_no"))
