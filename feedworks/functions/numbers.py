"""Parsing of numbers and currency amounts from strings.

Each cast is guarded by a regex. This defines the accepted formats and avoids a JVM exception per
invalid value, which is far more expensive than the match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_NUMBER_PATTERN = (
    r"^\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity)\s*+\z"
)


def parse_whole_number(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer. Invalid and out-of-range values become null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a decimal with optional sign and exponent, NaN or Infinity; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def parse_money(text: Column) -> Column:
    """Parse a number that may contain dollar signs and thousands separators; null if invalid."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def is_finite(amount: Column) -> Column:
    """Return whether ``amount`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def finite_sum(amount: Column) -> Column:
    """Return an aggregate that sums the finite amounts, or 0 if none are finite."""
    return F.sum(when(is_finite(amount), amount).otherwise(0.0))
