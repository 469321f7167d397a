"""Storage types and conversions between them."""

from functools import cache
from typing import NamedTuple

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from feedworks.functions.numbers import parse_number, parse_whole_number
from feedworks.functions.times import parse_day, parse_instant, to_utc_timestamp_ntz

# Type names commonly used in mappings. Any other Spark type name is also supported.
COMMON_TYPES = {
    "string": StringType(),
    "str": StringType(),
    "varchar": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}

_TIMEZONE_NAIVE_TYPES = (StringType, DateType, TimestampNTZType)


@cache
def storage_type(name: str) -> DataType | None:
    """Resolve a case-insensitive type name to a Spark type, or None if it is not recognized."""
    if name.lower() in COMMON_TYPES:
        return COMMON_TYPES[name.lower()]
    try:
        # Wrap in array<> so that a two-word name is not parsed as a DDL field list.
        parsed_type = DataType.fromDDL(f"array<{name}>").elementType
    except ParseException:
        return None
    if isinstance(parsed_type, (CharType, VarcharType)):
        return StringType()
    return None if isinstance(parsed_type, NullType) else parsed_type


class Typed(NamedTuple):
    """A column expression paired with its data type, so each step can choose the right cast."""

    value: Column
    data_type: DataType

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    def to(self, target: DataType) -> "Typed":
        """Cast to ``target``. Values that cannot be converted become null."""
        return (
            self if self.data_type == target else Typed(self._converted(target), target)
        )

    def _converted(self, target: DataType) -> Column:
        if isinstance(target, TimestampType) and isinstance(
            self.data_type, _TIMEZONE_NAIVE_TYPES
        ):
            return parse_instant(self.value.cast("string"))
        if isinstance(self.data_type, TimestampType) and isinstance(
            target, _TIMEZONE_NAIVE_TYPES
        ):
            return to_utc_timestamp_ntz(self.value).cast(target)
        if self.is_text and isinstance(target, DateType):
            return parse_day(self.value)
        if self.is_text and isinstance(target, IntegralType):
            return parse_whole_number(self.value, target)
        if self.is_text and isinstance(target, FractionalType):
            return parse_number(self.value, target)
        return (
            self.value if _can_cast(self.data_type, target) else lit(None)
        ).try_cast(target)


@cache
def _can_cast(source: DataType, target: DataType) -> bool:
    """Return whether Spark supports the cast. For example, a date cannot be cast to a number."""
    try:
        SparkSession.active().range(0).select(lit(None).cast(source).try_cast(target))
    except AnalysisException:
        return False
    return True


def text(value: Column) -> Typed:
    """Wrap a string column as a ``Typed`` expression."""
    return Typed(value, StringType())
