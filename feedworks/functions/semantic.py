"""Value normalization by semantic type, such as phone number or currency."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    TimestampType,
)

from feedworks.functions.casts import Typed
from feedworks.functions.numbers import parse_money
from feedworks.functions.text import phone_digits, postal_code, yes_or_no
from feedworks.functions.times import parse_instant

Zone = Column | str | None

# Semantic type -> (parser, result type). Each parser takes a string column and the source time zone.
_SEMANTIC_PARSERS: dict[str, tuple[Callable[[Column, Zone], Column], DataType]] = {
    "phone": (lambda text, _: phone_digits(text), StringType()),
    "postal": (lambda text, _: postal_code(text), StringType()),
    "date": (parse_instant, TimestampType()),
    "currency": (lambda text, _: parse_money(text), DoubleType()),
    "boolean": (lambda text, _: yes_or_no(text), BooleanType()),
}


def resolve_semantic_type(name: str | None) -> str | None:
    """Return ``name`` in lowercase if it is a supported semantic type, otherwise None."""
    normalized_name = (name or "").lower()
    return normalized_name if normalized_name in _SEMANTIC_PARSERS else None


def normalize(raw: Typed, semantic_type: str, zone: Zone = None) -> Typed:
    """Apply the parser for a supported semantic type. Already parsed values are left unchanged."""
    parser, result_type = _SEMANTIC_PARSERS[semantic_type]
    if raw.data_type == result_type and not raw.is_text:
        return raw
    return Typed(parser(raw.to(StringType()).value, zone), result_type)
