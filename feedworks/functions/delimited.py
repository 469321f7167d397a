"""Field parsing for a single CSV line.

Fields are comma-delimited and may be double-quoted. Within quotes, backslash is the escape character.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA_PATTERN = rf"(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_ENCLOSED_IN_QUOTES_PATTERN = r'(?s)^".*"$'
_UNQUOTE_PATTERN = r'^"|"$|\\(["\\])'


def field_count(line: Column) -> Column:
    """Count the fields in ``line``, including empty ones."""
    without_quoted_fields = regexp_replace(
        line, rf"(?s)(?<![^,]){_QUOTED_FIELD_PATTERN}(?![^,])", ""
    )
    return (
        when(line.contains('"'), _count_commas(without_quoted_fields)).otherwise(
            _count_commas(line)
        )
        + 1
    )


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted, untrimmed fields."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    return when(
        field.rlike(_ENCLOSED_IN_QUOTES_PATTERN),
        regexp_replace(field, _UNQUOTE_PATTERN, "$1"),
    ).otherwise(field)


def parse_header_names(header: str) -> list[str]:
    """Split a header line into column names. Pure Python equivalent of ``split_fields``."""
    return [
        (
            re.sub(_UNQUOTE_PATTERN, r"\1", field)
            if re.match(_ENCLOSED_IN_QUOTES_PATTERN, field)
            else field
        )
        for field in re.findall(_FIELD_AND_COMMA_PATTERN, header + ",")
    ]
