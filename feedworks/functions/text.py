"""Text cleaning and normalization. Nulls are preserved unless documented otherwise."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    nullif,
    regexp_replace,
    right,
    translate,
    trim,
    try_element_at,
    upper,
)

ASCII_WHITESPACE = string.whitespace

# Characters retained by cleaning: a-z, 0-9, _ @ . - and ASCII whitespace. They are enumerated
# because the JVM matches a character list with a single lookup but checks ranges sequentially.
_ALLOWED_CHARACTERS = r"abcdefghijklmnopqrstuvwxyz0123456789_@.\- \t\n\x0B\f\r"

# Boolean representations used in vendor feeds.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

# The characters removed by ``str.strip``, so Spark and Python trim config values identically.
_UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(text: Column) -> Column:
    """Trim spaces, lowercase, then keep only a-z, 0-9, ``_@.-`` and ASCII whitespace."""
    return regexp_replace(lower(trim(text)), f"[^{_ALLOWED_CHARACTERS}]+", "")


def phone_digits(text: Column) -> Column:
    """Extract the ASCII digits of a phone number, including country code and extension."""
    return regexp_replace(text, r"\D+", "")


def postal_code(text: Column) -> Column:
    """Uppercase a postal code and remove whitespace, preserving hyphens and leading zeros."""
    return upper(regexp_replace(text, r"\s+", ""))


def yes_or_no(text: Column) -> Column:
    """Parse a boolean string (case-insensitive). Unrecognized values become null."""
    boolean_lookup = map_from_arrays(
        lit([*TRUE_VALUES, *FALSE_VALUES]),
        lit([True] * len(TRUE_VALUES) + [False] * len(FALSE_VALUES)),
    )
    return try_element_at(boolean_lookup, lower(trim(text)))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_UNICODE_WHITESPACE))


def normalize_keyword(text: Column) -> Column:
    """Trim and lowercase a setting such as a source type. Null becomes an empty string."""
    return coalesce(lower(strip_whitespace(text)), lit(""))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace. The result is never null."""
    return text.isNull() | (strip_whitespace(text) == "")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def value_pattern(text: Column) -> Column:
    """Return a value's format pattern: digits become 9, uppercase letters A and lowercase a."""
    return translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def pattern_outline(pattern: Column) -> Column:
    """Collapse runs of 9, A or a in a ``value_pattern``: ``$999.99`` becomes ``$9.9``."""
    return regexp_replace(pattern, "(9)9+|(A)A+|(a)a+", "$1$2$3")


def mask_digits(digits: Column, visible: int = 4) -> Column:
    """Mask all but the last ``visible`` characters of a number with asterisks."""
    return lpad(right(digits, lit(visible)), length(digits), "*")
