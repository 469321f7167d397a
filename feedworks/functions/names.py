"""Quoting and sanitization of identifiers that come from vendors and configuration."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

_MAX_IDENTIFIER_LENGTH = 100


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return col(quoted(name))


def sql_literal(value: object) -> str:
    """Format ``value`` as a SQL string literal, for statements that cannot be parameterized."""
    if value is None:
        return "NULL"
    # Also escape braces to prevent Spark's ${...} variable substitution.
    return "'" + re.sub(r"([\\'{])", r"\\\1", str(value)) + "'"


def snake_case(name: str) -> str:
    """Lowercase ``name`` and replace each character other than a-z and 0-9 with an underscore."""
    return re.sub("[^a-z0-9]", "_", name.lower())


def fingerprint(name: str) -> str:
    """Return the first 12 hex digits of the SHA-256 hash of ``name``."""
    return hashlib.sha256(name.encode()).hexdigest()[:12]


def disambiguate_name(name: str) -> str:
    """Sanitize ``name`` and append a hash so that it does not collide with similar names."""
    return f"{snake_case(name)[:_MAX_IDENTIFIER_LENGTH]}_{fingerprint(name)}"


def resolve_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a unique column name. Tables ignore case, so later variants are renamed."""
    used_names = {"", *map(str.lower, reserved)}
    resolved_names = {}
    for name in dict.fromkeys(names):
        resolved_names[name] = (
            disambiguate_name(name) if name.lower() in used_names else name
        )
        used_names.add(name.lower())
    return resolved_names


def catalog_identifier(name: str) -> str:
    """Return a valid table name. Catalogs ignore case, so ``Acme`` must not map to ``acme``."""
    is_valid = name == snake_case(name) and 0 < len(name) <= _MAX_IDENTIFIER_LENGTH
    return name if is_valid else disambiguate_name(name)
