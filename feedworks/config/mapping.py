"""Mapping documents, which define an entity's silver columns and their source columns."""

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any, NoReturn

from pyspark.sql.types import DataType

from feedworks.errors import MappingError
from feedworks.functions.casts import storage_type
from feedworks.functions.names import disambiguate_name, resolve_column_names
from feedworks.functions.semantic import resolve_semantic_type
from feedworks.operators.lineage import LINEAGE_COLUMNS
from feedworks.sources.files import FileStore, StoredFile

# The sections of a complete mapping document.
SECTIONS = (
    "entity_name",
    "column_mappings",
    "data_types",
    "default_values",
    "primary_keys",
    "semantic_types",
)


@dataclass(frozen=True)
class ColumnSpec:
    """The mapping settings for one ``target`` column, stored in silver as ``name``.

    Column names are case-insensitive, so the two differ when a target collides with an earlier one.
    """

    name: str
    target: str
    source: str | None = None
    data_type: DataType | None = None
    default: str | None = None
    semantic_type: str | None = None
    keep_as_written: bool = False


@dataclass(frozen=True)
class EntityMapping:
    """A validated mapping. Column order is mapped, then other typed, then default-only columns.

    In addition to the six standard sections, a document may list string columns to exclude from
    cleaning under ``keep_as_written``.
    """

    entity_name: str | None
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, text: str, *, require_sections: bool = True) -> "EntityMapping":
        """Parse a JSON mapping. If ``require_sections`` is false, missing sections are empty."""
        try:
            document = json.loads(
                text,
                parse_int=str,
                parse_float=str,
                parse_constant=_reject_json_constant,
            )
        except ValueError as error:
            raise MappingError(
                f"The mapping is not well-formed JSON: {error}"
            ) from error
        if not isinstance(document, dict):
            raise MappingError("The mapping is not a JSON object.")
        missing_sections = [section for section in SECTIONS if section not in document]
        if missing_sections and require_sections:
            raise MappingError(
                f"The mapping lacks the sections {', '.join(missing_sections)}."
            )
        return cls.from_document(document)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "EntityMapping":
        """Build a mapping from a parsed document, ignoring primary keys that match no column."""
        source_to_target = _parse_section_entries(document, "column_mappings")
        types = _parse_section_entries(document, "data_types")
        defaults = _parse_section_entries(document, "default_values")
        semantic_types = _parse_section_entries(document, "semantic_types")
        verbatim_columns = _parse_section_names(document, "keep_as_written")

        if None in source_to_target.values():
            raise MappingError("The mapping has a source column without a target.")
        target_to_source = {
            target: source for source, target in source_to_target.items()
        }
        names = [
            *source_to_target.values(),
            *(name for name in types | defaults if name not in target_to_source),
        ]
        if duplicates := [name for name, count in Counter(names).items() if count > 1]:
            raise MappingError(
                f"The mapping repeats the targets {', '.join(duplicates)}."
            )

        resolved_names = resolve_column_names([*LINEAGE_COLUMNS, *names])
        columns = tuple(
            ColumnSpec(
                resolved_names[name],
                target=name,
                source=target_to_source.get(name),
                data_type=(
                    _parse_declared_type(name, types[name]) if name in types else None
                ),
                default=defaults.get(name),
                semantic_type=resolve_semantic_type(semantic_types.get(name)),
                keep_as_written=name in verbatim_columns,
            )
            for name in names
        )
        keys = tuple(
            resolved_names[key]
            for key in _parse_section_names(document, "primary_keys")
            if key in names
        )
        entity_name = document.get("entity_name")
        return cls(entity_name if isinstance(entity_name, str) else None, columns, keys)

    def reading(self, available_columns: Collection[str]) -> "EntityMapping":
        """Return a copy that resolves source columns renamed in bronze due to case collisions."""

        def resolve_source(spec: ColumnSpec) -> ColumnSpec:
            is_renamed = (
                spec.source is not None
                and disambiguate_name(spec.source) in available_columns
            )
            return (
                replace(spec, source=disambiguate_name(spec.source))
                if is_renamed
                else spec
            )

        return replace(self, columns=tuple(map(resolve_source, self.columns)))

    def reads_any(self, available_columns: Collection[str]) -> bool:
        """Return whether any source column is in ``available_columns`` (case-sensitive)."""
        return any(spec.source in available_columns for spec in self.columns)


def list_mapping_files(files: FileStore, path: str | None) -> list[StoredFile]:
    """List the files at a mapping path that have a ``.json`` extension (case-insensitive)."""
    all_files = files.list_files(path) if path else []
    return [file for file in all_files if file.path.lower().endswith(".json")]


def read_mapping(
    files: FileStore, file: StoredFile, *, require_sections: bool = True
) -> EntityMapping:
    """Read and validate a mapping file."""
    try:
        text = files.read_text(file.path)
    except UnicodeDecodeError as error:
        raise MappingError(f"{file.path} is not UTF-8 text.") from error
    return EntityMapping.from_json(text, require_sections=require_sections)


def _parse_section_entries(
    document: Mapping[str, Any], section: str
) -> dict[str, str | None]:
    """Return a section's entries with non-null values as strings; empty if it is not an object."""
    entries = document.get(section)
    if not isinstance(entries, Mapping):
        return {}
    return {
        name: value if value is None or isinstance(value, str) else json.dumps(value)
        for name, value in entries.items()
    }


def _parse_section_names(document: Mapping[str, Any], section: str) -> list[str]:
    names = document.get(section)
    if not isinstance(names, list):
        return []
    return list(dict.fromkeys(name for name in names if isinstance(name, str)))


def _parse_declared_type(column_name: str, type_name: str | None) -> DataType:
    data_type = storage_type(type_name or "")
    if data_type is None:
        raise MappingError(
            f"Column {column_name} is declared with the unknown type {type_name!r}."
        )
    return data_type


def _reject_json_constant(word: str) -> NoReturn:
    raise ValueError(f"{word} is not a JSON value")
