"""Turning a mapping into one projection of built-in expressions."""

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, isnan, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from feedworks.config.mapping import ColumnSpec, EntityMapping
from feedworks.errors import MappingError
from feedworks.functions.casts import Typed, text
from feedworks.functions.names import column
from feedworks.functions.semantic import normalize
from feedworks.functions.text import clean_text


def project_columns(rows: DataFrame, mapping: EntityMapping) -> DataFrame:
    """Select, rename and add columns and fill defaults, without cleaning or casting."""
    found = _get_source_types(rows.schema, mapping)
    return rows.select(
        [
            _fill_default(spec, found[spec.name]).value.alias(spec.name)
            for spec in mapping.columns
        ]
    )


def conform_to_mapping(
    rows: DataFrame,
    mapping: EntityMapping,
    *,
    keep: Sequence[Column | str] = (),
    zone: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """The mapping's typed and cleaned columns, row for row, behind the columns to ``keep``.

    ``zone`` is the source's time zone, for columns of semantic type ``date``. A value that does
    not fit its type becomes null, or fails the job if ``strict``.
    """
    columns = compile_mapping(rows.schema, mapping, zone=zone, strict=strict)
    try:
        return rows.select(*keep, *columns.values())
    except AnalysisException as error:
        raise MappingError(
            f"The mapping does not fit the rows: {error.getMessage()}"
        ) from error


def add_missing_columns(rows: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """``rows`` with a null column for each of the ``fields`` that they lack."""
    absent = {
        field.name: field.dataType for field in fields if field.name not in rows.columns
    }
    return rows.withColumns(
        {name: lit(None).cast(kind) for name, kind in absent.items()}
    )


def compile_mapping(
    schema: StructType,
    mapping: EntityMapping,
    *,
    zone: str | None = None,
    strict: bool = False,
) -> dict[str, Column]:
    """The expression for each of the mapping's columns, over rows with ``schema``."""
    found = _get_source_types(schema, mapping)
    return {
        spec.name: _compile_column(spec, found[spec.name], zone, strict)
        for spec in mapping.columns
    }


def _get_source_types(
    schema: StructType, mapping: EntityMapping
) -> dict[str, DataType | None]:
    """Per target, the type of its source column, or None."""
    available = {field.name: field.dataType for field in schema}
    if not mapping.reads_any(available):
        wanted = [spec.source for spec in mapping.columns if spec.source is not None]
        raise MappingError(f"None of the mapping's source columns {wanted} exists.")
    return {spec.name: available.get(spec.source) for spec in mapping.columns}


# The sources of an entity mostly describe its columns alike, so a run builds each only once.
@lru_cache(maxsize=1024)
def _compile_column(
    spec: ColumnSpec, source_type: DataType | None, zone: str | None, strict: bool
) -> Column:
    raw = current = _fill_default(spec, source_type)
    declared = spec.data_type
    # A rule needs the text as written: cast first, "$1,200.50" would already be null.
    if declared is not None and not (current.is_text and spec.semantic_type):
        current = current.to(declared)
    # Cleaning would strip the colons from a time.
    if (
        declared == StringType()
        and spec.semantic_type != "date"
        and not spec.keep_as_written
    ):
        current = text(clean_text(current.value))
    if spec.semantic_type:
        # A calendar date belongs to no zone: shifting its midnight would move it by a day.
        current = normalize(
            current, spec.semantic_type, None if declared == DateType() else zone
        )
    value = (current if declared is None else current.to(declared)).value
    if strict:
        message = concat(
            lit(f"Unfit value for {spec.name}: "), raw.value.cast("string")
        )
        value = coalesce(value, when(raw.value.isNotNull(), raise_error(message)))
    return value.alias(spec.name)


def _fill_default(spec: ColumnSpec, source_type: DataType | None) -> Typed:
    """The source column with its default in place of null and NaN; text if there is no source."""
    if source_type is None:
        return text(lit(spec.default).cast("string"))
    value = column(spec.source)
    if spec.default is None:
        return Typed(value, source_type)
    if isinstance(source_type, (DoubleType, FloatType)):
        value = when(~isnan(value), value)
    return Typed(
        coalesce(value, text(lit(spec.default)).to(source_type).value), source_type
    )
