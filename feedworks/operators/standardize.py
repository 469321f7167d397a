"""Transform bronze rows into one silver entity, in a single pass with at most one shuffle."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, month, struct, year
from pyspark.sql.types import DateType

from feedworks.config.mapping import EntityMapping
from feedworks.errors import MappingError
from feedworks.functions.casts import Typed
from feedworks.functions.names import column, quoted
from feedworks.operators.conform import compile_mapping, conform_to_mapping
from feedworks.operators.dedup import deduplicate
from feedworks.operators.validation import Rules, is_valid, enforce_quality_threshold

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Treatment:
    """Standardization options that supplement an entity's mapping. All are disabled by default.

    Attributes:
        arrival_column: Bronze column that orders duplicates; the greatest value per key is kept.
        ties_by_result: Break arrival ties by keeping the row that sorts first after standardization
            rather than before it. This requires conforming every row before the shuffle.
        zone: The time zone of the source's local timestamps.
        strict: Fail on a value that cannot be cast instead of setting it to null, and on input
            that has none of the key's source columns.
        rules: Validation rules. Invalid rows are dropped before deduplication, so an invalid row
            never replaces a valid one.
        threshold: Minimum fraction of rows that must pass ``rules``; the check adds an extra pass.
        calendar_column: Date or timestamp used to derive ``record_year`` and ``record_month``.
    """

    arrival_column: str | None = None
    zone: str | None = None
    strict: bool = False
    rules: Rules = field(default_factory=dict)
    threshold: float | None = None
    calendar_column: str | None = None
    ties_by_result: bool = False


def standardize(
    bronze: DataFrame,
    mapping: EntityMapping,
    treatment: Treatment = Treatment(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Conform, validate and deduplicate bronze rows.

    ``within`` lists bronze columns, such as ``source_name``, to retain and add to the dedup key.
    """
    present_columns = {
        spec.name for spec in mapping.columns if spec.source in bronze.columns
    }
    if mapping.keys and present_columns.isdisjoint(mapping.keys):
        message = (
            f"{mapping.entity_name}: no key column is delivered, so all rows are one."
        )
        if treatment.strict:
            raise MappingError(message)
        logger.warning(message)
    dedup_fn = (
        _deduplicate_after_conform
        if treatment.ties_by_result
        else _deduplicate_before_conform
    )
    df = dedup_fn(bronze, mapping, treatment, within)
    return (
        add_year_month(df, treatment.calendar_column)
        if treatment.calendar_column
        else df
    )


def _deduplicate_before_conform(
    bronze: DataFrame,
    mapping: EntityMapping,
    treatment: Treatment,
    within: Sequence[str],
) -> DataFrame:
    """Deduplicate on the conformed key first, to avoid fully conforming rows that get dropped."""
    source_columns = {
        spec.name: spec.source
        for spec in mapping.columns
        if spec.source in bronze.columns
    }
    arrival_columns = [treatment.arrival_column] if treatment.arrival_column else []
    raw_columns = [
        *within,
        *arrival_columns,
        *(source_columns[name] for name in source_columns if name not in mapping.keys),
    ]
    raw_struct = struct(*map(quoted, dict.fromkeys(raw_columns))).alias("_raw")

    df = conform_to_mapping(
        bronze, mapping, keep=[raw_struct], zone=treatment.zone, strict=treatment.strict
    )
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(mapping.keys)}
    df = _filter_valid_rows(df, treatment).select(
        *(column(name).alias(alias) for name, alias in key_aliases.items()), "_raw.*"
    )
    if key_aliases:
        latest_first = [column(name).desc() for name in arrival_columns]
        df = deduplicate(df, [*key_aliases.values(), *within], latest_first)

    columns = compile_mapping(
        bronze.schema, mapping, zone=treatment.zone, strict=treatment.strict
    )
    columns |= {name: col(alias).alias(name) for name, alias in key_aliases.items()}
    return df.select(*within, *columns.values())


def _deduplicate_after_conform(
    bronze: DataFrame,
    mapping: EntityMapping,
    treatment: Treatment,
    within: Sequence[str],
) -> DataFrame:
    arrival = column(treatment.arrival_column) if treatment.arrival_column else lit(0)
    passthrough_columns = [*within, arrival.alias("_arrival")]
    df = conform_to_mapping(
        bronze,
        mapping,
        keep=passthrough_columns,
        zone=treatment.zone,
        strict=treatment.strict,
    )
    keys = [*mapping.keys, *within] if mapping.keys else []
    return deduplicate(
        _filter_valid_rows(df, treatment), keys, [desc("_arrival")]
    ).drop("_arrival")


def add_year_month(df: DataFrame, calendar_column: str) -> DataFrame:
    """Add ``record_year`` and ``record_month`` from a date column, or from a timestamp in UTC."""
    record_date = (
        Typed(column(calendar_column), df.schema[calendar_column].dataType)
        .to(DateType())
        .value
    )
    return df.withColumns(
        {"record_year": year(record_date), "record_month": month(record_date)}
    )


def _filter_valid_rows(df: DataFrame, treatment: Treatment) -> DataFrame:
    if not treatment.rules:
        return df
    if treatment.threshold is not None:
        enforce_quality_threshold(df, treatment.rules, treatment.threshold)
    return df.where(is_valid(treatment.rules))
