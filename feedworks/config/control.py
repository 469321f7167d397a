"""The control table, which lists the feeds and their load settings."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from feedworks.errors import ConfigNotFoundError
from feedworks.functions.text import (
    is_blank,
    normalize_keyword,
    null_if_empty,
    strip_whitespace,
)
from feedworks.operators.dedup import keep_first_per_key
from feedworks.operators.validation import true_condition_names
from feedworks.runtime import collect_bounded
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.table import Table

logger = logging.getLogger(__name__)


def _field(name: str, comment: str, data_type: DataType = StringType()) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


CONTROL_SCHEMA = StructType(
    [
        _field("source_name", "The vendor feed."),
        _field("entity_name", "The silver table that this row loads."),
        _field("source_type", "How to read the feed: csv, parquet or db."),
        _field("source_path", "The feed's folder, file or address."),
        _field("target_table", "The bronze table; bronze.<source_name> if blank."),
        _field(
            "load_type",
            "full replaces the source's rows, incremental adds the new ones.",
        ),
        _field("watermark_column", "What an incremental load compares with its mark."),
        _field(
            "last_processed_value",
            "The mark, as text, that incremental loads start from.",
        ),
        _field("mapping_config_path", "A mapping file, or a folder of them."),
        _field(
            "transformation_module", "The registered hook to run on standardized rows."
        ),
        _field("schedule_type", "Which scheduled run takes this row: daily or hourly."),
        _field("active_flag", "Only rows where this is true are used.", BooleanType()),
        _field("config_version", "Among rows for one entity, the highest number wins."),
        _field(
            "data_quality_threshold", "The least share of valid rows.", DoubleType()
        ),
    ]
)


@dataclass(frozen=True)
class FeedConfig:
    """A single row of the control table."""

    source_name: str
    entity_name: str | None = None
    source_type: str | None = None
    source_path: str | None = None
    target_table: str | None = None
    load_type: str | None = None
    watermark_column: str | None = None
    last_processed_value: str | None = None
    mapping_config_path: str | None = None
    transformation_module: str | None = None
    schedule_type: str | None = None
    active_flag: bool | None = True
    config_version: str | None = None
    data_quality_threshold: float | None = None

    @property
    def kind(self) -> str | None:
        """The source type, trimmed and lowercased."""
        return self.source_type and self.source_type.strip().lower()

    @property
    def location(self) -> str:
        """The trimmed source path, or an empty string if unset."""
        return (self.source_path or "").strip()

    @property
    def bronze_name(self) -> str:
        """The configured bronze table name, defaulting to ``bronze.<source_name>``."""
        return (self.target_table or "").strip() or f"bronze.{self.source_name}"

    @property
    def mode(self) -> str:
        """The load type, trimmed and lowercased, or an empty string if unset."""
        return (self.load_type or "").strip().lower()

    @property
    def is_incremental(self) -> bool:
        return self.mode == "incremental"


def control_table(warehouse: Warehouse) -> Table:
    """Return the table that stores an environment's load configuration."""
    return warehouse.table("config", "control_table")


def register_control_table(table: Table, records_df: DataFrame) -> int:
    """Create the control table if it does not exist and overwrite it with ``records_df``.

    Missing columns are filled with null. Returns the number of records.
    """
    table.create(
        CONTROL_SCHEMA, comment="The feeds to load, one row per source and entity."
    )
    columns = [
        (col(field.name) if field.name in records_df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in CONTROL_SCHEMA
    ]
    return table.put(records_df.select(columns))


def apply_overrides(control: DataFrame, overrides_df: DataFrame, env: str) -> DataFrame:
    """Apply an environment's path overrides. The lowest ``rule_no`` takes precedence.

    Source paths are matched on source, mapping paths on source and entity.
    """
    join_keys_by_column = {
        "source_path": ["source_name"],
        "mapping_config_path": ["source_name", "entity_name"],
    }
    result_df = control
    for path_column, join_keys in join_keys_by_column.items():
        rules_df = overrides_df.where(
            (col("env") == env) & col(path_column).isNotNull()
        )
        replacements_df = rules_df.groupBy(join_keys).agg(
            min_by(path_column, "rule_no").alias("replacement")
        )
        result_df = (
            result_df.join(replacements_df, join_keys, "left")
            .withColumn(path_column, coalesce("replacement", path_column))
            .select(control.columns)
        )
    return result_df


def get_active_configs(control: DataFrame, source_name: str | None = None) -> DataFrame:
    """Return the active rows, optionally filtered to an exact source name."""
    active_df = control.where("active_flag")
    return (
        active_df
        if source_name is None
        else active_df.where(col("source_name") == source_name)
    )


def resolve_entity_configs(control: DataFrame) -> DataFrame:
    """Return the top-ranked active row per source and entity, with a ``candidates`` count."""
    return _select_top_configs(control).where(col("entity_name").isNotNull())


def get_initial_configs(control: DataFrame) -> DataFrame:
    """Return each source's initial config: the top-ranked active row of its first entity."""
    sort_order = [asc_nulls_last("entity_name"), *_precedence_order()]
    return keep_first_per_key(
        _get_active_source_rows(control), ["source_name"], sort_order
    )


def get_source_readiness(control: DataFrame) -> DataFrame:
    """Return each source's readiness status and the config its run would start from."""
    sources_df = control.select("source_name").dropna().distinct()
    status = (
        when(col("active_flag").isNull(), "NO_ACTIVE_CONFIG")
        .when(col("mapping_config_path") != "", "OK")
        .otherwise("NO_MAPPING_PATH")
    )
    return sources_df.join(get_initial_configs(control), "source_name", "left").select(
        "source_name",
        status.alias("status"),
        "entity_name",
        "config_version",
        "source_path",
        "mapping_config_path",
    )


def filter_by_settings(configs_df: DataFrame, **settings: str) -> DataFrame:
    """Return rows that match the given settings, ignoring case and surrounding whitespace."""
    for name, value in settings.items():
        configs_df = configs_df.where(
            normalize_keyword(col(name)) == value.strip().lower()
        )
    return configs_df


def collect_configs(configs_df: DataFrame) -> list[FeedConfig]:
    """Collect control rows as ``FeedConfig`` objects, sorted by source and entity."""
    return _to_feed_configs(collect_bounded(configs_df, "control rows"))


def get_source_configs(control: DataFrame, source_name: str) -> list[FeedConfig]:
    """Return a source's top-ranked config per entity, sorted by entity. Warns about skipped rows.

    The first is the initial config. A row without an entity name is used only if no row has one.
    """
    name = (source_name or "").strip()
    if not name:
        raise ValueError("A source name is required.")
    top_rows = collect_bounded(
        _select_top_configs(get_active_configs(control, name)), "control rows"
    )
    if not top_rows:
        raise ConfigNotFoundError(f"Source {name!r} has no active control row.")
    selected_rows = []
    for row in top_rows:
        if row.entity_name is None and len(top_rows) > 1:
            logger.warning(
                "%s: skipped %d rows without an entity name", name, row.candidates
            )
            continue
        if row.candidates > 1:
            message = "%s: %d rows are active for %s; version %s is used"
            logger.warning(
                message, name, row.candidates, row.entity_name, row.config_version
            )
        selected_rows.append(row)
    return _to_feed_configs(selected_rows)


def entity_configs(control: DataFrame, source_name: str) -> dict[str, FeedConfig]:
    """Return a source's configs keyed by entity name."""
    configs = get_source_configs(control, source_name)
    if configs[0].entity_name is None:
        raise ConfigNotFoundError(
            f"No active row of source {source_name!r} names an entity."
        )
    return {config.entity_name: config for config in configs}


def get_entity_config(
    control: DataFrame, source_name: str, entity_name: str
) -> FeedConfig:
    """Return the config for the given source and entity."""
    configs = entity_configs(control, source_name)
    if entity_name not in configs:
        raise ConfigNotFoundError(
            f"Source {source_name!r} has no active row for {entity_name!r}."
        )
    return configs[entity_name]


def starting_config(control: DataFrame, source_name: str) -> FeedConfig:
    """Return the initial config for a source's run."""
    return get_source_configs(control, source_name)[0]


def audit_control(control: DataFrame) -> DataFrame:
    """Count active rows that would fail, be skipped or be ambiguous, per source and problem."""
    entity = null_if_empty(strip_whitespace(col("entity_name")))
    active_df = get_active_configs(control).withColumn(
        "rivals", count(entity).over(Window.partitionBy("source_name", entity))
    )
    load_type = normalize_keyword(col("load_type"))
    required_columns = (
        "source_name",
        "entity_name",
        "source_path",
        "mapping_config_path",
    )
    problem_conditions = {
        **{f"blank_{name}": is_blank(col(name)) for name in required_columns},
        "duplicate_entity": col("rivals") > 1,
        "unknown_source_type": ~normalize_keyword(col("source_type")).isin(
            "csv", "parquet", "db"
        ),
        "unknown_load_type": ~load_type.isin("full", "incremental"),
        "no_watermark_column": (load_type == "incremental")
        & is_blank(col("watermark_column")),
        "bad_threshold": ~col("data_quality_threshold").between(0, 1),
    }
    problems_df = active_df.select(
        "source_name",
        explode(true_condition_names(problem_conditions)).alias("problem"),
    )
    return problems_df.groupBy("source_name", "problem").agg(
        count("*").alias("row_count")
    )


def _get_active_source_rows(control: DataFrame) -> DataFrame:
    """Return active rows with a non-null source. Entity names are trimmed, or null if blank."""
    active_df = (
        get_active_configs(control)
        .dropna(subset="source_name")
        .select(CONTROL_SCHEMA.names)
    )
    return active_df.withColumn(
        "entity_name", null_if_empty(strip_whitespace(col("entity_name")))
    )


def _select_top_configs(control: DataFrame) -> DataFrame:
    keys = ["source_name", "entity_name"]
    candidate_count = count("*").over(Window.partitionBy(keys))
    candidates_df = _get_active_source_rows(control).withColumn(
        "candidates", candidate_count
    )
    return keep_first_per_key(candidates_df, keys, _precedence_order())


def _precedence_order() -> list[Column]:
    """Return the sort order: numeric version descending (v10 before v2), then tiebreakers."""
    version = regexp_extract(coalesce("config_version", lit("")), r"0*(\d+)", 1)
    tiebreak_columns = CONTROL_SCHEMA.names[2:]
    return [
        length(version).desc(),
        version.desc(),
        *map(asc_nulls_last, tiebreak_columns),
    ]


def _to_feed_configs(rows: list[Row]) -> list[FeedConfig]:
    sorted_rows = sorted(rows, key=lambda row: (row.source_name, row.entity_name or ""))
    return [
        FeedConfig(**{name: row[name] for name in CONTROL_SCHEMA.names})
        for row in sorted_rows
    ]
