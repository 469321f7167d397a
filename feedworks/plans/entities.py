"""Write multiple entities in one run, isolating failures per entity."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedworks.config.control import FeedConfig
from feedworks.config.mapping import EntityMapping
from feedworks.errors import (
    MappingError,
    RunFailedError,
    get_error_message,
    get_error_status,
)
from feedworks.operators.conform import add_missing_columns
from feedworks.operators.hooks import Hooks, apply_hook
from feedworks.operators.lineage import Run
from feedworks.operators.standardize import Treatment, standardize
from feedworks.operators.validation import Rules
from feedworks.runtime import create_local_df, map_concurrently, run_concurrently
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.table import Table

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "source_name string, config_file string, entity_name string, status string, "
    "record_count long, error string"
)


@dataclass(frozen=True)
class RunOptions:
    """Options that supplement the control table. Quality gates and hooks are off by default.

    Attributes:
        arrival_column: Bronze column that orders duplicates; the greatest value per key is kept.
        zones: The time zone of each source's local timestamps.
        rules: Validation rules per entity. An entity with rules must also meet its control row's
            ``data_quality_threshold``.
        calendar_columns: The column used to derive year and month, per entity.
        hooks: The hooks that control rows may reference. If None, those references are ignored.
        all_mapping_paths: In a single-source run, use the mapping path of every entity's row, not
            only that of the starting row. Entities with no mapping file are reported either way.
        unite_columns: If a source has several mappings for one entity, union their schemas and fill
            missing columns with null. By default, schemas that differ from the first are rejected.
        strict: Fail an entity if a value cannot be cast or all of its key columns are missing.
        max_entities: Stop after this many entities, to inspect them before resuming the run.
        raise_on_error: Raise at the end of the run if any part of it failed.
    """

    arrival_column: str | None = None
    zones: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, Rules] = field(default_factory=dict)
    calendar_columns: Mapping[str, str] = field(default_factory=dict)
    hooks: Hooks | None = None
    all_mapping_paths: bool = False
    unite_columns: bool = False
    strict: bool = False
    max_entities: int | None = None
    raise_on_error: bool = False


class Outcome(NamedTuple):
    """One row of a run summary."""

    source_name: str
    config_file: str | None
    entity_name: str | None
    status: str
    record_count: int | None = None
    error: str | None = None

    @classmethod
    def of_error(
        cls,
        error: Exception,
        source_name: str,
        config_file: str | None = None,
        entity_name: str | None = None,
    ) -> "Outcome":
        return cls(
            source_name,
            config_file,
            entity_name,
            get_error_status(error),
            None,
            get_error_message(error),
        )


@dataclass(frozen=True)
class EntityLoad:
    """A mapping to apply to one source's bronze rows, configured by the entity's control row.

    ``replaces_source`` makes it a full load, and ``run_id`` overrides its silver run ID.
    ``watermark_column`` overrides the run's arrival column and breaks ties on standardized values.
    """

    config: FeedConfig
    config_file: str
    mapping: EntityMapping
    bronze: DataFrame
    replaces_source: bool = False
    run_id: str | None = None
    watermark_column: str | None = None

    @property
    def target(self) -> tuple[str, str | None, str | None]:
        """The source, entity and run ID. Loads with the same target are published together."""
        return self.config.source_name, self.mapping.entity_name, self.run_id

    def outcome(self, status: str, record_count: int | None = None) -> Outcome:
        source_name = self.config.source_name
        entity_name = self.mapping.entity_name
        return Outcome(source_name, self.config_file, entity_name, status, record_count)

    def failure(self, error: Exception) -> Outcome:
        source_name = self.config.source_name
        entity_name = self.mapping.entity_name
        return Outcome.of_error(error, source_name, self.config_file, entity_name)


# The result of planning a mapping: a load to execute, or an outcome if it cannot run.
LoadStep = EntityLoad | Outcome


def get_summary_table(warehouse: Warehouse) -> Table:
    """Return the audit table that stores all run summaries."""
    return warehouse.table("audit", "run_summary", partition_by=["run_id"])


def execute_steps(
    warehouse: Warehouse,
    steps: Sequence[LoadStep],
    options: RunOptions = RunOptions(),
    run: Run | None = None,
) -> DataFrame:
    """Execute the loads in ``steps`` as one run, then log, store and return its summary."""
    run = run or Run()
    loads = [step for step in steps if isinstance(step, EntityLoad)]
    outcomes = [step for step in steps if isinstance(step, Outcome)]
    outcomes += write_entities(warehouse, loads, run, options)
    for outcome in outcomes:
        level = logging.WARNING if outcome.error else logging.INFO
        logger.log(level, "Run %s: %s", run.run_id, outcome)
    summary_df = create_local_df(warehouse.spark, outcomes, _SUMMARY_SCHEMA)
    get_summary_table(warehouse).put(summary_df.coalesce(1), {"run_id": run.run_id})
    errors = [outcome.error for outcome in outcomes if outcome.error]
    if errors and options.raise_on_error:
        raise RunFailedError(f"Run {run.run_id}: {' '.join(errors)}")
    return summary_df.withColumn("run_id", lit(run.run_id))


def write_entities(
    warehouse: Warehouse,
    loads: Sequence[EntityLoad],
    run: Run,
    options: RunOptions = RunOptions(),
) -> list[Outcome]:
    """Standardize each load into its entity's silver table.

    Quality checks and writes run concurrently. Schemas are validated in order, so the first load
    into a new table defines its schema. A source's mappings for one entity are published together.
    """
    outcomes = []
    accepted_by_target = defaultdict(list)
    futures = run_concurrently(
        warehouse.spark, partial(_build_silver_rows, options=options), loads
    )
    fields_by_target = defaultdict(list)
    for load, future in zip(loads, futures):
        if options.unite_columns and not future.exception():
            fields_by_target[load.target] += future.result().schema
    for load, future in zip(loads, futures):
        try:
            df = add_missing_columns(future.result(), fields_by_target[load.target])
            warehouse.silver(load.mapping.entity_name).accept(df)
        except Exception as error:
            outcomes.append(load.failure(error))
        else:
            accepted_by_target[load.target].append((load, df))

    groups = list(accepted_by_target.values())
    groups_to_publish = groups[: options.max_entities]
    for group_outcomes in map_concurrently(
        warehouse.spark, partial(_publish, warehouse, run), groups_to_publish
    ):
        outcomes += group_outcomes
    return outcomes + [
        load.outcome("PENDING")
        for group in groups[len(groups_to_publish) :]
        for load, _ in group
    ]


def _publish(
    warehouse: Warehouse, run: Run, group: Sequence[tuple[EntityLoad, DataFrame]]
) -> list[Outcome]:
    """Write one entity for one source, unless a previous attempt of this run already wrote it."""
    loads, dfs = zip(*group)
    first_load = loads[0]
    source_name = first_load.config.source_name
    silver = warehouse.silver(first_load.mapping.entity_name)
    run = replace(run, run_id=first_load.run_id or run.run_id)
    try:
        if run.run_id not in silver.run_ids(source_name):
            write_fn = (
                silver.replace_source_by_all
                if first_load.replaces_source
                else silver.append_all
            )
            counts = write_fn(dfs, source_name, run)
        else:
            silver.drop_replaced_runs(source_name)
            # Silver does not record which of several mappings a row came from.
            written_dfs = (
                dfs if len(dfs) > 1 else [silver.read_run(source_name, run.run_id)]
            )
            counts = [df.count() for df in written_dfs]
    except Exception as error:
        return [load.failure(error) for load in loads]
    return [load.outcome("SUCCESS", count) for load, count in zip(loads, counts)]


def _build_silver_rows(load: EntityLoad, options: RunOptions) -> DataFrame:
    entity_name = load.mapping.entity_name
    if entity_name is None:
        raise MappingError("The mapping names no entity.")
    treatment = Treatment(
        arrival_column=load.watermark_column or options.arrival_column,
        ties_by_result=load.watermark_column is not None,
        zone=options.zones.get(load.config.source_name),
        strict=options.strict,
        rules=options.rules.get(entity_name, {}),
        threshold=load.config.data_quality_threshold,
        calendar_column=options.calendar_columns.get(entity_name),
    )
    df = standardize(load.bronze, load.mapping.reading(load.bronze.columns), treatment)
    if options.hooks is None:
        return df
    return apply_hook(df, load.config.transformation_module, options.hooks)
