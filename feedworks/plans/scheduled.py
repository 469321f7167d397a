"""Scheduled pipeline run: execute every load of a schedule, from source to silver."""

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace
from functools import partial
from itertools import chain, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from feedworks.config import control
from feedworks.config.control import FeedConfig
from feedworks.environment import Environment
from feedworks.errors import BlankPathError
from feedworks.functions.names import fingerprint
from feedworks.plans.entities import EntityLoad, RunOptions, LoadStep, execute_steps
from feedworks.plans.incremental import (
    at_current_mark,
    load_increment,
    load_name,
    watermark_of,
)
from feedworks.plans.standardize import not_run_outcome, plan_entity
from feedworks.runtime import map_concurrently

logger = logging.getLogger(__name__)

_WATERMARK_KEY = "bronze_watermark"


def run_schedule(
    env: Environment,
    schedule_type: str,
    options: RunOptions = RunOptions(),
    source_types: Collection[str] = ("csv", "parquet", "db"),
    load_types: Collection[str] = ("full", "incremental"),
) -> DataFrame:
    """Run every feed config of a schedule and return the run summary.

    Each delivery is ingested into bronze once, however many entities read it. A full load
    overwrites its previous bronze load and the source's rows in silver. An incremental load appends
    the rows above its high-water mark. Each entity then standardizes all its unprocessed rows
    together, so an entity that failed earlier catches up; the row with the highest watermark is
    kept for each key. Both load types are idempotent.

    A source has a single high-water mark, so its first incremental entity determines what is read.
    A string watermark gets its type from the environment, or else from a mapping that declares one.
    In silver, ``run_id`` identifies the last bronze load processed, such as ``acme-7``, so an
    entity's progress is committed together with its rows.
    """
    scheduled_df = control.filter_by_settings(
        control.resolve_entity_configs(env.control), schedule_type=schedule_type
    )
    configs = [
        config
        for config in control.collect_configs(scheduled_df)
        if config.kind in source_types and config.mode in load_types
    ]
    configs_by_delivery = defaultdict(list)
    for config in configs:
        delivery_key = config.kind, config.location, config.bronze_name
        configs_by_delivery[
            config.source_name, None if config.is_incremental else delivery_key
        ].append(config)
    step_groups = map_concurrently(
        env.spark, partial(_plan_delivery, env), configs_by_delivery.values()
    )
    return execute_steps(env.warehouse, list(chain.from_iterable(step_groups)), options)


def _plan_delivery(env: Environment, configs: list[FeedConfig]) -> list[LoadStep]:
    try:
        return (
            _plan_incremental_load if configs[0].is_incremental else _plan_full_load
        )(env, configs)
    except BlankPathError as error:
        return [
            not_run_outcome(config, error)._replace(status="NO_FILES")
            for config in configs
        ]
    except Exception as error:
        return [not_run_outcome(config, error) for config in configs]


def _plan_full_load(env: Environment, configs: list[FeedConfig]) -> list[LoadStep]:
    primary_config = configs[0]
    source_df = env.read(primary_config)
    bronze = env.bronze(primary_config)
    loads, skipped = _resolve_mappings(env, configs, source_df)
    load_id = "full-" + fingerprint(
        f"{primary_config.source_name} {primary_config.kind} {primary_config.location}"
    )
    bronze.append(source_df, load_id)
    bronze_df = bronze.read(load_id)
    return skipped + [
        replace(load, bronze=bronze_df, replaces_source=True) for load in loads
    ]


def _plan_incremental_load(
    env: Environment, configs: list[FeedConfig]
) -> list[LoadStep]:
    primary_config = configs[0]
    source_name = configs[0].source_name
    if (
        len(
            {
                (config.kind, config.location, config.watermark_column)
                for config in configs
            }
        )
        > 1
    ):
        logger.warning(
            "%s: its rows disagree; that of %s is used",
            source_name,
            primary_config.entity_name,
        )
    # Only the database reader uses the high-water mark.
    read_config = (
        at_current_mark(env.warehouse, primary_config)
        if primary_config.kind == "db"
        else primary_config
    )
    source_df = env.read(read_config, require_files=False)
    loads, skipped = _resolve_mappings(env, configs, source_df)
    watermark_type = env.watermark_types.get(
        source_name, _get_declared_type(loads, primary_config.watermark_column)
    )
    increment = load_increment(env.warehouse, primary_config, source_df, watermark_type)
    watermark = watermark_of(
        source_df, primary_config.watermark_column, watermark_type
    ).value

    def with_pending_rows(load: EntityLoad) -> EntityLoad:
        processed_ids = env.warehouse.silver(load.config.entity_name).run_ids(
            source_name
        )
        previous_ids = (
            load_name(source_name, run_no)
            for run_no in range(increment.run_no - 1, 0, -1)
        )
        missed_ids = takewhile(
            lambda load_id: load_id not in processed_ids, previous_ids
        )
        pending_df = (
            env.bronze(primary_config)
            .read(increment.load_id, *missed_ids)
            .withColumn(_WATERMARK_KEY, watermark)
        )
        return replace(
            load,
            bronze=pending_df,
            run_id=increment.load_id,
            watermark_column=_WATERMARK_KEY,
        )

    return skipped + [with_pending_rows(load) for load in loads]


def _resolve_mappings(
    env: Environment, configs: list[FeedConfig], source_df: DataFrame
) -> tuple[list[EntityLoad], list[LoadStep]]:
    """Return loads for the configs with a mapping for ``source_df``, and outcomes for the rest."""
    steps = [plan_entity(env, config, source_df) for config in configs]
    loads = [step for step in steps if isinstance(step, EntityLoad)]
    return loads, [step for step in steps if not isinstance(step, EntityLoad)]


def _get_declared_type(
    loads: list[EntityLoad], source_column: str | None
) -> str | None:
    """Return the first non-string type that a mapping declares for the column."""
    specs = (spec for load in loads for spec in load.mapping.columns)
    types = (spec.data_type for spec in specs if spec.source == source_column)
    return next(
        (dtype.simpleString() for dtype in types if dtype not in (None, StringType())),
        None,
    )
