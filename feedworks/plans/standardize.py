"""Bronze-to-silver standardization, driven by the control table and the mapping files.

Every entry point returns the run summary: ``source_name``, ``config_file``, ``entity_name``,
``status``, ``record_count``, ``error`` and ``run_id``.
"""

from dataclasses import replace
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from feedworks.config import control
from feedworks.config.control import FeedConfig
from feedworks.config.mapping import EntityMapping, list_mapping_files, read_mapping
from feedworks.environment import Environment
from feedworks.errors import MappingError, NoFilesError, NoMappingsError
from feedworks.operators.lineage import Run
from feedworks.plans.entities import (
    EntityLoad,
    Outcome,
    RunOptions,
    LoadStep,
    execute_steps,
)
from feedworks.plans.ingest import Ingested, ingest_source
from feedworks.sources.csv_files import read_csv
from feedworks.sources.files import StoredFile

# Bronze column that orders CSV records by file and then by line.
DELIVERY_ORDER_COLUMN = "bronze_order"


def standardize_source(
    env: Environment,
    source_name: str,
    options: RunOptions = RunOptions(),
    run: Run | None = None,
    bronze_df: DataFrame | None = None,
) -> DataFrame:
    """Append a source's bronze table, or ``bronze_df`` if given, to all of its silver entities.

    Mappings are read from the mapping path of the source's primary control row. Raises an error if
    the name is blank, or if the source has no active row, no mapping path or no JSON file at that
    path. An active entity that no mapping file targets is reported in the summary as NO_MAPPING.
    """
    configs, mapping_files = _get_source_mappings(env, source_name, options)
    input_df = env.bronze(configs[0]).read() if bronze_df is None else bronze_df
    return execute_steps(
        env.warehouse,
        _plan_mapping_steps(env, configs, mapping_files, input_df),
        options,
        run,
    )


def standardize_all(
    env: Environment, options: RunOptions = RunOptions(), run: Run | None = None
) -> DataFrame:
    """Append every active source that has a bronze table to the shared silver tables."""
    return execute_steps(env.warehouse, plan_sources(env), options, run)


def load_source(
    env: Environment,
    source_name: str,
    options: RunOptions = RunOptions(),
    entity_name: str | None = None,
) -> tuple[Ingested, DataFrame]:
    """Ingest a vendor's delivery into bronze and standardize it into every silver entity.

    ``entity_name`` selects the control row used for ingestion. Only the newly ingested records are
    standardized, so the cost does not grow with the history in bronze. The validation errors of
    ``standardize_source`` are raised before anything is ingested.
    """
    configs, mapping_files = _get_source_mappings(env, source_name, options)
    ingested = ingest_source(env, source_name, entity_name)
    steps = _plan_mapping_steps(env, configs, mapping_files, ingested.records)
    return ingested, execute_steps(env.warehouse, steps, options)


def load_by_entity(
    env: Environment,
    source_name: str,
    options: RunOptions = RunOptions(),
    run: Run | None = None,
) -> DataFrame:
    """Load a CSV source whose control rows each have their own mapping and, optionally, files.

    All files are ingested into bronze once. Deduplication keeps the last record per key, ordered by
    file name and then by line. An entity that cannot be loaded is reported as NO_FILES or
    NO_MAPPING and does not block the others.
    """
    run = run or Run()
    configs = list(control.entity_configs(env.control, source_name).values())
    locations = {config.location for config in configs if config.location}
    paths = sorted(
        {file.path for location in locations for file in env.files.list_files(location)}
    )
    if not paths:
        error = NoFilesError(
            f"Source {source_name!r} has no files at {sorted(locations)}."
        )
        return execute_steps(
            env.warehouse,
            [not_run_outcome(config, error) for config in configs],
            options,
            run,
        )

    bronze = env.bronze(configs[0])
    bronze.append(
        read_csv(env.files, paths, order_column=DELIVERY_ORDER_COLUMN), run.run_id
    )
    steps = [plan_entity(env, config, bronze.read(run.run_id)) for config in configs]
    return execute_steps(
        env.warehouse,
        steps,
        replace(options, arrival_column=DELIVERY_ORDER_COLUMN),
        run,
    )


def find_entity_mapping(
    env: Environment, config: FeedConfig, columns: list[str]
) -> tuple[str, EntityMapping]:
    """Find the first valid mapping file for the config's entity that reads any of ``columns``."""
    errors = []
    for file in list_mapping_files(env.files, config.mapping_config_path):
        try:
            mapping = read_mapping(
                env.files, file, require_sections=env.require_sections
            )
        except MappingError as error:
            errors.append(f"{file.path}: {error}")
            continue
        if mapping.entity_name == config.entity_name:
            if mapping.reading(columns).reads_any(columns):
                return file.path, mapping
            errors.append(f"{file.path}: None of its source columns was delivered.")
    message = f"There is no usable mapping at {config.mapping_config_path!r}."
    raise NoMappingsError(" ".join([message, *errors]))


def plan_entity(env: Environment, config: FeedConfig, bronze_df: DataFrame) -> LoadStep:
    """Plan a load using ``find_entity_mapping``, or return a not-run outcome if it finds none."""
    try:
        return EntityLoad(
            config, *find_entity_mapping(env, config, bronze_df.columns), bronze_df
        )
    except NoMappingsError as error:
        return not_run_outcome(config, error)


def not_run_outcome(config: FeedConfig, error: Exception) -> Outcome:
    """Build the outcome for a control row that could not be loaded."""
    return Outcome.of_error(error, config.source_name, entity_name=config.entity_name)


def plan_sources(env: Environment) -> list[LoadStep]:
    """Plan one step per ingested source and mapping file, across all its entities' mapping paths."""
    steps = []
    resolved_configs = control.collect_configs(
        control.resolve_entity_configs(env.control)
    )
    for source_name, group in groupby(resolved_configs, attrgetter("source_name")):
        configs = list(group)
        bronze = env.bronze(configs[0])
        try:
            if bronze.table.exists():
                steps += _plan_mapping_steps(
                    env, configs, _find_mapping_files(env, configs), bronze.read()
                )
        except Exception as error:
            steps.append(Outcome.of_error(error, source_name))
    return steps


def _get_source_mappings(
    env: Environment, source_name: str, options: RunOptions
) -> tuple[list[FeedConfig], list[StoredFile]]:
    configs = control.get_source_configs(env.control, source_name)
    primary_config = configs[0]
    mapping_files = _find_mapping_files(
        env, configs if options.all_mapping_paths else [primary_config]
    )
    if not mapping_files:
        raise NoMappingsError(
            f"Source {primary_config.source_name!r} has no JSON file at its mapping_config_path, "
            f"{primary_config.mapping_config_path!r}."
        )
    return configs, mapping_files


def _find_mapping_files(
    env: Environment, configs: list[FeedConfig]
) -> list[StoredFile]:
    paths = {config.mapping_config_path for config in configs}
    return sorted(
        {file for path in paths for file in list_mapping_files(env.files, path)}
    )


def _plan_mapping_steps(
    env: Environment,
    configs: list[FeedConfig],
    mapping_files: list[StoredFile],
    bronze_df: DataFrame,
) -> list[LoadStep]:
    source_name = configs[0].source_name
    configs_by_entity = {config.entity_name: config for config in configs}
    steps = []
    for file in mapping_files:
        try:
            mapping = read_mapping(
                env.files, file, require_sections=env.require_sections
            )
        except Exception as error:
            steps.append(Outcome.of_error(error, source_name, file.path))
        else:
            # A control row without an entity name is the source-level default.
            default_config = configs_by_entity.get(None, FeedConfig(source_name))
            config = configs_by_entity.get(mapping.entity_name, default_config)
            steps.append(EntityLoad(config, file.path, mapping, bronze_df))
    mapped_configs = {step.config for step in steps if isinstance(step, EntityLoad)}
    # A source-level row needs no separate outcome if an invalid mapping file already produced one.
    unmapped_configs = [
        cfg
        for cfg in configs
        if cfg not in mapped_configs and (cfg.entity_name or not steps)
    ]
    error = NoMappingsError("None of the mapping files of this run fills the entity.")
    return steps + [not_run_outcome(config, error) for config in unmapped_configs]
