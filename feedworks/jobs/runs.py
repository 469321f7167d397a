"""End-to-end pipeline runs driven only by the control table and the mapping files."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, when, zeroifnull

from feedworks.config.control import get_entity_config, entity_configs
from feedworks.environment import Environment
from feedworks.errors import RunFailedError
from feedworks.functions.paths import is_covered_by
from feedworks.jobs.extract import (
    BROKER_SOURCE,
    DRIFTING_SOURCE,
    MAIN_SOURCE,
    SOURCE_ZONES,
    VENDOR_COLUMNS,
    landing_folder,
)
from feedworks.jobs.sandbox import ARRIVAL_ORDER_COLUMN, Sandbox
from feedworks.operators.hooks import DEFAULT_HOOKS
from feedworks.operators.lineage import LINEAGE_COLUMNS, Run
from feedworks.operators.profiling import describe_columns
from feedworks.operators.validation import amount_rules
from feedworks.plans import standardize
from feedworks.plans.entities import EntityLoad, Outcome, RunOptions, write_entities
from feedworks.plans.ingest import Ingested
from feedworks.plans.scheduled import run_schedule
from feedworks.runtime import (
    collect_bounded,
    create_local_df,
    map_concurrently,
    union_all,
)

ARRIVAL_ORDER_OPTIONS = RunOptions(arrival_column=ARRIVAL_ORDER_COLUMN)
# When only one source writes to silver, its mappings may extend the first mapping's schema.
MERGE_SCHEMA_OPTIONS = replace(ARRIVAL_ORDER_OPTIONS, unite_columns=True)

_ENTITY_ROWS_SCHEMA = """entity_name string, status string, customer_id string, customer_name string,
    phone_number string, postal_code string, policy_id string, product_id string,
    policy_start_date date, product_category string, sales_amount double,
    transaction_date timestamp, currency string, quantity int, run_id string"""


def standardize_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the main source's mapping files and profile the output.

    Returns one row per usable file and silver column, with its row, null and distinct counts.
    Files for the same entity may have different schemas, so each additional file is written to a
    separate silver namespace. Raises ``RunFailedError`` if the write fails for a usable file.
    """
    sandbox = Sandbox(spark, data_dir)
    env = sandbox.after_ingestion(sandbox.delivering_sources() & {MAIN_SOURCE})
    steps = standardize.plan_sources(env)
    for step in steps:
        if (
            isinstance(step, Outcome)
            and step.status == "FAILED"
            and step.config_file is None
        ):
            raise RunFailedError(step.error)
    planned_loads = (step for step in steps if isinstance(step, EntityLoad))
    loads = [load for load in planned_loads if load.mapping.reads_any(VENDOR_COLUMNS)]
    entity_names = [load.mapping.entity_name for load in loads]

    def write_and_profile(index: int) -> DataFrame:
        load = loads[index]
        occurrence = entity_names[:index].count(entity_names[index])
        warehouse = replace(
            env.warehouse, prefix=env.warehouse.prefix + "further_" * occurrence
        )
        (outcome,) = write_entities(warehouse, [load], Run(), ARRIVAL_ORDER_OPTIONS)
        if outcome.error:
            raise RunFailedError(f"{load.config_file}: {outcome.error}")
        silver_df = warehouse.silver(outcome.entity_name).read().drop(*LINEAGE_COLUMNS)
        target_names = {spec.name: spec.target for spec in load.mapping.columns}
        profile_df = describe_columns(silver_df).replace(
            target_names, subset="column_name"
        )
        return profile_df.select(lit(load.config_file), "*")

    return union_all(
        spark,
        map_concurrently(spark, write_and_profile, range(len(loads))),
        "config_file string, column_name string, row_count long, null_count long, "
        "distinct_count long",
    )


def standardize_source(
    spark: SparkSession, data_dir: str, source_name: str = MAIN_SOURCE
) -> DataFrame:
    """Load all of a source's silver entities in one run, continuing past invalid mappings.

    Returns one row per mapping file: SUCCESS with its entity and ``record_count``, or FAILED with
    an ``error``. Raises if the source has no active control row, no mapping path, or no JSON file
    at that path.
    """
    env = Sandbox(spark, data_dir).after_ingestion([source_name.strip()])
    summary = standardize.standardize_source(env, source_name, MERGE_SCHEMA_OPTIONS)
    return _summarize_by_file(summary).drop("source_name", "run_id")


def standardize_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every source that has feed data into the shared silver tables in one run.

    Returns one row per source and mapping file. A file fails if it is invalid, or if its columns
    or types differ from those of the first file written to the same table.
    """
    sandbox = Sandbox(spark, data_dir)
    env = sandbox.after_ingestion(sandbox.delivering_sources())
    return _summarize_by_file(
        standardize.standardize_all(env, ARRIVAL_ORDER_OPTIONS)
    ).drop("error", "run_id")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, stop_after: int = 1
) -> DataFrame:
    """Interrupt a run after ``stop_after`` entities, then resume it with the same run ID.

    Returns one row per entity, with its table's final row count and distinct run ID count.
    """
    env = Sandbox(spark, data_dir).after_ingestion([MAIN_SOURCE])
    run = Run()
    for options in (
        replace(MERGE_SCHEMA_OPTIONS, max_entities=stop_after),
        MERGE_SCHEMA_OPTIONS,
    ):
        summary = standardize.standardize_source(env, MAIN_SOURCE, options, run)
    count_dfs = [
        df.agg(lit(entity_name), count("*"), count_distinct("run_id"))
        for entity_name, df in _read_written_tables(env, summary).items()
    ]
    return union_all(
        spark, count_dfs, "entity_name string, record_count long, run_ids long"
    )


def load_source_end_to_end(
    spark: SparkSession,
    data_dir: str,
    source_name: str = MAIN_SOURCE,
    env_name: str = "dev",
) -> DataFrame:
    """Load a CSV source from landing files through bronze to silver, given only its name.

    Returns one row per table written, with its ``layer`` and row count.
    """
    sandbox = Sandbox(spark, data_dir, env_name)
    env = sandbox.environment()
    config = get_entity_config(env.control, source_name, "sales_transactions")
    sandbox.land_csv_files(config.location)
    sandbox.land_mapping_files()
    options = RunOptions(unite_columns=True)
    ingested, summary = standardize.load_source(
        env, source_name, options, config.entity_name
    )
    return _count_table_rows(env, config.source_name, ingested, summary)


def load_source_by_entity(
    spark: SparkSession, data_dir: str, source_name: str = DRIFTING_SOURCE
) -> DataFrame:
    """Load a CSV source with one mapping file per entity, keeping the latest record per key.

    Returns the union of its silver tables, with each row's entity name and nulls for columns the
    entity lacks. An entity that could not be loaded has one row with status NO_FILES or NO_MAPPING.
    """
    sandbox = Sandbox(spark, data_dir)
    env = sandbox.environment()
    locations = {
        config.location for config in entity_configs(env.control, source_name).values()
    }
    matches_location = reduce(
        or_, (is_covered_by(F.col("file_path"), path) for path in locations)
    )
    sandbox.land_lines(sandbox.table("landing_lines").where(matches_location))
    sandbox.land_mapping_files()
    summary = standardize.load_by_entity(env, source_name)

    schema = create_local_df(spark, [], _ENTITY_ROWS_SCHEMA).schema
    skipped_df = summary.where("status != 'SUCCESS'").select("entity_name", "status")
    loaded_dfs = [
        df.withColumns({"entity_name": lit(entity_name), "status": lit("SUCCESS")})
        for entity_name, df in _read_written_tables(env, summary).items()
    ]

    def align_to_schema(df: DataFrame) -> DataFrame:
        columns = (
            F.col(name) if name in df.columns else lit(None) for name in schema.names
        )
        return df.select(
            [col.try_cast(field.dataType) for col, field in zip(columns, schema)]
        )

    return union_all(
        spark,
        [align_to_schema(df) for df in (skipped_df, *loaded_dfs)],
        _ENTITY_ROWS_SCHEMA,
    )


def load_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker source, which has numeric and timestamp columns, like any other vendor.

    Returns one row per table written, with its ``layer`` and row count.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.land_broker_files(landing_folder(BROKER_SOURCE))
    sandbox.land_mapping_files()
    env = sandbox.environment()
    options = RunOptions(arrival_column="booking_id", all_mapping_paths=True)
    return _count_table_rows(
        env, BROKER_SOURCE, *standardize.load_source(env, BROKER_SOURCE, options)
    )


def run_daily_loads(
    spark: SparkSession, data_dir: str, schedule_type: str = "daily", times: int = 2
) -> DataFrame:
    """Run a schedule's full CSV loads ``times`` times to simulate scheduler retries.

    Returns one row per source and entity: SUCCESS with the source's final row count in silver, or
    NO_FILES, NO_MAPPING or FAILED. Each mapping is validated against its own source's CSV headers.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.land_csv_files()
    sandbox.land_mapping_files()
    env = replace(sandbox.environment(), csv_columns=())
    for _ in range(times):
        summary = run_schedule(
            env, schedule_type, source_types=["csv"], load_types=["full"]
        )
    count_dfs = [
        df.groupBy("source_name").agg(lit(entity_name), count("*"))
        for entity_name, df in _read_written_tables(env, summary).items()
    ]
    silver_counts_df = union_all(
        spark, count_dfs, "source_name string, entity_name string, held long"
    )
    record_count = when(F.col("status") == "SUCCESS", zeroifnull("held"))
    return summary.join(
        silver_counts_df, ["source_name", "entity_name"], "left"
    ).select("source_name", "entity_name", "status", record_count.alias("record_count"))


def standardize_with_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every source with its configured quality gates and hooks; return the summary.

    Sales are converted from the source's time zone, validated, checked against the configured
    quality threshold and given year and month columns. Each entity then runs through the hook
    named in its control row.
    """
    sandbox = Sandbox(spark, data_dir)
    env = sandbox.after_ingestion(sandbox.delivering_sources())
    options = replace(
        ARRIVAL_ORDER_OPTIONS,
        zones=SOURCE_ZONES,
        rules={"sales_transactions": amount_rules()},
        calendar_columns={"sales_transactions": "transaction_date"},
        hooks=DEFAULT_HOOKS,
    )
    return standardize.standardize_all(env, options).drop("run_id")


def _summarize_by_file(summary: DataFrame) -> DataFrame:
    """Return the summary rows for mapping files, with ``entity_name`` set only on success."""
    entity_name = when(F.col("status") == "SUCCESS", F.col("entity_name"))
    return summary.dropna(subset="config_file").withColumn("entity_name", entity_name)


def _read_written_tables(env: Environment, summary: DataFrame) -> dict[str, DataFrame]:
    successful_outcomes = collect_bounded(
        summary.where("status = 'SUCCESS'"), "entities"
    )
    entity_names = sorted({outcome.entity_name for outcome in successful_outcomes})
    return {name: env.warehouse.silver(name).read() for name in entity_names}


def _count_table_rows(
    env: Environment, source_name: str, ingested: Ingested, summary: DataFrame
) -> DataFrame:
    tables = [("bronze", source_name, ingested.bronze.read())]
    tables += [("silver", *item) for item in _read_written_tables(env, summary).items()]
    count_dfs = [
        df.agg(lit(layer), lit(name), count("*")) for layer, name, df in tables
    ]
    return union_all(
        env.spark, count_dfs, "layer string, table_name string, record_count long"
    )
