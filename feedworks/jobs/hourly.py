"""Replay of the scheduled incremental load, with one run per quarter of the extract's year."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedworks.config import control
from feedworks.environment import Environment
from feedworks.jobs.extract import QUARTER_STARTS, VENDOR_COLUMNS, build_period_filters
from feedworks.jobs.sandbox import Sandbox
from feedworks.plans.entities import Outcome
from feedworks.plans.incremental import load_name, marks_table
from feedworks.plans.scheduled import run_schedule
from feedworks.runtime import collect_bounded, create_local_df, materialize, union_all
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.silver import SilverTable

# Run number and entity whose writes are forced to fail, so that the next run has to catch up.
SIMULATED_OUTAGE = (2, "customers")


def run_hourly_loads(
    spark: SparkSession, data_dir: str, schedule_type: str = "hourly"
) -> DataFrame:
    """Load rows past each incremental source's watermark to silver, in four runs with one outage.

    Returns one row per run, source and entity, with the status (SUCCESS or FAILED), the number of
    rows added to the source's bronze table, and the count and total premium of new silver rows.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.land_mapping_files("hourly_mappings")
    control_df = sandbox.table("hourly_control")
    sources = {row.source_name for row in control.collect_configs(control_df)}
    env = Environment(
        sandbox.warehouse,
        control_df,
        sandbox.files,
        csv_columns=["seq_no", *VENDOR_COLUMNS],
        watermark_types=dict.fromkeys(sources, "bigint"),
    )
    lines_df = sandbox.table("hourly_lines")
    changes_df = sandbox.table("policy_changes")
    exports_df = materialize(
        lines_df.groupBy("file_path").agg(F.max("landed_at").alias("committed_at"))
    )

    outcomes, cumulative_filter = [], lit(False)
    for run_no, period_filter in enumerate(
        build_period_filters("committed_at", QUARTER_STARTS), 1
    ):
        cumulative_filter |= period_filter
        sandbox.land_lines(
            lines_df.join(exports_df.where(period_filter), "file_path", "semi")
        )
        run_env = replace(
            env,
            databases=dict.fromkeys(
                sources, _DatabaseTableSnapshot(changes_df.where(cumulative_filter))
            ),
        )
        if run_no == SIMULATED_OUTAGE[0]:
            run_env = replace(
                run_env, warehouse=_simulate_outage(sandbox, SIMULATED_OUTAGE[1])
            )
        summary_df = run_schedule(
            run_env, schedule_type, load_types=["incremental"]
        ).drop("run_id")
        outcomes += [
            (run_no, Outcome(*row)) for row in collect_bounded(summary_df, "entities")
        ]
    return _build_run_report(env.warehouse, outcomes)


@dataclass(frozen=True)
class _DatabaseTableSnapshot:
    """Stub for ``DatabaseTable`` that returns a point-in-time snapshot of its rows."""

    rows: DataFrame

    def read(self, _spark: SparkSession, *_watermark: str | None) -> DataFrame:
        return self.rows


def _simulate_outage(sandbox: Sandbox, entity_name: str) -> Warehouse:
    """Return a copy of the sandbox's warehouse in which the entity's silver writes fail.

    The table's folder points to a regular file, so no directories can be created under it.
    """
    sandbox.files.write_text("/outage", "")

    class FailingWarehouse(Warehouse):
        def silver(self, name: str) -> SilverTable:
            table = super().silver(name).table
            unwritable_table = replace(table, folder=sandbox.files.location("/outage"))
            return SilverTable(unwritable_table if name == entity_name else table)

    return FailingWarehouse(
        sandbox.spark, sandbox.warehouse.root, sandbox.warehouse.prefix
    )


def _build_run_report(
    warehouse: Warehouse, outcomes: list[tuple[int, Outcome]]
) -> DataFrame:
    """Join run outcomes with bronze counts from the watermark tables and silver premium totals."""
    spark = warehouse.spark
    outcomes_df = create_local_df(
        spark,
        [
            (run_no, load_name(outcome.source_name, run_no), *outcome[:-1])
            for run_no, outcome in outcomes
        ],
        "run_no int, run_id string, source_name string, config_file string, entity_name string, "
        "status string, record_count long",
    )
    sources = {outcome.source_name for _, outcome in outcomes}
    watermark_tables = {
        source_name: marks_table(warehouse, source_name) for source_name in sources
    }
    bronze_count_dfs = [
        table.read().select(lit(source_name), "run_no", "record_count")
        for source_name, table in watermark_tables.items()
        if table.exists()
    ]
    loaded_entities = {
        outcome.entity_name for _, outcome in outcomes if not outcome.error
    }
    silver_by_entity = {
        entity_name: warehouse.silver(entity_name).read()
        for entity_name in loaded_entities
    }
    premium_dfs = [
        df.groupBy("source_name", "run_id").agg(lit(entity_name), F.sum("premium"))
        for entity_name, df in silver_by_entity.items()
        if "premium" in df.columns
    ]
    bronze_counts_df = union_all(
        spark, bronze_count_dfs, "source_name string, run_no int, bronze_rows long"
    )
    premium_schema = (
        "source_name string, run_id string, entity_name string, total decimal(22, 2)"
    )
    premium_totals_df = union_all(spark, premium_dfs, premium_schema)
    return (
        outcomes_df.join(bronze_counts_df, ["source_name", "run_no"], "left")
        .join(premium_totals_df, ["source_name", "run_id", "entity_name"], "left")
        .selectExpr(
            *("source_name", "entity_name", "run_no"),
            "if(status = 'SUCCESS', status, 'FAILED') AS status",
            *("bronze_rows", "record_count"),
            "cast(total AS decimal(22, 2)) AS total_premium",
        )
    )
