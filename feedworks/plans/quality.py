"""Quarantine invalid rows and reject feeds that fail their quality threshold.

Accepted and quarantined rows are written to tables partitioned by ``run_id``, so each run appends
to them and a rerun overwrites only its own rows.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from feedworks.config.control import resolve_entity_configs
from feedworks.config.mapping import EntityMapping
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.lineage import Run
from feedworks.operators.lines import classify_lines
from feedworks.operators.validation import (
    Rules,
    add_validation_flags,
    is_valid,
    count_valid_rows,
    add_quality_verdict,
)
from feedworks.runtime import collect_bounded, materialize
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.silver import SilverTable
from feedworks.warehouse.table import Table, write_routed_partition

logger = logging.getLogger(__name__)


class CheckedTables(NamedTuple):
    """The output tables for rows that pass and rows that fail a quality check."""

    accepted: Table
    quarantine: Table

    @classmethod
    def of(cls, warehouse: Warehouse, layer: str, name: str) -> "CheckedTables":
        """Return the table ``name`` in ``layer`` and its counterpart in the quarantine layer."""
        return cls(
            *(
                warehouse.table(layer_name, name, ["run_id"])
                for layer_name in (layer, "quarantine")
            )
        )


def quarantine_invalid_rows(
    bronze: DataFrame,
    mapping: EntityMapping,
    rules: Rules,
    id_columns: Sequence[str],
    tables: CheckedTables,
    run: Run,
) -> None:
    """Split a feed into accepted and quarantined rows in a single pass.

    Accepted rows contain ``id_columns`` and the standardized columns. Quarantined rows contain
    ``id_columns``, ``failed_rules`` and the original row as the ``raw`` struct.
    """
    flagged_df = add_validation_flags(
        conform_to_mapping(
            bronze, mapping, keep=[*id_columns, struct("*").alias("raw")]
        ),
        rules,
    )
    targets = [
        (tables.quarantine, [*id_columns, "failed_rules", "raw"]),
        (tables.accepted, [*id_columns, *(spec.name for spec in mapping.columns)]),
    ]
    write_routed_partition(
        flagged_df, col("is_valid").cast("int"), targets, {"run_id": run.run_id}
    )


def quarantine_malformed(lines_df: DataFrame, tables: CheckedTables, run: Run) -> None:
    """Accept the CSV record lines that conform to their header and quarantine the rest."""
    classified_df = classify_lines(lines_df)
    targets = [
        (tables.quarantine, classified_df.columns),
        (tables.accepted, ["file_path", "line_no", "line_text"]),
    ]
    write_routed_partition(
        classified_df, isnull("reason").cast("int"), targets, {"run_id": run.run_id}
    )


def thresholds(control_df: DataFrame, entity_name: str) -> DataFrame:
    """Return ``source_name`` and ``threshold`` for each source configured for an entity."""
    configs_df = resolve_entity_configs(control_df).where(
        col("entity_name") == entity_name
    )
    return configs_df.select(
        "source_name", col("data_quality_threshold").alias("threshold")
    )


def write_passing_sources(
    df: DataFrame, rules: Rules, thresholds_df: DataFrame, silver: SilverTable, run: Run
) -> DataFrame:
    """Append the valid rows of sources that meet their threshold, and return all verdicts.

    Verdicts are materialized before the write, and no rows from a failing source are written.
    """
    counts_df = count_valid_rows(df, rules, ["source_name"])
    verdicts_df = materialize(
        add_quality_verdict(counts_df.join(thresholds_df, "source_name", "left"))
    )
    for failed_source in collect_bounded(
        verdicts_df.where("NOT passed"), "configured sources"
    ):
        logger.warning(
            "%s is not loaded: %.4f of its rows are valid, and it needs %s",
            failed_source.source_name,
            failed_source.valid_share,
            failed_source.threshold,
        )
    passing_df = df.where(is_valid(rules)).join(
        verdicts_df.where("passed"), "source_name", "semi"
    )
    silver.append_sources(passing_df, run)
    return verdicts_df
