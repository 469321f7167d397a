"""Load an entity, quarantining invalid rows so they can be replayed with a corrected mapping."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from feedworks.config.mapping import EntityMapping
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.lineage import Run, add_lineage
from feedworks.operators.validation import Rules, is_valid
from feedworks.warehouse.bronze import LOAD_ID_COLUMN, BronzeTable
from feedworks.warehouse.layout import Warehouse
from feedworks.warehouse.merged import MergedTable


class ReplayReport(NamedTuple):
    """Counts of replayed rows: merged into silver, valid but superseded, and still invalid."""

    rescued: int
    superseded: int
    still_rejected: int


@dataclass(frozen=True)
class QuarantinedEntity:
    """An entity with the latest valid row per source and key in silver, and invalid rows quarantined.

    ``arrival_column`` uniquely identifies a bronze row and increases with arrival order.
    """

    warehouse: Warehouse
    rules: Rules
    arrival_column: str

    def silver(self, mapping: EntityMapping) -> MergedTable:
        version_columns = [self.arrival_column, "ingestion_timestamp", "run_id"]
        table = self.warehouse.table("silver", mapping.entity_name)
        return MergedTable.of_latest(
            table, ["source_name", *mapping.keys], version_columns
        )

    def quarantine(self, mapping: EntityMapping) -> BronzeTable:
        """Return the table of raw rejected rows, with one load per run that rejected any."""
        return BronzeTable(
            self.warehouse.table("quarantine", mapping.entity_name, [LOAD_ID_COLUMN])
        )

    def load(self, bronze: DataFrame, mapping: EntityMapping, run: Run) -> None:
        """Merge valid ``bronze`` rows into silver, and deduplicate and quarantine the rest."""
        self.silver(mapping).merge(add_lineage(self._valid(bronze, mapping), run))
        rejected_df = self._invalid(bronze, mapping).dropDuplicates(
            [self.arrival_column]
        )
        self.quarantine(mapping).append(rejected_df, run.run_id)

    def replay(self, mapping: EntityMapping, run: Run) -> ReplayReport:
        """Move the quarantined rows that are valid under ``mapping`` to silver, as part of ``run``.

        Bronze is not read, and a replayed row never overwrites a newer one. Rows are removed from
        quarantine only after the silver merge, so an interrupted replay can safely be rerun.
        """
        silver = self.silver(mapping)
        quarantine = self.quarantine(mapping)
        valid_df = self._valid(quarantine.read(), mapping)
        valid_count = valid_df.count()
        if not valid_count:
            return ReplayReport(0, 0, quarantine.read().count())
        silver.merge(add_lineage(valid_df, run))
        rejected_count = sum(
            quarantine.append(
                self._invalid(quarantine.read(partition[LOAD_ID_COLUMN]), mapping),
                partition[LOAD_ID_COLUMN],
            )
            for partition in quarantine.table.partitions()
        )
        rescued_count = silver.read().where(col("run_id") == run.run_id).count()
        return ReplayReport(rescued_count, valid_count - rescued_count, rejected_count)

    def _valid(self, raw_df: DataFrame, mapping: EntityMapping) -> DataFrame:
        conformed_df = conform_to_mapping(
            raw_df, mapping, keep=[self.arrival_column, "source_name"]
        )
        return conformed_df.where(is_valid(self.rules))

    def _invalid(self, raw_df: DataFrame, mapping: EntityMapping) -> DataFrame:
        conformed_df = conform_to_mapping(
            raw_df, mapping, keep=[struct("*").alias("_raw")]
        )
        return conformed_df.where(~is_valid(self.rules)).select("_raw.*")
