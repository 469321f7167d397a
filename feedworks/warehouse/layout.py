"""Table naming and storage layout for an environment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import SparkSession

from feedworks.functions.names import catalog_identifier, quoted
from feedworks.sources.files import FileStore
from feedworks.warehouse.bronze import LOAD_ID_COLUMN, BronzeTable
from feedworks.warehouse.silver import RUN_PARTITION_COLUMNS, SilverTable
from feedworks.warehouse.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables organized in layers such as bronze, silver and gold, stored under ``root``.

    Environments are isolated by ``catalog`` (``dev.bronze.acme``) or, within a shared catalog, by
    ``prefix`` (``dev_bronze.acme``). ``file_format`` is parquet or orc.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    catalog: str | None = None
    file_format: str = "parquet"

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the table ``name`` in ``layer``, converting any name to a valid identifier."""
        name_parts = [catalog_identifier(self.prefix + layer), catalog_identifier(name)]
        if self.catalog:
            name_parts.insert(0, self.catalog)
        return Table(
            self.spark,
            name=".".join(map(quoted, name_parts)),
            folder="/".join(
                [self._absolute_root, *map(catalog_identifier, name_parts)]
            ),
            partition_by=tuple(partition_by),
            file_format=self.file_format,
        )

    def bronze(self, source_name: str, target_table: str | None = None) -> BronzeTable:
        """Return a source's raw table: ``target_table`` if set, else ``bronze.<source_name>``."""
        match (target_table or "").strip().lower().split(".", 2):
            case [""]:
                table = self.table("bronze", source_name)
            case [name]:
                table = self.table("bronze", name)
            case [layer, name]:
                table = self.table(layer, name)
            case [catalog, layer, name]:
                table = replace(self, catalog=catalog).table(layer, name)
        return BronzeTable(replace(table, partition_by=(LOAD_ID_COLUMN,)))

    def silver(self, entity_name: str) -> SilverTable:
        """Return the silver table shared by all sources of an entity."""
        return SilverTable(self.table("silver", entity_name, RUN_PARTITION_COLUMNS))

    @cached_property
    def _absolute_root(self) -> str:
        """The absolute ``root``, since catalogs and writers resolve relative paths differently."""
        return FileStore(self.spark).absolute(self.root)
