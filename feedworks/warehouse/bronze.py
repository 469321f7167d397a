"""Bronze layer: raw source records, partitioned by load."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedworks.errors import SchemaMismatchError
from feedworks.functions.names import disambiguate_name
from feedworks.operators.conform import add_missing_columns
from feedworks.warehouse.table import SCHEMA_LOCK, Table

LOAD_ID_COLUMN = "bronze_load_id"


@dataclass(frozen=True)
class BronzeTable:
    """A raw table with additive schema evolution: new source columns are added on write."""

    table: Table

    def create(self, schema: StructType) -> None:
        """Create the table with ``schema`` plus the load ID column, if it does not exist."""
        self.table.create(StructType([*schema]).add(LOAD_ID_COLUMN, "string"))

    def is_foreign(self) -> bool:
        """Return whether the table was created by another tool, i.e. has no load ID column."""
        return self.table.exists() and LOAD_ID_COLUMN not in self.table.read().columns

    def read(self, *load_ids: str) -> DataFrame:
        """Return the records of the given loads, or all records if none are given."""
        df = self.table.read()
        return (df.where(col(LOAD_ID_COLUMN).isin(*load_ids)) if load_ids else df).drop(
            LOAD_ID_COLUMN
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` as a single load and return the row count.

        Reusing a ``load_id`` overwrites that load, so retries are idempotent.
        """
        with SCHEMA_LOCK:
            if self.is_foreign():
                raise SchemaMismatchError(
                    f"{self.table.name} lacks {LOAD_ID_COLUMN}, which names a load."
                )
            if self.table.exists():
                df = self._fit(df)
            else:
                self.create(df.schema)
        return self.table.put(df, {LOAD_ID_COLUMN: load_id or uuid.uuid4().hex})

    def _fit(self, df: DataFrame) -> DataFrame:
        """Add new columns in ``df`` to the table, and return ``df`` with missing columns added."""
        table_schema = self.read().schema
        names_by_lowercase = {name.lower(): name for name in table_schema.names}
        df = df.toDF(
            *(
                (
                    name
                    if names_by_lowercase.get(name.lower(), name) == name
                    else disambiguate_name(name)
                )
                for name in df.columns
            )
        )
        if new_fields := [
            field for field in df.schema if field.name not in table_schema.names
        ]:
            self.table.add_columns(StructType(new_fields))
        return add_missing_columns(df, table_schema)
