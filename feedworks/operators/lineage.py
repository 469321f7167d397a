"""Lineage columns that record which source and run produced each silver row."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedworks.functions.names import quoted

LINEAGE_COLUMNS = ("source_name", "ingestion_timestamp", "run_id")


@dataclass(frozen=True)
class Run:
    """A single execution of a load. Pass the same ``Run`` again to resume it."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def add_lineage(df: DataFrame, run: Run, source_name: str | None = None) -> DataFrame:
    """Add or overwrite the lineage columns and move them to the end of the schema.

    If ``source_name`` is None, the existing ``source_name`` column is preserved.
    """
    source_col = col("source_name") if source_name is None else lit(source_name)
    lineage_exprs = dict(
        zip(LINEAGE_COLUMNS, [source_col, lit(run.started_at), lit(run.run_id)])
    )
    return move_lineage_last(df.withColumns(lineage_exprs))


def move_lineage_last(df: DataFrame) -> DataFrame:
    """Move the lineage columns to the end of the schema, in ``LINEAGE_COLUMNS`` order."""
    data_columns = [quoted(name) for name in df.columns if name not in LINEAGE_COLUMNS]
    return df.selectExpr(*data_columns, *LINEAGE_COLUMNS)
