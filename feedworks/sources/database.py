"""Partitioned JDBC reads of database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from feedworks.functions.casts import text

_ALL_ROWS_PREDICATE = "1 = 1"
# Database-independent JDBC literal syntax for each data type.
_JDBC_LITERAL_FORMATS = {
    NumericType: "{}",
    DateType: "{{d '{}'}}",
    (TimestampType, TimestampNTZType): "{{ts '{}'}}",
}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed through a JDBC URL.

    ``split_column`` is the numeric, date or timestamp partition column, cased and quoted as the
    database requires. Its range is split across ``connections`` parallel reads. ``options`` holds
    additional JDBC options, such as credentials.
    """

    url: str = field(repr=False)
    table: str
    split_column: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        watermark_column: str | None = None,
        high_water_mark: str | None = None,
    ) -> DataFrame:
        """Read the whole table. Spark pushes filters on the result down to the database.

        Pass ``high_water_mark`` if only the rows above it will be kept. Partition bounds are then
        computed from those rows, which usually span a small part at the end of the full range.
        """
        partition_options = self._splits(
            spark, self._above(spark, watermark_column, high_water_mark)
        )
        return (
            self._reader(spark).options(dbtable=self.table, **partition_options).load()
        )

    def _above(
        self, spark: SparkSession, column_name: str | None, high_water_mark: str | None
    ) -> str:
        """Build the SQL predicate for rows above the mark, if the column is numeric or temporal."""
        if high_water_mark is None:
            return _ALL_ROWS_PREDICATE
        schema = self._reader(spark).option("dbtable", self.table).load().schema
        data_type = next(
            (column.dataType for column in schema if column.name == column_name), None
        )
        template = next(
            (
                _JDBC_LITERAL_FORMATS[cls]
                for cls in _JDBC_LITERAL_FORMATS
                if isinstance(data_type, cls)
            ),
            None,
        )
        if template is None:
            return _ALL_ROWS_PREDICATE
        normalized_mark = (
            text(lit(high_water_mark)).to(data_type).to(StringType()).value
        )
        (value,) = spark.sql("VALUES (1)").select(normalized_mark).first()
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return (
            f"{dialect.quoteIdentifier(column_name)} > {template.format(value)}"
            if value
            else _ALL_ROWS_PREDICATE
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)

    def _splits(self, spark: SparkSession, predicate: str) -> dict[str, str]:
        if self.split_column is None or self.connections < 2:
            return {}
        min_max_sql = (
            f"MIN({self.split_column}) AS lowest, MAX({self.split_column}) AS highest"
        )
        query = f"SELECT {min_max_sql} FROM {self.table} WHERE {predicate}"
        bounds_df = self._reader(spark).option("query", query).load()
        lower_bound, upper_bound = bounds_df.selectExpr(
            "string(lowest)", "string(highest)"
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.connections),
        }
