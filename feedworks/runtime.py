"""Spark session setup, shared scratch storage and helpers for collecting rows to the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks.errors import TooManyRowsError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_METADATA_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8


def create_session_builder(app_name: str = "feedworks") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site per expression takes longer than building the expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_row_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``rows`` with a row count metric, and a function that reads it after the next action.

    If ``condition`` is given, only matching rows are counted.
    """
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition).alias("rows")
    return rows.observe(observation, count_expr), lambda: observation.get["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that tolerates executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the result exactly when it is below the broadcast
    threshold.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass, using ``observe_row_count``."""
    rows, get_count = observe_row_count(rows, condition)
    return materialize(rows), get_count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}.")
    return collected


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], ddl: str) -> DataFrame:
    """Union zero or more DataFrames by position, taking the column names from ``ddl``."""
    return reduce(DataFrame.union, dfs, create_local_df(spark, [], ddl))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Apply ``func`` to independent items concurrently, so small loads don't leave executors idle.

    Blocks until all calls finish and returns a future with each item's result or exception.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return the results of ``run_concurrently``, or raise its first exception."""
    return [future.result() for future in run_concurrently(spark, func, items)]
