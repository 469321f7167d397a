"""Test streaming loads with late, duplicate and out-of-order rows, and mid-batch failures."""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

import pytest

from feedworks import EntityMapping
from feedworks.operators.conform import conform_to_mapping
from feedworks.operators.validation import amount_rules
from feedworks.runtime import create_local_df
from feedworks.streaming import ingest, silver, totals
from feedworks.streaming.running import run_available_now
from feedworks.warehouse.merged import MergedTable
from feedworks.warehouse.table import Table
from tests.comparing import assert_rows_equal
from tests.samples import CUSTOMERS_DOCUMENT, EDGE_CASE_CSV_FILES, SALES_DOCUMENT
from tests.stopping import stopped_at

SCHEMA = (
    "row_id long, cust_id string, prod_id string, sales_amt string, transaction_date string, "
    "source_name string, delivered_at timestamp"
)
DELIVERY_METADATA = ("acme", datetime(2024, 1, 3, tzinfo=UTC))
SALES_MAPPING = EntityMapping.from_document(SALES_DOCUMENT)

FIRST_BATCH = [(5, "C1", "A", "10", "2024-01-01"), (2, None, "B", "-1", "2023-12-31")]
# A duplicate, an older version, a correction, and two copies of a sale with a null timestamp.
SECOND_BATCH = [
    FIRST_BATCH[0],
    (1, "c1", "a", "-4", "2024-01-01"),
    (6, None, "B", "3", "2023-12-31"),
]
SECOND_BATCH += [(7, "C2", "B", "x", None)] * 2


@pytest.fixture
def bronze(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    return spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "bronze"))


@pytest.fixture
def sales(bronze):
    return conform_to_mapping(
        bronze, SALES_MAPPING, keep=["row_id", "source_name", "delivered_at"]
    )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a batch of rows to the bronze directory."""

    def append_batch(batch):
        df = create_local_df(spark, [row + DELIVERY_METADATA for row in batch], SCHEMA)
        df.write.parquet(str(tmp_path / "bronze"), mode="append")

    return append_batch


@pytest.fixture
def run_with_a_stop(deliver):
    """Return a function that streams both batches, fails during the second and restarts twice."""

    def run(writers, table, after=0):
        deliver(FIRST_BATCH)
        run_available_now(*writers)
        deliver(SECOND_BATCH)
        with stopped_at(table, after):
            run_available_now(*writers)
        run_available_now(*writers)
        run_available_now(*writers)

    return run


def test_upsert_keeps_highest_row_id_regardless_of_arrival_order(
    sales, warehouse, checkpoint, run_with_a_stop
):
    version_columns = ["row_id", "run_id"]
    table = MergedTable.of_latest(
        warehouse.table("silver", "sales"), SALES_MAPPING.keys, version_columns
    )
    run_with_a_stop([silver.upsert_latest(sales, table, checkpoint)], table.table)
    assert_rows_equal(
        table.read().select("row_id", "sales_amount"), [(5, 10.0), (6, 3.0), (7, None)]
    )


def test_replayed_batch_is_not_double_counted(
    sales, warehouse, checkpoint, run_with_a_stop
):
    table = silver.get_latest_changes_table(
        warehouse.table("silver", "goods"), ["product_id"], ["row_id"]
    )
    # Fail during compaction, after the batch has already been written to the table.
    writer = silver.merge_counted_changes(sales, replace(table, fan_in=2), checkpoint)
    run_with_a_stop([writer], table.table, after=1)
    counts_df = table.read().select("product_id", "row_id", "change_count")
    assert_rows_equal(counts_df, [("a", 5, 3), ("b", 7, 4)])


def test_rejects_table_ahead_of_checkpoint(sales, warehouse, checkpoint, deliver):
    table = silver.get_latest_changes_table(
        warehouse.table("silver", "goods"), ["product_id"], ["row_id"]
    )
    make_writer = partial(silver.merge_counted_changes, sales, table)
    for batch in (FIRST_BATCH, SECOND_BATCH):
        deliver(batch)
        run_available_now(make_writer(checkpoint))
    with pytest.raises(Exception, match="ahead of the stream's checkpoint"):
        run_available_now(make_writer(f"{checkpoint}-new"))
    assert_rows_equal(table.read().select("change_count"), [(3,), (4,)])


def test_failure_between_entity_writes_does_not_duplicate_keys(
    bronze, warehouse, checkpoint, run_with_a_stop
):
    mappings = [EntityMapping.from_document(CUSTOMERS_DOCUMENT), SALES_MAPPING]
    customers_table, sales_table = (
        warehouse.silver(mapping.entity_name) for mapping in mappings
    )
    run_with_a_stop(
        silver.append_new_keys(bronze, warehouse, mappings, checkpoint),
        sales_table.table,
    )
    assert_rows_equal(
        customers_table.read().select("customer_id"), [(None,), ("c1",), ("c2",)]
    )
    assert_rows_equal(
        sales_table.read().select("sales_amount"), [(10.0,), (-1.0,), (None,)]
    )


def test_append_new_keys_requires_primary_key(bronze, warehouse, checkpoint):
    keyless_mapping = EntityMapping.from_document(
        CUSTOMERS_DOCUMENT | {"primary_keys": []}
    )
    with pytest.raises(ValueError, match="no key"):
        silver.append_new_keys(bronze, warehouse, [keyless_mapping], checkpoint)


def test_daily_totals_count_each_row_id_once(
    sales, warehouse, checkpoint, run_with_a_stop
):
    table = totals.get_daily_sales_table(warehouse)
    run_with_a_stop(
        [totals.maintain_daily_sales(sales, warehouse, checkpoint)], table.table
    )
    assert_rows_equal(
        table.read().select("sale_day", "row_count", "late_rows", "total_amount"),
        [(date(2024, 1, 1), 2, 0, 6.0), (date(2023, 12, 31), 2, 2, 2.0)],
    )


def test_micro_batch_does_not_read_existing_rows(
    bronze, sales, warehouse, checkpoint, deliver, monkeypatch
):
    customers_mapping = EntityMapping.from_document(CUSTOMERS_DOCUMENT)
    writers = [
        *silver.append_new_keys(
            bronze, warehouse, [customers_mapping], f"{checkpoint}/keys"
        ),
        totals.maintain_daily_sales(sales, warehouse, f"{checkpoint}/totals"),
    ]
    for row_ids in (range(100), [0, 100]):
        deliver([(row_id, f"C{row_id}", "A", "1", "2024-01-01") for row_id in row_ids])
        with monkeypatch.context() as patch:
            patch.delattr(Table, "read")
            run_available_now(*writers)
    assert warehouse.silver("customers").read().count() == 101
    assert_rows_equal(
        totals.get_daily_sales_table(warehouse).read().select("row_count"), [(101,)]
    )


@pytest.mark.parametrize(
    "stopping", [totals.daily_quality_table, totals.quarantine_table]
)
def test_quality_monitor_processes_rows_exactly_once(
    spark, bronze, warehouse, checkpoint, run_with_a_stop, stopping
):
    thresholds_df = create_local_df(
        spark, [("acme", 0.5)], "source_name string, threshold double"
    )
    rules = amount_rules()
    writers = totals.monitor_quality(
        bronze, SALES_MAPPING, rules, thresholds_df, warehouse, checkpoint
    )
    run_with_a_stop(writers, stopping(warehouse))
    metrics_df = totals.daily_quality_table(warehouse).read()
    assert_rows_equal(
        metrics_df.select("total_rows", "valid_rows", "passed"), [(7, 3, False)]
    )
    quarantined_df = totals.quarantine_table(warehouse).read()
    assert_rows_equal(
        quarantined_df.select("raw.sales_amt"), [("-1",), ("-4",), ("x",), ("x",)]
    )


def test_file_is_ingested_exactly_once_across_restart(files, warehouse, checkpoint):
    table = warehouse.bronze("acme")
    files.write_text("/in/a.csv", "v\n1\n")
    writer = ingest.ingest_folder(files, "/in", ["v"], table, checkpoint)
    run_available_now(writer)
    files.write_text("/in/b.csv", "v\n2\n")
    files.write_text("/in/only a header [1].csv", "v\n")
    with stopped_at(table.table):
        run_available_now(writer)
    run_available_now(writer)
    files.write_text("/in/c.csv", "v\n")
    run_available_now(writer)
    assert_rows_equal(table.read(), [("/in/a.csv", "1"), ("/in/b.csv", "2")])


def test_stream_ingests_edge_case_file_names_and_tab_only_records(
    files, warehouse, checkpoint
):
    table = warehouse.bronze("acme")
    for path, content in EDGE_CASE_CSV_FILES.items():
        files.write_text(path, content)
        run_available_now(
            ingest.ingest_folder(files, "/lost", ["v"], table, checkpoint)
        )
    assert_rows_equal(
        table.read().groupBy("file_path").count(), zip(EDGE_CASE_CSV_FILES, (3, 1, 2))
    )
