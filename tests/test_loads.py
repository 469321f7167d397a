"""Test config-driven loads from files to silver: reruns, failures, interruptions and restarts."""

import json
from dataclasses import replace

import pytest

import feedworks
from feedworks import EntityMapping, Environment, FeedConfig, Run, RunOptions
from feedworks.errors import (
    NoMappingsError,
    RunFailedError,
)
from feedworks.operators.hooks import DEFAULT_HOOKS
from feedworks.operators.validation import amount_rules, sale_rules
from feedworks.plans import quality
from feedworks.plans.entities import get_summary_table
from feedworks.plans.ledger import ingest_new_files, get_ledger_table
from feedworks.plans.replay import QuarantinedEntity
from feedworks.runtime import create_local_df
from feedworks.sources.csv_files import read_csv, read_numbered_lines
from tests.comparing import assert_rows_equal, records, rows
from tests.samples import (
    ACME_FEED_CONFIG,
    CUSTOMERS_DOCUMENT,
    EDGE_CASE_CSV_FILES,
    SALES_DOCUMENT,
    make_control_df,
    make_mapping_document,
)
from tests.stopping import catalog_fails, stopped_at

# The customers and phone numbers are synthetic test data.
SOURCE_CSV = """n,cust_id,phone,prod_id,sales_amt,transaction_date
1,C1,555-0100,P1,$5,2024-01-31 23:00
2,c1,555-0199,P2,waived,2024-02-01
"""


@pytest.fixture
def environment(spark, warehouse, files):
    """Return a factory for a one-source, two-entity Environment that accepts config overrides."""
    files.write_text("/in/first.csv", SOURCE_CSV)
    files.write_text("/m/customers.json", json.dumps(CUSTOMERS_DOCUMENT))
    files.write_text("/m/sales.json", json.dumps(SALES_DOCUMENT))

    def make_environment(**overrides) -> Environment:
        customers_config = replace(ACME_FEED_CONFIG, **overrides)
        sales_config = replace(
            customers_config,
            entity_name="sales_transactions",
            transformation_module=None,
        )
        return Environment(
            warehouse, make_control_df(spark, customers_config, sales_config), files
        )

    return make_environment


def get_load_results(summary_df) -> list[tuple]:
    return rows(summary_df.select("entity_name", "status", "record_count"))


EXPECTED_SUCCESS_RESULTS = [
    ("customers", "SUCCESS", 1),
    ("sales_transactions", "SUCCESS", 2),
]


def test_source_level_config_loads_partial_mapping_only_when_lenient(
    spark, environment, files
):
    partial_document = {
        name: section
        for name, section in SALES_DOCUMENT.items()
        if name != "default_values"
    }
    files.write_text("/brief.json", json.dumps(partial_document))
    config = FeedConfig("acme", None, "csv", "/in", mapping_config_path="/brief.json")
    env = replace(environment(), control=make_control_df(spark, config))
    assert get_load_results(feedworks.load_source(env, "acme")[1]) == [
        (None, "FAILED", None)
    ]
    lenient_env = replace(env, require_sections=False)
    assert get_load_results(feedworks.load_source(lenient_env, "acme")[1]) == [
        EXPECTED_SUCCESS_RESULTS[1]
    ]


@pytest.mark.parametrize("path", [None, "", "/in", "/absent"])
def test_source_without_mappings_raises(environment, path):
    env = environment(mapping_config_path=path)
    with pytest.raises(NoMappingsError):
        feedworks.standardize_source(env, "acme")
    with pytest.raises(NoMappingsError):
        feedworks.load_source(env, "acme")
    assert not env.warehouse.bronze("acme").table.exists()


def test_entity_outside_run_mapping_path_is_reported_or_loaded_by_entity(
    spark, environment
):
    customers_config = replace(
        ACME_FEED_CONFIG, mapping_config_path="/m/customers.json"
    )
    sales_config = replace(
        ACME_FEED_CONFIG,
        entity_name="sales_transactions",
        mapping_config_path="/m/sales.json",
    )
    env = replace(
        environment(), control=make_control_df(spark, customers_config, sales_config)
    )
    unmapped_result = ("sales_transactions", "NO_MAPPING", None)
    assert get_load_results(feedworks.load_source(env, "acme")[1]) == [
        EXPECTED_SUCCESS_RESULTS[0],
        unmapped_result,
    ]
    assert (
        get_load_results(feedworks.load_by_entity(env, "acme"))
        == EXPECTED_SUCCESS_RESULTS
    )


def test_source_without_files_is_reported_for_each_entity(environment):
    summary_df = feedworks.load_by_entity(environment(source_path=" "), "acme")
    assert [status for _, status, _ in get_load_results(summary_df)] == ["NO_FILES"] * 2


def test_mapping_reads_source_column_with_matching_case(environment, warehouse, files):
    files.write_text("/in/second.csv", "Phone\n7\n")
    files.write_text(
        "/other.json",
        json.dumps(make_mapping_document("customers", {"Phone": "phone"})),
    )
    feedworks.load_by_entity(environment(mapping_config_path="/other.json"), "acme")
    assert_rows_equal(
        warehouse.silver("customers").read().select("phone"), [(None,), (None,), ("7",)]
    )


def test_entities_share_run_id_recorded_in_summary_table(environment, warehouse):
    feedworks.load_source(environment(), "acme")
    tables = [warehouse.silver("customers"), warehouse.silver("sales_transactions")]
    run_ids = {row["run_id"] for table in tables for row in records(table.read())}
    assert [row["run_id"] for row in records(get_summary_table(warehouse).read())] == [
        *run_ids
    ] * 2


def test_raise_on_error_raises_after_writing_other_entities(environment, warehouse):
    with pytest.raises(RunFailedError, match="Unfit value for sales_amount: waived"):
        feedworks.load_source(
            environment(), "acme", RunOptions(strict=True, raise_on_error=True)
        )
    assert warehouse.silver("customers").read().count() == 1
    assert warehouse.silver("sales_transactions").read().isEmpty()


def test_time_zone_rules_derived_columns_and_hooks_work_together(
    environment, warehouse
):
    env = environment(transformation_module="mask_contacts", data_quality_threshold=0.5)
    options = RunOptions(
        arrival_column="n",
        zones={"acme": "America/New_York"},
        rules={"sales_transactions": amount_rules()},
        calendar_columns={"sales_transactions": "transaction_date"},
        hooks=DEFAULT_HOOKS,
    )
    feedworks.load_source(env, "acme", options)
    assert_rows_equal(
        warehouse.silver("customers").read().select("phone_number"), [("***0199",)]
    )
    sales_df = warehouse.silver("sales_transactions").read()
    assert_rows_equal(
        sales_df.select("product_id", "record_year", "record_month"), [("p1", 2024, 2)]
    )


def test_full_load_failing_quality_gate_preserves_existing_rows(environment, warehouse):
    env = environment(data_quality_threshold=0.9)
    assert get_load_results(feedworks.run_schedule(env, "hourly")) == []
    assert (
        get_load_results(feedworks.run_schedule(env, " Daily"))
        == EXPECTED_SUCCESS_RESULTS
    )
    options = RunOptions(rules={"sales_transactions": amount_rules()})
    summary_df = feedworks.run_schedule(env, "daily", options)
    assert get_load_results(summary_df) == [
        EXPECTED_SUCCESS_RESULTS[0],
        ("sales_transactions", "FAILED", None),
    ]
    assert warehouse.silver("sales_transactions").read().count() == 2
    assert warehouse.bronze("acme").read().count() == 2


def test_incremental_load_catches_up_after_failure(environment, warehouse, files):
    env = environment(load_type="incremental", watermark_column="n")
    env = replace(env, watermark_types={"acme": "int"})
    sales_table = warehouse.silver("sales_transactions")
    with catalog_fails(sales_table.table):
        feedworks.run_schedule(env, "daily")
    files.write_text("/in/second.csv", "n,cust_id,prod_id\n2,C9,P9\n3,C3,P3\n")
    feedworks.run_schedule(env, "daily")
    noop_results = [("customers", "SUCCESS", 0), ("sales_transactions", "SUCCESS", 0)]
    assert get_load_results(feedworks.run_schedule(env, "daily")) == noop_results
    assert_rows_equal(
        sales_table.read().select("product_id"), [("p1",), ("p2",), ("p3",)]
    )
    assert_rows_equal(
        warehouse.silver("customers").read().select("customer_id"), [("c1",), ("c3",)]
    )


def test_string_watermark_requires_type_and_compares_numerically(
    environment, warehouse, files
):
    env = environment(
        load_type="incremental", watermark_column="n", last_processed_value="9"
    )
    files.write_text("/in/second.csv", "n,cust_id\n9,C9\n10,C10\n 011 ,C11\nx,C0\n")
    failures = records(feedworks.run_schedule(env, "daily"))
    assert len(failures) == 2 and all(
        "needs a type" in row["error"] for row in failures
    )

    typed_document = make_mapping_document(
        "customers", {"n": "number"}, data_types={"number": "int"}
    )
    files.write_text("/m/a.json", json.dumps(typed_document))
    feedworks.run_schedule(env, "daily")
    assert_rows_equal(
        warehouse.silver("customers").read().select("number"), [(10,), (11,)]
    )


def test_ledger_loads_each_file_once_after_interruption(warehouse, files):
    def ingest():
        ledger_df = ingest_new_files(warehouse, files, files.arrivals(["/acme"]))
        return ledger_df.select("file_path", "run_no", "status", "record_count")

    files.write_text("/acme/b.csv", "v\n1\n2\n")
    files.write_text("/acme/empty.csv", "")
    with stopped_at(get_ledger_table(warehouse)):
        ingest()
    ingest()
    files.write_text("/acme/a.csv", "v\r\n1\r\n2")
    files.write_text("/acme/c.csv", "v\n2\n1\n")
    expected = [
        ("/acme/a.csv", 2, "RESENT", 0),
        ("/acme/b.csv", 1, "LOADED", 2),
        ("/acme/c.csv", 2, "LOADED", 2),
        ("/acme/empty.csv", 1, "LOADED", 0),
    ]
    for _ in range(2):
        assert_rows_equal(ingest(), expected)
        assert warehouse.bronze("acme").read().count() == 4


def test_ledger_counts_match_written_rows_for_edge_case_file_names(
    warehouse, files, monkeypatch
):
    monkeypatch.setattr("feedworks.plans.ledger.MAX_FILES_PER_RUN", 2)
    for path, content in EDGE_CASE_CSV_FILES.items():
        files.write_text(path, content)
    ledger_df = ingest_new_files(warehouse, files, files.arrivals(["/lost"]))
    assert_rows_equal(
        ledger_df.select("file_path", "status", "record_count"),
        [
            (path, "LOADED", count)
            for path, count in zip(EDGE_CASE_CSV_FILES, (3, 1, 2))
        ],
    )
    assert warehouse.bronze("lost").read().count() == 6


def test_replay_is_idempotent_and_loses_no_rows_when_interrupted(spark, warehouse):
    entity = QuarantinedEntity(warehouse, amount_rules(), "n")
    original_mapping = EntityMapping.from_document(SALES_DOCUMENT)
    fixed_mapping = EntityMapping.from_document(
        SALES_DOCUMENT | {"default_values": {"sales_amount": 0}}
    )
    sales = [
        (1, "a", None),
        (2, "a", "5"),
        (3, "b", "5"),
        (4, "b", None),
        (5, "c", "waived"),
    ]
    bronze_df = create_local_df(
        spark, sales * 2, "n int, prod_id string, sales_amt string"
    )
    entity.load(
        bronze_df.selectExpr("*", "'acme' AS source_name"),
        original_mapping,
        Run("first"),
    )

    with stopped_at(entity.quarantine(fixed_mapping).table):
        entity.replay(fixed_mapping, Run("stopped"))
    assert entity.replay(fixed_mapping, Run("replay")) == (1, 1, 1)
    assert entity.replay(fixed_mapping, Run("again")) == (0, 0, 1)
    assert_rows_equal(
        entity.silver(fixed_mapping).read().select("n", "run_id"),
        [(2, "first"), (4, "replay")],
    )
    assert_rows_equal(
        entity.quarantine(fixed_mapping).read(), [(5, "c", "waived", "acme")]
    )


def test_ledger_rejects_paths_that_do_not_match_scanned_paths(warehouse, files):
    files.write_text("/acme/a.csv", "v\n1\n")
    files.write_text("/acme/b.csv", "v\n2\n")
    relative_paths_df = files.arrivals(["/acme"]).selectExpr(
        "substr(file_path, 2) file_path", "landed_at"
    )
    with pytest.raises(Exception, match="must be spelt"):
        ingest_new_files(warehouse, files, relative_paths_df)
    assert get_ledger_table(warehouse).read().isEmpty()


def test_quarantine_preserves_raw_values_per_run(warehouse, files):
    files.write_text("/in.csv", SOURCE_CSV)
    tables = quality.CheckedTables.of(warehouse, "silver", "sales")
    bronze_df = read_csv(files, ["/in.csv"])
    mapping = EntityMapping.from_document(SALES_DOCUMENT)
    for run_id in ("a", "b", "b"):
        quality.quarantine_invalid_rows(
            bronze_df, mapping, sale_rules(), ["n"], tables, Run(run_id)
        )
    valid_df = tables.accepted.read().select(
        "n", "product_id", "sales_amount", "run_id"
    )
    assert_rows_equal(valid_df, [("1", "p1", 5.0, run_id) for run_id in "ab"])
    quarantined_df = tables.quarantine.read().select(
        "n", "failed_rules", "raw.prod_id", "raw.sales_amt"
    )
    assert_rows_equal(quarantined_df, [("2", "amount", "P2", "waived")] * 2)


def test_accepts_well_formed_lines_and_quarantines_malformed_lines(warehouse, files):
    files.write_text("/in.csv", 'a,b\n"1,2",\n\n3\na,b\n')
    tables = quality.CheckedTables.of(warehouse, "bronze", "lines")
    quality.quarantine_malformed(
        read_numbered_lines(files, ["/in.csv"]), tables, Run("a")
    )
    assert_rows_equal(tables.accepted.read(), [("/in.csv", 2, '"1,2",', "a")])
    reasons_df = tables.quarantine.read().select("line_no", "reason")
    assert_rows_equal(reasons_df, [(4, "TOO_FEW_FIELDS"), (5, "REPEATED_HEADER")])


def test_source_below_quality_threshold_is_logged_and_keeps_previous_runs(
    spark, warehouse, caplog
):
    silver_table = warehouse.silver("sales")
    amounts = [("acme", 1.0), ("acme", None)]
    sales_df = create_local_df(
        spark, amounts, "source_name string, sales_amount double"
    )
    for threshold in (0.5, 0.6):
        thresholds_df = create_local_df(
            spark, [("acme", threshold)], "source_name string, threshold double"
        )
        quality.write_passing_sources(
            sales_df,
            amount_rules(),
            thresholds_df,
            silver_table,
            Run(f"at {threshold}"),
        )
    assert_rows_equal(
        silver_table.read().select("sales_amount", "run_id"), [(1.0, "at 0.5")]
    )
    assert caplog.text.count("acme is not loaded") == 1
