"""Compare mapping-driven and iterative jobs against plain Python reference implementations."""

import json
import math
from collections import Counter
from operator import itemgetter

import pytest

from feedworks.errors import NoMappingsError, RunFailedError
from feedworks.jobs import runs
from feedworks.jobs.columns_sql import UTC_TIMES
from feedworks.jobs.configuration_sql import (
    CONFIGS_BY_ENTITY,
    MAPPING_VALIDATION_RESULTS,
    STARTING_CONFIGS,
)
from feedworks.jobs.extract import BROKER_SOURCE, DRIFTING_SOURCE, MAIN_SOURCE
from feedworks.jobs.quality_sql import SOURCE_QUALITY_RESULTS
from feedworks.jobs.sandbox import Sandbox
from feedworks.warehouse.table import Table
from tests import brute_force
from tests.comparing import assert_rows_equal, sort_rows, plain, records, rows, run_sql


@pytest.fixture(scope="module")
def mappings(data_dir):
    """Return (source, path, document) for each configured mapping; document is None if invalid."""
    content_by_path = dict(
        rows(run_sql(data_dir, "SELECT file_path, content FROM mapping_files"))
    )
    return [
        (
            source_name,
            path,
            json.loads(content_by_path[path]) if status == "OK" else None,
        )
        for source_name, path, status in sorted(
            rows(run_sql(data_dir, MAPPING_VALIDATION_RESULTS))
        )
    ]


@pytest.fixture(scope="module")
def main_mappings(mappings):
    return {
        path: document for source, path, document in mappings if source == MAIN_SOURCE
    }


@pytest.fixture(scope="module")
def run_mappings(data_dir, main_mappings):
    """Return the main source's mappings under the mapping path of its starting config."""
    config_by_source = {
        row["source_name"]: row for row in records(run_sql(data_dir, STARTING_CONFIGS))
    }
    mapping_dir = config_by_source[MAIN_SOURCE]["mapping_config_path"]
    return {
        path: main_mappings[path]
        for path in main_mappings
        if brute_force.path_covers_file(mapping_dir, path)
    }


def count_rows_per_entity(bronze: list[dict], documents: dict) -> Counter:
    counts = Counter()
    for document in filter(None, documents.values()):
        counts[document["entity_name"]] += len(
            brute_force.standardize(bronze, document)
        )
    return counts


def test_standardize_entity_profiles_each_output_column(spark, data_dir, main_mappings):
    bronze = brute_force.bronze(data_dir, MAIN_SOURCE)
    expected = []
    for path, document in main_mappings.items():
        silver = brute_force.standardize(bronze, document) if document else [{}]
        for column in silver[0]:
            values = [row[column] for row in silver]
            expected.append(
                (path, column, len(values), values.count(None), len({*values} - {None}))
            )
    assert_rows_equal(runs.standardize_entity(spark, data_dir), expected)


def test_standardize_source_reports_every_mapping_file(spark, data_dir, run_mappings):
    bronze = brute_force.bronze(data_dir, MAIN_SOURCE)
    expected = [
        (
            (
                path,
                document["entity_name"],
                "SUCCESS",
                len(brute_force.standardize(bronze, document)),
            )
            if document
            else (path, None, "FAILED", None)
        )
        for path, document in run_mappings.items()
    ]
    summary_df = runs.standardize_source(spark, data_dir)
    assert_rows_equal(summary_df.drop("error"), expected)
    assert all(
        bool(row["error"]) == (row["status"] == "FAILED") for row in records(summary_df)
    )


def test_first_mapping_defines_shared_entity_schema(spark, data_dir, mappings):
    schemas, expected = {}, []
    for source_name, path, document in mappings:
        column_types = document and brute_force.expected_silver_types(document)
        if (
            document
            and schemas.setdefault(document["entity_name"], column_types)
            == column_types
        ):
            silver = brute_force.standardize(
                brute_force.bronze(data_dir, source_name), document
            )
            expected.append(
                (source_name, path, document["entity_name"], "SUCCESS", len(silver))
            )
        else:
            expected.append((source_name, path, None, "FAILED", None))
    assert_rows_equal(runs.standardize_all_sources(spark, data_dir), expected)


def test_resumed_run_writes_each_entity_once(spark, data_dir, run_mappings):
    counts = count_rows_per_entity(
        brute_force.bronze(data_dir, MAIN_SOURCE), run_mappings
    )
    expected = [(entity_name, count, 1) for entity_name, count in counts.items()]
    assert_rows_equal(runs.resume_stopped_run(spark, data_dir), expected)


def test_end_to_end_load_populates_every_entity(spark, data_dir, run_mappings):
    bronze = brute_force.read_csv_records(data_dir, f"/landing/{MAIN_SOURCE}")
    expected = [
        ("silver", *entity_count)
        for entity_count in count_rows_per_entity(bronze, run_mappings).items()
    ]
    expected.append(("bronze", MAIN_SOURCE, len(bronze)))
    assert_rows_equal(runs.load_source_end_to_end(spark, data_dir), expected)


def test_typed_source_load_populates_every_entity(spark, generated_dir):
    bookings = brute_force.table(generated_dir, "broker_feed")
    customer_keys = {brute_force.clean(row["holder_ref"]) for row in bookings}
    sale_keys = {
        (brute_force.clean(row["plan_code"]), row["booked_at"]) for row in bookings
    }
    assert_rows_equal(
        runs.load_typed_source(spark, generated_dir),
        [
            ("bronze", BROKER_SOURCE, len(bookings)),
            ("silver", "customers", len(customer_keys)),
            ("silver", "sales_transactions", len(sale_keys)),
        ],
    )


def get_valid_sales(data_dir: str, source_name: str) -> set[tuple]:
    """Return (product, UTC timestamp, year, month) for a source's sales with a valid amount."""
    utc_by_row_id = {row[0]: row[2] for row in rows(run_sql(data_dir, UTC_TIMES))}
    sales = set()
    for row in brute_force.read_deduplicated_feed(data_dir):
        amount = brute_force.money(row["sales_amt"])
        timestamp = utc_by_row_id[row["row_id"]]
        if row["source_name"] == source_name and amount is not None and amount >= 0:
            year_month = (
                (timestamp.year, timestamp.month) if timestamp else (None, None)
            )
            sales.add((brute_force.clean(row["prod_id"]), timestamp, *year_month))
    return sales


def test_applies_quality_gates_time_zones_derived_columns_and_hooks(
    spark, data_dir, monkeypatch
):
    gate_results = {
        row["source_name"]: row
        for row in records(run_sql(data_dir, SOURCE_QUALITY_RESULTS))
    }
    hooks = {
        (row["source_name"], row["entity_name"]): (
            row["transformation_module"] or ""
        ).strip()
        for row in records(run_sql(data_dir, CONFIGS_BY_ENTITY))
        if row["source_name"] in gate_results
    }
    sandbox = Sandbox(spark, data_dir)
    monkeypatch.setattr(runs, "Sandbox", lambda *_: sandbox)
    summary = records(runs.standardize_with_gates(spark, data_dir))
    assert hooks.keys() <= {
        (result["source_name"], result["entity_name"]) for result in summary
    }

    covered_cases = set()
    for result in (result for result in summary if result["config_file"]):
        source_name, is_sales = (
            result["source_name"],
            result["entity_name"] == "sales_transactions",
        )
        hook = hooks.get((source_name, result["entity_name"]), "")
        if is_sales and not gate_results[source_name]["passed"]:
            covered_cases.add("gate")
            assert (
                f"Only {gate_results[source_name]['valid_rows']:,} of"
                in result["error"]
            )
        elif hook not in ("", "mask_contacts"):
            covered_cases.add("unknown hook")
            assert "not among those registered" in result["error"]
        elif is_sales or hook:
            covered_cases.add("sales" if is_sales else "mask")
            silver = records(sandbox.warehouse.silver(result["entity_name"]).read())
            written_rows = [row for row in silver if row["source_name"] == source_name]
            if is_sales:
                assert result["record_count"] == len(written_rows)
                get_fields = itemgetter(
                    "product_id", "transaction_date", "record_year", "record_month"
                )
                assert sort_rows(map(get_fields, written_rows)) == sort_rows(
                    get_valid_sales(data_dir, source_name)
                )
            else:
                assert set(
                    "".join((row["phone_number"] or "")[:-4] for row in written_rows)
                ) == {"*"}
    assert covered_cases == {"gate", "unknown hook", "mask", "sales"}


def test_each_entity_uses_own_mapping_and_keeps_latest_record(
    spark, data_dir, mappings
):
    configs = records(run_sql(data_dir, CONFIGS_BY_ENTITY))
    configs = [config for config in configs if config["source_name"] == DRIFTING_SOURCE]
    source_paths = [config["source_path"].strip() for config in configs]
    lines = [
        line
        for line in brute_force.table(data_dir, "landing_lines")
        if any(
            brute_force.path_covers_file(path, line["file_path"])
            for path in source_paths
        )
    ]
    valid_mappings = {path: document for _, path, document in mappings if document}
    expected = [
        row | {"entity_name": config["entity_name"], "status": "SUCCESS"}
        for config in configs
        for path, document in valid_mappings.items()
        if brute_force.path_covers_file(config["mapping_config_path"], path)
        and document["entity_name"] == config["entity_name"]
        for row in brute_force.standardize(brute_force.parse_csv_lines(lines), document)
    ]
    result = runs.load_source_by_entity(spark, data_dir).toArrow()
    actual = result.drop_columns("run_id")
    assert_rows_equal(
        actual,
        [tuple(map(plain, map(row.get, actual.column_names))) for row in expected],
    )
    assert len({row["entity_name"] for row in expected}) == 3
    assert len(set(result["run_id"].to_pylist()) - {None}) == 1


@pytest.mark.parametrize(
    "job",
    [runs.standardize_source, runs.resume_stopped_run, runs.load_source_end_to_end],
)
def test_missing_mapping_path_raises(spark, damaged_dir, job):
    with pytest.raises(NoMappingsError):
        job(spark, damaged_dir)


def test_write_failure_for_valid_mapping_raises(spark, odd_dir, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped by the test")

    monkeypatch.setattr(Table, "_write", fail_write)
    with pytest.raises(RunFailedError, match="stopped by the test"):
        runs.standardize_entity(spark, odd_dir)


def test_daily_loads_are_idempotent(spark, data_dir, mappings):
    valid_mappings = sorted(
        {path: document for _, path, document in mappings if document}.items()
    )
    expected = []
    for config in records(run_sql(data_dir, CONFIGS_BY_ENTITY)):
        settings = [
            config[name] or "" for name in ("schedule_type", "source_type", "load_type")
        ]
        if [setting.strip().lower() for setting in settings] != [
            "daily",
            "csv",
            "full",
        ]:
            continue
        bronze = brute_force.read_csv_records(
            data_dir, (config["source_path"] or "").strip()
        )
        documents = [
            document
            for path, document in valid_mappings
            if brute_force.path_covers_file(config["mapping_config_path"], path)
            and document["entity_name"] == config["entity_name"]
            and any(
                record.keys() & document["column_mappings"] for record in bronze or []
            )
        ]
        if bronze is None:
            outcome = "NO_FILES", None
        elif not documents:
            outcome = "NO_MAPPING", None
        else:
            outcome = "SUCCESS", len(brute_force.standardize(bronze, documents[0]))
        expected.append((config["source_name"], config["entity_name"], *outcome))
    assert_rows_equal(runs.run_daily_loads(spark, data_dir), expected)
