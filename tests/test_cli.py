"""Tests for the command-line interface."""

import json
import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

import feedworks
from feedworks.cli import main
from feedworks.jobs.__main__ import main as job_main
from tests.samples import ACME_FEED_CONFIG, CUSTOMERS_DOCUMENT, make_control_df


@pytest.fixture
def site(spark, files, tmp_path):
    """Return CLI arguments for a single-source environment with its control records in ``control``."""
    files.write_text("/in/a.csv", "cust_id\nC1\nc1\nC2\n")
    files.write_text("/m/customers.json", json.dumps(CUSTOMERS_DOCUMENT))
    make_control_df(spark, ACME_FEED_CONFIG).write.parquet(str(tmp_path / "control"))
    return [
        "--root",
        str(tmp_path / "tables"),
        "--files-root",
        files.root,
        "--env",
        "cli",
    ]


def test_commands_output_json_lines(spark, files, site, tmp_path, capsys):
    def run_cli(*command):
        exit_code = main([*site, *command], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    def run_and_get_counts(*command):
        exit_code, lines = run_cli(*command)
        return exit_code, [line["record_count"] for line in lines]

    assert run_and_get_counts("register", str(tmp_path / "control")) == (0, [1])
    assert run_cli("check") == (0, [])
    assert run_and_get_counts("ingest") == (0, [3])
    assert run_and_get_counts("standardize", "acme", "--run-id", "first") == (0, [2])
    assert run_cli("rollback", "customers", "acme", "first") == (
        0,
        [{"rows_removed": 2}],
    )
    assert run_and_get_counts("schedule", "daily") == (0, [2])

    expected_error = "Source 'nobody' has no active control row."
    assert run_cli("load", "nobody") == (
        1,
        [{"status": "FAILED", "error": expected_error}],
    )
    files.write_text("/m/cut.json", "{")
    assert run_and_get_counts("load", "acme") == (1, [3, None, 2])
    exit_code, (finding,) = run_cli("check")
    assert (exit_code, finding["status"], finding["file_path"]) == (
        1,
        "BAD_MAPPING",
        "/m/cut.json",
    )


def test_hourly_database_source_loads_only_new_rows(spark, site, tmp_path, capsys):
    url = f"jdbc:derby:{tmp_path}/database;create=true"
    databases_path = tmp_path / "databases.json"
    databases_path.write_text(json.dumps({"acme": {"url": url, "table": "holders"}}))
    hourly_config = replace(
        ACME_FEED_CONFIG,
        source_type="db",
        load_type="incremental",
        watermark_column="id",
        schedule_type="hour",
    )
    make_control_df(spark, hourly_config).write.parquet(str(tmp_path / "hourly"))
    args = [*site, "--env", "hourly", "--databases", str(databases_path)]
    main([*args, "register", str(tmp_path / "hourly")], spark)

    for start, end in [(0, 3), (3, 5), (5, 5)]:
        holders_df = spark.range(start, end).selectExpr(
            "id", "concat('C', id) AS cust_id"
        )
        holders_df.write.jdbc(url, "holders", mode="append")
        assert main([*args, "schedule", "hour"], spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [json.loads(line)["record_count"] for line in lines] == [1, 3, 2, 0]


def test_jobs_can_be_listed_described_and_run(spark, generated_dir, tmp_path, capsys):
    job_main([])
    assert "monthly_sales: Build the gold table" in capsys.readouterr().out
    job_main(["monthly_sales"])
    assert "A resent sale counts once" in capsys.readouterr().out
    job_main(
        ["parse_currency", generated_dir, "--output", str(tmp_path / "result")], spark
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "row_id",
        "sales_amount",
    ]


def test_run_state_persists_across_processes(site, tmp_path):
    def run_in_subprocess(*commands) -> list[int]:
        calls = "; ".join(f"main({[*site, *command]})" for command in commands)
        result = subprocess.run(
            [sys.executable, "-c", f"from feedworks.cli import main; {calls}"],
            cwd=tmp_path,
            env=os.environ | {"PYTHONPATH": str(Path(feedworks.__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr[-3000:]
        return [json.loads(line)["record_count"] for line in result.stdout.splitlines()]

    standardize_cmd = ["standardize", "acme", "--run-id", "first"]
    assert run_in_subprocess(
        ["register", "control"], ["ingest", "acme"], standardize_cmd
    ) == [1, 3, 2]
    (tmp_path / "files/in/b.csv").write_text('cust_id,"Holder, Full"\nC3,x\n')
    daily_cmd = ["schedule", "daily"]
    assert run_in_subprocess(
        ["ingest", "acme"], standardize_cmd, daily_cmd, daily_cmd
    ) == [4, 2, 3, 3]
