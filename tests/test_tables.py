"""Tests for writing, replacing and merging tables, including recovery from interrupted jobs."""

import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from feedworks import Run
from feedworks.errors import SchemaMismatchError
from feedworks.plans import merge
from feedworks.runtime import create_local_df
from feedworks.warehouse.merged import MergedTable
from feedworks.warehouse.table import write_routed_partition
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at


@pytest.fixture
def values(spark):
    return lambda *numbers: create_local_df(
        spark, [(number,) for number in numbers], "v int"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_can_be_overwritten_from_its_own_rows(warehouse, values, file_format):
    table = replace(warehouse, file_format=file_format).table("gold", "numbers")
    assert table.put(values(1, 2, 3)) == 3
    assert table.put(table.read().where("v > 1")) == 2
    assert_rows_equal(table.read(), [(2,), (3,)])
    assert all(path.endswith(file_format) for path in table.read().inputFiles())


@pytest.mark.parametrize("folder", ["relative", "100% é#"])
def test_root_supports_relative_paths_and_special_characters(
    warehouse, values, tmp_path, folder
):
    custom_warehouse = replace(warehouse, root=os.path.relpath(tmp_path / folder) + "/")
    custom_warehouse.table("gold", "whole").put(values(1))
    custom_warehouse.bronze("acme").append(values(2))
    assert_rows_equal(
        custom_warehouse.table("gold", "whole")
        .read()
        .union(custom_warehouse.bronze("acme").read()),
        [(1,), (2,)],
    )


def test_failed_write_commits_no_rows(spark, warehouse):
    silver = warehouse.silver("things")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('bad row')) AS v"
    )
    with pytest.raises(Exception, match="bad row"):
        silver.append(failing_df, "acme", Run())
    assert silver.read().isEmpty() and not silver.run_ids("acme")


def test_append_matches_columns_by_name(spark, warehouse):
    silver = warehouse.silver("things")
    silver.append(create_local_df(spark, [(1, 2)], "a int, b int"), "acme", Run())
    silver.append(create_local_df(spark, [(2, 1)], "b int, a int"), "acme", Run())
    assert_rows_equal(silver.read().select("a", "b"), [(1, 2), (1, 2)])


@pytest.mark.parametrize(
    "ddl", ["a int, b int, c int", "a int", "a int, b string", "a int, B int"]
)
def test_silver_rejects_schema_mismatch(spark, warehouse, ddl):
    silver = warehouse.silver("things")
    silver.accept(create_local_df(spark, [], "a int, b int"))
    with pytest.raises(SchemaMismatchError):
        silver.append(create_local_df(spark, [], ddl), "acme", Run())


def test_full_load_replaces_only_its_source_even_if_interrupted(warehouse, values):
    silver = warehouse.silver("things")
    silver.append(values(1), "acme", Run())
    silver.append(values(2), "Acme", Run())
    with stopped_at(silver.table, after=1):
        silver.replace_source(values(3), "acme", Run())
    assert_rows_equal(
        silver.read().select("source_name", "v"), [("acme", 3), ("Acme", 2)]
    )
    for _ in range(2):
        silver.replace_source(values(3), "acme", Run("again"))
        assert_rows_equal(
            silver.read().select("source_name", "v"), [("acme", 3), ("Acme", 2)]
        )
    silver.replace_source(values(), "acme", Run())
    assert_rows_equal(silver.read().select("source_name", "v"), [("Acme", 2)])


def test_rollback_removes_one_run_without_deleting_files(warehouse, values, tmp_path):
    silver = warehouse.silver("things")
    for source_name, run_id in [("acme", "bad"), ("acme", "good"), ("other", "bad")]:
        silver.append(values(1, 2), source_name, Run(run_id))
    files_before = set(tmp_path.rglob("*.parquet"))
    assert [silver.roll_back("acme", "bad") for _ in range(2)] == [2, 0]
    remaining_counts_df = silver.read().groupBy("source_name", "run_id").count()
    assert_rows_equal(remaining_counts_df, [("acme", "good", 2), ("other", "bad", 2)])
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_superseded_files_lists_only_unreferenced_files(spark, warehouse):
    table = warehouse.table("gold", "numbers", partition_by=["part"])
    for batch in ([(1, "a +%é"), (2, "b #/é")], [(3, "a +%é")]):
        table.put_partitions(create_local_df(spark, batch, "v int, part string"))
    (superseded_file,) = table.superseded_files(
        datetime(9000, 1, 1, tzinfo=UTC)
    ).collect()
    assert_rows_equal(spark.read.parquet(superseded_file.path), [(1,)])
    assert table.superseded_files(datetime(2000, 1, 1, tzinfo=UTC)).isEmpty()


def test_bronze_schema_evolution_is_case_sensitive(spark, warehouse):
    bronze = warehouse.bronze("acme")
    bronze.append(create_local_df(spark, [("1", "2")], "a string, postal string"))
    bronze.append(
        create_local_df(
            spark, [("3", "4", "5")], "`x.y, z` string, a string, Postal string"
        )
    )
    assert bronze.read().columns[:3] == ["a", "postal", "x.y, z"]
    assert_rows_equal(bronze.read(), [("1", "2", None, None), ("4", None, "3", "5")])


@pytest.mark.parametrize(
    ("target_table", "name"),
    [
        (None, "`dev_bronze`.`acme`"),
        ("Feed", "`dev_bronze`.`feed`"),
        (" raw.feed ", "`dev_raw`.`feed`"),
        ("lake.raw.feed", "`lake`.`dev_raw`.`feed`"),
    ],
)
def test_bronze_table_name_resolution(warehouse, target_table, name):
    assert (
        replace(warehouse, prefix="dev_").bronze("acme", target_table).table.name
        == name
    )


def test_supports_catalog_qualified_table_names(warehouse, values):
    silver = replace(warehouse, catalog="spark_catalog").silver("things")
    for number in (1, 2):
        silver.replace_source(values(number), "acme", Run())
    assert_rows_equal(warehouse.silver("things").read().select("v"), [(2,)])


def test_routed_write_sends_rows_and_columns_to_each_target(spark, warehouse):
    even_table, odd_table, unused_table = (
        warehouse.table("gold", name) for name in ("even", "odd", "unused")
    )
    df = spark.range(4).selectExpr("id", "id * 10 AS route")
    targets = [
        (even_table, ["id"]),
        (odd_table, ["route", "id"]),
        (unused_table, ["id"]),
    ]
    write_routed_partition(df, col("id") % 2, targets, partition={})
    assert_rows_equal(even_table.read(), [(0,), (2,)])
    assert_rows_equal(odd_table.read(), [(10, 1), (30, 3)])
    assert_rows_equal(unused_table.read(), [])


def test_merge_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, warehouse
):
    table = warehouse.table("silver", "things", partition_by=["part"])

    def merge_rows(*rows):
        merge.merge_latest(
            table, create_local_df(spark, rows, "k int, n int, part int"), ["k"], ["n"]
        )

    merge_rows((1, 5, 1), (2, 5, 2), (3, 5, 3), (None, 5, None))
    unaffected_files = {path for path in table.read().inputFiles() if "part=3" in path}
    updates = [(1, 4, 1), (2, 6, 2), (None, 6, None), (4, 1, 4)]
    with stopped_at(table, after=1):
        merge_rows(*updates)
    assert table.read().count() == 4
    for _ in range(2):
        merge_rows(*updates)
        assert_rows_equal(
            table.read(), [(1, 5, 1), (2, 6, 2), (3, 5, 3), (None, 6, None), (4, 1, 4)]
        )
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_merge_into_many_partitions_writes_one_file_per_partition(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    num_partitions = merge.MAX_FILES_PER_TASK + 1
    table = warehouse.table("silver", "things", partition_by=["part"])
    batch_df = spark.range(2000).withColumn("part", col("id") % num_partitions)
    merge.merge_latest(table, batch_df, ["id"], ["id"])
    assert (table.read().count(), len(table.read().inputFiles())) == (
        2000,
        num_partitions,
    )


def test_small_merge_appends_without_rewriting_existing_files(spark, warehouse):
    merged_table = MergedTable.of_latest(
        warehouse.table("silver", "things"), ["id"], ["n"]
    )
    merged_table.merge(spark.range(200_000).withColumn("n", lit(1)))
    files_before = set(merged_table.table.read().inputFiles())
    changes_df = spark.range(0, 200_000, 400).selectExpr(
        "id", "explode(array(0, 2)) AS n"
    )
    assert merged_table.merge(changes_df) == 500
    assert merged_table.table.read().count() == 200_500
    assert files_before < set(merged_table.table.read().inputFiles())
    assert_rows_equal(
        merged_table.read().groupBy("n").count(), [(1, 199_500), (2, 500)]
    )


@pytest.mark.parametrize("statements_before_the_stop", [1, 2])
def test_compaction_limits_partition_count_and_recovers_from_interruption(
    warehouse, values, statements_before_the_stop
):
    table = warehouse.table("gold", "total")
    total_table = replace(
        MergedTable.of(table, lambda df: df.selectExpr("int(sum(v)) v")), fan_in=2
    )
    total_table.merge(values(1, 1), batch_id=0)
    with stopped_at(total_table.table, statements_before_the_stop):
        total_table.merge(values(1, 1), batch_id=1)
    for batch_id in range(1, 5):
        total_table.merge(values(1, 1), batch_id)
        assert_rows_equal(total_table.read(), [(2 * batch_id + 2,)])
    assert [[*partition.values()] for partition in total_table.table.partitions()] == [
        ["0", "3"],
        ["4", "4"],
    ]


def test_upsert_sets_run_id_only_on_changed_rows(spark, warehouse):
    table = warehouse.table("silver", "things", partition_by=["source_name"])

    def upsert(run_id, *rows):
        incoming_df = create_local_df(
            spark, rows, "source_name string, k int, v string"
        )
        merged_df = merge.upsert_run(table, incoming_df, ["k"], Run(run_id))
        return merged_df.select("k", "v", "run_id", "action")

    upsert("first", ("a", None, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x"))
    assert_rows_equal(
        upsert("second", ("a", None, None), ("a", 1, "x"), ("a", 4, None)),
        [
            (None, None, "second", "updated"),
            (1, "x", "first", "unchanged"),
            (2, "x", "first", "kept"),
            (3, "x", "first", "kept"),
            (4, None, "second", "inserted"),
        ],
    )


def test_backfill_overwrites_one_month_even_with_empty_input(spark, warehouse):
    table = warehouse.table(
        "silver", "sales", partition_by=["record_year", "record_month"]
    )
    ddl = "v string, record_year int, record_month int"
    table.put_partitions(
        create_local_df(spark, [("old", 2024, 5), ("old", 2024, 6)], ddl)
    )
    backfill_df = create_local_df(
        spark, [("new", 2024, month) for month in (5, 6, 7)], ddl
    )
    for _ in range(2):
        merge.rebuild_month(table, backfill_df, 2024, 6)
        assert_rows_equal(table.read(), [("old", 2024, 5), ("new", 2024, 6)])
    merge.rebuild_month(table, backfill_df.limit(0), 2024, 6)
    assert_rows_equal(table.read(), [("old", 2024, 5)])
