"""Test the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest

from feedworks import Run, Treatment, standardize
from feedworks.jobs import columns, gold, profiles
from feedworks.jobs.extract import read_table, stock_mapping
from feedworks.operators.profiling import profile_columns, profile_candidate_keys
from feedworks.operators.similarity import find_similar_pairs
from feedworks.runtime import create_local_df, materialize, get_shared_folder
from tests.comparing import assert_rows_equal, get_physical_plan


@pytest.fixture
def customers(spark, generated_dir):
    feed_df = read_table(spark, generated_dir, "carrier_feed")
    return standardize(
        feed_df, stock_mapping("customers"), Treatment(arrival_column="row_id")
    )


def test_standardize_prunes_columns_and_deduplicates_before_single_shuffle(customers):
    after_shuffle, before_shuffle = get_physical_plan(customers).split("Exchange")
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", before_shuffle)
    assert re.findall(r"(\w+):", read_schema) == [
        "row_id",
        "cust_id",
        "cust_name",
        "phone",
        "postal",
    ]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert "trim(cust_name" in after_shuffle and "trim(cust_name" not in before_shuffle


def test_append_counts_rows_without_extra_spark_job(spark, warehouse, customers):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counting")
    row_count = warehouse.silver("customers").append(customers, "acme", Run())
    sc.setLocalProperty("spark.jobGroup.id", None)
    shuffle_and_write_job_count = 2
    assert (
        len(sc.statusTracker().getJobIdsForGroup("counting"))
        == shuffle_and_write_job_count
    )
    assert row_count == customers.count()


@pytest.mark.parametrize(
    "job", [columns.clean_strings, columns.apply_semantic_rules, columns.convert_to_utc]
)
def test_column_rules_run_in_single_codegen_stage(spark, generated_dir, job):
    plan = get_physical_plan(job(spark, generated_dir))
    assert "*(1) Project" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        gold.resolve_customer_identities,
        gold.sales_with_policy_state,
        gold.similar_customers,
        profiles.feed_freshness,
    ],
)
def test_jobs_use_equi_joins_without_broadcast(spark, settings, generated_dir, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(job(spark, generated_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_read_run_lists_only_its_partition(spark, warehouse):
    silver_table = warehouse.silver("things")
    for run_id in ("first", "second", "third"):
        silver_table.append(spark.range(1), "acme", Run(run_id))
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        silver_table.read_run("acme", "second")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_candidate_key_profile_avoids_row_expansion(spark):
    sales = [
        ("x", "a", 1),
        ("x", "a", 1),
        ("x", "a", None),
        ("x", None, None),
        (None, "b", 2),
    ]
    df = create_local_df(spark, sales, "source string, code string, day int")
    profile_df = profile_candidate_keys(df, "source", ["code", "day"])
    plan = get_physical_plan(profile_df)
    assert (
        not re.search("Expand|Generate", plan) and plan.count("[partial_count(1)]") == 3
    )
    expected = [
        ("x", "code", 4, 2, 3, 1),
        ("x", "day", 4, 2, 2, 2),
        ("x", "code,day", 4, 3, 2, 2),
    ]
    expected += [
        (None, key_columns, 1, 1, 1, 0) for key_columns in ("code", "day", "code,day")
    ]
    assert_rows_equal(profile_df, expected)


def test_column_profile_scans_and_aggregates_each_column_separately(spark):
    sales = [("x", "é", None), ("x", "é", None), ("x", "", None), ("x", "  ", None)]
    sales += [(None, "é", "é"), (None, None, "É")]
    df = materialize(
        create_local_df(spark, sales, "source string, code string, note string")
    )
    profile_df = profile_columns(df, "source", ["code", "note"])
    plan = get_physical_plan(profile_df)
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["source:string,code:string", "source:string,note:string"]
    assert "[partial_count(1)]" in plan and plan.count("Exchange") == 2
    expected = [("x", "code", 4, 0, 2, 3, 0, 2), ("x", "note", 4, 4, 0, 0, None, None)]
    expected += [(None, "code", 2, 1, 0, 1, 1, 1), (None, "note", 2, 0, 0, 2, 1, 1)]
    assert_rows_equal(profile_df, expected)
    assert_rows_equal(
        profile_columns(df.where("source = 'y'"), "source", ["code", "note"]), []
    )


def test_unmatched_records_are_filtered_before_id_pair_joins(spark):
    people_df = spark.range(1000).selectExpr(
        "id", "md5(string(id % 999)) AS name", "'a' AS block"
    )
    pairs_df = find_similar_pairs(people_df, "id", "name", "block")
    join_input_df = spark.read.option("mergeSchema", True).parquet(
        *pairs_df.inputFiles()
    )
    assert_rows_equal(join_input_df.selectExpr("explode(ids)"), [(0,), (999,)])
    assert_rows_equal(pairs_df, [(0, 999, "a", 0)])


def test_small_block_pairing_reuses_shuffle_and_skips_signatures(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    people_df = spark.range(200).selectExpr(
        "id", "'ann' || id % 2 AS name", "id DIV 2 AS block"
    )
    pairs_df = find_similar_pairs(people_df, "id", "name", "block")
    assert sorted(pairs_df.collect()) == [(2 * n, 2 * n + 1, n, 1) for n in range(100)]
    final_plan = get_physical_plan(pairs_df).split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan and "Generate" not in final_plan
