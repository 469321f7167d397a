"""Tests that the shard lookup table is balanced and stable, and that sharded rows round-trip."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64
from feedworks.llm.sharding import (
    ShardTable,
    assign_shards,
    find_moved_rows,
    write_shards,
)
from tests.brute_force import table
from tests.comparing import assert_rows_equal, get_physical_plan, rows

SEVEN_SHARD_TABLE = ShardTable.even(7, size=1009)


def test_slot_counts_are_proportional_to_weights_within_one_slot():
    assert set(Counter(SEVEN_SHARD_TABLE.owners).values()) == {144, 145}
    slot_counts = Counter(ShardTable({3: 1, 8: 2, 20: 5}, size=1009).owners)
    assert slot_counts == pytest.approx(
        {3: 1009 / 8, 8: 1009 / 4, 20: 1009 * 5 / 8}, abs=1
    )


@pytest.mark.parametrize(
    ("weights", "size"), [({}, 7), ({0: 0}, 7), ({0: 1}, 9), ({0: 1}, 2**31 - 1)]
)
def test_rejects_invalid_weights_or_table_size(weights, size):
    with pytest.raises(ValueError):
        ShardTable(weights, size)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    ids_df = spark.range(3000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("hash")
    )
    sharded_df = assign_shards(ids_df, SEVEN_SHARD_TABLE)
    assert all(
        row.shard == SEVEN_SHARD_TABLE.owners[row.hash % 1009]
        for row in sharded_df.collect()
    )
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert not re.search(
        "hashpartitioning|Python|Arrow|RDD", get_physical_plan(sharded_df)
    )


def test_adding_shard_causes_near_minimal_data_movement(spark):
    moved_df = find_moved_rows(
        spark.range(21_000).toDF("doc_id"), ShardTable.even(20), ShardTable.even(21)
    )
    moved_to_new, moved_to_existing = moved_df.selectExpr(
        "count_if(shard = 20)", "count_if(shard < 20)"
    ).first()
    assert 900 < moved_to_new < 1100 and moved_to_existing < 210


def test_write_shards_round_trips_edge_case_rows_and_empty_input(
    odd_docs, no_docs, tmp_path
):
    stored_df = write_shards(odd_docs, SEVEN_SHARD_TABLE, str(tmp_path / "odd"))
    assert_rows_equal(stored_df.drop("shard"), rows(odd_docs.drop("shard")))
    assert stored_df.select("doc_id", "shard").distinct().count() == 9
    assert write_shards(no_docs, SEVEN_SHARD_TABLE, str(tmp_path / "none")).isEmpty()
