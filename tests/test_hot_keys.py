"""Tests that skew-handling operators return the same results as naive implementations."""

import random
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from feedworks.operators.components import group_linked_members
from feedworks.operators.joins import lookup_join
from feedworks.operators.outliers import compute_sigma_clip_limits
from feedworks.operators.similarity import find_similar_pairs
from feedworks.operators.timeline import Timeline, as_of_join, build_scd2_versions
from feedworks.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan

SKEWED_KEYS = ["hot"] * 12 + [None] * 4 + list("abcdefgh")


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("hot_key_rows", [60, 10**6])
def test_scd2_versions_match_reference(spark, chance, hot_key_rows):
    values = [None] + ["x"] * 12
    states = [
        (chance.choice(SKEWED_KEYS), time, chance.choice(values)) for time in range(600)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        key_states = [state for state in states if state[0] == key]
        version_starts = [
            next(run) for _, run in groupby(key_states, lambda state: state[2])
        ]
        for version, (start, end) in enumerate(
            pairwise([*version_starts, (None, None)]), 1
        ):
            expected.append((key, version, start[2], start[1], end[1]))
    df = create_local_df(spark, states, "key string, time int, value string")
    assert_rows_equal(
        build_scd2_versions(df, ["key"], "time", ["value"], hot_key_rows), expected
    )


@pytest.mark.parametrize("hot_key_rows", [60, 10**6])
def test_as_of_join_matches_reference(spark, chance, hot_key_rows):
    times = [None, *range(20), *[10] * 20]
    events = [
        (event_id, chance.choice(SKEWED_KEYS), chance.choice(times))
        for event_id in range(600)
    ]
    changes = [
        (chance.choice(SKEWED_KEYS), chance.choice(times), change_id)
        for change_id in range(40)
    ]

    def find_latest_change(key, time):
        candidates = [
            c[1:] for c in changes if None not in (key, time, c[1]) and c[0] == key
        ]
        return max(
            (change for change in candidates if change[0] <= time), default=(None, None)
        )[1]

    joined_df = as_of_join(
        create_local_df(spark, events, "event int, key string, at int"),
        create_local_df(spark, changes, "key string, since int, change long"),
        *("key", "at", "since", "change", hot_key_rows),
    )
    assert_rows_equal(
        joined_df, [(*event, find_latest_change(*event[1:])) for event in events]
    )


def test_hot_key_is_split_into_bounded_slices(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS key", "id AS time")
    sliced_df = Timeline.of(df, ["key"], ["time"], hot_key_rows=1000).rows
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] < 1000
    )


@pytest.mark.parametrize(
    ("max_sharing", "small_block"), [(0, 0), (7, 0), (10**6, 0), (7, 32), (7, 10**6)]
)
def test_similar_pairs_are_exactly_those_within_two_edits(
    spark, chance, max_sharing, small_block
):
    def add_typos(name):
        for _ in range(chance.randrange(3)):
            position = chance.randrange(len(name) + 1)
            inserted = chance.choice(["", "a", "é"])
            deleted_count = chance.randrange(2)
            name = name[:position] + inserted + name[position + deleted_count :]
        return name

    short_names = [
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    ]
    name_blocks = [(name, "small") for name in [*short_names, "ab"]] + [("ab", "alone")]
    name_blocks += [
        (add_typos(chance.choice(["quick brown fox", "banana"])), "large")
        for _ in range(300)
    ]
    people = [(person_id, *person) for person_id, person in enumerate(name_blocks)]
    expected = [
        (left_id, right_id, left_block, distance)
        for (left_id, left_name, left_block), (
            right_id,
            right_name,
            right_block,
        ) in combinations(people, 2)
        if left_block == right_block
        and (distance := brute_force.edit_distance(left_name, right_name)) <= 2
    ]
    df = create_local_df(spark, people, "id int, name string, block string")
    assert_rows_equal(
        find_similar_pairs(df, "id", "name", "block", max_sharing, small_block),
        expected,
    )


@pytest.mark.parametrize("small_block", [0, 3, 100])
def test_similar_pairs_handle_null_empty_and_duplicate_records(spark, small_block):
    people = [(1, "ann", "a"), (1, "ann", "a"), (2, "ann", "a"), (2, "anne", "a")]
    people += [(None, "ann", "a"), (3, None, "a"), (4, "ann", None), (5, "ann", None)]
    people += [(7, "", ""), (6, "bo", ""), (8, "carla", "")]
    df = create_local_df(spark, people, "id int, name string, block string")
    expected = [(1, 2, "a", 0), (1, 2, "a", 1)] * 2 + [(2, 2, "a", 1), (6, 7, "", 2)]
    assert_rows_equal(
        find_similar_pairs(df, "id", "name", "block", small_block=small_block), expected
    )
    assert_rows_equal(
        find_similar_pairs(df.limit(0), "id", "name", "block", small_block=small_block),
        [],
    )


def test_connected_components_handle_chains_stars_and_singletons(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = [
        (member, position + step)
        for position, member in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(member, -1) for member in range(100, 400)] + [
        (400, None),
        (401, None),
        (402, -2),
    ]
    df = create_local_df(spark, edges * 2, "member int, link int")
    expected = [(member, 0, 100) for member in chain]
    expected += [(member, 100, 300) for member in range(100, 400)]
    expected += [(member, member, 1) for member in (400, 401, 402)]
    assert_rows_equal(group_linked_members(df, "member", "link"), expected)


def test_sigma_clipping_edge_cases(spark):
    groups = {
        "equal": [0.1] * 1001,
        "single": [5.0],
        "on the limit": [3.0] * 9 + [70.0],
        "close": [100.0] * 500 + [100.01] * 400,
        None: [10.0] * 200 + [11.0] * 200 + [20.0, 1e3, 1e9],
    }
    amounts = [
        (name, amount) for name in groups for amount in [*groups[name], 0.0, -1.0, None]
    ]
    df = create_local_df(spark, amounts, "name string, amount double")
    limits_df = compute_sigma_clip_limits(df, "name", "amount")
    assert_rows_equal(
        limits_df, [(name, *brute_force.sigma_clip(groups[name])) for name in groups]
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    df = spark.range(50_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_similar_pairs_for_hot_key_are_spread_across_partitions(spark):
    same_name_df = spark.range(4000).selectExpr("id", "'ann' AS name", "'k1a' AS block")
    pairs_df = find_similar_pairs(same_name_df, "id", "name", "block")
    row_counts = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == 4000 * 3999 // 2
        and len(row_counts) == 8
        and max(row_counts) < sum(row_counts) / 4
    )
