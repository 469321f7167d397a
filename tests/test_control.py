"""Tests for control table registration and config lookup."""

import json

import pytest

from feedworks import FeedConfig
from feedworks.config import control
from feedworks.errors import ConfigNotFoundError, TooManyRowsError
from feedworks.runtime import collect_bounded
from tests.comparing import assert_rows_equal
from tests.samples import make_control_df


def test_reregistering_overwrites_control_table(spark, warehouse):
    table = control.control_table(warehouse)
    control_df = make_control_df(spark, FeedConfig("acme", ""), FeedConfig("acme", ""))
    for _ in range(2):
        assert (
            control.register_control_table(table, control_df.drop("target_table")) == 2
        )
    assert_rows_equal(spark.table(table.name), map(tuple, control_df.collect()))
    assert spark.catalog.getTable(table.name).description
    assert all(column.description for column in spark.catalog.listColumns(table.name))


def test_lookup_returns_highest_version_and_warns_about_skipped_rows(spark, caplog):
    control_df = make_control_df(
        spark,
        FeedConfig("acme", "customers", config_version="v2"),
        FeedConfig("acme", " customers ", config_version="v10"),
        FeedConfig("acme", "customers", config_version="v11", active_flag=None),
        FeedConfig("acme", " "),
        FeedConfig("Acme", "policies"),
    )
    configs = control.entity_configs(control_df, " acme ")
    assert configs == {
        "customers": FeedConfig("acme", "customers", config_version="v10")
    }
    assert "2 rows are active for customers" in caplog.text
    assert "skipped 1 rows without an entity name" in caplog.text


@pytest.mark.parametrize("lookup", [control.entity_configs, control.starting_config])
def test_blank_name_and_unknown_source_raise_different_errors(spark, lookup):
    control_df = make_control_df(
        spark, FeedConfig("retired", "customers", active_flag=False)
    )
    for name in (None, " "):
        with pytest.raises(ValueError, match="required"):
            lookup(control_df, name)
    with pytest.raises(ConfigNotFoundError):
        lookup(control_df, "retired")


def test_row_without_entity_is_valid_only_as_starting_config(spark):
    control_df = make_control_df(spark, FeedConfig("acme"))
    assert control.starting_config(control_df, "acme") == FeedConfig("acme")
    with pytest.raises(ConfigNotFoundError):
        control.entity_configs(control_df, "acme")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), "rows", limit=3)
