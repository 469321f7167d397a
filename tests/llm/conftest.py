"""Fixtures for the edge-case and empty document tables that every operator must handle."""

import os

import pytest
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_colliding_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("llm") / "odd")
    add_colliding_columns(create_documents_df(spark, EDGE_CASE_ROWS)).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("llm") / "empty")
    create_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
