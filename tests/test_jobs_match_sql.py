"""Check that jobs with a SQL equivalent match DuckDB's columns, types and rows exactly."""

import pytest

from feedworks.jobs import (
    columns,
    entities,
    entities_sql,
)
from feedworks.runtime import run_concurrently
from tests.comparing import assert_matches_sql, rows

STANDALONE_JOB_EXPECTED_SQL = {
    entities.standardize_customers: entities_sql.SILVER_CUSTOMERS,
    entities.standardize_policies: entities_sql.SILVER_POLICIES,
    entities.standardize_sales_transactions: entities_sql.SILVER_SALES,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected jobs concurrently, which is faster and verifies that they are isolated."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = list({item.callspec.params["job"] for item in selected_tests})
    futures = run_concurrently(spark, lambda job: job(spark, data_dir).toArrow(), jobs)
    return dict(zip(jobs, futures))


@pytest.mark.parametrize("job", STANDALONE_JOB_EXPECTED_SQL)
def test_entity_matches_sql_and_has_single_run_lineage(outcomes, data_dir, job):
    silver = outcomes[job].result()
    lineage_columns = ["ingestion_timestamp", "run_id"]
    assert_matches_sql(
        silver.drop_columns(lineage_columns), data_dir, STANDALONE_JOB_EXPECTED_SQL[job]
    )
    (lineage,) = set(rows(silver.select(lineage_columns)))
    assert silver.column_names[-2:] == lineage_columns and None not in lineage
