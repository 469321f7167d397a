"""DuckDB SQL for the expected results of the maintenance jobs."""

from feedworks.jobs.shared_sql import (
    CUSTOMERS_CTE,
    FEED_CTE,
    POLICIES_CTE,
    PRIOR_CUSTOMERS_CTE,
    SALES_CTE,
    finite_sum,
    qualify_first_per_key,
)

_QUALIFY_LATEST_CUSTOMER = qualify_first_per_key(
    "source_name, customer_id", "ingestion_timestamp DESC, run_id DESC"
)
_CUSTOMER_DETAILS_ARRAY = "[customer_name, phone_number, postal_code]"

CUSTOMERS_AFTER_APPEND = f"""
WITH {FEED_CTE}, {CUSTOMERS_CTE}, {PRIOR_CUSTOMERS_CTE}
SELECT * FROM earlier
UNION ALL
SELECT *, TIMESTAMP '2025-01-01', 'Run#2025-01' FROM customers WHERE source_name = 'tarnwick_life'
"""

CUSTOMERS_AFTER_FULL_LOAD = f"""
WITH {FEED_CTE}, {CUSTOMERS_CTE}, {PRIOR_CUSTOMERS_CTE}
SELECT * FROM earlier WHERE source_name <> 'velmora_crm'
UNION ALL
SELECT *, TIMESTAMP '2025-01-01', 'full-2025-01' FROM customers WHERE source_name = 'velmora_crm'
"""

CUSTOMERS_AFTER_ROLLBACK = f"""
WITH {PRIOR_CUSTOMERS_CTE}, undone AS (
    SELECT source_name, run_id FROM earlier WHERE source_name = 'tarnwick_life'
    ORDER BY ingestion_timestamp DESC, run_id DESC LIMIT 1
)
SELECT * FROM earlier ANTI JOIN undone USING (source_name, run_id)
"""

COMPACTED_CUSTOMERS = f"""
WITH {PRIOR_CUSTOMERS_CTE}
SELECT *, count(*) OVER customer AS copies, min(ingestion_timestamp) OVER customer AS first_seen
FROM earlier WINDOW customer AS (PARTITION BY source_name, customer_id) {_QUALIFY_LATEST_CUSTOMER}
"""

RUN_CHANGES = f"""
WITH {PRIOR_CUSTOMERS_CTE}, runs AS (
    SELECT source_name, run_id, max(ingestion_timestamp) AS run_at,
        lag(run_id) OVER (PARTITION BY source_name ORDER BY run_at, run_id) AS previous_run_id
    FROM earlier GROUP BY source_name, run_id
), sides AS (
    SELECT source_name, run_id, customer_id, {_CUSTOMER_DETAILS_ARRAY} AS now, NULL AS was FROM earlier
    UNION ALL
    SELECT runs.source_name, runs.run_id, customer_id, NULL, {_CUSTOMER_DETAILS_ARRAY}
    FROM runs JOIN earlier ON earlier.source_name = runs.source_name
        AND earlier.run_id = previous_run_id
), paired AS (
    SELECT source_name, run_id, customer_id, max(now) AS now, max(was) AS was
    FROM sides GROUP BY ALL
)
SELECT source_name, run_id, run_at, previous_run_id,
    count(*) FILTER (was IS NULL) AS added, count(*) FILTER (now IS NULL) AS removed,
    count(*) FILTER (now IS NOT NULL AND was IS NOT NULL AND now IS DISTINCT FROM was) AS changed,
    count(*) FILTER (now IS NOT DISTINCT FROM was) AS unchanged
FROM paired JOIN runs USING (source_name, run_id) GROUP BY ALL
"""

CUSTOMERS_AFTER_UPSERT = f"""
WITH {FEED_CTE}, {CUSTOMERS_CTE}, {PRIOR_CUSTOMERS_CTE}, sides AS (
    SELECT source_name, customer_id, {_CUSTOMER_DETAILS_ARRAY} AS was, NULL AS now FROM earlier {_QUALIFY_LATEST_CUSTOMER}
    UNION ALL SELECT source_name, customer_id, NULL, {_CUSTOMER_DETAILS_ARRAY} FROM customers
), paired AS (
    SELECT source_name, customer_id, max(was) AS was, max(now) AS now FROM sides GROUP BY ALL
)
SELECT source_name, customer_id, coalesce(now, was)[1] AS customer_name,
    coalesce(now, was)[2] AS phone_number, coalesce(now, was)[3] AS postal_code,
    CASE WHEN now IS NULL THEN 'kept' WHEN was IS NULL THEN 'inserted'
         WHEN now IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END AS action
FROM paired
"""

LIVE_POLICIES = f"""
WITH {POLICIES_CTE} SELECT * EXCLUDE (is_deleted, change_count) FROM policies WHERE NOT is_deleted
"""

MONTHS_AFTER_BACKFILL = f"""
WITH {FEED_CTE}, {SALES_CTE}, at_midyear AS (
    SELECT * FROM feed WHERE delivered_at < '2024-07-01'
    {qualify_first_per_key("source_name, product_id, sold_at")}
), rebuilt AS (
    SELECT * FROM at_midyear WHERE strftime(sold_at, '%Y-%m') IS DISTINCT FROM '2024-06'
    UNION ALL SELECT * FROM sales WHERE strftime(sold_at, '%Y-%m') = '2024-06'
)
SELECT source_name, year(sold_at)::INT AS record_year, month(sold_at)::INT AS record_month,
    count(*) AS sale_count, {finite_sum("amount")} AS total_amount
FROM rebuilt GROUP BY ALL
"""

ROWS_AFTER_REPLAY = f"""
WITH {FEED_CTE}, mended AS (
    SELECT DISTINCT row_id, source_name,
        CASE WHEN valid THEN 'LOADED' WHEN raw.sales_amt IS NULL THEN 'REPLAYED'
             ELSE 'QUARANTINED' END AS state,
        product_id, sold_at AS transaction_date,
        if(raw.sales_amt IS NULL, 0, amount) AS sales_amount
    FROM feed
)
SELECT * FROM mended WHERE state = 'QUARANTINED'
UNION ALL
SELECT * FROM mended WHERE state <> 'QUARANTINED'
{qualify_first_per_key("source_name, product_id, transaction_date")}
"""
