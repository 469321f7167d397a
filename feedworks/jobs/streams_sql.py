"""DuckDB queries that compute the final results of the streaming jobs."""

from feedworks.jobs.extract import VENDOR_COLUMNS
from feedworks.jobs.shared_sql import (
    CONFIGS_CTE,
    FEED_CTE,
    POLICIES_CTE,
    RECORDS_CTE,
    SALES_CTE,
    path_covers_file,
    finite_sum,
)

_FIELDS_BY_POSITION = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(VENDOR_COLUMNS, 1)
)

STREAMED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT file_path, {_FIELDS_BY_POSITION}
FROM records WHERE {path_covers_file("'/landing/velmora_crm/'", "file_path")}
"""

CURRENT_SALES = f"""
WITH {FEED_CTE}, {SALES_CTE}
SELECT source_name, product_id, sold_at AS transaction_date, raw.sub_category AS product_category,
    amount AS sales_amount, row_id
FROM sales
"""

ENTITY_KEY_COUNTS = f"""
WITH {FEED_CTE}, counts AS (
    SELECT source_name, count(DISTINCT row(customer_id)) AS customers,
        count(DISTINCT row(policy_id)) AS policies,
        count(DISTINCT row(product_id, sold_at)) AS sales_transactions
    FROM feed GROUP BY source_name
)
SELECT * FROM counts
UNPIVOT (record_count FOR entity_name IN (customers, policies, sales_transactions))
"""

POLICY_STATES = (
    f"WITH {POLICIES_CTE} SELECT * EXCLUDE (policy_start_date) FROM policies"
)

DAILY_SALES = f"""
WITH {FEED_CTE}
SELECT source_name, sold_at::DATE AS sale_day, count(*) AS row_count,
    count(*) FILTER (delivered_at > sold_at + INTERVAL 48 HOUR) AS late_rows,
    {finite_sum("amount")} AS total_amount
FROM (SELECT DISTINCT ON (row_id) * FROM feed) WHERE sold_at IS NOT NULL GROUP BY ALL
"""

DAILY_QUALITY = f"""
WITH {FEED_CTE}, {CONFIGS_CTE}, counts AS (
    SELECT source_name, delivered_at::DATE AS delivery_day, count(*) AS total_rows,
        count(*) FILTER (valid) AS valid_rows
    FROM feed GROUP BY ALL
)
SELECT counts.*, threshold, threshold IS NULL OR valid_rows / total_rows >= threshold AS passed
FROM counts LEFT JOIN thresholds USING (source_name)
"""
