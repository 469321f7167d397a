"""DuckDB SQL for the expected results of the exact profiling jobs."""

from feedworks.jobs.extract import VENDOR_COLUMNS
from feedworks.jobs.shared_sql import FEED_CTE, normalize_keyword

FRESHNESS = f"""
WITH {FEED_CTE}, expected AS (
    SELECT DISTINCT source_name, (SELECT max(delivered_at) FROM feed) AS now FROM control_table
    WHERE active_flag AND source_name IS NOT NULL
        AND {normalize_keyword("source_type")} = 'csv' AND {normalize_keyword("schedule_type")} = 'daily'
)
SELECT source_name,
    CASE WHEN max(delivered_at) IS NULL THEN 'NO_DATA'
         WHEN max(delivered_at) < now - INTERVAL 24 HOUR THEN 'LATE' ELSE 'FRESH' END AS status,
    max(delivered_at) AS last_delivery, count(DISTINCT delivered_at::DATE) AS delivery_days,
    now::DATE - min(delivered_at)::DATE + 1 - delivery_days AS missed_days
FROM expected LEFT JOIN feed USING (source_name) GROUP BY source_name, now
"""

DAILY_VOLUMES = f"""
WITH {FEED_CTE}, counts AS (
    SELECT source_name, delivered_at::DATE AS delivery_day, count(*) AS records
    FROM feed GROUP BY ALL
), calendar AS (
    SELECT source_name,
        unnest(generate_series(min(delivery_day), max(delivery_day), INTERVAL 1 DAY))::DATE
            AS delivery_day
    FROM counts GROUP BY source_name
), days AS (
    SELECT source_name, delivery_day, coalesce(records, 0) AS record_count,
        if(count(*) OVER week = 7, quantile_disc(record_count, 0.5) OVER week, NULL) AS usual_count
    FROM calendar LEFT JOIN counts USING (source_name, delivery_day)
    WINDOW week AS (
        PARTITION BY source_name ORDER BY delivery_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN record_count > 3 * usual_count THEN 'HIGH'
               WHEN 3 * record_count < usual_count THEN 'LOW'
               WHEN usual_count IS NOT NULL THEN 'NORMAL' END AS verdict
FROM days
"""

COLUMN_PROFILE = f"""
SELECT source_name, column_name, count(*) AS row_count, count(*) - count(written) AS null_count,
    count(*) FILTER (trim(written, ' ') = '') AS blank_count,
    count(DISTINCT written) AS distinct_count,
    min(length(written))::INT AS min_length, max(length(written))::INT AS max_length
FROM carrier_feed UNPIVOT INCLUDE NULLS (written FOR column_name IN ({", ".join(VENDOR_COLUMNS)}))
GROUP BY ALL
"""

FORMAT_PROFILE = """
SELECT source_name, column_name,
    written.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
        .regexp_replace('[a-z]', 'a', 'g') AS pattern,
    count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY source_name, column_name) AS share,
    min(written) AS example
FROM carrier_feed
    UNPIVOT (written FOR column_name IN (phone, postal, start_date, sales_amt, transaction_date))
GROUP BY source_name, column_name, pattern
"""

KEY_PROFILE = f"""
WITH {FEED_CTE}, once AS (
    SELECT DISTINCT row_id, source_name, customer_id, policy_id, product_id, sold_at FROM feed
), combinations AS (
    SELECT source_name, count(*) AS size,
        [grouping(customer_id) = 0, grouping(policy_id) = 0, grouping(product_id) = 0,
         grouping(sold_at) = 0] AS chosen,
        [customer_id IS NULL, policy_id IS NULL, product_id IS NULL, sold_at IS NULL] AS is_null
    FROM once GROUP BY source_name, CUBE (customer_id, policy_id, product_id, sold_at)
)
SELECT source_name,
    list_where(['cust_id', 'policy_id', 'prod_id', 'transaction_date'], chosen)
        .array_to_string(',') AS key_columns,
    sum(size)::BIGINT AS row_count, count(*) AS key_count, max(size) AS largest_group,
    sum(if(true IN list_where(is_null, chosen), size, 0))::BIGINT AS null_key_rows
FROM combinations WHERE true IN chosen GROUP BY ALL
"""

HOT_KEYS = f"""
WITH {FEED_CTE}, codes AS (
    SELECT unnest(['cust_id', 'policy_id', 'prod_id']) AS column_name,
        unnest([customer_id, policy_id, product_id]) AS key_value
    FROM feed
)
SELECT column_name, key_value, count(*) AS row_estimate,
    (SELECT count(*) FROM carrier_feed) AS total_rows
FROM codes GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM carrier_feed)
"""
