"""DuckDB SQL for the expected results of the data quality jobs."""

from feedworks.jobs.shared_sql import (
    CONFIGS_CTE,
    FEED_CTE,
    POLICIES_CTE,
    RECORDS_CTE,
    clean_text,
    parse_number,
    to_utc,
)

ROW_VALIDATION_RESULTS = f"""
WITH {FEED_CTE}, checked AS (
    SELECT row_id, source_name, concat_ws(',', if(valid, NULL, 'amount'),
        if(product_id <> '', NULL, 'product'), if(sold_at IS NULL, 'time', NULL)) AS failed_rules
    FROM feed
)
SELECT row_id, source_name, failed_rules = '' AS is_valid, failed_rules FROM checked
"""

SOURCE_QUALITY_RESULTS = f"""
WITH {FEED_CTE}, {CONFIGS_CTE}, counts AS (
    SELECT source_name, count(*) AS total_rows, count(*) FILTER (valid) AS valid_rows
    FROM feed GROUP BY ALL
)
SELECT counts.*, valid_rows / total_rows AS valid_share, threshold,
    threshold IS NULL OR valid_share >= threshold AS passed,
    if(passed, valid_rows, 0) AS rows_written
FROM counts LEFT JOIN thresholds USING (source_name)
"""

MALFORMED_LINES = f"""
WITH {RECORDS_CTE}
SELECT file_path, line_no,
    CASE WHEN line_text = header THEN 'REPEATED_HEADER'
         WHEN len(fields) < len(names) THEN 'TOO_FEW_FIELDS'
         WHEN len(fields) > len(names) THEN 'TOO_MANY_FIELDS' END AS reason,
    len(fields)::INT AS field_count, len(names)::INT AS header_count, line_text
FROM records WHERE reason IS NOT NULL
"""

CONVERSION_LOSSES = f"""
WITH {FEED_CTE}, cells AS (
    SELECT source_name,
        unnest(['sales_amt', 'transaction_date', 'qty', 'start_date', 'auto_renew']) AS column_name,
        unnest([raw.sales_amt, raw.transaction_date, raw.qty, raw.start_date, raw.auto_renew])
            AS written,
        unnest([amount IS NULL, sold_at IS NULL, quantity IS NULL, start_day IS NULL,
                renews IS NULL]) AS is_null
    FROM feed
), counted AS (
    SELECT source_name, column_name, written, count(written) AS present,
        count(written) FILTER (is_null) AS lost
    FROM cells GROUP BY ALL
)
SELECT source_name, column_name, sum(present)::BIGINT AS present_rows,
    sum(lost)::BIGINT AS lost_rows,
    first(written ORDER BY lost DESC, written) FILTER (lost > 0) AS top_lost_value,
    max(lost) AS top_lost_rows
FROM counted GROUP BY ALL
"""

KEY_COLLISIONS = f"""
SELECT source_name, column_name, {clean_text("written")} AS clean_key,
    count(DISTINCT written) AS spellings, count(*) AS row_count,
    min(written) AS first_spelling, max(written) AS last_spelling
FROM carrier_feed UNPIVOT (written FOR column_name IN (cust_id, policy_id, prod_id))
GROUP BY source_name, column_name, clean_key HAVING spellings > 1
"""

AMOUNT_CONFLICTS = f"""
WITH {FEED_CTE}, priced AS (SELECT *, if(isfinite(amount), amount, NULL) AS price FROM feed)
SELECT source_name, product_id, sold_at AS transaction_date, count(DISTINCT row_id) AS deliveries,
    count(DISTINCT price) AS amounts, min(price) AS min_amount, max(price) AS max_amount,
    arg_max_null(amount, row_id) AS kept_amount
FROM priced GROUP BY source_name, product_id, sold_at HAVING amounts > 1
"""

RECONCILIATION = f"""
WITH {FEED_CTE}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name, product_id, sold_at, valid ORDER BY row_id DESC) AS place
    FROM feed
)
SELECT source_name, count(*) AS bronze_rows, count(*) FILTER (NOT valid) AS rejected_rows,
    count(*) FILTER (valid AND place > 1) AS duplicate_rows,
    count(*) FILTER (valid AND place = 1) AS silver_rows,
    coalesce(sum(amount) FILTER (valid AND place > 1), 0) AS duplicate_amount,
    coalesce(sum(amount) FILTER (valid AND place = 1), 0) AS silver_amount
FROM ranked GROUP BY ALL
"""

# New York's UTC offset is never zero, so a timestamp changes if and only if its raw value has no
# time zone.
CHANGE_IMPACT = f"""
WITH {FEED_CTE}, versions AS (
    SELECT *, {parse_number("raw.sales_amt")} AS old_amount,
        if(raw.sales_amt IS NULL, 0, amount) AS new_amount
    FROM feed
), cells AS (
    SELECT source_name,
        unnest(['product_category', 'sales_amount', 'transaction_date', 'quantity']) AS column_name,
        unnest([category IS NULL, old_amount IS NULL, sold_at IS NULL, false]) AS old_null,
        unnest([category IS NULL, new_amount IS NULL, sold_at IS NULL, quantity IS NULL])
            AS new_null,
        unnest([raw.sub_category = category, old_amount = new_amount,
                if(sold_at IS NULL, NULL, iso['zone'] <> ''), quantity = 1]) AS equal
    FROM versions
)
SELECT source_name, column_name, count(*) FILTER (equal OR old_null AND new_null) AS same_rows,
    count(*) FILTER (old_null AND NOT new_null) AS gained_rows,
    count(*) FILTER (new_null AND NOT old_null) AS lost_rows,
    count(*) FILTER (NOT equal) AS changed_rows
FROM cells GROUP BY ALL
"""

ORPHAN_POLICIES = f"""
WITH {FEED_CTE}, {POLICIES_CTE}, known AS (
    FROM (SELECT customer_id FROM feed UNION SELECT customer_id FROM prior_customers)
    WHERE customer_id <> ''
)
SELECT policy_id, customer_id,
    if(customer_id <> '', 'UNKNOWN_CUSTOMER', 'NO_CUSTOMER_ID') AS problem
FROM policies ANTI JOIN known USING (customer_id) WHERE NOT is_deleted
"""

MISSED_CHANGES = f"""
WITH changes AS (
    SELECT change_id, {to_utc("updated_at")} AS updated_at,
        date_trunc('hour', {to_utc("committed_at")}) + INTERVAL 1 HOUR AS run_at
    FROM policy_changes
), marked AS (
    SELECT *, max(updated_at) OVER (
        ORDER BY run_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS mark
    FROM changes
)
SELECT *, (epoch_us(mark) - epoch_us(updated_at)) // 1000000 AS behind_seconds
FROM marked WHERE mark IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark)
"""
