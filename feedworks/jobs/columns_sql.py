"""DuckDB reference queries for the column jobs."""

from feedworks.jobs.shared_sql import (
    FEED_CTE,
    clean_text,
    parse_number,
    normalize_postal,
    to_utc,
)

PROJECTED_BOOKINGS = """
SELECT booking_id, b.plan_code AS plan_group, b.plan_group AS plan_code,
    if(gross IS NULL OR isnan(gross), 0, gross) AS sales_amount, coalesce(units, 1) AS quantity,
    coalesce(ccy, 'USD') AS currency, NULL::VARCHAR AS branch_code, NULL::VARCHAR AS zip,
    'Broker' AS channel
FROM broker_feed b
"""

CAST_VALUES = f"""
WITH {FEED_CTE} SELECT row_id, quantity, {parse_number("raw.sales_amt")} AS plain_amount, start_day FROM feed
"""

CLEANED_TEXT = f"""
SELECT row_id, {clean_text("cust_id")} AS cust_id, {clean_text("cust_name")} AS cust_name,
    {clean_text("notes")} AS notes, sub_category
FROM carrier_feed
"""

NORMALIZED_VALUES = f"""
WITH {FEED_CTE}
SELECT row_id, phone_number AS phone, {normalize_postal("raw.postal")} AS postal, renews AS auto_renew,
    amount AS sales_amt, sold_at AS transaction_date, raw.cust_name
FROM feed
"""

PARSED_TIMES = f"WITH {FEED_CTE} SELECT row_id, sold_at AS parsed_at FROM feed"

# To handle DST transitions, convert local times with the previous day's UTC offset, unless only the
# next day's offset round-trips.
UTC_TIMES = f"""
WITH {FEED_CTE}, readings AS (
    SELECT *,
        CASE WHEN source_name IN ('velmora_crm', 'tarnwick_life') THEN 'America/New_York'
             WHEN source_name = 'ostrela_auto' THEN 'Europe/Berlin'
             WHEN source_name = 'quillby_home' THEN 'Asia/Kolkata' ELSE 'UTC' END AS place,
        {to_utc("timezone(place, wall_time - INTERVAL 1 DAY)")} + INTERVAL 1 DAY AS as_before,
        {to_utc("timezone(place, wall_time + INTERVAL 1 DAY)")} - INTERVAL 1 DAY AS as_after
    FROM feed
)
SELECT row_id, source_name,
    CASE WHEN iso['zone'] <> '' THEN sold_at
         WHEN timezone(place, timezone('UTC', as_before)) <> wall_time
             AND timezone(place, timezone('UTC', as_after)) = wall_time THEN as_after
         ELSE as_before END AS utc_at
FROM readings
"""

PARSED_AMOUNTS = f"WITH {FEED_CTE} SELECT row_id, amount AS sales_amount FROM feed"
