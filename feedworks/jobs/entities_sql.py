"""DuckDB reference queries for the entity jobs, excluding the run ID and ingestion timestamp."""

from feedworks.jobs.shared_sql import (
    CONFIGS_CTE,
    CUSTOMERS_CTE,
    FEED_CTE,
    SALES_CTE,
    is_blank,
    clean_text,
    qualify_first_per_key,
    to_utc,
)

SILVER_CUSTOMERS = f"""
WITH {FEED_CTE}, {CUSTOMERS_CTE} SELECT * FROM customers WHERE source_name = 'velmora_crm'
"""

SILVER_POLICIES = f"""
WITH {FEED_CTE}
SELECT policy_id, customer_id, policy_product_id AS product_id, start_day AS policy_start_date,
    source_name
FROM feed WHERE source_name = 'velmora_crm' {qualify_first_per_key("policy_id")}
"""

SILVER_SALES = f"""
WITH {FEED_CTE}, {SALES_CTE}
SELECT product_id, raw.sub_category AS product_category, amount AS sales_amount,
    sold_at AS transaction_date, NULL::VARCHAR AS transaction_id, NULL::VARCHAR AS customer_id,
    'usd' AS currency, 1 AS quantity, source_name
FROM sales WHERE source_name = 'velmora_crm'
"""

PRODUCT_DAYS = f"""
WITH {FEED_CTE}
SELECT product_id, category AS subcategory, coalesce(amount, 0) AS sales_amount,
    written_day AS date, year(written_day)::INT AS record_year,
    month(written_day)::INT AS record_month
FROM feed WHERE source_name = 'velmora_crm' AND (valid OR raw.sales_amt IS NULL)
{qualify_first_per_key("product_id, written_day")}
"""

DEDUPLICATED_CUSTOMER_ROWS = f"""
SELECT source_name, cust_id, row_id, cust_name, policy_id, sales_amt
FROM carrier_feed {qualify_first_per_key("source_name, cust_id", "row_id")}
"""

_DEDUP_ORDER = (
    "arrival DESC NULLS LAST, sales_amount NULLS LAST, currency, quantity NULLS LAST"
)

VENDOR_SALES = f"""
WITH {FEED_CTE}, delivered AS (
    SELECT row_id AS arrival, source_name, product_id, sold_at AS transaction_date,
        amount AS sales_amount, 'usd' AS currency, if(raw.qty IS NULL, 1, quantity) AS quantity
    FROM feed
    UNION ALL
    SELECT booking_id, 'sundrel_broker', {clean_text("plan_code")}, {to_utc("booked_at")}, gross,
        coalesce({clean_text("ccy")}, 'usd'), coalesce(units, 1)
    FROM broker_feed
)
SELECT * EXCLUDE (arrival) FROM delivered
{qualify_first_per_key("source_name, product_id, transaction_date", _DEDUP_ORDER)}
"""

CUSTOMERS_AFTER_HOOKS = f"""
WITH {FEED_CTE}, {CUSTOMERS_CTE}, {CONFIGS_CTE}
SELECT source_name, customer_id, customer_name,
    if(transformation_module = 'mask_contacts',
       repeat('*', length(phone_number) - 4) || right(phone_number, 4),
       phone_number) AS phone_number,
    postal_code
FROM customers JOIN configs USING (source_name)
WHERE entity_name = 'customers'
    AND (transformation_module = 'mask_contacts' OR {is_blank("transformation_module")})
"""
