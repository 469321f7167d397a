"""DuckDB reference queries for the gold jobs."""

from feedworks.jobs.extract import CUSTOMER_DETAIL_COLUMNS
from feedworks.jobs.shared_sql import (
    FEED_CTE,
    POLICIES_CTE,
    SALES_CTE,
    finite_sum,
    qualify_first_per_key,
)

MONTHLY_SALES = f"""
WITH {FEED_CTE}, {SALES_CTE}
SELECT source_name, year(sold_at)::INT AS record_year, month(sold_at)::INT AS record_month,
    count(*) AS sale_count, count(*) FILTER (isfinite(amount)) AS priced_count,
    {finite_sum("amount")} AS total_amount
FROM sales GROUP BY ALL
"""

CUSTOMER_SUMMARY = f"""
WITH {FEED_CTE}, {SALES_CTE}, held AS (
    SELECT source_name, customer_id, count(*) AS policies
    FROM (SELECT * FROM feed {qualify_first_per_key("source_name, policy_id")}) GROUP BY ALL
), bought AS (
    SELECT source_name, customer_id, count(*) AS purchases, {finite_sum("amount")} AS spent,
        max(sold_at) AS last_sale_at
    FROM sales GROUP BY ALL
)
SELECT source_name, customer_id, coalesce(policies, 0) AS policy_count,
    coalesce(purchases, 0) AS sale_count, coalesce(spent, 0) AS total_amount, last_sale_at
FROM (SELECT DISTINCT source_name, customer_id FROM feed WHERE customer_id <> '')
LEFT JOIN held USING (source_name, customer_id) LEFT JOIN bought USING (source_name, customer_id)
"""

CUSTOMER_HISTORY = f"""
WITH {FEED_CTE}, states AS (
    SELECT *, [customer_name, phone_number, postal_code] AS details FROM feed
    WHERE customer_id <> '' {qualify_first_per_key("source_name, customer_id, delivered_at")}
), starts AS (
    SELECT * FROM states QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY source_name, customer_id ORDER BY delivered_at)
)
SELECT source_name, customer_id, (row_number() OVER history)::INT AS version_no, customer_name,
    phone_number, postal_code, delivered_at AS valid_from,
    lead(delivered_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY source_name, customer_id ORDER BY delivered_at)
"""

_LATEST_NON_BLANK_COLUMNS = ", ".join(
    f"arg_max({name}, row_id) FILTER (trim({name}, ' ') <> '') AS {name}"
    for name in CUSTOMER_DETAIL_COLUMNS
)

GOLDEN_CUSTOMERS = f"""
WITH {FEED_CTE}
SELECT customer_id, {_LATEST_NON_BLANK_COLUMNS}, count(DISTINCT source_name) AS source_count,
    max(delivered_at) AS last_delivered_at
FROM feed WHERE customer_id <> '' GROUP BY customer_id
"""

SALES_WITH_POLICY_STATE = f"""
WITH {FEED_CTE}, {POLICIES_CTE}, states AS (
    SELECT * FROM changes WHERE updated_at IS NOT NULL
    {qualify_first_per_key("policy_id, updated_at", "change_id DESC")}
)
SELECT row_id, sold.policy_id, sold_at,
    CASE WHEN change_id IS NULL THEN 'UNKNOWN' WHEN is_deleted THEN 'DELETED' ELSE 'LIVE' END
        AS policy_state,
    change_id, premium
FROM (SELECT DISTINCT row_id, policy_id, sold_at FROM feed) sold
ASOF LEFT JOIN states ON sold.policy_id = states.policy_id AND sold_at >= updated_at
"""

SIMILAR_CUSTOMERS = f"""
WITH {FEED_CTE}, named AS (
    SELECT customer_id, customer_name, postal_code
    FROM (SELECT * FROM feed WHERE customer_id <> '' {qualify_first_per_key("customer_id")})
    WHERE regexp_matches(customer_name, '[a-z]') AND regexp_matches(postal_code, '[1-9]')
)
SELECT one.customer_id, other.customer_id AS other_id, postal_code,
    levenshtein(one.customer_name, other.customer_name)::INT AS edits
FROM named one JOIN named other USING (postal_code)
WHERE one.customer_id < other.customer_id AND edits <= 2
"""

CUSTOMER_IDENTITIES = f"""
WITH RECURSIVE {FEED_CTE}, numbers AS (
    SELECT DISTINCT customer_id, phone_number FROM feed
    WHERE customer_id <> '' AND length(phone_number) >= 7
        AND trim(phone_number, phone_number[1]) <> ''
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS other_id
    FROM numbers one JOIN numbers other USING (phone_number)
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM feed WHERE customer_id <> ''
    UNION
    SELECT reachable.customer_id, links.other_id
    FROM reachable JOIN links ON reachable.other_id = links.customer_id
)
SELECT customer_id, min(other_id) AS identity_id, count(DISTINCT other_id) AS identity_size
FROM reachable GROUP BY customer_id
"""
