"""Shared DuckDB SQL fragments used to build the jobs' queries.

Timestamps are returned in UTC, without a time zone.
"""

from feedworks.config.control import CONTROL_SCHEMA

WHITESPACE_SQL = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def strip_whitespace(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


def is_blank(expr: str) -> str:
    return f"coalesce({strip_whitespace(expr)}, '') = ''"


def normalize_keyword(expr: str) -> str:
    return f"coalesce(lower({strip_whitespace(expr)}), '')"


def clean_text(expr: str) -> str:
    return (
        rf"regexp_replace(lower(trim({expr}, ' ')), '[^a-z0-9_@.\-[:space:]]', '', 'g')"
    )


def extract_digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def normalize_postal(expr: str) -> str:
    return f"regexp_replace(upper({expr}), '[[:space:]]', '', 'g')"


def parse_number(expr: str) -> str:
    pattern = r"^([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)$"
    return f"try_cast(regexp_extract({strip_whitespace(expr)}, '{pattern}') AS DOUBLE)"


def to_utc(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')"


def finite_sum(amount: str) -> str:
    return f"coalesce(sum({amount}) FILTER (isfinite({amount})), 0)"


def path_covers_file(path: str, file_path: str) -> str:
    parent_dir = f"regexp_extract({file_path}, '^(.*)/', 1)"
    return (
        f"({path} <> '' AND {path} IN ({file_path}, {parent_dir}, {parent_dir} || '/'))"
    )


def qualify_first_per_key(keys: str, order_by: str = "row_id DESC") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d?-\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]?\d)"
    r"(?::([0-5]?\d)(?:\.(\d+))?(Z|([+-])(\d\d):(\d\d))?)?)?$"
)
_LEADING_DATE_PATTERN = r"^(\d{4}-\d\d?-\d\d?)([ T]|$)"

# The standardized values of each carrier feed row, with the original row in the ``raw`` struct.
FEED_CTE = f"""feed AS (
    SELECT row_id, source_name, {to_utc("raw.delivered_at")} AS delivered_at, raw,
        {clean_text("cust_id")} AS customer_id,
        {clean_text("cust_name")} AS customer_name,
        {extract_digits("phone")} AS phone_number,
        {normalize_postal(clean_text("postal"))} AS postal_code,
        {clean_text("raw.policy_id")} AS policy_id,
        {clean_text("raw.product_id")} AS policy_product_id,
        try_cast(regexp_extract({strip_whitespace("start_date")}, '{_LEADING_DATE_PATTERN}', 1) AS DATE)
            AS start_day,
        try_cast(regexp_extract({strip_whitespace("transaction_date")}, '{_LEADING_DATE_PATTERN}', 1) AS DATE)
            AS written_day,
        {clean_text("prod_id")} AS product_id,
        {clean_text("sub_category")} AS category,
        {parse_number("translate(sales_amt, '$,', '')")} AS amount,
        coalesce(amount >= 0 AND NOT isnan(amount), false) AS valid,
        try_cast(regexp_extract({strip_whitespace("qty")}, '^[+-]?[0-9]+$') AS INTEGER) AS quantity,
        CASE WHEN lower(trim(auto_renew, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
             WHEN lower(trim(auto_renew, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
        END AS renews,
        regexp_extract({strip_whitespace("transaction_date")}, '{_ISO_TIMESTAMP_PATTERN}',
            ['day', 'h', 'm', 's', 'fraction', 'zone', 'sign', 'zone_h', 'zone_m']) AS iso,
        try_cast(iso['day'] AS TIMESTAMP) + to_hours(('0' || iso['h'])::INT)
            + to_minutes(('0' || iso['m'])::INT) + to_seconds(('0' || iso['s'])::INT)
            + to_microseconds(rpad(iso['fraction'], 6, '0')::INT) AS wall_time,
        wall_time - to_hours((iso['sign'] || '0' || iso['zone_h'])::INT)
            - to_minutes((iso['sign'] || '0' || iso['zone_m'])::INT) AS sold_at
    FROM carrier_feed raw
)"""

SALES_CTE = f"sales AS (SELECT * FROM feed {qualify_first_per_key('source_name, product_id, sold_at')})"

CUSTOMERS_CTE = f"""customers AS (
    SELECT customer_id, customer_name, phone_number, postal_code, source_name
    FROM feed {qualify_first_per_key("source_name, customer_id")}
)"""

PRIOR_CUSTOMERS_CTE = f"""earlier AS (
    SELECT * REPLACE ({to_utc("ingestion_timestamp")} AS ingestion_timestamp) FROM prior_customers
)"""

# Changes with a non-empty policy ID, and the latest change per policy.
POLICIES_CTE = f"""changes AS (
    SELECT {clean_text("c.policy_id")} AS policy_id, {clean_text("cust_id")} AS customer_id,
        {clean_text("c.product_id")} AS product_id, start_date AS policy_start_date, premium,
        coalesce(c.is_deleted, false) AS is_deleted, {to_utc("c.updated_at")} AS updated_at, change_id
    FROM policy_changes c WHERE {clean_text("c.policy_id")} <> ''
), policies AS (
    SELECT *, count(*) OVER (PARTITION BY policy_id) AS change_count FROM changes
    {qualify_first_per_key("policy_id", "updated_at DESC NULLS LAST, change_id DESC")}
)"""

_PRECEDENCE_ORDER = ", ".join(
    [
        "try_cast(regexp_extract(config_version, '[0-9]+') AS HUGEINT) DESC NULLS LAST",
        *(f"{name} NULLS LAST" for name in CONTROL_SCHEMA.names[2:]),
    ]
)

# The highest-precedence control row per entity, and the row used to start each source's run.
CONFIGS_CTE = f"""active AS (
    SELECT * REPLACE (nullif({strip_whitespace("entity_name")}, '') AS entity_name)
    FROM control_table WHERE active_flag AND source_name IS NOT NULL
), configs AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, entity_name) AS candidates
    FROM active WHERE entity_name IS NOT NULL {qualify_first_per_key("source_name, entity_name", _PRECEDENCE_ORDER)}
), starts AS (
    SELECT * FROM active {qualify_first_per_key("source_name", f"entity_name NULLS LAST, {_PRECEDENCE_ORDER}")}
), thresholds AS (
    SELECT source_name, data_quality_threshold AS threshold
    FROM configs WHERE entity_name = 'sales_transactions'
)"""

# The header and data records of each landed CSV file, parsed into fields.
RECORDS_CTE = rf"""filled_lines AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '".*"')
             THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM landing_lines WHERE trim(line_text, ' ') <> ''
), headers AS (
    SELECT file_path, line_no AS header_no, line_text AS header, fields AS names
    FROM filled_lines {qualify_first_per_key("file_path", "line_no")}
), records AS (
    SELECT * FROM filled_lines JOIN headers USING (file_path) WHERE line_no > header_no
)"""
