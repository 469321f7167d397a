"""DuckDB SQL for the expected results of the ingestion jobs."""

from feedworks.jobs.extract import VENDOR_COLUMNS
from feedworks.jobs.shared_sql import (
    CONFIGS_CTE,
    RECORDS_CTE,
    is_blank,
    path_covers_file,
    strip_whitespace,
    to_utc,
)


def _select_fields_by_name(columns: list[str], header_expr: str = "names") -> str:
    return ", ".join(
        f"nullif(fields[list_position({header_expr}, '{name}')], '') AS {name}"
        for name in columns
    )


_SOURCE_PATH = strip_whitespace("source_path")

CSV_RECORDS = f"""
WITH {CONFIGS_CTE}, {RECORDS_CTE}
SELECT {_select_fields_by_name(VENDOR_COLUMNS)}
FROM records JOIN configs ON {path_covers_file(_SOURCE_PATH, "file_path")}
WHERE source_name = 'velmora_crm' AND entity_name = 'sales_transactions'
"""

EARLIER_AND_APPENDED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT {", ".join(VENDOR_COLUMNS)} FROM carrier_feed WHERE source_name = 'ostrela_auto'
UNION ALL
SELECT {_select_fields_by_name(VENDOR_COLUMNS, "[lower(name) FOR name IN names]")}
FROM records WHERE {path_covers_file("'/landing/ostrela_auto/'", "file_path")}
"""

BROKER_RECORDS = (
    f"SELECT * REPLACE ({to_utc('booked_at')} AS booked_at) FROM broker_feed"
)

CHANGES_ABOVE_WATERMARK = f"""
WITH {CONFIGS_CTE}
SELECT changes.*
    REPLACE ({to_utc("updated_at")} AS updated_at, {to_utc("committed_at")} AS committed_at)
FROM policy_changes changes, configs
WHERE source_name = 'brenmoor_db' AND entity_name = 'policies' AND (
    lower(load_type) IS DISTINCT FROM 'incremental' OR last_processed_value IS NULL
    OR {to_utc("changes.updated_at")} > last_processed_value::TIMESTAMP)
"""

INGESTION_REPORT = f"""
WITH {CONFIGS_CTE}, {RECORDS_CTE}, sources AS (
    SELECT source_name, lower({strip_whitespace("s.source_type")}) AS kind, {_SOURCE_PATH} AS path,
        if({is_blank("s.target_table")}, 'bronze.' || source_name, {strip_whitespace("s.target_table")})
            AS target_table
    FROM starts s
), counted AS (
    SELECT *,
        CASE WHEN kind = 'parquet' AND rtrim(path, '/') = '/landing/sundrel_broker'
                 THEN (SELECT count(*) FROM broker_feed)
             WHEN kind = 'csv' AND EXISTS (FROM landing_lines WHERE {path_covers_file("path", "file_path")})
                 THEN (SELECT count(*) FROM records WHERE {path_covers_file("path", "file_path")})
        END AS record_count
    FROM sources
)
SELECT source_name, kind AS source_type, target_table,
    CASE WHEN coalesce(path, '') = '' THEN 'BLANK_PATH'
         WHEN coalesce(kind, '') NOT IN ('csv', 'parquet') THEN 'UNSUPPORTED_TYPE'
         WHEN record_count IS NULL THEN 'NO_FILES' ELSE 'SUCCESS' END AS status,
    record_count
FROM counted
"""

SCHEMA_DRIFT_RECORDS = f"""
WITH {RECORDS_CTE}, renamed AS (
    SELECT *, [regexp_replace(lower(name), '[^a-z0-9]', '_', 'g') FOR name IN names] AS plain_names
    FROM records WHERE {path_covers_file("'/landing/tarnwick_life/'", "file_path")}
)
SELECT file_path, {_select_fields_by_name([*VENDOR_COLUMNS, "agent_code"], "plain_names")} FROM renamed
"""

FILE_LEDGER = f"""
WITH files AS (
    SELECT file_path, {to_utc("max(landed_at)")} AS landed, list(line_text ORDER BY line_no) AS lines,
        greatest(count(*) FILTER (trim(line_text, ' ') <> '') - 1, 0) AS records
    FROM landing_lines GROUP BY file_path
), compared AS (
    SELECT *, first_value(file_path) OVER (
        PARTITION BY regexp_extract(file_path, '^.*/'), lines ORDER BY landed, file_path
    ) AS original
    FROM files
)
SELECT file_path, if(landed < '2025-01-04', 1, 2) AS run_no,
    if(original = file_path, 'LOADED', 'RESENT') AS status, nullif(original, file_path) AS same_as,
    if(original = file_path, records, 0) AS record_count
FROM compared
"""

# Rows a run skips are at or below its watermark, so the next watermark is the maximum updated_at
# of all rows visible to that run.
INCREMENTALLY_LOADED_CHANGES = f"""
WITH changes AS (
    SELECT change_id, policy_id, {to_utc("updated_at")} AS updated_at,
        1 + len([cut FOR cut IN ['2024-04-01', '2024-07-01', '2024-10-01']
                 IF {to_utc("committed_at")} >= cut::TIMESTAMP]) AS first_run
    FROM policy_changes
), runs AS (
    SELECT run_no, (SELECT max(updated_at) FROM changes WHERE first_run < run_no) AS mark_before
    FROM (VALUES (1), (2), (3), (4)) numbers(run_no)
)
SELECT change_id, run_no, policy_id, updated_at, mark_before
FROM changes JOIN runs ON first_run <= run_no AND (mark_before IS NULL OR updated_at > mark_before)
"""
