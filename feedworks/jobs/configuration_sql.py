"""DuckDB reference queries for the configuration jobs."""

from feedworks.config.mapping import SECTIONS
from feedworks.functions.casts import COMMON_TYPES
from feedworks.jobs.extract import VENDOR_COLUMNS
from feedworks.jobs.shared_sql import (
    CONFIGS_CTE,
    RECORDS_CTE,
    is_blank,
    path_covers_file,
    normalize_keyword,
    strip_whitespace,
)

_DOCUMENTS_CTE = f"""documents AS (
    SELECT file_path,
        CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS document,
        list_filter({list(SECTIONS)}, lambda name: name NOT IN json_keys(document)) AS missing,
        try_cast(document -> 'column_mappings' AS MAP(VARCHAR, VARCHAR)) AS targets,
        try_cast(document -> 'data_types' AS MAP(VARCHAR, VARCHAR)) AS types,
        try_cast(document -> 'default_values' AS MAP(VARCHAR, VARCHAR)) AS defaults,
        try_cast(document -> 'semantic_types' AS MAP(VARCHAR, VARCHAR)) AS semantics,
        try_cast(document -> 'primary_keys' AS VARCHAR[]) AS key_names
    FROM mapping_files WHERE lower(file_path) LIKE '%.json'
)"""

_CATALOG_CTE = f"""{CONFIGS_CTE}, {_DOCUMENTS_CTE}, source_files AS (
    SELECT DISTINCT source_name, documents.*
    FROM configs JOIN documents ON {path_covers_file("mapping_config_path", "file_path")}
), entries AS (
    SELECT source_name, file_path, unnest(map_values(targets)) AS target,
        unnest(map_keys(targets)) AS source
    FROM source_files
), declared AS (
    SELECT DISTINCT source_name, file_path,
        unnest(list_concat(map_keys(types), map_keys(defaults))) AS target, NULL AS source
    FROM source_files
), catalog AS (
    SELECT source_name, file_path AS config_file, target AS target_column, source AS source_column,
        document ->> 'entity_name' AS entity_name, types[target] AS data_type,
        defaults[target] AS default_value, semantics[target] AS semantic_type,
        coalesce(list_contains(key_names, target), false) AS is_key
    FROM (
        FROM entries
        UNION ALL FROM declared ANTI JOIN entries USING (source_name, file_path, target)
    ) JOIN source_files USING (source_name, file_path)
)"""

REGISTERED_CONTROL_ROWS = "SELECT * FROM control_table"

OVERRIDDEN_CONTROL_ROWS = """
SELECT * REPLACE (
    coalesce((SELECT arg_min(o.source_path, rule_no) FROM control_overrides o
              WHERE env = 'dev' AND o.source_name = c.source_name), c.source_path) AS source_path,
    coalesce((SELECT arg_min(o.mapping_config_path, rule_no) FROM control_overrides o
              WHERE env = 'dev' AND o.source_name = c.source_name
                  AND o.entity_name = c.entity_name),
             c.mapping_config_path) AS mapping_config_path)
FROM control_table c
"""

CONFIGS_BY_ENTITY = f"WITH {CONFIGS_CTE} SELECT * FROM configs"

STARTING_CONFIGS = f"""
WITH {CONFIGS_CTE}
SELECT source_name,
    CASE WHEN active_flag IS NULL THEN 'NO_ACTIVE_CONFIG'
         WHEN coalesce(mapping_config_path, '') = '' THEN 'NO_MAPPING_PATH' ELSE 'OK' END AS status,
    entity_name, config_version, source_path, mapping_config_path
FROM (SELECT DISTINCT source_name FROM control_table WHERE source_name IS NOT NULL)
LEFT JOIN starts USING (source_name)
"""

CONTROL_PROBLEMS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, {strip_whitespace("entity_name")}) AS rivals
    FROM control_table WHERE active_flag
), problems AS (
    SELECT source_name, unnest([
        if({is_blank("source_name")}, 'blank_source_name', NULL),
        if({is_blank("entity_name")}, 'blank_entity_name', if(rivals > 1, 'duplicate_entity', NULL)),
        if({is_blank("source_path")}, 'blank_source_path', NULL),
        if({is_blank("mapping_config_path")}, 'blank_mapping_config_path', NULL),
        if({normalize_keyword("source_type")} IN ('csv', 'parquet', 'db'), NULL, 'unknown_source_type'),
        if({normalize_keyword("load_type")} IN ('full', 'incremental'), NULL, 'unknown_load_type'),
        if({normalize_keyword("load_type")} = 'incremental' AND {is_blank("watermark_column")},
           'no_watermark_column', NULL),
        if(data_quality_threshold NOT BETWEEN 0 AND 1, 'bad_threshold', NULL)
    ]) AS problem FROM counted
)
SELECT source_name, problem, count(*) AS row_count
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""

COLUMN_CATALOG = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"

MISSING_SECTIONS = f"""
WITH {_DOCUMENTS_CTE}
SELECT file_path, document IS NOT NULL AS is_object,
    if(is_object, coalesce(array_to_string(missing, ','), ''), NULL) AS missing_sections,
    is_object AND len(missing) = 0 AS is_valid
FROM documents
"""

MAPPING_VALIDATION_RESULTS = f"""
WITH {_CATALOG_CTE}
SELECT source_name, file_path AS config_file,
    CASE WHEN document IS NULL THEN 'MALFORMED'
         WHEN len(missing) > 0 THEN 'MISSING_SECTION'
         WHEN list_has_any(map_keys(targets), {VENDOR_COLUMNS}) IS NOT true THEN 'NO_SOURCE_COLUMN'
         WHEN list_unique(map_values(targets)) < cardinality(targets) THEN 'DUPLICATE_TARGET'
         WHEN NOT list_has_all({list(COMMON_TYPES)}, [lower(name) FOR name IN map_values(types)])
             THEN 'UNKNOWN_TYPE'
         ELSE 'OK' END AS verdict
FROM source_files WHERE source_name IN (SELECT source_name FROM carrier_feed)
"""

SCHEMA_CONFLICTS = f"""
WITH {_CATALOG_CTE}, typed AS (
    SELECT *, count(DISTINCT config_file) OVER (PARTITION BY entity_name) AS entity_files,
        if(lower(data_type) IN ('str', 'varchar'), 'string',
           coalesce(lower(data_type), 'undeclared')) AS type_name
    FROM catalog WHERE entity_name IS NOT NULL
        AND target_column NOT IN ('source_name', 'ingestion_timestamp', 'run_id')
)
SELECT entity_name, target_column, entity_files, count(DISTINCT config_file) AS column_files,
    string_agg(DISTINCT type_name, '|' ORDER BY type_name) AS types
FROM typed GROUP BY entity_name, target_column, entity_files
HAVING column_files < entity_files OR count(DISTINCT type_name) > 1
"""

HEADER_DRIFT = f"""
WITH {_CATALOG_CTE}, {RECORDS_CTE}, data_files AS (
    SELECT DISTINCT source_name, file_path, names
    FROM configs JOIN headers ON {path_covers_file(strip_whitespace("source_path"), "file_path")}
), delivered AS (
    FROM (SELECT source_name, file_path, unnest(names) AS column_name FROM data_files)
    WHERE column_name <> ''
), mapped AS (
    SELECT source_name, file_path, source_column AS column_name
    FROM data_files JOIN catalog USING (source_name) WHERE source_column IS NOT NULL
)
SELECT *, 'missing' AS issue FROM (FROM mapped EXCEPT FROM delivered)
UNION ALL SELECT *, 'unmapped' FROM (FROM delivered EXCEPT FROM mapped)
"""
