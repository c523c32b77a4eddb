"""DuckDB reference queries for the jobs in `catalogs`."""

_SNOWFLAKE_TYPE = """CASE
    WHEN data_type IN ('NUMBER', 'INTEGER') THEN 'INT'
    WHEN data_type IN ('FLOAT', 'BOOLEAN', 'DECIMAL') THEN data_type
    WHEN data_type = 'DATE' THEN 'NAIVE_DATE'
    ELSE 'STRING' END"""

_SQL_SERVER_TYPE = """CASE
    WHEN lower(data_type) = 'bit' THEN 'BOOLEAN'
    WHEN lower(data_type) IN ('tinyint', 'smallint') THEN 'SHORT'
    WHEN lower(data_type) IN ('int', 'integer') THEN 'INT'
    WHEN lower(data_type) = 'bigint' THEN 'LONG'
    WHEN lower(data_type) IN ('float', 'real', 'decimal', 'numeric', 'money', 'smallmoney') THEN 'FLOAT'
    WHEN lower(data_type) = 'date' THEN 'NAIVE_DATE'
    WHEN lower(data_type) IN ('datetime', 'datetime2', 'smalldatetime') THEN 'NAIVE_DATETIME'
    WHEN lower(data_type) = 'datetimeoffset' THEN 'UTC_DATETIME'
    WHEN lower(data_type) IN ('binary', 'varbinary', 'image') THEN 'BINARY'
    ELSE 'STRING' END"""

HISTORY_TABLE_DISCOVERY_SQL = """
SELECT database_name, schema_name, table_name, schema_name || '_' || table_name AS destination,
    string_agg(column_name, ',' ORDER BY ordinal_no, column_id) AS column_list,
    CASE WHEN bool_or(key_ordinal IS NOT NULL OR column_name = 'updated_at') THEN concat_ws(
        ',',
        string_agg(column_name, ',' ORDER BY key_ordinal, column_id) FILTER (key_ordinal IS NOT NULL),
        if(bool_and(key_ordinal IS NULL) FILTER (column_name = 'updated_at'), 'updated_at', NULL)
    ) END AS primary_key,
    bool_or(column_name = 'updated_at') AS incremental
FROM catalog_columns
WHERE dialect = 'sqlserver' AND table_type = 'BASE TABLE' AND table_name NOT ILIKE 'sys%'
GROUP BY database_name, schema_name, table_name
"""

ALLOW_LISTED_SCHEMA_DISCOVERY_SQL = f"""
WITH typed AS (
    SELECT *, lower(table_name) AS destination, lower(column_name) AS name, {_SNOWFLAKE_TYPE} AS column_type
    FROM catalog_columns WHERE dialect = 'snowflake' AND lower(table_name) IN ('orders', 'products')
)
SELECT database_name, schema_name, destination,
    string_agg(name || ':' || column_type, ',' ORDER BY ordinal_no, column_id) AS column_list,
    coalesce(
        string_agg(name, ',' ORDER BY key_ordinal, column_id) FILTER (key_ordinal IS NOT NULL), ''
    ) AS primary_key,
    count(*) AS column_count
FROM typed GROUP BY database_name, schema_name, destination
"""

SOURCE_TYPE_MAPPING_SQL = f"""
SELECT column_id,
    CASE dialect WHEN 'sqlserver' THEN {_SQL_SERVER_TYPE} WHEN 'snowflake' THEN {_SNOWFLAKE_TYPE}
        ELSE 'STRING' END AS column_type,
    CASE WHEN numeric_precision BETWEEN 1 AND 38 AND coalesce(numeric_scale, 0) BETWEEN 0 AND numeric_precision
            AND (dialect = 'sqlserver' AND lower(data_type) IN ('decimal', 'numeric', 'money', 'smallmoney')
                OR dialect = 'snowflake' AND data_type IN ('NUMBER', 'DECIMAL'))
        THEN concat('DECIMAL(', numeric_precision, ',', coalesce(numeric_scale, 0), ')')
        ELSE column_type END AS lossless_type
FROM catalog_columns
"""

COLUMN_NAME_NORMALIZE_SQL = r"""
WITH names AS (
    SELECT *, regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g') AS words,
        lower(regexp_replace(words, '[^\p{L}\p{Nd}]+', '_', 'g')) AS snake_name
    FROM catalog_columns
)
SELECT column_id, lower(column_name) AS lower_name, snake_name,
    count(*) OVER (PARTITION BY database_name, schema_name, table_name, snake_name) > 1 AS collides
FROM names
"""
