"""DuckDB SQL equivalents of the queries in ``schemas``."""

from quayload.queries import common_sql as sql
from quayload.queries.common_sql import CSV, INFERRED_TYPE, JSON_OBJECTS_CTE, TABLE_NAME
from quayload.queries.reading_sql import CLEANSE_BLANKS

_UNPIVOTED_STAFF = sql.unpivot(f"({CLEANSE_BLANKS})")
_FEEDS_CTE = f"feeds AS (SELECT file_id, last_modified, {TABLE_NAME} AS table_name FROM landing_files)"

INFER_SCHEMA = f"""
WITH {CSV}
SELECT file_id, column_no, count(value) AS value_count, {INFERRED_TYPE} AS data_type
FROM header_columns LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no"""

INFER_TEMPORAL_TYPES = f"""
SELECT column_name, count(value) AS value_count, count({sql.parse_iso_date("value")}) AS iso_dates,
    count({sql.parse_day_first_date("value")}) AS dmy_dates, count({sql.timestamp("value")}) - iso_dates AS timed_values,
    CASE WHEN value_count = 0 THEN NULL WHEN iso_dates + dmy_dates = value_count THEN 'date'
         WHEN iso_dates + timed_values = value_count THEN 'timestamp' END AS data_type
FROM {_UNPIVOTED_STAFF} GROUP BY column_name"""

INFER_NUMERIC_TYPES = f"""
SELECT column_name, count(value) AS value_count,
    count(*) FILTER (NOT regexp_full_match(value, {sql.NUMBER_PATTERN})) AS non_numeric,
    ({sql.INTEGER_DIGITS})::INT AS integer_digits, ({sql.MAX_SCALE})::INT AS max_scale,
    CASE {sql.NUMERIC_TYPE_CASES} ELSE 'string' END AS data_type
FROM {_UNPIVOTED_STAFF} GROUP BY column_name"""

INFER_NDJSON_SCHEMA = f"""
WITH {JSON_OBJECTS_CTE},
fields AS (
    SELECT file_id, field.key AS field_name, nullif(field.type, 'NULL') AS kind, field.value::VARCHAR AS value
    FROM objects, json_each(object) field)
SELECT file_id, field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
    CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
         WHEN bool_and(kind LIKE '%BIGINT') AND count({sql.bigint("value")}) = count(kind) THEN 'bigint'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
         WHEN bool_and(kind = 'OBJECT') THEN 'struct' WHEN bool_and(kind = 'ARRAY') THEN 'array'
         ELSE 'string' END AS data_type
FROM fields GROUP BY file_id, field_name"""

SAMPLE_INFERENCE_MISSES = f"""
WITH {CSV},
first_cells AS (SELECT * FROM cells QUALIFY dense_rank() OVER (PARTITION BY file_id ORDER BY record_no) <= 100),
sampled AS (SELECT file_id, column_no, {INFERRED_TYPE} AS sample_type FROM first_cells GROUP BY file_id, column_no),
whole AS (SELECT file_id, column_no, {INFERRED_TYPE} AS full_type FROM cells GROUP BY file_id, column_no)
SELECT * FROM sampled JOIN whole USING (file_id, column_no) WHERE sample_type <> full_type"""

FIRST_FILE_MISFITS = f"""
WITH {CSV}, {_FEEDS_CTE},
pairs AS (
    SELECT table_name, file_id, last_modified, first_value(file_id) OVER feed AS first_id
    FROM feeds JOIN headers USING (file_id) WINDOW feed AS (PARTITION BY table_name ORDER BY last_modified, file_id)
    QUALIFY len(header) = first_value(len(header)) OVER feed),
pooled AS (
    SELECT pairs.*, column_no, value FROM pairs JOIN cells USING (file_id)
    UNION ALL SELECT pairs.*, column_no, value FROM pairs JOIN cells ON cells.file_id = first_id),
needs AS (
    SELECT table_name, file_id, last_modified, first_id, column_no, {INFERRED_TYPE} AS needed_type FROM pooled
    GROUP BY ALL)
SELECT later.table_name, later.column_no, frozen.needed_type AS frozen_type, later.needed_type, count(*) AS file_count,
    first(later.file_id ORDER BY later.last_modified, later.file_id) AS first_misfit_id
FROM needs later JOIN needs frozen ON frozen.file_id = later.first_id AND frozen.column_no = later.column_no
WHERE frozen.needed_type NOT IN ('string', later.needed_type) GROUP BY ALL
UNION ALL
SELECT table_name, NULL, first_width || ' columns', width || ' columns', count(*),
    first(file_id ORDER BY last_modified, file_id)
FROM (
    SELECT *, len(header) AS width,
        first_value(len(header)) OVER (PARTITION BY table_name ORDER BY last_modified, file_id) AS first_width
    FROM feeds JOIN headers USING (file_id))
WHERE width <> first_width GROUP BY table_name, first_width, width"""

_NORMALIZED_NAME = (
    r"regexp_replace(lower(regexp_replace(@, '[^A-Za-z0-9]', '', 'g')), '^(\d)', 'c\1')"
)
SCHEMA_DRIFT = f"""
WITH {CSV}, {_FEEDS_CTE},
declared AS (
    SELECT file_id, column_no, column_name, {sql.expand_template(_NORMALIZED_NAME, "column_name")} AS expected
    FROM headers JOIN feeds USING (file_id) JOIN catalog_columns USING (table_name)),
delivered AS (
    SELECT file_id, column_no, {sql.expand_template(_NORMALIZED_NAME, "header_text")} AS found
    FROM header_columns SEMI JOIN declared USING (file_id)),
differences AS (
    SELECT * FROM declared FULL JOIN delivered USING (file_id, column_no) WHERE expected IS DISTINCT FROM found)
SELECT file_id, column_no,
    CASE WHEN expected IS NULL THEN 'extra' WHEN found IS NULL THEN 'missing'
         WHEN (file_id, found) IN (SELECT (file_id, expected) FROM declared) THEN 'moved' ELSE 'renamed' END AS drift,
    column_name AS declared_name
FROM differences"""

LOAD_ERRORS = f"""
WITH {CSV}, {_FEEDS_CTE},
checked AS (
    SELECT file_id, record_no, fields, column_no, is_key, {sql.cleansed("fields[column_no]")} AS value,
        value IS NOT NULL AND NOT CASE data_type
            WHEN 'boolean' THEN lower(value) IN ('true', 'false')
            WHEN 'bigint' THEN {sql.bigint("value")} IS NOT NULL
            WHEN 'decimal' THEN regexp_full_match(value, {sql.DECIMAL_PATTERN})
            WHEN 'double' THEN regexp_full_match(value, {sql.NUMBER_PATTERN})
            WHEN 'date' THEN {sql.date("value")} IS NOT NULL
            WHEN 'timestamp' THEN {sql.timestamp("value")} IS NOT NULL ELSE true END AS is_bad
    FROM records JOIN feeds USING (file_id) JOIN catalog_columns USING (table_name) WHERE record_no <> 0),
decided AS (
    SELECT file_id, record_no, min(column_no) FILTER (is_bad) AS bad_value,
        min(column_no) FILTER (is_key AND value IS NULL) AS null_key,
        CASE WHEN fields IS NULL THEN 'malformed' WHEN len(fields) <> count(*) THEN 'field_count'
             WHEN bad_value IS NOT NULL THEN 'bad_value' WHEN null_key IS NOT NULL THEN 'null_key' END AS reason
    FROM checked GROUP BY file_id, record_no, fields)
SELECT file_id, record_no, reason,
    CASE reason WHEN 'bad_value' THEN bad_value WHEN 'null_key' THEN null_key END AS column_no
FROM decided WHERE reason IS NOT NULL"""

NEW_FEED_TYPES_AND_KEYS = f"""
WITH {CSV}, {_FEEDS_CTE},
first_files AS (
    SELECT table_name, file_id FROM feeds JOIN headers USING (file_id) ANTI JOIN catalog_columns USING (table_name)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY last_modified, file_id) = 1)
SELECT table_name, column_no, {INFERRED_TYPE} AS data_type, count(DISTINCT value) = count(*) AS is_key
FROM first_files JOIN header_columns USING (file_id) LEFT JOIN distinct_cells USING (file_id, column_no)
GROUP BY table_name, column_no"""
