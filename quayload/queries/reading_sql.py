"""DuckDB SQL equivalents of the queries in ``reading``."""

from quayload.functions.text import MISSING_VALUE_TOKENS
from quayload.queries import common_sql as sql
from quayload.queries.common_sql import (
    CSV,
    EMPLOYEE_COLUMNS,
    JSON_OBJECTS_CTE,
    PAYLOAD_TEXT,
    STAFF_COLUMNS,
    expand_template,
)

SCAN_CSV = f"""
WITH {CSV},
fields AS (
    SELECT file_id, record_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field FROM counted)
SELECT file_id, record_no, column_no, regexp_replace(header_text, '^' || chr(65279), '') AS header_text,
    CASE WHEN field NOT IN ({expand_template("'@'", MISSING_VALUE_TOKENS)}) THEN field END AS field_value
FROM fields JOIN header_columns USING (file_id, column_no)"""

SCAN_NDJSON = f"""
WITH {JSON_OBJECTS_CTE}
SELECT file_id, line_no, object IS NOT NULL AS is_object, {sql.json_bigint("employee_id")} AS employee_id,
    {sql.json_string("name")} AS name, {sql.json_string("department")} AS department,
    {sql.json_bigint("salary")} AS salary,
    {sql.json_string("eff_date")} AS eff_date, {sql.json_string("office.site")} AS office_site,
    CASE WHEN json_type(object, '$.skills') = 'ARRAY' THEN json_array_length(object, '$.skills')::INT END AS skill_count
FROM objects WHERE {sql.cleansed("payload")} IS NOT NULL"""

SCAN_PARQUET = "SELECT * FROM payslips"

SAMPLE_ROWS = f"""
SELECT file_id, record_no, {PAYLOAD_TEXT} AS record_text FROM csv_records WHERE record_no <> 0
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) <= 100"""

SELECT_NUMERIC_COLUMNS = f"SELECT {sql.PAYSLIP_NUMERIC_COLUMNS} FROM payslips"

REPLACE_INVALID_CHARS = f"""
SELECT file_id, record_no, {PAYLOAD_TEXT} AS clean_text,
    (length(clean_text) - length(replace(clean_text, '?', ''))
     - len([byte FOR byte IN regexp_extract_all(hex(payload), '..') IF byte = '3F']))::INT AS replaced_count
FROM csv_records WHERE try(decode(payload)) IS NULL"""

BLANK_TO_NULL = f"""
SELECT {expand_template(f"CASE WHEN {sql.cleansed('@')} IS NOT NULL THEN @ END AS @", STAFF_COLUMNS)} FROM staff_sheet"""

TRIM_BLANKS = f"SELECT {expand_template(sql.trim_trailing_whitespace('@') + ' AS @', STAFF_COLUMNS)} FROM staff_sheet"

CLEANSE_BLANKS = f"SELECT {expand_template(sql.cleansed('@') + ' AS @', STAFF_COLUMNS)} FROM staff_sheet"

_CONVERSIONS = {
    "badge_no": sql.bigint("badge_no"),
    "base_salary": sql.cast_if_matches(
        "base_salary", r"'[+-]?\d+(\.\d\d?)?'", "DECIMAL(38, 2)"
    ),
    "accrual_rate": sql.cast_if_matches("accrual_rate", sql.NUMBER_PATTERN, "DOUBLE"),
    "card_serial": sql.cast_if_matches("card_serial", r"'[+-]?\d+'", "DECIMAL(38, 0)"),
    "born_on": sql.date("born_on"),
    "review_on": sql.date("review_on"),
    "last_seen": sql.timestamp("last_seen"),
    "works_remote": sql.cast_if_matches("works_remote", "'(?i)true|false'", "BOOLEAN"),
    "pay_grade": sql.bigint("pay_grade"),
}
CAST_TO_SCHEMA = f"""
SELECT {expand_template("typed_@ AS @", _CONVERSIONS)},
    concat_ws(',', {expand_template("CASE WHEN texts.@ IS NOT NULL AND typed_@ IS NULL THEN '@' END", _CONVERSIONS)})
        AS bad_columns
FROM (SELECT *, {", ".join(f"{value} AS typed_{name}" for name, value in _CONVERSIONS.items())}
FROM ({CLEANSE_BLANKS})) texts"""

_CSV_FIELD = r"""CASE WHEN regexp_matches(@::VARCHAR, '[",\r\n]') THEN '"' || replace(@::VARCHAR, '"', '""') || '"'
    ELSE coalesce(@::VARCHAR, '') END"""
RENDER_ROWS = f"""
SELECT *, concat_ws(',', {expand_template(_CSV_FIELD, EMPLOYEE_COLUMNS)}) AS csv_text,
    json_object({expand_template("'@', @", EMPLOYEE_COLUMNS)})::VARCHAR AS json_text
FROM employee_staging"""

ROW_FINGERPRINT = f"""
SELECT *, md5(name || '||' || department || '||' || salary) AS plain_hash,
    md5({expand_template("coalesce(length(@::VARCHAR) || ':' || @, '-')", "name, department, salary", " || ")}) AS safe_hash
FROM employee_staging"""
