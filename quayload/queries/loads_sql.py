"""DuckDB SQL equivalents of the ``loads`` queries."""

from quayload.queries import common_sql as sql
from quayload.queries.common_sql import (
    CSV,
    EMPLOYEE_COLUMNS,
    END_OF_TIME,
    JSON_OBJECTS_CTE,
    format_timestamp,
    changed_rows,
    cleansed,
    expand_template,
    top_row_per_group,
)
from quayload.queries.history_sql import SAME

EMPLOYEE_FILES = """(
    SELECT file_id, last_modified AS loaded_at FROM landing_files WHERE starts_with(object_key, 'raw/employees.'))"""

_CSV_ROWS_CTE = f"""{CSV},
delivered AS (
    SELECT file_id, loaded_at, record_no, [{cleansed("field")} FOR field IN fields] AS texts,
        {sql.bigint("texts[1]")} AS employee_id, texts[2] AS name, texts[3] AS department,
        {sql.bigint("texts[4]")} AS salary, {sql.date("texts[5]")} AS eff_date,
        coalesce(len(fields) = 5, false) AND (employee_id IS NULL) = (texts[1] IS NULL)
            AND (salary IS NULL) = (texts[4] IS NULL) AND (eff_date IS NULL) = (texts[5] IS NULL) AS is_good
    FROM records JOIN {EMPLOYEE_FILES} USING (file_id) WHERE record_no <> 0)"""

_JSON_VALUE_CONVERTS = (
    f"""(@ IS NULL) = ({cleansed("json_extract_string(object, '$.@')")} IS NULL)"""
)
_JSON_ROWS_CTE = f"""{JSON_OBJECTS_CTE},
delivered AS (
    SELECT file_id, loaded_at, {sql.json_bigint("employee_id")} AS employee_id,
        {cleansed(sql.json_string("name"))} AS name,
        {cleansed(sql.json_string("department"))} AS department, {sql.json_bigint("salary")} AS salary,
        {sql.date(cleansed(sql.json_string("eff_date")))} AS eff_date,
        {expand_template(_JSON_VALUE_CONVERTS, EMPLOYEE_COLUMNS, " AND ")} AS is_good
    FROM objects JOIN {EMPLOYEE_FILES} USING (file_id) WHERE {cleansed("payload")} IS NOT NULL)"""

_VALID_FILE_ROWS = """
SELECT * FROM delivered QUALIFY bool_and(is_good AND employee_id IS NOT NULL) OVER (PARTITION BY file_id)"""


def build_sequential_merge(
    source_sql: str,
    target: str = "employee_history",
    end_of_time: str = END_OF_TIME,
    extra_columns: str = "",
) -> str:
    """Build the CTEs and final SELECT that merge batches into an SCD2 target in load order.

    Each batch is deduplicated by key. A current version expires at the first later batch whose row for that key
    has different tracked values.
    """
    return f"""
steps AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY loaded_at, file_id) AS step
    FROM ({top_row_per_group(f"({source_sql})", "employee_id, loaded_at, file_id")})),
standing AS (
    SELECT {EMPLOYEE_COLUMNS}, 0 AS step FROM {target} WHERE is_current UNION ALL SELECT {EMPLOYEE_COLUMNS}, step FROM steps),
versions AS (
    SELECT *, 0 AS step FROM {target}
    UNION ALL
    SELECT {EMPLOYEE_COLUMNS}, loaded_at, {end_of_time}, true, step FROM steps staged
    WHERE NOT EXISTS (
        SELECT 1 FROM standing target
        WHERE target.employee_id = staged.employee_id AND target.step = staged.step - 1 AND {SAME})),
ended AS (
    SELECT *, (
        SELECT min(loaded_at) FROM steps staged
        WHERE target.is_current AND target.employee_id = staged.employee_id AND staged.step > target.step AND NOT {SAME}
    ) AS closed_at
    FROM versions target)
SELECT {extra_columns} {EMPLOYEE_COLUMNS}, valid_from, {format_timestamp("coalesce(closed_at, valid_to)")} AS valid_to,
    is_current AND closed_at IS NULL AS is_current
FROM ended"""


ANNOUNCED_FILE_MODES_AND_SIZES = f"""
WITH {sql.NOTIFICATIONS_CTE},
files AS (
    SELECT file_id, last_modified, {sql.TABLE_NAME} AS table_name, {sql.FILE_FORMAT} AS file_format
    FROM landing_files SEMI JOIN notices USING (bucket, object_key)),
sizes AS (
    SELECT file_id, 'csv' AS file_format, count(*) AS size FROM csv_records WHERE record_no <> 0 GROUP BY file_id
    UNION ALL SELECT file_id, 'json', count(*) FROM json_lines GROUP BY file_id
    UNION ALL SELECT file_id, 'parquet', count(*) FROM employee_feed GROUP BY file_id)
SELECT file_id, table_name, file_format,
    CASE WHEN file_format IS NULL THEN 'unsupported'
         WHEN row_number() OVER (PARTITION BY table_name, file_format IS NULL ORDER BY last_modified, file_id) = 1
              AND table_name NOT IN (SELECT table_name FROM catalog_columns) THEN 'full'
         ELSE 'incremental' END AS load_mode,
    coalesce(size, 0) AS records_read
FROM files LEFT JOIN sizes USING (file_id, file_format)"""

_LOADED_COLUMNS = f"loaded_at, file_id, {EMPLOYEE_COLUMNS}"
LOADABLE_EMPLOYEE_ROWS = f"""
WITH by_format AS (
    (WITH {_CSV_ROWS_CTE} SELECT {_LOADED_COLUMNS}, 'csv' AS content_format FROM ({_VALID_FILE_ROWS}))
    UNION ALL (WITH {_JSON_ROWS_CTE} SELECT {_LOADED_COLUMNS}, 'json' FROM ({_VALID_FILE_ROWS}))
    UNION ALL SELECT {_LOADED_COLUMNS}, 'parquet' FROM employee_feed JOIN {EMPLOYEE_FILES} USING (file_id))
SELECT {_LOADED_COLUMNS} FROM by_format JOIN landing_files USING (file_id) WHERE content_format = {sql.FILE_FORMAT}
ORDER BY loaded_at, file_id"""

FULL_LOAD_PARQUET = f"""
SELECT *, {sql.LOAD_TIME} AS valid_from, {format_timestamp(END_OF_TIME)} AS valid_to, true AS is_current
FROM (SELECT DISTINCT * FROM {sql.without_nan("payslips")}) WHERE payslip_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY payslip_id) = 1"""

LOAD_STAGING = f"""
WITH {_CSV_ROWS_CTE}
SELECT file_id, record_no, {EMPLOYEE_COLUMNS} FROM delivered QUALIFY bool_and(is_good) OVER (PARTITION BY file_id)"""

INCREMENTAL_LOAD = f"WITH {_CSV_ROWS_CTE}, {build_sequential_merge(_VALID_FILE_ROWS)}"

INCREMENTAL_LOAD_NDJSON = (
    f"WITH {_JSON_ROWS_CTE}, {build_sequential_merge(_VALID_FILE_ROWS)}"
)

INCREMENTAL_LOAD_PARQUET = "WITH " + build_sequential_merge(
    f"SELECT {EMPLOYEE_COLUMNS}, delivered_at AS loaded_at, 0 AS file_id FROM employee_feed WHERE employee_id IS NOT NULL"
)

_ACCEPTED_ROWS = "cleaned JOIN decisions USING (delivered_at) WHERE accepted AND employee_id IS NOT NULL"
GATED_LOAD = f"""
WITH cleaned AS (SELECT DISTINCT * FROM employee_feed),
findings AS (
    SELECT delivered_at, column_name, count(*) AS cleaned_rows, count(*) > count(value) AS has_null,
        count(*) > count(DISTINCT [value]) AS has_repeat
    FROM {sql.unpivot("(SELECT delivered_at AS delivery, * FROM cleaned)", keep="delivery")} AS held (delivered_at)
    GROUP BY delivered_at, column_name),
decisions AS (
    SELECT delivered_at, cleaned_rows,
        count(*) FILTER ((rule_name = 'not_null' AND has_null) OR (rule_name = 'unique' AND has_repeat))
            AS failed_rules,
        failed_rules = 0 AS accepted
    FROM findings LEFT JOIN (SELECT DISTINCT * FROM quality_rules WHERE table_name = 'employee_feed')
        USING (column_name)
    GROUP BY delivered_at, cleaned_rows),
versions AS (
    SELECT delivered_at, row_number() OVER (PARTITION BY employee_id ORDER BY delivered_at) AS version_no
    FROM ({changed_rows(top_row_per_group(_ACCEPTED_ROWS, "employee_id, delivered_at"), "employee_id", "delivered_at")}))
SELECT decisions.*, count(version_no) AS opened_versions, count(*) FILTER (version_no > 1) AS closed_versions
FROM decisions LEFT JOIN versions USING (delivered_at) GROUP BY ALL"""


def _build_history_query(source_sql: str) -> str:
    latest_sql = top_row_per_group(
        f"{source_sql} WHERE employee_id IS NOT NULL", "employee_id, delivered_at"
    )
    changes_sql = changed_rows(latest_sql, "employee_id", "delivered_at")
    next_change_at = (
        "lead(delivered_at) OVER (PARTITION BY employee_id ORDER BY delivered_at)"
    )
    return f"""SELECT {EMPLOYEE_COLUMNS}, delivered_at AS valid_from, {format_timestamp(f"coalesce({next_change_at}, {END_OF_TIME})")} AS valid_to,
        {next_change_at} IS NULL AS is_current FROM ({changes_sql})"""


BACK_OUT_DELIVERY = f"""
WITH sound AS (
    SELECT delivered_at FROM employee_feed GROUP BY delivered_at
    HAVING {expand_template("10 * (count(*) - count(@)) <= 3 * count(*)", "name, department, salary", " AND ")}),
former AS ({_build_history_query("employee_feed")}),
latter AS ({_build_history_query("employee_feed SEMI JOIN sound USING (delivered_at)")})
SELECT latter.*,
    CASE WHEN former.valid_to IS NULL THEN 'added' WHEN former.valid_to <> latter.valid_to THEN 'redated'
        ELSE 'kept' END AS effect
FROM latter LEFT JOIN former USING (employee_id, valid_from)
UNION ALL SELECT *, 'removed' FROM former ANTI JOIN latter USING (employee_id, valid_from)"""

_NEW_FEED_ROWS_CTE = f"""{CSV},
files AS (
    SELECT file_id, last_modified, {sql.TABLE_NAME} AS table_name, len(header) AS width
    FROM landing_files JOIN headers USING (file_id) WHERE table_name NOT IN (SELECT table_name FROM catalog_columns)),
layouts AS (
    SELECT table_name, width FROM files GROUP BY table_name, width
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, width) = 1),
usable AS (
    SELECT table_name, file_id, last_modified, cleansed, min(record_no) AS record_no
    FROM files JOIN layouts USING (table_name, width) JOIN counted USING (file_id) GROUP BY ALL)"""

ONBOARD_COMPOSITE_KEY = f"""
WITH {_NEW_FEED_ROWS_CTE},
candidates AS (
    SELECT table_name, [place FOR place IN range(1, width + 1) IF (mask >> (place - 1)) & 1 = 1] AS places
    FROM (SELECT *, unnest(range(1, 1::BIGINT << width)) AS mask FROM layouts)),
keyed AS (
    SELECT *, list_select(cleansed, places) AS key_values FROM usable JOIN candidates USING (table_name)),
judged AS (
    SELECT *, list_count(key_values) = len(places) AND count(*) OVER (PARTITION BY file_id, places, key_values) = 1
        AS is_sound
    FROM keyed),
chosen AS (
    SELECT table_name, places
    FROM (SELECT table_name, places, file_id, bool_and(is_sound) AS holds FROM judged GROUP BY ALL)
    GROUP BY table_name, places HAVING 5 * count(*) FILTER (holds) >= 4 * count(*)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY len(places), places) = 1),
steps AS (SELECT * FROM judged SEMI JOIN chosen USING (table_name, places) WHERE is_sound)
SELECT table_name, array_to_string(places, ',') AS key_columns, file_id, record_no, last_modified AS valid_from,
    lead(file_id) OVER (PARTITION BY table_name, key_values ORDER BY last_modified, file_id) IS NULL AS is_current
FROM ({changed_rows("FROM steps", "table_name, key_values", "last_modified, file_id", "cleansed")})"""
