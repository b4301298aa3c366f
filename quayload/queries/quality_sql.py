"""DuckDB SQL equivalents of the ``quality`` queries."""

from collections.abc import Callable

from quayload.queries.common_sql import (
    CSV,
    EMPLOYEE_COLUMNS,
    PAYSLIP_NUMERIC_COLUMNS,
    unpivot,
    without_nan,
)
from quayload.queries.profiles_sql import MISSING_SHARE, build_numeric_profile_query

_PAYSLIPS = without_nan("payslips")
_MISSING_COUNT = "count(*) - count(value)"
_DUPLICATE_COUNT = f"count(*) - count(DISTINCT value) - least({_MISSING_COUNT}, 1)"
_IS_SPARSE = f"({_MISSING_COUNT}) * 10 > count(*) * 3"


def _select_distinct(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {without_nan(table)})"


def _unpivot_tables(
    tables: str, build_source: Callable[[str], str] = without_nan
) -> str:
    queries = [
        f"SELECT '{table}' AS table_name, * FROM {unpivot(build_source(table))}"
        for table in tables.split(", ")
    ]
    return " UNION ALL ".join(queries)


def _build_check_query(
    table: str, check_name: str, check_expr: str, passed: str
) -> str:
    return f"""
SELECT column_name, '{check_name}' AS check_name, {check_expr} AS value, ({check_expr}) = {passed} AS passed
FROM {unpivot(without_nan(table))} GROUP BY column_name"""


QUALITY_REPORT = f"""
WITH counts AS (
    SELECT column_name, count(*) AS row_count, {MISSING_SHARE} AS missing_share,
        count(DISTINCT value) AS distinct_count,
        {_IS_SPARSE} AS too_many_missing, {_MISSING_COUNT} AS missing, {_DUPLICATE_COUNT} AS repeats
    FROM {unpivot(_PAYSLIPS)} GROUP BY column_name),
rules AS (
    SELECT column_name, list(rule_name) AS names FROM quality_rules WHERE table_name = 'payslips' GROUP BY column_name),
cleaned AS (
    SELECT column_name, count(*) AS cleaned_rows, count(DISTINCT value) = count(*) AS is_candidate_key
    FROM {unpivot(_select_distinct("payslips"))} GROUP BY column_name)
SELECT column_name, row_count, missing_share, distinct_count, mean_value, std_value, min_value, q1, q2, q3, max_value,
    distinct_count = 1 AS is_constant, too_many_missing,
    CASE WHEN list_contains(names, 'not_null') THEN missing = 0 END AS not_null_ok,
    CASE WHEN list_contains(names, 'unique') THEN repeats = 0 END AS unique_ok,
    not_null_ok IS FALSE OR unique_ok IS FALSE OR is_constant OR too_many_missing AS failed,
    row_count - cleaned_rows AS duplicates_removed, is_candidate_key
FROM counts JOIN cleaned USING (column_name) LEFT JOIN rules USING (column_name)
LEFT JOIN ({build_numeric_profile_query("payslips", PAYSLIP_NUMERIC_COLUMNS)}) USING (column_name)"""

CHECK_NOT_NULL = _build_check_query(
    "payslips", "not_null", f"{_MISSING_COUNT} = 0", passed="true"
)

CHECK_UNIQUE = _build_check_query(
    "orders", "unique", f"{_DUPLICATE_COUNT} = 0", passed="true"
)

CHECK_CONSTANT = _build_check_query(
    "payslips", "constant", "count(DISTINCT value) = 1", passed="false"
)

CHECK_MISSING_THRESHOLD = _build_check_query(
    "payslips", "too_many_missing", _IS_SPARSE, passed="false"
)

CHECK_DUPLICATE_ROWS = f"""
SELECT NULL::VARCHAR AS column_name, 'duplicate_rows' AS check_name,
    (SELECT count(*) FROM payslips) > (SELECT count(*) FROM {_select_distinct("payslips")}) AS value,
    (SELECT count(*) FROM payslips) = (SELECT count(*) FROM {_select_distinct("payslips")}) AS passed"""

_TABLES_WITH_RULES = "payslips, staff_sheet, employee_feed, employee_staging"
_VIOLATIONS = f"unnest(['not_null', 'unique']) AS rule_name, unnest([{_MISSING_COUNT}, {_DUPLICATE_COUNT}])"
CHECK_RULES = f"""
WITH whole AS (
    SELECT table_name, column_name, {_VIOLATIONS} AS violations FROM ({_unpivot_tables(_TABLES_WITH_RULES)})
    GROUP BY table_name, column_name),
cleaned AS (
    SELECT table_name, column_name, {_VIOLATIONS} AS violations_after_dedup
    FROM ({_unpivot_tables(_TABLES_WITH_RULES, _select_distinct)}) GROUP BY table_name, column_name)
SELECT table_name, column_name, rule_name,
    CASE WHEN violations IS NULL THEN 'invalid' WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS outcome,
    violations, violations_after_dedup
FROM (SELECT DISTINCT * FROM quality_rules) NATURAL LEFT JOIN whole NATURAL LEFT JOIN cleaned"""

RULE_VIOLATION_ROWS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {_select_distinct("payslips")}),
held AS (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS holders FROM {unpivot("numbered", keep="row_no")})
SELECT payslip_id, employee_id, column_name, rule_name
FROM (SELECT DISTINCT * FROM quality_rules WHERE table_name = 'payslips') JOIN held USING (column_name)
JOIN numbered USING (row_no)
WHERE (rule_name = 'not_null' AND value IS NULL) OR (rule_name = 'unique' AND holders > 1)"""

_RECORD_COUNTS_CTE = """
record_counts AS (
    SELECT file_id, count(record_no) AS row_count, count(DISTINCT cleansed) AS cleaned_rows
    FROM headers LEFT JOIN counted USING (file_id) GROUP BY file_id)"""

CHECK_FILES = f"""
WITH {CSV}, {_RECORD_COUNTS_CTE},
findings AS (
    SELECT file_id, count(DISTINCT value) = 1 AS is_constant, {_IS_SPARSE} AS is_sparse FROM cells
    GROUP BY file_id, column_no)
SELECT file_id, row_count, (count(*) FILTER (is_constant))::INT AS constant_columns,
    (count(*) FILTER (is_sparse))::INT AS sparse_columns, row_count > cleaned_rows AS has_duplicate_rows,
    constant_columns = 0 AND sparse_columns = 0 AND NOT has_duplicate_rows AS passed
FROM record_counts LEFT JOIN findings USING (file_id) GROUP BY file_id, row_count, cleaned_rows"""

CLEAN_AND_DETECT_KEYS = f"""
WITH {CSV}, {_RECORD_COUNTS_CTE},
key_columns AS (SELECT file_id, column_no FROM distinct_cells GROUP BY ALL HAVING count(DISTINCT value) = count(*))
SELECT file_id, cleaned_rows, row_count - cleaned_rows AS duplicates_removed,
    coalesce(string_agg(column_no, ',' ORDER BY column_no), '') AS potential_keys
FROM record_counts LEFT JOIN key_columns USING (file_id) GROUP BY file_id, row_count, cleaned_rows"""

SUGGEST_RULES = f"""
WITH held AS ({_unpivot_tables("customer, orders, payslips, employee_staging")})
SELECT table_name, column_name, 'not_null' AS rule_name FROM held GROUP BY ALL HAVING count(value) = count(*)
UNION ALL
SELECT table_name, column_name, 'unique' FROM held GROUP BY ALL HAVING count(DISTINCT value) = count(*)"""

DETECT_CANDIDATE_KEYS = f"""
SELECT table_name, column_name, count(*) AS cleaned_rows, count(DISTINCT value) AS distinct_count,
    distinct_count = cleaned_rows AS is_candidate_key
FROM ({_unpivot_tables("customer, supplier, part, orders, payslips", _select_distinct)}) GROUP BY table_name, column_name"""

CHECK_PRIMARY_KEY = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count,
    CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key' ELSE 'repeated' END AS problem
FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING row_count > 1 OR problem = 'null_key'"""

DROP_DUPLICATE_ROWS = "SELECT *, count(*) AS copies FROM employee_feed GROUP BY ALL"

DEDUP_STATS = f"""
SELECT delivered_at, sum(copies)::BIGINT AS row_count, count(*) AS cleaned_rows,
    row_count - cleaned_rows AS duplicates_removed,
    duplicates_removed > 0 AS has_duplicate_rows, count(*) FILTER (delivered_at > first_seen) AS seen_before
FROM (
    SELECT delivered_at, count(*) AS copies, min(delivered_at) OVER (PARTITION BY {EMPLOYEE_COLUMNS}) AS first_seen
    FROM employee_feed GROUP BY delivered_at, {EMPLOYEE_COLUMNS})
GROUP BY delivered_at"""
