"""DuckDB SQL equivalents of the ``history`` queries."""

from quayload.queries.common_sql import (
    EMPLOYEE_COLUMNS,
    END_OF_TIME,
    LOAD_TIME,
    format_timestamp,
    changed_rows,
    expand_template,
    order_desc_nulls_last,
    top_row_per_group,
)

TRACKED = "name, department, salary"
# Null-safe equality of the tracked columns between a target version and a staged row.
SAME = (
    "("
    + expand_template("target.@ IS NOT DISTINCT FROM staged.@", TRACKED, " AND ")
    + ")"
)

_STAGED = (
    f"staged AS ({top_row_per_group('employee_staging WHERE employee_id IS NOT NULL')})"
)
_CURRENT_OF_KEY = "target.employee_id = staged.employee_id AND target.is_current"
_IS_CLOSED = f"EXISTS (SELECT 1 FROM staged WHERE {_CURRENT_OF_KEY} AND NOT {SAME})"
_IS_INSERTED = f"NOT EXISTS (SELECT 1 FROM employee_history target WHERE {_CURRENT_OF_KEY} AND {SAME})"
_EXPIRED = f"""
SELECT {EMPLOYEE_COLUMNS}, valid_from, {format_timestamp(f"CASE WHEN is_closed THEN {LOAD_TIME} ELSE valid_to END")} AS valid_to,
    is_current AND NOT is_closed AS is_current
FROM (SELECT *, {_IS_CLOSED} AS is_closed FROM employee_history target)"""
_INSERTED = f"SELECT {EMPLOYEE_COLUMNS}, {LOAD_TIME}, {format_timestamp(END_OF_TIME)}, true FROM staged WHERE {_IS_INSERTED}"
_DATED_VERSIONS = (
    "employee_history WHERE employee_id IS NOT NULL AND valid_from IS NOT NULL"
)


def _yearly_changes(
    table: str, key: str, tracked: str, date_col: str, order_by: str
) -> str:
    not_null_filter = expand_template("@ IS NOT NULL", f"{key}, {date_col}", " AND ")
    source_sql = f"(SELECT *, make_timestamp(year({date_col}) + 1, 1, 1, 0, 0, 0) AS loaded_at FROM {table} WHERE {not_null_filter})"
    changes_sql = changed_rows(
        top_row_per_group(source_sql, f"{key}, loaded_at", order_by),
        key,
        "loaded_at",
        tracked,
    )
    return f"(SELECT *, lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS next_at FROM ({changes_sql}))"


_COUNTED = "(SELECT *, count(*) OVER (PARTITION BY employee_id) AS staged_rows FROM employee_staging)"
LATEST_PER_KEY = top_row_per_group(f"{_COUNTED} WHERE employee_id IS NOT NULL")

SCD2_UPSERT = f"WITH {_STAGED} {_EXPIRED} UNION ALL {_INSERTED}"

SCD2_EXPIRE = f"WITH {_STAGED} {_EXPIRED}"

SCD2_INSERT = f"""
WITH {_STAGED} SELECT * REPLACE ({format_timestamp("valid_to")} AS valid_to) FROM employee_history UNION ALL {_INSERTED}"""

SCD2_ADD_COLUMNS = f"SELECT *, {LOAD_TIME} AS valid_from, {format_timestamp(END_OF_TIME)} AS valid_to, true AS is_current FROM customer"

SCD2_CURRENT_ROWS = (
    f"SELECT {EMPLOYEE_COLUMNS}, valid_from FROM employee_history WHERE is_current"
)

SCD2_CHANGED_ROWS = f"""
WITH {_STAGED}
SELECT {expand_template("target.@", EMPLOYEE_COLUMNS)}, valid_from, {expand_template("target.@ IS DISTINCT FROM staged.@ AS @_changed", TRACKED)}
FROM employee_history target JOIN staged ON {_CURRENT_OF_KEY} AND NOT {SAME}"""

SCD2_NEW_VERSIONS = f"""
WITH {_STAGED}
SELECT *, CASE WHEN employee_id IN (SELECT employee_id FROM employee_history WHERE is_current) THEN 'changed'
               WHEN employee_id IN (SELECT employee_id FROM employee_history) THEN 'reopened' ELSE 'new' END AS reason
FROM staged WHERE {_IS_INSERTED}"""

SCD2_STALE_OVERWRITES = f"""
WITH {_STAGED}
SELECT staged.employee_id, staged.eff_date AS staged_eff_date, max(target.eff_date) AS current_eff_date,
    (max(target.eff_date) - staged.eff_date)::INT AS days_behind
FROM employee_history target JOIN staged ON {_CURRENT_OF_KEY} AND NOT {SAME} AND target.eff_date > staged.eff_date
GROUP BY staged.employee_id, staged.eff_date"""

SCD2_LOAD_AUDIT = f"""
WITH steps AS ({top_row_per_group("employee_feed WHERE employee_id IS NOT NULL", "employee_id, delivered_at")}),
first_seen AS (SELECT min(delivered_at) AS delivered_at FROM steps GROUP BY employee_id),
versions AS ({changed_rows("SELECT * FROM steps", "employee_id", "delivered_at")}),
counts AS (
    SELECT delivered_at, count(*) AS row_count, count(employee_id) AS keyed_rows,
        count(DISTINCT employee_id) AS key_count,
        (SELECT count(*) FROM first_seen WHERE delivered_at = feed.delivered_at) AS new_keys,
        (SELECT count(*) FROM first_seen WHERE delivered_at <= feed.delivered_at) AS known_keys,
        (SELECT count(*) FROM versions WHERE delivered_at = feed.delivered_at) AS opened
    FROM employee_feed feed GROUP BY delivered_at)
SELECT delivered_at, row_count, row_count - keyed_rows AS null_key_rows, keyed_rows - key_count AS superseded_rows,
    new_keys,
    opened - new_keys AS changed_keys, key_count - opened AS unchanged_keys, known_keys - key_count AS absent_keys
FROM counts"""

_ORDER_FLAGS = "o_orderstatus, o_orderpriority"
SCD2_ORDER_STATUS_HISTORY = f"""
SELECT o_custkey, o_orderstatus, o_orderpriority, o_orderdate, o_orderkey, loaded_at AS valid_from,
    {format_timestamp(f"coalesce(next_at, {END_OF_TIME})")} AS valid_to, next_at IS NULL AS is_current
FROM {_yearly_changes("orders", "o_custkey", _ORDER_FLAGS, "o_orderdate", "o_orderdate, o_orderkey")}"""

_LINE_KEY = "l_orderkey, l_linenumber"
_LINE_FLAGS = "l_returnflag, l_linestatus"
SCD2_COMPOSITE_KEY_LOAD = f"""
SELECT l_orderkey, l_linenumber, {_LINE_FLAGS}, l_shipdate, loaded_at AS start_ts,
    coalesce(next_at, TIMESTAMP '2199-12-31 23:59:59') AS end_ts, next_at IS NULL AS is_active
FROM {_yearly_changes("lineitem", _LINE_KEY, _LINE_FLAGS, "l_shipdate", f"l_shipdate, {_LINE_FLAGS}")}"""

SCD2_SNAPSHOT_AS_OF = f"""
SELECT {EMPLOYEE_COLUMNS}, valid_from FROM employee_history
WHERE employee_id IS NOT NULL AND valid_from <= TIMESTAMP '2023-07-01' AND valid_to > TIMESTAMP '2023-07-01'
QUALIFY row_number() OVER (PARTITION BY employee_id
    ORDER BY {order_desc_nulls_last(f"valid_from, eff_date, {TRACKED}")}) = 1"""

SCD2_AS_OF_JOIN = f"""
SELECT payslip_id, fact.employee_id, paid_at, gross_pay, department, salary, valid_from
FROM (SELECT *, row_number() OVER () AS row_no FROM payslips) fact
LEFT JOIN employee_history version
    ON fact.employee_id = version.employee_id AND valid_from <= paid_at AND valid_to > paid_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY {order_desc_nulls_last("valid_from, department, salary")}) = 1"""

SCD2_CHANGE_LOG = f"""
WITH versions AS ({top_row_per_group(_DATED_VERSIONS, "employee_id, valid_from", TRACKED)}),
attributes AS (
    SELECT employee_id, valid_from AS changed_at, unnest([{expand_template("'@'", TRACKED)}]) AS attribute_name,
        unnest([{expand_template("@::VARCHAR", TRACKED)}]) AS new_value
    FROM versions)
SELECT employee_id, changed_at, attribute_name, lag(new_value) OVER earlier AS old_value, new_value
FROM attributes WINDOW earlier AS (PARTITION BY employee_id, attribute_name ORDER BY changed_at)
QUALIFY row_number() OVER earlier > 1 AND old_value IS DISTINCT FROM new_value"""

SCD2_MONTHLY_HEADCOUNT = f"""
WITH months AS (
    SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS moment),
covering AS (SELECT * FROM months JOIN employee_history ON valid_from <= moment AND valid_to > moment)
SELECT moment::DATE AS month_start, department, count(*) AS headcount, sum(salary)::DECIMAL(38, 0) AS total_salary
FROM ({top_row_per_group("covering WHERE employee_id IS NOT NULL", "employee_id, moment", "valid_from, department, salary")})
GROUP BY moment, department"""

SCD2_INTEGRITY_AUDIT = f"""
WITH chained AS (
    SELECT *, lag(valid_to) OVER (PARTITION BY employee_id, is_dated ORDER BY valid_from, valid_to) AS end_before
    FROM (SELECT *, {expand_template("@ IS NOT NULL", "valid_from, valid_to, is_current", " AND ")} AS is_dated
    FROM employee_history))
SELECT employee_id, count(*) FILTER (NOT is_dated) AS undated_rows,
    count(*) FILTER (is_dated AND is_current) AS current_rows,
    count(*) FILTER (is_dated AND is_current <> (valid_to = {END_OF_TIME})) AS flag_conflicts,
    count(*) FILTER (is_dated AND valid_to <= valid_from) AS empty_intervals,
    count(*) FILTER (is_dated AND valid_from > end_before) AS gap_count,
    count(*) FILTER (is_dated AND valid_from < end_before) AS overlap_count
FROM chained GROUP BY employee_id
HAVING employee_id IS NULL OR current_rows <> 1
    OR undated_rows + flag_conflicts + empty_intervals + gap_count + overlap_count > 0"""

SCD2_REPAIR_HISTORY = f"""
SELECT {EMPLOYEE_COLUMNS}, valid_from, {format_timestamp(f"coalesce(lead(valid_from) OVER chain, {END_OF_TIME})")} AS valid_to,
    lead(valid_from) OVER chain IS NULL AS is_current
FROM ({changed_rows(top_row_per_group(_DATED_VERSIONS, "employee_id, valid_from"), "employee_id", "valid_from")})
WINDOW chain AS (PARTITION BY employee_id ORDER BY valid_from)"""

_DATED_ROWS = "employee_feed WHERE employee_id IS NOT NULL AND eff_date IS NOT NULL"
_LAST_PER_DATE = top_row_per_group(
    _DATED_ROWS, "employee_id, eff_date", f"delivered_at, {TRACKED}"
)
SCD2_EFFECTIVE_HISTORY = f"""
SELECT employee_id, {TRACKED}, eff_date AS effective_from,
    lead(eff_date) OVER (PARTITION BY employee_id ORDER BY eff_date) AS effective_to
FROM ({changed_rows(_LAST_PER_DATE, "employee_id", "eff_date")})"""
