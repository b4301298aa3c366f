"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

EMPLOYEE_COLUMNS = "employee_id, name, department, salary, eff_date"
STAFF_COLUMNS = (
    "badge_no, full_name, email, base_salary, accrual_rate, leave_balance, card_serial, hired_on, born_on, review_on, "
    "last_seen, works_remote, on_call, notice_term, pay_grade, site, spare, remarks"
)
PAYSLIP_NUMERIC_COLUMNS = "payslip_id, employee_id, slip_no, gross_pay, days_worked, hours_worked, tax_rate, bonus"

LOAD_TIME = "TIMESTAMP '2024-03-01 00:00:00'"
END_OF_TIME = "TIMESTAMP '9999-12-31 23:59:59'"
DECIMAL_PATTERN = r"'[+-]?\d+(\.\d+)?'"
NUMBER_PATTERN = r"'[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'"

TABLE_NAME = "split_part(substr(object_key, 5), '.', 1)"
FILE_FORMAT = (
    r"nullif(regexp_extract(lower(object_key), '\.(csv|json|parquet)$', 1), '')"
)

_FLOATING_COLUMNS = {
    "customer": "c_acctbal",
    "lineitem": "l_quantity, l_extendedprice, l_discount, l_tax",
    "orders": "o_totalprice",
    "part": "p_retailprice",
    "payslips": "hours_worked, tax_rate, bonus",
    "supplier": "s_acctbal",
}


def expand_template(
    template: str, names: str | Iterable[str], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(
        template.replace("@", name)
        for name in (names.split(", ") if isinstance(names, str) else names)
    )


def order_desc_nulls_last(columns: str) -> str:
    """Build an ORDER BY list that sorts ``columns`` descending, with nulls last."""
    return expand_template("@ DESC NULLS LAST", columns)


def top_row_per_group(
    source: str,
    partition_by: str = "employee_id",
    order_by: str = "eff_date, name, department, salary",
) -> str:
    """Select the first row per partition, sorted by ``order_by`` descending. ``source`` may end in a WHERE clause."""
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_desc_nulls_last(order_by)}) = 1"


def changed_rows(
    query: str,
    key: str,
    order_by: str,
    tracked_columns: str = "name, department, salary",
) -> str:
    """Select each key's first row from ``query`` and every row whose tracked columns differ from the previous one."""
    has_changed = expand_template(
        "@ IS DISTINCT FROM lag(@) OVER earlier", tracked_columns, " OR "
    )
    return f"""SELECT * FROM ({query}) WINDOW earlier AS (PARTITION BY {key} ORDER BY {order_by})
        QUALIFY row_number() OVER earlier = 1 OR {has_changed}"""


def format_timestamp(expr: str) -> str:
    """Format a timestamp as a string with second precision."""
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


def without_nan(table: str) -> str:
    """Return a table expression that replaces NaN with null."""
    if table not in _FLOATING_COLUMNS:
        return table
    replacements = expand_template(
        "CASE WHEN NOT isnan(@) THEN @ END AS @", _FLOATING_COLUMNS[table]
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot(source: str, keep: str = "") -> str:
    """Unpivot ``source`` into ``(column_name, value)`` string pairs, retaining ``keep`` as an identifier column."""
    value_columns = f"COLUMNS(* EXCLUDE ({keep}))" if keep else "COLUMNS(*)"
    return f"""(SELECT * FROM (SELECT {keep and keep + ","} CAST({value_columns} AS VARCHAR) FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({value_columns})))"""


def trim_trailing_whitespace(expr: str) -> str:
    """Strip trailing ASCII whitespace from a string."""
    return f"rtrim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def cleansed(expr: str) -> str:
    """Apply ``trim_trailing_whitespace`` and convert empty strings to null."""
    return f"nullif({trim_trailing_whitespace(expr)}, '')"


def cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    """Cast a string to ``sql_type`` if it fully matches ``pattern``, otherwise null."""
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {sql_type}) END"


def bigint(expr: str) -> str:
    """Parse an optionally signed 64-bit integer, or null if invalid or out of range."""
    return cast_if_matches(expr, r"'[+-]?\d+'", "BIGINT")


def parse_iso_date(expr: str) -> str:
    """Parse a yyyy-MM-dd date, or null if invalid."""
    return cast_if_matches(expr, r"'\d{4}-\d\d-\d\d'", "DATE")


def parse_day_first_date(expr: str) -> str:
    """Parse a dd-MM-yyyy date, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d-\d\d-\d{{4}}') THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"


def date(expr: str) -> str:
    """Parse a yyyy-MM-dd or dd-MM-yyyy date, or null if invalid."""
    return f"coalesce({parse_iso_date(expr)}, {parse_day_first_date(expr)})"


def timestamp(expr: str) -> str:
    """Parse yyyy-MM-dd with an optional time of day as a timestamp, or null if invalid."""
    return cast_if_matches(
        expr,
        r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'",
        "TIMESTAMP",
    )


def numeric_summary(expr: str) -> str:
    """Build the mean, standard deviation, min, quartile and max aggregates for a double column."""
    quartiles = ", ".join(
        f"quantile_cont({expr}, {index / 4}) AS q{index}" for index in (1, 2, 3)
    )
    return f"""avg({expr}) AS mean_value, stddev_samp({expr}) AS std_value, min({expr}) AS min_value,
        {quartiles}, max({expr}) AS max_value"""


INTEGER_DIGITS = rf"max(length(regexp_extract(value, '\d+'))) FILTER (regexp_full_match(value, {DECIMAL_PATTERN}))"
MAX_SCALE = f"max(length(split_part(value, '.', 2))) FILTER (regexp_full_match(value, {DECIMAL_PATTERN}))"
NUMERIC_TYPE_CASES = f"""
    WHEN count(value) = 0 THEN 'string'
    WHEN count({bigint("value")}) = count(value) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, {DECIMAL_PATTERN})) AND {INTEGER_DIGITS} + {MAX_SCALE} <= 38
        THEN 'decimal(38,' || {MAX_SCALE} || ')'
    WHEN bool_and(regexp_full_match(value, {NUMBER_PATTERN})) THEN 'double'"""
INFERRED_TYPE = f"""CASE {NUMERIC_TYPE_CASES}
    WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
    WHEN count({date("value")}) = count(value) THEN 'date'
    WHEN count({timestamp("value")}) = count(value) THEN 'timestamp'
    ELSE 'string' END"""

# Matches hex-encoded, well-formed UTF-8 sequences of one to four bytes.
_UTF8_HEX_PATTERN = (
    "[0-7]."
    "|(?:C[2-9A-F]|D.)[89AB]."
    "|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)[89AB]."
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB]."
)
PAYLOAD_TEXT = f"""coalesce(try(decode(payload)), decode(unhex(array_to_string(
    [CASE WHEN length(piece) = 2 AND piece >= '80' THEN '3F' ELSE piece END
     FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_HEX_PATTERN}|..')], ''))))"""

_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n]*)"""
CSV = f"""
texts AS (SELECT file_id, record_no, {PAYLOAD_TEXT} AS text FROM csv_records),
records AS (
    SELECT file_id, record_no, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM texts),
headers AS (SELECT file_id, fields AS header FROM records WHERE record_no = 0 AND fields IS NOT NULL),
header_columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS header_text FROM headers),
counted AS (
    SELECT file_id, record_no, fields, [{cleansed("field")} FOR field IN fields] AS cleansed
    FROM records JOIN headers USING (file_id) WHERE record_no <> 0 AND len(fields) = len(header)),
cells AS (
    SELECT file_id, record_no, generate_subscripts(cleansed, 1)::INT AS column_no, unnest(cleansed) AS value
    FROM counted),
distinct_cells AS (
    SELECT file_id, generate_subscripts(cleansed, 1)::INT AS column_no, unnest(cleansed) AS value
    FROM (SELECT DISTINCT file_id, cleansed FROM counted))"""

JSON_OBJECTS_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END
        AS object
    FROM json_lines)"""


def json_string(path: str, json_column: str = "object") -> str:
    """Extract the JSON string at ``path``, or null if it is missing or not a string."""
    return f"CASE WHEN json_type({json_column}, '$.{path}') = 'VARCHAR' THEN json_extract_string({json_column}, '$.{path}') END"


def json_bigint(path: str) -> str:
    """Extract the JSON integer at ``path``, or null if it is missing or not a 64-bit integer."""
    expr = f"json_extract_string(object, '$.{path}')"
    return f"CASE WHEN json_type(object, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast({expr} AS BIGINT) END"


NOTIFICATIONS_CTE = f"""
bodies AS (
    SELECT DISTINCT message_id, sent_at,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.Records[*]') END AS elements
    FROM arrival_messages),
notices AS (
    SELECT message_id, element_no, sent_at, {json_string("s3.bucket.name", "element")} AS bucket,
        {json_string("s3.object.key", "element")} AS object_key
    FROM (SELECT *, generate_subscripts(elements, 1)::INT AS element_no, unnest(elements) AS element FROM bodies)
    WHERE bucket IS NOT NULL AND object_key IS NOT NULL)"""
