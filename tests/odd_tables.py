"""Small tables of edge-case rows that share the schemas of the sample tables.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)
NAN, INF = float("nan"), float("inf")

NAMES = [
    None,
    "",
    "Ann",
    "ann",
    "Ann ",
    "a||b",
    'say "hi", twice',
    "line\nbreak",
    "é",
    "\U0001f600",
    "\uffff",
]
DEPARTMENTS = [None, "", "Ops", "Law"]
SALARIES = [None, 1, 2, -5, 2**63 - 1]
DATES = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2023, 12, 31)]
TIMESTAMPS = [
    dt.datetime(2018, 6, 1),
    dt.datetime(2023, 7, 1),
    dt.datetime(2023, 7, 1, 0, 0, 0, 1),
] + [
    dt.datetime(year, month, day)
    for year in (2020, 2023)
    for month in (3, 11)
    for day in (1, 17)
]

OBJECT_KEYS = [
    *[
        f"raw/employees.{batch}.{extension}"
        for batch in range(5)
        for extension in ("csv", "CSV", "json")
    ],
    *[
        "raw/employees.a.parquet",
        "raw/employees.b.Parquet",
        "raw/employees.x.txt",
        "raw/Employees.1.csv",
    ],
    *[
        "raw/typed.1.csv",
        "raw/typed.2.csv",
        "raw/hr/New Feed.1.csv",
        "raw/hr/New Feed.2.csv",
        "raw/hr-new-feed.1.csv",
    ],
    *[
        "raw/events.1.json",
        "raw/9lives.1.parquet",
        "raw/.csv",
        "raw/v1.2/notes",
        "raw/..x",
        "raw/a.csv\n",
        "raw",
        "",
    ],
]
EMPLOYEE_FIELDS = [
    [b"1", b"2", b"+3", b"004", b"5 "],
    [
        b"Ann",
        b'"Ann "',
        b" Ann",
        b"NA",
        b"",
        b'"a,""b""\r\nc"',
        b"caf\xe9",
        b"\xe2\x82",
        b"\xef\xbf\xbd?",
    ],
    [b"Ops", b"", b" \t", b"Law\xc2\xa0"],
    [b"1", b"", b"-0", b"9223372036854775807"],
    [b"2024-01-01", b"02-01-2024", b"", b"2024-02-29"],
]
MALFORMED_CSV_RECORDS = [
    b"",
    b'1,"open,Ops,1,2024-01-01',
    b'1,a"b,Ops,1,2024-01-01',
    b'1,"a" ,Ops,1,2024-01-01',
    b"1,a\rb,Ops,1,2024-01-01",
    b"1,Ann,Ops,1,2024-01-01,",
    b",Ann,Ops,1,2024-01-01",
    b",Ann,Ops, 1,2024-01-01",
    b"1,Ann,Ops,9223372036854775808,2024-01-01",
    b"1,Ann,Ops,1.0,2023-02-29",
]
COLUMN_VALUES = [
    [b"true", b"FALSE", b""],
    [b"007", b"7", b"-7", b"+7"],
    [b"1.50", b"-0.125", b"12"],
    [b"1e3", b"2.5E-2", b"1"],
    [b"1e999", b"1"],
    [b"9" * 30, b"0." + b"1" * 9],
    [b"9223372036854775808", b"1"],
    [b"2024-01-31", b"31-01-2024"],
    [b"2024-01-31", b"2024-01-31T23:59:59.1234567", b"2024-01-31 00:00:00"],
    [b"2024-01-31 24:00:00", b".5", b"5.", b"1d", b"\xd9\xa1", b"null"],
    [b"", b'""', b" "],
    [b"same"],
]
HEADER_FIELDS = [
    b"",
    b"a",
    b"A",
    b"a_2",
    b"a 2",
    b"col_1",
    b"2FA",
    b"baseSalary",
    b'"x,y"',
    b"\xc3\x89quipe",
    b"\xff",
    b"Name",
]
INVALID_JSON_LINES = [
    "null",
    "[1]",
    "{}",
    '{"employee_id": 1',
    '{"employee_id": 1} x',
    '{"employee_id": 1}]',
    '{"employee_id": 1},{"employee_id": 2}',
    '{"employee_id": "1"}',
    '{"employee_id": 1.0, "only_here": 1}',
    '{"Employee_ID": 1}',
    '{"employee_id": 1, "name": 7, "salary": "7"}',
    '{"employee_id": 1, "salary": 9223372036854775808, "eff_date": "2024-13-01"}',
]
JSON_EXTRA_FIELDS = [
    {},
    {"office": {"site": "North", "storey": 1}, "skills": ["a", None]},
    {"office": {"site": 3, "Site": "x"}, "skills": []},
    {
        "": 1.5,
        "a.b": True,
        "Name": "other",
        "valid_from": "2024-01-01 10:00:00",
        "nothing": {},
    },
    {"": 2, "blank": " ", "mixed": [1, "a", {}]},
]


def write_edge_case_tables(output_dir: Path, layouts: Path, seed: int = 1) -> None:
    """Write the edge-case tables to ``output_dir``, using the schemas of the sample tables in ``layouts``."""
    rng = random.Random(seed)
    files = _generate_landing_files(rng)
    tables = {
        "landing_files": files,
        "arrival_messages": _generate_messages(rng, files),
        "csv_records": _generate_csv_records(rng, files),
        "json_lines": _generate_json_lines(rng, files),
        "catalog_columns": _build_catalog_rows(),
        "quality_rules": _build_rule_rows(),
        **_generate_typed_tables(rng, files),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(layouts / f"{name}.parquet")
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _sample_rows(
    rng: random.Random, count: int, *pools: Sequence, repeats: int = 0
) -> list[tuple]:
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
    return rows + rng.choices(rows, k=repeats) if rows else rows


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    timestamps = [dt.datetime(2024, 3, day, 2, 30) for day in (1, 2, 10, 31)]
    return [
        (
            file_id,
            rng.choice(["main", "Main"]),
            key,
            rng.randrange(3),
            rng.choice([None, "text/csv"]),
            rng.choice(timestamps),
        )
        for file_id, key in enumerate(OBJECT_KEYS * 2, start=-3)
    ]


def _generate_messages(rng: random.Random, files: list[tuple]) -> list[tuple]:
    def make_s3_record(bucket: object, key: object) -> dict:
        return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}

    noise = [
        None,
        7,
        {},
        make_s3_record("main", 7),
        make_s3_record(None, "raw/x.csv"),
        make_s3_record("main", "raw/gone%201.csv"),
    ]
    bodies = [
        json.dumps({"Records": [rng.choice(noise), make_s3_record(file[1], file[2])]})
        for file in files[2:]
    ]
    bodies += [
        "",
        "[]",
        '{"Records": {}}',
        '{"Records": "[]"}',
        bodies[0][:-1],
        bodies[0] + "}",
        bodies[0].lower(),
    ]
    rows = _add_row_numbers(
        [(dt.datetime(2024, 3, rng.randint(1, 3), 23, 59), body) for body in bodies]
    )
    return rows + rng.choices(rows, k=20)


def _generate_csv_records(rng: random.Random, files: list[tuple]) -> list[tuple]:
    records_by_file = {999: [b"no,listing", b"1,2"]}
    for file_id, _, key, *_ in files:
        if key.startswith("raw/employees.") and key.lower().endswith((".csv", ".txt")):
            header = rng.choice(
                [
                    b"\xef\xbb\xbfEmployee ID,Name,Department,Salary,Eff Date",
                    b'"broken',
                    b"name,id",
                ]
            )
            rows = [
                b",".join(row)
                for row in _sample_rows(
                    rng, rng.randrange(8), *EMPLOYEE_FIELDS, repeats=1
                )
            ]
            records_by_file[file_id] = [
                header,
                *rows,
                *rng.sample(MALFORMED_CSV_RECORDS, rng.choice([0, 0, 0, 1, 5])),
            ]
        elif key.endswith(".csv"):
            pools = rng.choices(COLUMN_VALUES, k=rng.choice([1, 6, 6]))
            rows = [
                b",".join(row)
                for row in _sample_rows(rng, rng.choice([0, 2, 3, 10]), *pools)
            ]
            records_by_file[file_id] = [
                b",".join(rng.choices(HEADER_FIELDS, k=len(pools))),
                *rows,
                rng.choice(MALFORMED_CSV_RECORDS),
            ]
    duplicate_id, original_id, late_types_id, headerless_id, *_ = reversed(
        records_by_file
    )
    records_by_file[duplicate_id] = records_by_file[original_id]
    records_by_file[late_types_id] = [
        b"n,late",
        *[b"short"] * 5,
        *[b"%d," % i for i in range(100)],
        b"0.5,true",
    ]
    rows = [
        (file_id, 3 * index, payload)
        for file_id, records in records_by_file.items()
        for index, payload in enumerate(records)
    ]
    return [row for row in rows if row[:2] != (headerless_id, 0)]


def _generate_json_lines(rng: random.Random, files: list[tuple]) -> list[tuple]:
    columns = ("employee_id", "name", "department", "salary", "eff_date")
    dates = [None, "", "2024-01-01 ", "02-01-2024"]
    rows = []
    for file_id in [file[0] for file in files if file[2].endswith(".json")] + [998]:
        values = _sample_rows(
            rng, 6, range(1, 6), NAMES, DEPARTMENTS, [*SALARIES, " "], dates, repeats=1
        )
        lines = [
            json.dumps(
                dict(zip(columns, row, strict=True)) | rng.choice(JSON_EXTRA_FIELDS)
            )
            for row in values
        ]
        invalid_lines = (
            INVALID_JSON_LINES
            if file_id == 998
            else rng.sample(INVALID_JSON_LINES, rng.choice([0, 0, 1]))
        )
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate(
                [*lines, "", " \t\x0b", *invalid_lines], start=1
            )
        ]
    return rows


def _build_catalog_rows() -> list[tuple]:
    employees = {
        "employee_id": "bigint",
        "name": "string",
        "department": "string",
        "salary": "bigint",
        "eff_date": "date",
    }
    typed = {
        "a": "boolean",
        "c_2fa": "decimal",
        "base_salary": "double",
        "name": "timestamp",
        "x": "blob",
        "y": "date",
    }
    return [
        (table, position, name, data_type, name in ("employee_id", "a", "x"))
        for table, columns in (
            ("employees", employees),
            ("typed", typed),
            ("unused", {"only": "string"}),
        )
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    ]


def _build_rule_rows() -> list[tuple]:
    columns = {
        "payslips": [
            "payslip_id",
            "bonus",
            "allowances",
            "payout",
            "legacy_code",
            "transfer_ref",
            "Bonus",
            "absent",
        ],
        "staff_sheet": ["badge_no"],
        "employee_staging": ["name"],
        "Payslips": ["bonus"],
    }
    rules = [
        (table, name, rule)
        for table, names in columns.items()
        for name in names
        for rule in ("not_null", "unique")
    ]
    feed_rules = [
        ("employee_feed", "employee_id", "not_null"),
        ("employee_feed", "file_id", "not_null"),
    ]
    return [*rules, rules[0], *feed_rules, ("employee_feed", "name", "UNIQUE")]


def _generate_typed_tables(
    rng: random.Random, files: list[tuple]
) -> dict[str, list[tuple]]:
    ids = [None, *range(1, 12)]
    numbers = [None, NAN, 0.0, 1.5, -2.25, INF]
    flags = [None, "", "A", "a"]
    attributes = (NAMES[:4], DEPARTMENTS[:3], SALARIES[:2], DATES)
    parquet_file_ids = [
        file[0] for file in files if file[2].lower().endswith(".parquet")
    ]
    feed_rows = [
        row
        for day, keys in (
            (4, ids[1:]),
            (10, ids),
            (17, ids[1:4]),
            (31, ids[1:]),
            (20, [None]),
        )
        for row in _sample_rows(
            rng,
            25,
            keys,
            *attributes,
            [dt.datetime(2024, 3, day, 2)],
            parquet_file_ids,
            repeats=3,
        )
    ]
    staff_pools = [
        [
            None,
            *[
                value.decode().strip('"') + padding
                for value in pool
                for padding in ("", " ")
            ],
        ]
        for pool in COLUMN_VALUES
    ]
    remarks = [
        *NAMES,
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        '"',
        '""',
        "#x",
        " ",
        "NA",
        "null",
        "\ufeffx",
        "x\u3000",
    ]
    payslips = [
        (*row[:12], f"T{number}", None, *row[12:])
        for number, row in enumerate(
            _sample_rows(
                rng,
                60,
                *(
                    [None, *range(60)],
                    ids,
                    DATES[1:],
                    range(30),
                    [None, *TIMESTAMPS],
                    [Decimal("1.10"), Decimal("-3.00")],
                ),
                *(
                    range(25),
                    numbers,
                    [0.125, 0.5],
                    numbers,
                    [None, "XTS"],
                    [None, "", " ", "x"],
                ),
                [None, [], [None], ["a", None], [None, "a"]],
                [
                    None,
                    {"channel": None, "branch_no": None},
                    {"channel": "x", "branch_no": 1},
                ],
            )
        )
    ]
    return {
        "employee_feed": feed_rows,
        "employee_staging": _sample_rows(rng, 16, [*ids, 20], *attributes, repeats=3)
        + _sample_rows(rng, 20, [30, 31], NAMES, DEPARTMENTS, SALARIES, DATES),
        "employee_history": _sample_rows(
            rng,
            120,
            ids,
            *attributes,
            [None, *TIMESTAMPS],
            [None, END_OF_TIME, END_OF_TIME, END_OF_TIME, *TIMESTAMPS],
            [None, True, False],
            repeats=20,
        )
        + _sample_rows(
            rng,
            4,
            [30, 32],
            NAMES,
            ["Law"],
            SALARIES[-1:],
            DATES,
            TIMESTAMPS,
            [END_OF_TIME],
            [False],
        ),
        "payslips": payslips + payslips[:5],
        "staff_sheet": _sample_rows(
            rng, 60, *staff_pools, *staff_pools[2:7], remarks, repeats=5
        ),
        "customer": _add_row_numbers(
            _sample_rows(rng, 9, NAMES, [None, 1], numbers, flags)
        ),
        "supplier": _add_row_numbers(_sample_rows(rng, 1, NAMES, [1], [NAN])),
        "part": _add_row_numbers(
            _sample_rows(rng, 3, NAMES, flags, flags, [1, 2, 3], numbers)
        ),
        "orders": _add_row_numbers(
            _sample_rows(
                rng, 80, ids, flags[:2], numbers, [None, *TIMESTAMPS], flags[2:]
            )
        ),
        "lineitem": _sample_rows(
            rng,
            75,
            range(5),
            [None],
            [7],
            [None, 1, 2],
            numbers,
            [NAN, INF],
            numbers,
            [1e15, 1e15 + 2**30],
            flags[:2],
            flags[2:],
            [None, *TIMESTAMPS],
            repeats=5,
        ),
    }
