"""Naive pure-Python reference implementations used to verify the Spark implementations."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal

from quayload.definitions import TableDefinition

END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)


def nulls_lowest(values: Iterable) -> tuple:
    """Return a row sort key that orders nulls first."""
    return tuple((value is not None, value) for value in values)


def decode(payload: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with '?'."""
    return re.sub("[\udc80-\udcff]", "?", payload.decode(errors="surrogateescape"))


def split_record(text: str) -> list[str] | None:
    """Split an RFC 4180 record into fields, one character at a time. Return None if it is malformed."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def assemble_csv_records(lines: Sequence[str]) -> list[str]:
    """Group lines into CSV records. A quoted field spans multiple lines only if it is properly closed."""

    def get_end_state(line: str, state: str) -> str:
        in_first_field = state == "quoted"
        for char in line:
            if state == "quoted":
                state = "closed" if char == '"' else state
            elif char == ",":
                state, in_first_field = "start", False
            elif char == '"' and state != "plain":
                state = "quoted"
            elif state == "closed":
                return "broken" if in_first_field else "ended"
            else:
                state = "plain"
        return "open" if state == "quoted" else "ended"

    records, start = [], 0
    while start < len(lines):
        end = start
        if get_end_state(lines[start], "start") == "open":
            end_states = (
                (index, get_end_state(lines[index], "quoted"))
                for index in range(start + 1, len(lines))
            )
            index, end_state = next(
                (entry for entry in end_states if entry[1] != "open"), (start, "broken")
            )
            end = index if end_state == "ended" else start
        records.append("\n".join(lines[start : end + 1]))
        start = end + 1
    return records


def safe_names(header: Sequence[str]) -> list[str]:
    """Normalize a header to unique snake_case column names, resolving collisions from left to right."""
    names = []
    for position, text in enumerate(header, start=1):
        base = "_".join(
            re.findall("[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", text))
        ).lower()
        base = f"c_{base}" if base[:1].isdigit() else base or f"col_{position}"
        name, suffix = base, 2
        while name in names:
            name, suffix = f"{base}_{suffix}", suffix + 1
        names.append(name)
    return names


def scd2_upsert(
    target: list[tuple], batch: Iterable[tuple], now: dt.datetime
) -> list[tuple]:
    """Merge (id, name, department, salary, eff_date) rows into a target with those columns plus three SCD2 columns."""
    latest = {
        row[0]: row
        for row in sorted(batch, key=lambda row: nulls_lowest((row[4], *row[1:4])))
    }
    latest.pop(None, None)
    merged = [
        (
            (*row[:6], now, False)
            if row[7] and row[0] in latest and row[1:4] != latest[row[0]][1:4]
            else row
        )
        for row in target
    ]
    unchanged = {row[:4] for row in merged if row[7]}
    return merged + [
        (*row, now, END_OF_TIME, True)
        for row in latest.values()
        if row[:4] not in unchanged
    ]


def typed(text: str, type_name: str) -> object:
    """Cast a CSV field to a declared or inferred type. Raise ValueError if it is not valid for that type."""
    if not (text := text.rstrip(" \t\n\v\f\r")):
        return None
    base_type, _, type_args = type_name.partition("(")
    scale = type_args.rstrip(")").partition(",")[2] or "18"
    pattern, convert = {
        "boolean": ("(?i)true|false", lambda value: value.lower() == "true"),
        "bigint": (r"[+-]?\d+", int),
        "decimal": (rf"[+-]?\d+(\.(?=\d)\d{{0,{scale}}})?", Decimal),
        "double": (r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", float),
        "date": (r"\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}", _parse_date),
        "timestamp": (
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?",
            dt.datetime.fromisoformat,
        ),
    }.get(base_type, ("(?s).*", str))
    if not re.fullmatch(pattern, text, re.ASCII) or (
        base_type == "bigint" and not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return convert(text)


def load_csv_files(
    table: TableDefinition, files: Iterable[tuple[dt.datetime, list[bytes]]]
) -> list[tuple]:
    """Load each file's data records in order and return the resulting SCD2 history."""

    def select_columns(row: Sequence, names: Iterable[str]) -> tuple:
        return tuple(row[table.column_names.index(name)] for name in names)

    tracked_cols = [name for name in table.column_names if name not in table.order_by]
    types = [column.type_name for column in table.columns]
    closed = []
    current = {}
    for loaded_at, payloads in files:
        try:
            records = [
                zip(split_record(decode(payload)) or [], types, strict=True)
                for payload in payloads
            ]
            rows = [tuple(itertools.starmap(typed, record)) for record in records]
        except ValueError:
            continue
        if any(None in select_columns(row, table.keys) for row in rows):
            continue
        rows.sort(
            key=lambda row: nulls_lowest(
                select_columns(row, [*table.order_by, *tracked_cols])
            )
        )
        for key, row in {
            select_columns(row, table.keys or table.column_names): row for row in rows
        }.items():
            if key in current and select_columns(
                current[key], tracked_cols
            ) != select_columns(row, tracked_cols):
                closed.append((*current.pop(key), loaded_at, False))
            current.setdefault(key, (*row, loaded_at))
    return closed + [(*version, END_OF_TIME, True) for version in current.values()]


def _parse_date(text: str) -> dt.date:
    return dt.datetime.strptime(
        text, "%Y-%m-%d" if text[4] == "-" else "%d-%m-%Y"
    ).date()
