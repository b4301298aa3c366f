"""Table definitions: the columns, types and keys that are fixed after a table's first delivery."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql.types import DataType

from quayload.operators.scd2 import DEFAULT_HISTORY, HistoryColumns, HistorySpec

# Default ordering column, if present, for selecting the latest row per key within a batch.
EFFECTIVE_DATE = "eff_date"

# Lineage columns for staging tables. Sanitized column names never start with an underscore, so these cannot collide.
LOAD_ID = "_load_id"
LOADED_AT = "_loaded_at"
RECORD_NO = "_record_no"

# Type names that differ from Spark's. A decimal declared without a scale defaults to a scale of 18.
_SPARK_TYPES: Mapping[str, str] = {
    "timestamp": "timestamp_ntz",
    "decimal": "decimal(38,18)",
}


class DefinitionError(ValueError):
    """The requested table cannot be defined from the given columns. Retrying with the same columns will fail again."""


@dataclass(frozen=True)
class TableColumn:
    """Definition of a stored column.

    ``type_name`` is the declared or inferred type, and ``stored_as`` is the Spark type if it cannot be derived from
    that name. ``source_name`` is the column's name in deliveries with named fields. If ``takes_any_json`` is set, a
    string column stores non-string JSON values as JSON text instead of rejecting them.
    """

    name: str
    type_name: str
    source_name: str | None = None
    stored_as: str | None = None
    takes_any_json: bool = False

    @property
    def sql_type(self) -> str:
        """The type as a Spark SQL DDL string."""
        return self.stored_as or _SPARK_TYPES.get(self.type_name, self.type_name)

    @property
    def data_type(self) -> DataType:
        """The Spark data type."""
        return DataType.fromDDL(self.sql_type)

    @property
    def delivered_name(self) -> str:
        """The column name expected in a delivery."""
        return self.name if self.source_name is None else self.source_name


@dataclass(frozen=True)
class TableDefinition:
    """Definition of the target table ``name`` for the files of ``feed``.

    ``keys`` is the business key, which may be empty. ``candidate_keys`` lists each column that uniquely identified the
    rows of the first delivery. ``defined_by`` is the ID of the delivery or file the schema was inferred from, if any.
    """

    name: str
    feed: str
    columns: tuple[TableColumn, ...]
    keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    candidate_keys: tuple[str, ...] = ()
    history: HistoryColumns = DEFAULT_HISTORY
    defined_by: int | None = None

    def __post_init__(self) -> None:
        if not self.columns:
            raise DefinitionError(f"table {self.name} has no columns")
        if missing_cols := [
            name
            for name in (*self.keys, *self.order_by)
            if name not in self.column_names
        ]:
            raise DefinitionError(f"table {self.name} has no columns {missing_cols}")

    @property
    def column_names(self) -> list[str]:
        """The column names, excluding history columns."""
        return [column.name for column in self.columns]

    @property
    def history_spec(self) -> HistorySpec | None:
        """The SCD2 merge spec, or None if the table is insert-only because it has no key or only key columns."""
        if not self.keys or set(self.column_names) == set(self.keys):
            return None
        tracked_cols = tuple(
            name
            for name in self.column_names
            if name not in (*self.keys, *self.order_by)
        )
        # With no tracked attributes, fall back to comparing the keys, which never detects a change.
        return HistorySpec(
            self.keys, tracked_cols or self.keys, self.order_by, self.history
        )

    def to_json(self) -> str:
        """Serialize the definition to JSON."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialize a definition produced by ``to_json``."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        columns = tuple(TableColumn(**column) for column in fields["columns"])
        return cls(
            **{
                **fields,
                "columns": columns,
                "history": HistoryColumns(**fields.get("history", {})),
            }
        )


def default_order_columns(
    columns: tuple[TableColumn, ...], keys: tuple[str, ...]
) -> tuple[str, ...]:
    """Return ``EFFECTIVE_DATE`` as the ordering column if it exists and is not part of the key."""
    return tuple(
        column.name
        for column in columns
        if column.name == EFFECTIVE_DATE and column.name not in keys
    )
