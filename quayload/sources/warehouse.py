"""Warehouse zone layout under a root directory, and table registration in the Spark catalog.

Storage is the source of truth. The catalog only references it, so a session without a persistent metastore can
``register`` all tables again without data loss.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayload.definitions import LOAD_ID, LOADED_AT, RECORD_NO, TableDefinition
from quayload.functions.values import quoted
from quayload.operators.scd2 import DEFAULT_HISTORY
from quayload.session import new_work_folder
from quayload.sources import folders
from quayload.sources.archive import Archive, TextArchive
from quayload.sources.files import OWN_CSV_OPTIONS
from quayload.sources.stored import (
    COMMIT,
    STATE,
    STATES,
    Commit,
    HistoryTable,
    StoredTable,
)

# File statuses in the ledger. A refused file is itself invalid; a failed file is retried when it is next submitted.
LOADED = "loaded"
REFUSED = "refused"
FAILED = "failed"
UNSUPPORTED = "unsupported"


@dataclass(frozen=True)
class Warehouse:
    """Storage locations for load outputs. The archive and the cleaned copies may be stored outside ``root``."""

    spark: SparkSession
    root: str
    staging_schema: str = "staging"
    target_schema: str = "target"
    archive_root: str | None = None
    cleaned_root: str | None = None
    # Safe to cache: saved definitions are immutable, and each commit only needs to be published to the catalog once.
    _saved: dict[str, TableDefinition] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _created: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _published: set[Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        # Qualify the path: unlike readers and writers, the catalog resolves relative paths against its own directory.
        object.__setattr__(self, "root", folders.qualify_path(self.spark, self.root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique schema names under the session's shared directory."""
        run_id = uuid.uuid4().hex[:12]
        return cls(
            spark,
            new_work_folder(spark, "warehouse"),
            f"staging_{run_id}",
            f"target_{run_id}",
        )

    def staging(self, table: str) -> StoredTable:
        """Return the staging table, which holds the rows of the latest load."""
        return StoredTable(self.spark, f"{self.root}/staging/{table}")

    def target(self, table: str) -> HistoryTable:
        """Return the SCD2 target table, which has the 'loads' and 'set_aside' logs."""
        history = (
            definition.history
            if (definition := self.definition(table))
            else DEFAULT_HISTORY
        )
        return HistoryTable(
            self.spark, f"{self.root}/target/{table}", history.is_current
        )

    def history(self, table: str) -> DataFrame:
        """Read all versions in an existing target table through its catalog view."""
        return self.spark.table(self._target_name(table))

    def text_archive(self) -> TextArchive:
        """Return the archive of raw records from the landing zone's CSV and NDJSON files."""
        return TextArchive(
            self.spark, f"{self.archive_root or self.root + '/arc'}/landed_text"
        )

    def archive(self, table: str, file_format: str = "parquet") -> Archive:
        """Return the raw archive for a table's ``file_format`` deliveries that are not in the text archive."""
        return Archive(
            self.spark,
            f"{self.archive_root or self.root + '/arc'}/{file_format}/{table}",
        )

    def cleaned(self, table: str) -> StoredTable:
        """Return the deduplicated copy of the table's last checked delivery, stored as CSV with a header."""
        path = f"{self.cleaned_root or self.root + '/tmp'}/tables/{table}"
        return StoredTable(self.spark, path, file_format="csv", options=OWN_CSV_OPTIONS)

    def cleaned_records(self) -> StoredTable:
        """Return the table of deduplicated records from the landing zone's CSV files."""
        return StoredTable(
            self.spark, f"{self.cleaned_root or self.root + '/tmp'}/landed_csv"
        )

    def report(self, table: str) -> StoredTable:
        """Return the data quality report for the table's last checked delivery."""
        return StoredTable(self.spark, f"{self.root}/reports/{table}")

    def ledger(self) -> StoredTable:
        """Return the ingestion ledger, which records the status per run of each file named in a notification."""
        return StoredTable(self.spark, f"{self.root}/ledger")

    def landing_listing(self) -> StoredTable:
        """Return the table of uploads left in the landing zone after the last drain, with its 'removable' log."""
        return StoredTable(self.spark, f"{self.root}/landing")

    def onboarding_report(self) -> StoredTable:
        """Return the report of the column count and key inferred for each feed onboarded from its backlog."""
        return StoredTable(self.spark, f"{self.root}/onboarding")

    def definition(self, table: str) -> TableDefinition | None:
        """Return the table's saved definition, or None if it has none."""
        path = f"{self.root}/ddl/{table}.json"
        if table not in self._saved and folders.exists(self.spark, path):
            self._saved[table] = TableDefinition.from_json(
                folders.read_text(self.spark, path)
            )
        return self._saved.get(table)

    def definitions(self) -> dict[str, TableDefinition]:
        """Return all saved table definitions, keyed by feed."""
        files = folders.list_names(self.spark, f"{self.root}/ddl")
        definitions = [
            self.definition(file.removesuffix(".json"))
            for file in files
            if file.endswith(".json")
        ]
        return {definition.feed: definition for definition in definitions}

    def create_tables(self, definition: TableDefinition) -> TableDefinition:
        """Save a definition and create its tables, skipping any that already exist. Return the active definition."""
        active_def = self.definition(definition.name) or definition
        if active_def.feed != definition.feed:
            raise ValueError(
                f"the table name {definition.name} belongs to the feed {active_def.feed!r}"
            )
        if active_def.name not in self._created:
            statements = self.ddl(active_def)
            for statement in statements:
                self.spark.sql(statement)
            for extension, text in (
                ("json", active_def.to_json()),
                ("sql", ";\n\n".join(statements) + ";\n"),
            ):
                if not folders.exists(
                    self.spark, path := f"{self.root}/ddl/{active_def.name}.{extension}"
                ):
                    folders.create_text_file(self.spark, path, text)
            self._created.add(active_def.name)
        self.publish(active_def)
        return active_def

    def register(self) -> None:
        """Register all saved tables in this session's catalog."""
        for definition in self.definitions().values():
            self.create_tables(definition)

    def compact(self, max_writes: int = 1) -> list[str]:
        """Compact the ledger and each target if it exceeds ``max_writes`` commits. Return compacted target names."""
        self.ledger().compact(max_writes)
        compacted = [
            table
            for table in self.definitions().values()
            if self.target(table.name).compact(max_writes)
        ]
        return [self.create_tables(table).name for table in compacted]

    def ddl(self, definition: TableDefinition) -> list[str]:
        """Build the DDL statements that create a table's schemas, staging table and target if they do not exist.

        The target is a view over a table that holds all its commits. Replacing the view is atomic, so readers see a
        load's closed and new versions together or not at all.
        """
        name = definition.name
        history = definition.history
        data_cols = [(column.name, column.sql_type) for column in definition.columns]
        staging_cols = [
            (LOAD_ID, "bigint"),
            (LOADED_AT, "timestamp_ntz"),
            (RECORD_NO, "bigint"),
            *data_cols,
        ]
        target_cols = [
            *data_cols,
            *zip(
                history.names,
                ("timestamp_ntz", "timestamp_ntz", "boolean"),
                strict=True,
            ),
        ]
        keys = {
            "business_key": definition.keys,
            "candidate_keys": definition.candidate_keys,
        }
        target_keys = {
            **keys,
            "primary_key": (
                (*definition.keys, history.valid_from) if definition.keys else ()
            ),
        }
        return [
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.staging_schema)} LOCATION {_quote_sql_string(self.root + '/staging')}",
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.target_schema)} LOCATION {_quote_sql_string(self.root + '/target')}",
            _build_create_table_ddl(
                self._staging_name(name),
                staging_cols,
                f"{self.staging(name).path}/empty",
                keys,
            ),
            _build_create_table_ddl(
                self._writes_name(name),
                target_cols,
                self.target(name).folder(),
                target_keys,
                (COMMIT, STATE),
            ),
            f"CREATE VIEW IF NOT EXISTS {self._target_view(definition, [])}",
        ]

    def publish(self, definition: TableDefinition) -> None:
        """Point the catalog at the latest commits of the staging and target tables."""
        staging = self.staging(definition.name)
        target = self.target(definition.name)
        if (commits := staging.commits()) and commits[-1] not in self._published:
            location = _quote_sql_string(staging.folder(commits[-1]))
            self.spark.sql(
                f"ALTER TABLE {self._staging_name(definition.name)} SET LOCATION {location}"
            )
            self._published.add(commits[-1])
        commits = target.live_commits()
        if unpublished := [
            commit for commit in commits if commit not in self._published
        ]:
            partitions = " ".join(
                f"PARTITION ({COMMIT} = '{commit.name}', {STATE} = '{state}')"
                for commit in unpublished
                for state in STATES
            )
            self.spark.sql(
                f"ALTER TABLE {self._writes_name(definition.name)} ADD IF NOT EXISTS {partitions}"
            )
            self.spark.sql(f"ALTER VIEW {self._target_view(definition, commits)}")
            self._published.update(unpublished)

    def _staging_name(self, table: str) -> str:
        return f"{quoted(self.staging_schema)}.{quoted(table)}"

    def _target_name(self, table: str) -> str:
        return f"{quoted(self.target_schema)}.{quoted(table)}"

    def _writes_name(self, table: str) -> str:
        return f"{quoted(self.target_schema)}.{quoted(table + '__writes')}"

    def _target_view(self, definition: TableDefinition, commits: list[Commit]) -> str:
        name = definition.name
        columns = [*definition.column_names, *definition.history.names]
        return f"{self._target_name(name)} AS\n{self.target(name).as_sql(self._writes_name(name), columns, commits)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_create_table_ddl(
    name: str,
    columns: list[tuple[str, str]],
    location: str,
    keys: dict[str, tuple[str, ...]],
    partition_by: tuple[str, ...] = (),
) -> str:
    all_cols = [
        *columns,
        *[(partition_col, "string") for partition_col in partition_by],
    ]
    properties = ", ".join(
        f"'{key}' = {_quote_sql_string(','.join(names))}"
        for key, names in keys.items()
        if names
    )
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} (",
        ",\n".join(f"  {quoted(column)} {sql_type}" for column, sql_type in all_cols),
        ") USING parquet",
        partition_by and f"PARTITIONED BY ({', '.join(partition_by)})",
        f"LOCATION {_quote_sql_string(location)}",
        properties and f"TBLPROPERTIES ({properties})",
    ]
    return "\n".join(filter(None, clauses))
