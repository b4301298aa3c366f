"""File-based tables with atomic commits.

Each write goes to its own directory and becomes visible only once its commit marker exists::

    <table>/rows/_commit=<name>/...      data files written by Spark
    <table>/<log>/_commit=<name>/...     log records committed atomically with the data, such as the files loaded
    <table>/commits/<name>               commit marker, written last; stores the schemas and any key columns

A failed write leaves no marker, so readers still see the previous snapshot. Files are never overwritten or deleted. A
table supports one writer at a time.

An update writes only the rows for changed keys, and readers filter out those keys' older rows (merge-on-read).
``compact`` merges all live commits into one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructType

from quayload.functions.values import column, quoted
from quayload.session import run_concurrently
from quayload.sources import folders

COMMIT = "_commit"
STATE = "_state"
CURRENT, CLOSED, RETRACTED = STATES = ("current", "closed", "retracted")

_ROWS, _KEYS = "rows", "_keys"
_KEYED_MODES = ("update", "rewrite")


class Commit(NamedTuple):
    """Identifier of a committed write."""

    number: int
    mode: str
    attempt: str

    @property
    def name(self) -> str:
        """The name of the commit's marker file and directories. Names sort by commit number."""
        return f"{self.number:09d}.{self.mode}.{self.attempt}"

    @classmethod
    def from_name(cls, name: str) -> Commit:
        """Parse a commit from its ``name``."""
        number, mode, attempt = name.split(".")
        return cls(int(number), mode, attempt)


class StoredTable:
    """A file-based table that supports atomic append, upsert and overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit.from_name(name)
            for name in folders.list_names(self.spark, f"{self.path}/commits")
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot: the last replace and all later data commits."""
        return _get_commits_since_last(self._commits_of_rows(), "replace")

    def exists(self) -> bool:
        """Return whether the table has at least one data commit."""
        return bool(self._commits_of_rows())

    def next_number(self) -> int:
        """Return the lowest valid number for the next commit."""
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def folder(self, commit: Commit | None = None, part: str = _ROWS) -> str:
        """Return the directory for ``commit``, or the base directory of all commits if it is omitted."""
        return f"{self.path}/{part}" + (f"/{COMMIT}={commit.name}" if commit else "")

    def superseded_folders(self) -> list[str]:
        """Return the directories outside the current snapshot. They can be expired once no reader is using them."""
        live_commits = set(self.live_commits())
        return [
            self.folder(commit)
            for commit in self._commits_of_rows()
            if commit not in live_commits
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = self.live_commits()
        return self._without_outdated(
            self._read(commits), _filter_commits_by_mode(commits, "update")
        ).drop(COMMIT)

    def schema(self) -> StructType:
        """Return the schema of the latest data commit without listing any data files."""
        return StructType(
            [
                field
                for field in self._schema(self._commits_of_rows()[-1])
                if field.name != STATE
            ]
        )

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows of a single commit using the schema they were written with."""
        return self._read([commit]).drop(COMMIT)

    def read_log(self, name: str) -> DataFrame | None:
        """Read all committed records of a log, including the ``COMMIT`` column. Return None if it has no commits."""
        log_dirs = set(folders.list_names(self.spark, self.folder(part=name)))
        commits = (
            [
                commit
                for commit in self.commits()
                if f"{COMMIT}={commit.name}" in log_dirs
            ]
            if log_dirs
            else []
        )
        return self._read(commits, name) if commits else None

    def append(
        self, df: DataFrame, number: int | None = None, **logs: DataFrame
    ) -> None:
        """Append ``df`` and the records in ``logs`` in one commit. Streams pass their batch ID as ``number``."""
        self._commit("append", number, {_ROWS: self._as_stored(df), **logs})

    def replace(
        self, df: DataFrame, number: int | None = None, **logs: DataFrame
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the current snapshot. Logs are append-only."""
        self._commit("replace", number, {_ROWS: self._as_stored(df), **logs})

    def update(
        self,
        df: DataFrame,
        keys: Sequence[str],
        number: int | None = None,
        **logs: DataFrame,
    ) -> None:
        """Upsert ``df`` on ``keys``. If ``keys`` is empty, the rows are appended."""
        self._commit("update", number, {_ROWS: self._as_stored(df), **logs}, keys)

    def compact(self, max_writes: int = 1) -> bool:
        """Compact the live commits into one if there are more than ``max_writes``. Return whether compaction ran."""
        if len(self.live_commits()) <= max_writes:
            return False
        self.replace(self.read().hint("rebalance"))
        return True

    def log(self, **logs: DataFrame) -> None:
        """Append log records without changing the table's data."""
        self._commit("log", None, logs)

    def _commits_of_rows(self) -> list[Commit]:
        return [commit for commit in self.commits() if commit.mode != "log"]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(
        self,
        mode: str,
        number: int | None,
        parts: Mapping[str, DataFrame],
        keys: Sequence[str] = (),
    ) -> None:
        if mode in _KEYED_MODES and (
            keyed_commits := _filter_commits_by_mode(self.live_commits(), *_KEYED_MODES)
        ):
            if (existing_keys := self._keys(keyed_commits)) != list(keys):
                raise ValueError(
                    f"{self.path} was updated by {existing_keys}; compact it before using another key"
                )
        next_number = self.next_number()
        commit = Commit(
            next_number if number is None else number, mode, uuid.uuid4().hex[:12]
        )
        if commit.number < next_number:
            raise ValueError(f"{self.path} is already past write {commit.number}")
        write_tasks = [
            partial(
                self._write_rows if name == _ROWS else self._write_log,
                df,
                self.folder(commit, name),
            )
            for name, df in parts.items()
        ]
        run_concurrently(self.spark, write_tasks)
        if self.next_number() != next_number:
            raise RuntimeError(f"another writer changed {self.path} in the meantime")
        schemas = {name: df.schema.jsonValue() for name, df in parts.items()}
        folders.create_text_file(
            self.spark,
            f"{self.path}/commits/{commit.name}",
            json.dumps({**schemas, _KEYS: keys}),
        )

    @staticmethod
    def _write_log(df: DataFrame, folder: str) -> None:
        df.hint("rebalance").write.parquet(folder)

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        df.write.format(self.file_format).options(**self.options).partitionBy(
            *self.partition_by
        ).save(folder)

    def _marker(self, commit: Commit) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{self.path}/commits/{commit.name}")
        )

    def _schema(self, commit: Commit, part: str = _ROWS) -> StructType:
        return StructType.fromJson(self._marker(commit)[part])

    def _keys(self, updates: Sequence[Commit]) -> list[str]:
        return self._marker(updates[-1])[_KEYS] if updates else []

    def _without_outdated(self, df: DataFrame, updates: Sequence[Commit]) -> DataFrame:
        """Filter out rows whose key appears in a later commit in ``updates``."""
        if not (keys := self._keys(updates)):
            return df
        join_key = struct(*map(column, keys))
        updates_df = (
            self._read(updates)
            .groupBy(join_key.alias("_key"))
            .agg(F.max(COMMIT).alias("_updated_in"))
        )
        return df.join(
            updates_df,
            (join_key == col("_key")) & (col(COMMIT) < col("_updated_in")),
            "left_anti",
        )

    def _read(self, commits: Sequence[Commit], part: str = _ROWS) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = self._schema(commits[-1], part).add(COMMIT, StringType())
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder(part=part)
        )
        reader = (
            reader.format(self.file_format).options(**self.options)
            if part == _ROWS
            else reader.format("parquet")
        )
        df = reader.load([self.folder(commit, part) for commit in commits])
        return df.select(*map(column, schema.names)) if self.partition_by else df


class HistoryTable(StoredTable):
    """An SCD Type 2 table whose closed versions are written only once.

    Closed versions are immutable, so a load only reads ``current()``. It passes the new current versions to ``update``
    (changed keys only) or ``append`` (all keys), along with the versions it closed. The size of an update is
    independent of both the history length and the total number of keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, is_current: str = "is_current"
    ) -> None:
        super().__init__(spark, path, partition_by=[STATE])
        self.is_current = is_current

    def read(self) -> DataFrame:
        """Read all current and closed versions."""
        commits = self.live_commits()
        return self._read_state(commits, CURRENT).union(
            self._read_state(commits, CLOSED)
        )

    def current(self) -> DataFrame:
        """Read the current versions without scanning the partitions of closed versions."""
        return self._read_state(self.live_commits(), CURRENT)

    def rewrite(
        self,
        before: DataFrame,
        after: DataFrame,
        keys: Sequence[str],
        **logs: DataFrame,
    ) -> None:
        """Replace ``before``, the affected keys' full history, with ``after``. Old versions are stored as retracted."""
        df = self._as_stored(after).unionByName(
            before.withColumn(STATE, lit(RETRACTED))
        )
        self._commit("rewrite", None, {_ROWS: df, **logs}, keys)

    def superseded_folders(self) -> list[str]:
        """See ``StoredTable``. Also include current-version partitions that predate the last append or replace."""
        commits = self.live_commits()
        old_commits = [
            commit
            for commit in commits
            if commit not in _get_commits_for_state(commits, CURRENT)[0]
        ]
        return super().superseded_folders() + [
            f"{self.folder(commit)}/{STATE}={CURRENT}" for commit in old_commits
        ]

    def as_sql(
        self, writes_table: str, columns: Sequence[str], commits: Sequence[Commit]
    ) -> str:
        """Build the SQL equivalent of ``read`` for the given live commits. ``writes_table`` holds all commits' rows."""
        base_query = (
            f"SELECT {', '.join(map(quoted, columns))}\nFROM {writes_table} AS stored"
        )

        def build_commit_filter(selected: Sequence[Commit]) -> str:
            modes = "|".join(sorted({commit.mode for commit in selected}))
            return f"{COMMIT} BETWEEN '{selected[0].name}' AND '{selected[-1].name}' AND {COMMIT} RLIKE '{modes}'"

        def build_state_query(state: str) -> str:
            data_commits, updates = _get_commits_for_state(commits, state)
            query = f"{base_query}\nWHERE {STATE} = '{state}' AND {build_commit_filter(data_commits)}"
            if not (
                key_conditions := [
                    f"later.{key} <=> stored.{key}"
                    for key in map(quoted, self._keys(updates))
                ]
            ):
                return query
            is_stale = " AND ".join(
                [
                    build_commit_filter(updates),
                    *key_conditions,
                    f"later.{COMMIT} > stored.{COMMIT}",
                ]
            )
            return f"{query}\n  AND NOT EXISTS (SELECT 1 FROM {writes_table} AS later WHERE {is_stale})"

        return (
            f"{build_state_query(CURRENT)}\nUNION ALL\n{build_state_query(CLOSED)}"
            if commits
            else f"{base_query}\nWHERE false"
        )

    def _read_state(self, commits: Sequence[Commit], state: str) -> DataFrame:
        data_commits, updates = _get_commits_for_state(commits, state)
        return self._without_outdated(
            self._read(data_commits).filter(col(STATE) == state), updates
        ).drop(COMMIT, STATE)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        is_current = (
            column(self.is_current) if self.is_current in df.columns else lit(True)
        )
        return df.withColumn(STATE, when(is_current, CURRENT).otherwise(CLOSED))


def _get_commits_for_state(
    commits: Sequence[Commit], state: str
) -> tuple[list[Commit], list[Commit]]:
    """Return the live commits that contain versions in ``state``, and those that supersede some of these versions."""
    if state == CLOSED:
        return list(commits), _filter_commits_by_mode(commits, "rewrite")
    data_commits = _get_commits_since_last(commits, "replace", "append")
    return data_commits, _filter_commits_by_mode(data_commits, *_KEYED_MODES)


def _filter_commits_by_mode(commits: Sequence[Commit], *modes: str) -> list[Commit]:
    return [commit for commit in commits if commit.mode in modes]


def _get_commits_since_last(commits: Sequence[Commit], *modes: str) -> list[Commit]:
    return list(
        commits[
            max(
                (index for index, commit in enumerate(commits) if commit.mode in modes),
                default=0,
            ) :
        ]
    )
