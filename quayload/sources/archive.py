"""Immutable archives that store raw content once per load so that loads can be replayed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    substring,
)

from quayload.functions.names import snake_case
from quayload.functions.object_keys import DEFAULT_LAYOUT, KeyLayout
from quayload.operators.skew import join_adaptive
from quayload.session import create_empty_df
from quayload.sources.stored import COMMIT, Commit, StoredTable

# Archived content is parsed after every read. Small row groups let that work be split across more tasks.
ROW_GROUP_BYTES = 8 << 20

_INDEX = "loads"


class Archive(StoredTable):
    """An append-only table with an index of the loads in each commit."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(
            spark,
            path,
            partition_by,
            options={"parquet.block.size": str(ROW_GROUP_BYTES)},
        )

    def add(
        self, loads: DataFrame, content: DataFrame, on: str | None = "load_id"
    ) -> list[DataFrame]:
        """Archive the ``content`` of any ``loads`` that are not already archived.

        Content is joined to ``loads`` using the join key ``on``, which adds the remaining load columns. Pass
        ``on=None`` to skip the join when the content belongs to a single load and already has its ``load_id``.

        Returns one DataFrame per commit that contains any of ``loads``, so that a load never scans the rest of the
        archive. These commits may also contain other loads.
        """
        existing_commits = []
        if (index := self.read_log(_INDEX)) is not None:
            commit_rows = (
                loads.join(index, "load_id", "left").select(COMMIT).distinct().collect()
            )
            existing_commits = sorted(
                Commit.from_name(name) for (name,) in commit_rows if name
            )
            if len(existing_commits) == len(commit_rows):
                return [self.read_commit(commit) for commit in existing_commits]
            loads = loads.join(index, "load_id", "left_anti")
        self.append(
            join_adaptive(content, loads, [on]) if on else content,
            **{_INDEX: loads.select("load_id")},
        )
        return [
            self.read_commit(commit)
            for commit in (*existing_commits, self.commits()[-1])
        ]

    def holding(self, loads: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per commit that contains any of ``loads``, as ``add`` does."""
        commit_rows = (
            self.index()
            .join(loads, "load_id", "left_semi")
            .select(COMMIT)
            .distinct()
            .collect()
        )
        return [
            self.read_commit(Commit.from_name(name)) for (name,) in sorted(commit_rows)
        ]

    def index(self) -> DataFrame:
        """Return the ``load_id`` and commit of every archived load, including empty loads."""
        index = self.read_log(_INDEX)
        return (
            create_empty_df(self.spark, f"load_id bigint, {COMMIT} string")
            if index is None
            else index
        )

    def loads_in(self, commit: Commit) -> DataFrame:
        """Return the ``load_id`` of each load in ``commit``."""
        return self.index().filter(col(COMMIT) == commit.name).select("load_id")


class TextArchive(Archive):
    """A byte-for-byte archive of CSV and NDJSON records, partitioned by feed and format. Each file is one load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, partition_by=["feed_folder", "record_format"])

    def add_files(
        self, files: DataFrame, records: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
    ) -> list[DataFrame]:
        """Archive the records of landed files using ``add``.

        ``files`` must include the table name and file format. ``records`` has the columns
        ``(file_id, record_format, record_no, payload)``.
        """
        loads = files.select(
            col("file_id").alias("load_id"),
            layout.archive_key(col("object_key")).alias("archive_key"),
            "file_format",
            _feed_folder(col("table_name")).alias("feed_folder"),
        )
        return self.add(loads, records.withColumnRenamed("file_id", "load_id"))

    @staticmethod
    def near_feed(feed: str, record_format: str) -> Column:
        """Build a partition-pruning filter for one feed and format. Similarly named feeds may share the partition."""
        in_partition = (col("feed_folder") == _feed_folder(lit(feed))) & (
            col("record_format") == record_format
        )
        return in_partition & (col("file_format") == record_format)

    def inventory(self) -> DataFrame:
        """Return the record count, payload size in bytes and sum of record CRC-32 checksums for each archived file."""
        return (
            self.read()
            .groupBy(col("load_id").alias("file_id"), "archive_key")
            .agg(
                count("*").alias("record_count"),
                F.sum(octet_length("payload")).alias("byte_count"),
                F.sum(crc32("payload")).alias("crc_sum"),
            )
        )


def _feed_folder(feed: Column) -> Column:
    return coalesce(substring(snake_case(feed), 1, 100), lit("unnamed"))
