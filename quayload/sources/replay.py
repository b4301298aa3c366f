"""Expose a warehouse's archive as a landing zone, so loads can be replayed after the source files are deleted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayload.sources.landing import LISTING_COLUMNS, TypedRowsHandler
from quayload.sources.warehouse import LOADED, REFUSED, Warehouse


@dataclass(frozen=True)
class ArchivedZone:
    """A landing zone backed by the archive of ``warehouse``. Replay it into a new warehouse to change a key or type."""

    warehouse: Warehouse

    def list_files(self, requested_files: DataFrame | None = None) -> DataFrame:
        """See ``LandingZone``. Only ``LOADED`` and ``REFUSED`` files are guaranteed to have been archived."""
        entries = (
            self.warehouse.ledger().read().filter(col("status").isin(LOADED, REFUSED))
        )
        return entries.select(*LISTING_COLUMNS)

    def text_records(self, files: DataFrame) -> DataFrame:
        """See ``LandingZone``."""
        records = self.warehouse.text_archive().read()
        return records.select(
            col("load_id").alias("file_id"), "record_no", "payload", "record_format"
        )

    def read_typed(self, files: DataFrame, handler: TypedRowsHandler) -> dict[int, str]:
        """See ``LandingZone``."""
        definitions = self.warehouse.definitions()
        for (feed,) in files.select("table_name").distinct().collect():
            archive = self.warehouse.archive(definitions[feed].name)
            for commit in archive.commits():
                file_ids = archive.loads_in(commit).withColumnRenamed(
                    "load_id", "file_id"
                )
                content_df = archive.read_commit(commit).select(
                    col("load_id").alias("file_id"), "content"
                )
                handler(files.join(file_ids, "file_id", "left_semi"), content_df)
        return {}
