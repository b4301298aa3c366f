"""Validate or load a single delivery by path, as either an initial or an incremental load of its feed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, struct

from quayload.definitions import TableDefinition
from quayload.functions.literals import timestamp_literal
from quayload.operators import csv_files, screening
from quayload.operators.screening import Tolerance
from quayload.plans import first_load, loading
from quayload.plans.first_load import NO_OPTIONS, FeedOptions
from quayload.plans.tables import table_names
from quayload.session import cached, materialize
from quayload.sources import landing
from quayload.sources.files import validate_file_format, scan_parquet
from quayload.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """One batch of a feed: the file, directory or glob at ``path``."""

    feed: str
    path: str
    file_format: str

    def __post_init__(self) -> None:
        validate_file_format(self.file_format)

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List the delivery's files with their size, content type and modification time."""
        return landing.list_files(spark, self.path).withColumn(
            "file_format", lit(self.file_format)
        )

    def read_raw(self, files: DataFrame, load_id: int) -> DataFrame:
        """Read the raw text records or Parquet rows of ``files`` into the archive schema."""
        if self.file_format == "parquet":
            raw_df = scan_parquet(files.sparkSession, self.path).select(
                struct("*").alias("content")
            )
        else:
            raw_df = landing.read_text_records(files)
        return raw_df.withColumn("load_id", lit(load_id).cast("bigint"))


class LoadResult(NamedTuple):
    """A delivery's target table definition and its single-row load decision; see ``screening.decide``."""

    table: TableDefinition
    decision: DataFrame


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    as_of: str,
    options: FeedOptions = NO_OPTIONS,
    tolerance: Tolerance = Tolerance.NONE,
    unique_keys: bool = False,
) -> LoadResult:
    """Archive a delivery and load its deduplicated rows as one batch with load time ``as_of``.

    A feed without a table is validated and onboarded first. With ``unique_keys``, all conflicting rows for a key are
    rejected; otherwise the latest one is used. Reloading the same files is a no-op.
    """
    table_name = table_names(warehouse, [delivery.feed])[delivery.feed]
    files = delivery.list_files(warehouse.spark)
    load_df = materialize(
        files.agg(
            bit_xor("file_id").alias("load_id"),
            timestamp_literal(as_of).alias("loaded_at"),
        )
    )
    load_id = load_df.first().load_id
    if load_id is None:
        raise FileNotFoundError(f"no files with any content at {delivery.path}")

    definition = warehouse.definition(table_name)
    target = warehouse.target(table_name)
    if definition:
        warehouse.create_tables(definition)
    if definition is None or not loading.pending(load_df, target).isEmpty():
        archived_dfs = warehouse.archive(table_name, delivery.file_format).add(
            load_df, delivery.read_raw(files, load_id), on=None
        )
        raw_df = reduce(DataFrame.unionByName, archived_dfs)
        read_definition = definition or _draft_definition(
            table_name, delivery, raw_df, options
        )
        with cached(
            _convert_and_deduplicate(raw_df, delivery, read_definition, tolerance)
        ) as records:
            one_row_per_key = unique_keys
            if definition is None:
                definition = first_load.onboard(
                    warehouse,
                    replace(read_definition, defined_by=load_id),
                    records,
                    files,
                    options,
                )
                one_row_per_key |= set(definition.keys) <= set(
                    definition.candidate_keys
                )
            validated_df = (
                screening.fault_shared_keys(records, definition.keys)
                if unique_keys and definition.keys
                else records
            )
            loading.load(
                warehouse,
                definition,
                load_df,
                validated_df,
                options.rules,
                one_row_per_key,
            )
    return LoadResult(
        definition, loading.past_decisions(target).filter(col("load_id") == load_id)
    )


def check_delivery(
    warehouse: Warehouse, delivery: Delivery, options: FeedOptions = NO_OPTIONS
) -> DataFrame:
    """Write a delivery's report and cleaned copy without loading it. Return the report with a ``faulty_records`` count."""
    table_name = table_names(warehouse, [delivery.feed])[delivery.feed]
    files = delivery.list_files(warehouse.spark)
    raw_df = delivery.read_raw(files, load_id=0)
    definition = _draft_definition(table_name, delivery, raw_df, options)
    with cached(
        _convert_and_deduplicate(raw_df, delivery, definition, Tolerance.NONE)
    ) as records:
        report = first_load.report_on(
            warehouse, table_name, records, files, options.rules
        )
        return report.withColumn(
            "faulty_records", lit(records.filter(col("error").isNotNull()).count())
        )


def _draft_definition(
    table_name: str, delivery: Delivery, raw_df: DataFrame, options: FeedOptions
) -> TableDefinition:
    header = ()
    if delivery.file_format == "csv":
        header_row = csv_files.extract_headers(raw_df).orderBy("file_id").first()
        if header_row is None:
            raise ValueError(f"no file at {delivery.path} has a well-formed header")
        header = header_row.header
    batch = screening.as_batch(raw_df, delivery.file_format)
    return first_load.draft_definition(
        table_name, delivery.feed, batch, header, options
    )


def _convert_and_deduplicate(
    raw_df: DataFrame,
    delivery: Delivery,
    definition: TableDefinition,
    tolerance: Tolerance,
) -> DataFrame:
    batch = screening.as_batch(raw_df, delivery.file_format)
    return screening.drop_repeats(
        screening.convert(batch, definition.columns, definition.keys, tolerance)
    )
