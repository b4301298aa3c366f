"""Onboard new feeds using their full backlog of CSV files rather than only the first file received.

Each table uses its feed's most common layout and the business key (possibly composite) that holds in most files.
Values are stored as strings. Each version records its source file and record number for lineage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, lit, struct, when

from quayload.definitions import TableColumn, TableDefinition
from quayload.functions.names import safe_names
from quayload.functions.object_keys import DEFAULT_LAYOUT, KeyLayout
from quayload.functions.values import map_lookup
from quayload.operators import arrivals, csv_files, csv_quality, feed_keys, screening
from quayload.operators.scd2 import DEFAULT_HISTORY
from quayload.operators.screening import Tolerance
from quayload.operators.skew import join_adaptive
from quayload.plans import incremental, loading, tables
from quayload.session import create_empty_df, materialize, run_concurrently
from quayload.sources.landing import LandingTables
from quayload.sources.warehouse import Warehouse

# Lineage columns, stored with each version but excluded from change tracking.
SOURCE_FILE, SOURCE_RECORD = ORIGIN = ("source_file_id", "source_record_no")

_VERSIONS_SCHEMA = (
    "table_name string, key_columns string, file_id bigint, record_no bigint, valid_from timestamp_ntz, "
    "is_current boolean"
)


def onboard_backlog(
    warehouse: Warehouse,
    files: DataFrame,
    records: DataFrame,
    catalog: DataFrame,
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> dict[str, TableDefinition]:
    """Archive and load the CSV ``records`` of all feeds that have no table yet, and return their tables by feed.

    Files with a malformed header or a different column count are rejected. Records that are malformed, have a null key
    column or share a key within their file are quarantined. Both are logged in the target with a reason. Feeds without
    a key get no table; see ``warehouse.onboarding_report()``. Later runs reuse the keys and load only new files.
    """
    spark = warehouse.spark
    existing_tables = warehouse.definitions()
    onboarded = {
        feed: table
        for feed, table in existing_tables.items()
        if table.order_by == ORIGIN
    }
    files = arrivals.with_table_and_format(files, layout).withColumn(
        "file_format", lit("csv")
    )
    files = materialize(
        incremental.files_as_loads(files)
        .filter(
            ~col("table_name").isin(list(existing_tables.keys() - onboarded.keys()))
        )
        .join(catalog, "table_name", "left_anti")
        .join(records.select("file_id").distinct(), "file_id", "left_semi")
        .join(csv_files.extract_headers(records), "file_id", "left")
    )
    new_feed_files = files.filter(~col("table_name").isin(list(onboarded)))
    raw_records = LandingTables(files, records).text_records(files)
    archive_files = partial(
        warehouse.text_archive().add_files, files, raw_records, layout
    )
    archived, created = run_concurrently(
        spark,
        [archive_files, partial(_create_tables, warehouse, new_feed_files, records)],
    )
    onboarded |= created
    run_concurrently(
        spark,
        [
            partial(_load_archived_files, warehouse, table, files, archived)
            for table in onboarded.values()
        ],
    )
    return onboarded


def describe_versions(
    warehouse: Warehouse, onboarded: Mapping[str, TableDefinition]
) -> DataFrame:
    """Return each version's feed, key column positions, source file and record, ``valid_from`` and ``is_current``."""
    version_cols = [*ORIGIN, "valid_from", "is_current"]
    versions = [
        warehouse.history(table.name).select(
            lit(feed), lit(_format_key_positions(table)), *version_cols
        )
        for feed, table in onboarded.items()
    ]
    return reduce(
        DataFrame.union, versions, create_empty_df(warehouse.spark, _VERSIONS_SCHEMA)
    )


def _format_key_positions(table: TableDefinition) -> str:
    return ",".join(str(table.column_names.index(key) + 1) for key in table.keys)


def _create_tables(
    warehouse: Warehouse, files: DataFrame, records: DataFrame
) -> dict[str, TableDefinition]:
    layouts = materialize(
        feed_keys.most_common_layouts(files.filter(col("header").isNotNull()))
    )
    columns_by_feed = dict(
        layouts.select(
            "table_name", safe_names(col("header"), (*DEFAULT_HISTORY.names, *ORIGIN))
        ).collect()
    )
    valid_files = files.join(layouts, ["table_name", "width"], "left_semi").select(
        "table_name", *csv_files.FILE_KEYS
    )
    deduped = csv_quality.distinct_records(
        join_adaptive(records, valid_files.select("file_id"), ["file_id"])
    )
    feed_rows = materialize(
        join_adaptive(deduped, valid_files, csv_files.FILE_KEYS).select(
            "table_name", "file_id", "fields"
        )
    )
    key_positions = feed_keys.discover_keys(
        feed_rows, {feed: len(names) for feed, names in columns_by_feed.items()}
    )

    created = {}
    for feed, table in tables.table_names(warehouse, list(key_positions)).items():
        columns = [TableColumn(name, "string") for name in columns_by_feed[feed]]
        columns += [TableColumn(name, "bigint") for name in ORIGIN]
        business_key = tuple(
            columns_by_feed[feed][position - 1] for position in key_positions[feed]
        )
        created[feed] = warehouse.create_tables(
            TableDefinition(table, feed, tuple(columns), business_key, order_by=ORIGIN)
        )

    key_columns = map_lookup(
        col("table_name"),
        {feed: _format_key_positions(table) for feed, table in created.items()},
    )
    file_counts = files.groupBy("table_name").agg(count("*").alias("files"))
    report = file_counts.join(layouts.drop("header"), "table_name", "left").withColumn(
        "key_columns", key_columns
    )
    warehouse.onboarding_report().update(report, ["table_name"])
    return created


def _load_archived_files(
    warehouse: Warehouse,
    table: TableDefinition,
    files: DataFrame,
    archived: Sequence[DataFrame],
) -> None:
    data_cols = table.columns[: -len(ORIGIN)]
    rejection_reason = when(col("header").isNull(), "no well-formed header").when(
        col("width") != len(data_cols),
        format_string(f"%d columns instead of {len(data_cols)}", "width"),
    )
    feed_files = files.filter(col("table_name") == table.feed).withColumn(
        "refusal", rejection_reason
    )
    loads = loading.pending(
        feed_files, warehouse.target(warehouse.create_tables(table).name)
    )

    batch = screening.as_batch(
        incremental.feed_records(archived, table.feed, "csv"), "csv"
    )
    converted = screening.convert(batch, data_cols, table.keys, Tolerance.BAD_RECORDS)
    records = screening.fault_shared_keys(
        materialize(screening.drop_repeats(converted)), table.keys
    )
    row_with_lineage = struct(
        "row.*",
        col("load_id").alias(SOURCE_FILE),
        col("record_no").alias(SOURCE_RECORD),
    )
    loading.load(warehouse, table, loads, records.withColumn("row", row_with_lineage))
