"""Ingest or drain a landing zone; load, check or back out a delivery; compact tables; or run a ready-made job."""

from __future__ import annotations

import argparse
import datetime
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayload.functions.object_keys import FILE_FORMATS, KeyLayout
from quayload.operators.quality import NOT_NULL, UNIQUE, Rule
from quayload.operators.scd2 import HistoryColumns
from quayload.operators.screening import Tolerance
from quayload.plans.delivery import Delivery, check_delivery, load_delivery
from quayload.plans.drain import drain
from quayload.plans.first_load import FeedOptions
from quayload.plans.ingest import ingest
from quayload.plans.redo import back_out
from quayload.queries import get_all_jobs
from quayload.session import build_session
from quayload.sources.landing import LandingFolder
from quayload.sources.warehouse import FAILED, REFUSED, Warehouse

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a file was rejected, a load failed, or a check did not pass."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayload").setLevel(logging.INFO)
    return 0 if arguments.command(arguments) else 1


def _ingest(arguments: argparse.Namespace) -> bool:
    feed_configs = json.loads(arguments.feeds.read_text()) if arguments.feeds else {}
    options = {
        feed: _build_feed_options(**settings) for feed, settings in feed_configs.items()
    }
    warehouse, landing_zone = _build_warehouse_and_landing_zone(arguments)
    messages = (
        warehouse.spark.read.text(arguments.messages).toDF("body")
        if arguments.messages
        else None
    )

    ledger = ingest(
        warehouse, landing_zone, messages, options=options, layout=landing_zone.layout
    )
    summary = ledger.groupBy("table_name", "status").agg(
        count("*").alias("files"),
        F.sum("records_read").alias("records"),
        F.min("error").alias("one_of_the_errors"),
    )
    summary.orderBy("table_name", "status").show(MAX_DISPLAY_ROWS, truncate=100)
    return ledger.filter(col("status").isin(REFUSED, FAILED)).isEmpty()


def _drain(arguments: argparse.Namespace) -> bool:
    warehouse, landing_zone = _build_warehouse_and_landing_zone(arguments)
    results = drain(warehouse, landing_zone, layout=landing_zone.layout)
    summary = results.groupBy("verdict").agg(
        count("*").alias("objects"), F.sum("removable_bytes").alias("bytes")
    )
    summary.orderBy("verdict").show()
    return results.filter("verdict = 'not_archived'").isEmpty()


def _rollback(arguments: argparse.Namespace) -> bool:
    warehouse = _build_warehouse(arguments)
    table = warehouse.create_tables(warehouse.definitions()[arguments.feed])
    back_out(warehouse, table, arguments.deliveries).groupBy("effect").count().orderBy(
        "effect"
    ).show()
    return True


def _compact(arguments: argparse.Namespace) -> bool:
    print("compacted:", *_build_warehouse(arguments).compact(arguments.max_writes))
    return True


def _load(arguments: argparse.Namespace) -> bool:
    as_of = arguments.as_of or datetime.datetime.now(datetime.UTC).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    tolerance = Tolerance[arguments.tolerate.upper().replace("-", "_")]
    delivery, options = _build_delivery_and_options(arguments)
    decision = load_delivery(
        _build_warehouse(arguments), delivery, as_of, options, tolerance
    ).decision
    decision.show(truncate=False)
    return decision.first().error is None


def _check(arguments: argparse.Namespace) -> bool:
    report = check_delivery(
        _build_warehouse(arguments), *_build_delivery_and_options(arguments)
    )
    report.show(MAX_DISPLAY_ROWS, truncate=False)
    return report.filter("failed OR faulty_records > 0").isEmpty()


def _list_jobs(_: argparse.Namespace) -> bool:
    for name, job in get_all_jobs().items():
        print(f"{name}\n    {job.__doc__}")
    return True


def _run_job(arguments: argparse.Namespace) -> bool:
    result = get_all_jobs()[arguments.job](build_session(), arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(MAX_DISPLAY_ROWS)
    return True


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        arguments.warehouse,
        arguments.staging_schema,
        arguments.target_schema,
    )


def _build_warehouse_and_landing_zone(
    arguments: argparse.Namespace,
) -> tuple[Warehouse, LandingFolder]:
    warehouse = _build_warehouse(arguments)
    layout = KeyLayout(landing_prefix=arguments.prefix)
    return warehouse, LandingFolder(
        warehouse.spark, arguments.landing, arguments.bucket, layout
    )


def _build_delivery_and_options(
    arguments: argparse.Namespace,
) -> tuple[Delivery, FeedOptions]:
    types = dict(type_override.split("=", 1) for type_override in arguments.type)
    options = _build_feed_options(
        arguments.key, arguments.order_by, types, arguments.not_null, arguments.unique
    )
    return Delivery(arguments.feed, arguments.path, arguments.format), options


def _build_feed_options(
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
    types: dict[str, str] | None = None,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    composite_key: bool = False,
    history: dict[str, str] | None = None,
    existing_since: str | None = None,
) -> FeedOptions:
    rules = [Rule(name, NOT_NULL) for name in not_null] + [
        Rule(name, UNIQUE) for name in unique
    ]
    history_cols = HistoryColumns(**history or {})
    return FeedOptions(
        tuple(keys),
        tuple(order_by) or None,
        types or {},
        rules,
        composite_key,
        history_cols,
        existing_since,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds archive, tables and reports",
    )
    warehouse_parser.add_argument("--staging-schema", default="staging")
    warehouse_parser.add_argument("--target-schema", default="target")

    landing_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    landing_parser.add_argument("landing", help="the folder below which files land")
    landing_parser.add_argument(
        "--prefix", default="raw/", help="the landing prefix of the files' keys"
    )
    landing_parser.add_argument(
        "--bucket", default="landing", help="what notifications call the landing folder"
    )

    delivery_parser = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_parser]
    )
    delivery_parser.add_argument("path", help="a file, folder or glob")
    delivery_parser.add_argument(
        "--feed", required=True, help="the table is named after it"
    )
    delivery_parser.add_argument("--format", required=True, choices=FILE_FORMATS)
    repeatable_flags = {
        "--key": "a column of the business key; by default the first that identifies the rows",
        "--order-by": "a column that tells the latest of a key's rows; by default eff_date",
        "--type": "COLUMN=TYPE, instead of the inferred type",
        "--not-null": "a column that must have no missing value",
        "--unique": "a column that must have no repeated value",
    }
    for flag, help_text in repeatable_flags.items():
        delivery_parser.add_argument(
            flag, action="append", default=[], metavar="COLUMN", help=help_text
        )

    parser = argparse.ArgumentParser(prog="quayload", description=__doc__)
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "ingest", parents=[landing_parser], help="load the new files of a landing zone"
    )
    command.add_argument(
        "--messages",
        help="files with one notification per line; without them, all files are loaded",
    )
    command.add_argument(
        "--feeds",
        type=Path,
        help="JSON with each feed's settings, such as keys, types and history",
    )
    command.set_defaults(command=_ingest)

    command = commands.add_parser(
        "load", parents=[delivery_parser], help="load one delivery"
    )
    command.add_argument("--as-of", help="the load time; by default now, in UTC")
    command.add_argument(
        "--tolerate", choices=["none", "missing-keys", "bad-records"], default="none"
    )
    command.set_defaults(command=_load)

    command = commands.add_parser(
        "drain",
        parents=[landing_parser],
        help="archive a landing zone and list what may be removed",
    )
    command.set_defaults(command=_drain)

    command = commands.add_parser(
        "back-out",
        parents=[warehouse_parser],
        help="undo Parquet deliveries that proved faulty",
    )
    command.add_argument("feed")
    command.add_argument(
        "deliveries", nargs="+", metavar="time", help="the load time of a delivery"
    )
    command.set_defaults(command=_rollback)

    command = commands.add_parser(
        "compact", parents=[warehouse_parser], help="fold each table's writes into one"
    )
    command.add_argument(
        "--max-writes",
        type=int,
        default=20,
        help="leave tables alone that have no more than this",
    )
    command.set_defaults(command=_compact)

    commands.add_parser(
        "check", parents=[delivery_parser], help="report on one delivery"
    ).set_defaults(command=_check)
    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    command = commands.add_parser("run", help="run a ready-made job")
    command.add_argument("job", choices=get_all_jobs(), metavar="job")
    command.add_argument("tables", help="the folder of Parquet tables that it reads")
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    command.set_defaults(command=_run_job)
    return parser
