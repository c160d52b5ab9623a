"""Ingest change records, build the warehouse from them and check the result.

Every command exits with 0 if the data is in order and with 1 if it is not.
"""

from __future__ import annotations

import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeloom import jobs
from changeloom.entities import CUSTOMERS, PRODUCTS
from changeloom.operators.calendar import DateRange
from changeloom.operators.encode import SnapshotPoint
from changeloom.plans.audit_reports import SEEDED_ROWS, source_audit_report
from changeloom.plans.constraints import constraint_report
from changeloom.plans.intake import find_late_stops
from changeloom.plans.merges import HistoryTable, PaymentFactTable, StateTables, Upkeep
from changeloom.plans.models import TABLES
from changeloom.plans.quality_report import quality_report
from changeloom.plans.rejects import Quarantine
from changeloom.plans.rules import WAREHOUSE_TESTS, DataTest
from changeloom.plans.warehouse import TEST_RESULTS, PublishedBuild, Verdict, Warehouse
from changeloom.queries.catalogue import all_queries
from changeloom.queries.workspace import Locations
from changeloom.session import build_session
from changeloom.sources.change_log import ChangeLog
from changeloom.sources.dataset import Dataset
from changeloom.sources.folders import Folder, materialize
from changeloom.sources.records import stream_broker, stream_files
from changeloom.streaming.drills import replay_drill
from changeloom.streaming.hourly import HourlyChangeCounts
from changeloom.streaming.ingest import Ingestion, log_outcomes
from changeloom.streaming.runner import StreamJob

_MAX_DISPLAY_ROWS = 120
_INCREMENTAL_TABLES = {
    "current_state": StateTables,
    "dim_customers": partial(HistoryTable, entity=CUSTOMERS),
    "dim_products": partial(HistoryTable, entity=PRODUCTS),
    "fct_payments": PaymentFactTable,
}


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changeloom").setLevel(logging.INFO)
    return 0 if args.command(build_session(dict(args.conf)), args) else 1


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Stream records into the log; fail if a partition is stopped."""
    ingestion = _create_ingestion(spark, args)
    for kind, path in args.maintain:
        bookmarks = Folder(spark, path) / "bookmarks" / kind
        ingestion.maintain(Upkeep(_INCREMENTAL_TABLES[kind](spark, path), bookmarks))
    _await_termination(ingestion.start(args.interval))
    return _report_ingestion_failures(ingestion)


def count_hourly(spark: SparkSession, args: Namespace) -> bool:
    """Keep counts of changes per topic and commit hour from the stream."""
    counts = HourlyChangeCounts(spark, args.counts)
    _await_termination(
        counts.follow(_read_stream(spark, args), args.progress, args.interval)
    )
    return True


def build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild, test and publish the warehouse; fail on a failed test or unconvertible value."""
    warehouse = _get_warehouse(spark, args)
    return _report_audit_result(
        warehouse.rebuild(_get_change_log(spark, args), _get_date_range(args)),
        warehouse,
    )


def build_table(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild one relation alone, replacing the table in a folder."""
    jobs.rebuild_table(
        _get_change_log(spark, args).read(),
        args.name,
        args.table,
        _get_date_range(args),
    )
    return True


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Drain the waiting records into the log, then build."""
    ingestion = _create_ingestion(spark, args)
    warehouse = _get_warehouse(spark, args)
    _, verdict = jobs.refresh(ingestion, warehouse, _get_date_range(args))
    return all(
        [
            _report_ingestion_failures(ingestion),
            _report_audit_result(verdict, warehouse),
        ]
    )


def bootstrap(spark: SparkSession, args: Namespace) -> bool:
    """Load a snapshot of the source tables into the log, then build."""
    tables = Dataset(spark, args.data).sources()
    warehouse = _get_warehouse(spark, args)
    point = SnapshotPoint(args.lsn, args.tx_id, args.taken_at)
    verdict = jobs.bootstrap(
        tables, point, _get_change_log(spark, args), warehouse, _get_date_range(args)
    )
    return _report_audit_result(verdict, warehouse)


def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Correct every row that disagrees with the source tables, then build; fail if any remains."""
    tables = Dataset(spark, args.data).sources()
    warehouse = _get_warehouse(spark, args)
    outcomes = jobs.backfill(
        tables,
        args.taken_at,
        _get_change_log(spark, args),
        warehouse,
        _get_date_range(args),
    )
    return _output_result(outcomes, args).filter("NOT repaired").isEmpty()


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run the declared data tests on the published warehouse."""
    return (
        _output_result(quality_report(_get_published_build(spark, args)), args)
        .filter("NOT passed")
        .isEmpty()
    )


def list_offenders(spark: SparkSession, args: Namespace) -> bool:
    """List the rows behind the failing tests of the published warehouse."""
    release = Warehouse(spark, args.warehouse).published()
    return _output_result(
        release.offenders(args.tests or WAREHOUSE_TESTS), args
    ).isEmpty()


def audit(spark: SparkSession, args: Namespace) -> bool:
    """Run the business audits and the shop's constraints on the source tables."""
    tables = Dataset(spark, args.data).sources()
    states = _get_published_build(spark, args) if args.warehouse else None
    broken = constraint_report(tables, states).filter("NOT passed").collect()
    for row in broken:
        print(
            f"{row.dataset} {row.entity}: {row.violations} violate {row.rule}({row.column_name})"
        )
    expected = {table: int(rows) for table, rows in args.expect} or SEEDED_ROWS
    report = source_audit_report(tables, expected)
    return _output_result(report, args).filter("NOT passed").isEmpty() and not broken


def replay(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the stream twice from its start; fail if the second time changes anything."""
    report = replay_drill(
        _read_stream(spark, args), _get_change_log(spark, args), _is_in_order(args)
    )
    return (
        _output_result(report, args)
        .filter("rows_lost > 0 OR rows_gained > 0")
        .isEmpty()
    )


def publish_edits(spark: SparkSession, args: Namespace) -> bool:
    """Write typed product edits as wire records into a folder that can be ingested."""
    jobs.publish_edits(Dataset(spark, args.data).edits(PRODUCTS), PRODUCTS, args.outbox)
    return True


def copy_log(spark: SparkSession, args: Namespace) -> bool:
    """Write the log, archive included, to a new folder in few large files."""
    _get_change_log(spark, args).copy_to(args.target)
    return True


def sql(spark: SparkSession, args: Namespace) -> bool:
    """Run SQL over the published warehouse, whose relations are named <layer>_<relation>."""
    Warehouse(spark, args.warehouse).published().open()
    _output_result(spark.sql(args.statement), args)
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run one of the named queries over a data folder, a stored log or a published warehouse."""
    inputs = Locations(args.data, args.log, args.archive, args.warehouse)
    _output_result(all_queries()[args.name](spark, inputs), args)
    return True


def _get_change_log(spark: SparkSession, args: Namespace) -> ChangeLog:
    return ChangeLog(spark, args.log, args.archive)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog)


def _get_published_build(spark: SparkSession, args: Namespace) -> PublishedBuild:
    return PublishedBuild(Warehouse(spark, args.warehouse).published())


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.first_day, args.last_day)


def _read_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.servers:
        return stream_broker(spark, args.servers, args.batch_size)
    return stream_files(spark, args.records, args.batch_size)


def _is_in_order(args: Namespace) -> bool:
    return args.in_order or bool(args.servers)


def _create_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    policy = Quarantine(spark, args.quarantine) if args.quarantine else None
    records = _read_stream(spark, args)
    log = _get_change_log(spark, args)
    return Ingestion(
        records, log, args.progress, policy, [log_outcomes], _is_in_order(args)
    )


def _await_termination(job: StreamJob) -> None:
    """Wait for the job. An interrupt or a request to terminate lets its batch in hand finish."""
    earlier = {
        number: signal.signal(number, lambda *_: job.request_stop())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.wait()
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)


def _output_result(rows: DataFrame, args: Namespace) -> DataFrame:
    """Compute a result once, into `--output` if that is given, and show its beginning."""
    store = Folder(rows.sparkSession, args.output).store if args.output else materialize
    stored = store(rows)
    stored.show(_MAX_DISPLAY_ROWS, truncate=60)
    return stored


def _report_ingestion_failures(ingestion: Ingestion) -> bool:
    late = find_late_stops(ingestion.stops, ingestion.log)
    for stop in ingestion.stops:
        print(
            f"{stop.topic} partition {stop.partition} is stopped at {stop.offset}: {stop.reason}"
        )
        if stop in late:
            print("  later offsets were stored before that record arrived")
    return not ingestion.stops


def _report_audit_result(verdict: Verdict, warehouse: Warehouse) -> bool:
    release = warehouse.published()
    print(
        f"published {release.folder.path}: {verdict.failed_tests} failed tests,"
        f" {verdict.unconvertible_values} unconvertible values"
    )
    if verdict.failed_tests:
        release.table(TEST_RESULTS).filter("NOT passed").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    return verdict.passed


def _pair(text: str, names: Sequence[str] = ()) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator or (names and name not in names):
        raise ArgumentTypeError(f"expected {'|'.join(names) or 'NAME'}=VALUE")
    return name, value


def _tests(text: str) -> list[DataTest]:
    parts = tuple(text.split("."))
    if chosen := [test for test in WAREHOUSE_TESTS if test[: len(parts)] == parts]:
        return chosen
    raise ArgumentTypeError(f"no test is declared for {text}")


def _log_options(parser: ArgumentParser) -> None:
    parser.add_argument("--log", required=True, help="folder of the append-only log")
    parser.add_argument(
        "--archive", help="existing Parquet table that the log continues"
    )


def _stream_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help="Parquet file or folder of wire records")
    source.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--batch-size", type=int, help="most files, or Kafka records, per batch"
    )
    parser.add_argument(
        "--in-order",
        action="store_true",
        help="the files follow each other in offset order",
    )


def _progress_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder for the stream's saved progress"
    )


def _intake_options(parser: ArgumentParser) -> None:
    for add in (_stream_options, _log_options, _progress_options):
        add(parser)
    parser.add_argument(
        "--quarantine", help="set bad records aside here instead of stopping"
    )


def _interval_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="run until stopped, at intervals like '10 seconds'"
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's builds"
    )


def _calendar_options(parser: ArgumentParser) -> None:
    for name, day in (
        ("--first-day", DateRange().first),
        ("--last-day", DateRange().last),
    ):
        meaning = f"of the calendar; {day} by default"
        parser.add_argument(name, type=date.fromisoformat, default=day, help=meaning)


def _build_options(parser: ArgumentParser) -> None:
    _warehouse_options(parser)
    _calendar_options(parser)
    parser.add_argument(
        "--catalog", action="store_true", help="publish in Spark's catalog too"
    )


def _export_options(parser: ArgumentParser) -> None:
    _data_options(parser)
    meaning = "time of the export"
    parser.add_argument(
        "--taken-at", type=datetime.fromisoformat, required=True, help=meaning
    )


def _data_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changeloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    pairs = {"action": "append", "default": [], "type": _pair}

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        own.add_argument("--conf", metavar="KEY=VALUE", help="a Spark setting", **pairs)
        for add_options in option_groups:
            add_options(own)
        return own

    add(ingest, _intake_options, _interval_options).add_argument(
        "--maintain",
        metavar="TABLE=FOLDER",
        help=f"merge each batch into one of: {', '.join(_INCREMENTAL_TABLES)}",
        **pairs | {"type": partial(_pair, names=list(_INCREMENTAL_TABLES))},
    )
    add(build, _log_options, _build_options)
    single = add(build_table, _log_options, _calendar_options)
    single.add_argument("name", choices=TABLES)
    single.add_argument("--table", required=True, help="folder of the table")
    add(refresh, _intake_options, _build_options)
    snapshot = add(bootstrap, _export_options, _log_options, _build_options)
    snapshot.add_argument(
        "--lsn", type=int, required=True, help="log position of the export"
    )
    snapshot.add_argument(
        "--tx-id", type=int, required=True, help="transaction of the export"
    )
    add(backfill, _export_options, _log_options, _build_options, _output_options)
    add(check, _warehouse_options, _output_options)
    add(list_offenders, _warehouse_options, _output_options).add_argument(
        "--test",
        dest="tests",
        metavar="RELATION[.RULE[.COLUMN]]",
        type=_tests,
        action="extend",
    )
    audited = add(audit, _data_options, _output_options)
    audited.add_argument(
        "--warehouse", help="test the constraints on its live state too"
    )
    audited.add_argument(
        "--expect",
        metavar="TABLE=ROWS",
        help="the size that a source table should have",
        **pairs,
    )
    add(replay, _stream_options, _log_options, _output_options)
    add(
        count_hourly, _stream_options, _progress_options, _interval_options
    ).add_argument("--counts", required=True, help="folder of the counts")
    add(publish_edits, _data_options).add_argument(
        "--outbox", required=True, help="their folder"
    )
    add(copy_log, _log_options).add_argument(
        "--target", required=True, help="folder of the copy"
    )
    add(sql, _warehouse_options, _output_options).add_argument("statement")
    names = sorted(all_queries())
    named = add(query, _output_options)
    named.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    named.add_argument("--data", help="folder of <table>.parquet inputs")
    stored = named.add_mutually_exclusive_group()
    stored.add_argument("--log", help="read this log instead of the data folder's")
    stored.add_argument("--warehouse", help="read this published warehouse and its log")
    named.add_argument("--archive", help="existing Parquet table that --log continues")
    return parser
