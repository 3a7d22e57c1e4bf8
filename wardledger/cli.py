"""Command-line interface with one subcommand per scheduled job, and one to run any named query."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardledger.catalog import named_queries
from wardledger.dumps.catalog import SELECTION_RULES
from wardledger.dumps.export import export_dump
from wardledger.dumps.landing import land_backup_folders
from wardledger.plans.backup import run_nightly_backup
from wardledger.plans.daily import DailyLocations, run_daily_chain
from wardledger.plans.delivery import DELIVERIES, deliver_site_reports
from wardledger.plans.recovery import run_recovery
from wardledger.plans.report import run_report
from wardledger.plans.site_reports import CONTENTS, run_folder_reports, run_site_reports
from wardledger.session import build_session
from wardledger.settings import ReportSettings
from wardledger.sources.database import Database, read_database
from wardledger.sources.datasets import (
    FORMAT_OPTIONS,
    find_dataset,
    get_latest_dataset,
    open_dataset,
)
from wardledger.sources.files import is_within_folder
from wardledger.sources.publishing import TransferError, replicate, verify_copy
from wardledger.sources.scratch import tidy_run
from wardledger.sources.tables import read_backup_tables, read_billing_tables

log = logging.getLogger(__name__)

SOURCE_HELP = "folder of billing tables, or a jdbc: address"
# Arguments that hold input paths, and those that hold output paths where tables are overwritten.
INPUTS = ("source", "tables", "folders", "dumps", "stored")
OUTPUTS = (
    "backups",
    "backup_replica",
    "output",
    "output_dir",
    "published",
    "replica",
    "work",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 0 only if every step succeeded."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    try:
        settings = _build_settings(arguments)
        spark = build_session(arguments.master)
        _check_locations(spark, arguments)
        with tidy_run(spark):
            arguments.run(spark, arguments, settings)
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    return 0


def _check_locations(spark: SparkSession, arguments: Namespace) -> None:
    """Raise ``ValueError`` if the run could overwrite its own input."""
    args = {name: value for name, value in vars(arguments).items() if value}
    for in_arg, out_arg in product(args.keys() & INPUTS, args.keys() & OUTPUTS):
        if not args[in_arg].startswith("jdbc:") and is_within_folder(
            spark, args[in_arg], args[out_arg]
        ):
            raise ValueError(
                f"the input {args[in_arg]} lies in {args[out_arg]}, which this job writes"
            )


def _backup(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Back up a database to today's weekday slot and copy the slot to a second location."""
    run_nightly_backup(
        _read_source(spark, arguments),
        arguments.backups,
        arguments.replica,
        settings.as_of,
    )


def _recover(spark: SparkSession, arguments: Namespace, _: ReportSettings) -> None:
    """Restore a backup into a database and verify every restored value."""
    backup = find_dataset(spark, arguments.stored) or get_latest_dataset(
        spark, arguments.stored
    )
    run_recovery(
        backup, _build_database(arguments.database, arguments), arguments.replace
    )


def _verify(spark: SparkSession, arguments: Namespace, _: ReportSettings) -> None:
    """Check that a copy still holds exactly the rows of a backup or report."""
    verify_copy(
        open_dataset(spark, arguments.stored).tables(),
        open_dataset(spark, arguments.copy).tables(),
    )


def _report(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Build the management report from a folder of billing tables and copy it to a second location."""
    tables = read_billing_tables(spark, arguments.tables, arguments.collation)
    run_report(tables, arguments.output, arguments.replica, settings, arguments.format)


def _daily(spark: SparkSession, arguments: Namespace, settings: ReportSettings) -> None:
    """Back up, restore, report and publish. Run it again with the same --as-of to resume."""
    locations = DailyLocations(
        arguments.backups,
        arguments.work,
        arguments.published,
        backup_replica=arguments.backup_replica,
    )
    run_daily_chain(
        _read_source(spark, arguments),
        locations,
        settings,
        arguments.format,
        collation=arguments.collation,
    )


def _land_dumps(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Ingest the sites' backup folders into the tables backup_files and dump_lines."""
    land_backup_folders(
        spark, arguments.folders, arguments.output, {"as_of": settings.as_of}
    )


def _site_reports(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Restore one dump per site and publish the reports. Fails only if no site gets a report."""
    args = (
        arguments.work,
        arguments.replica,
        settings,
        arguments.pick,
        arguments.format,
        arguments.collation,
    )
    if arguments.from_folders:
        copies = run_folder_reports(spark, arguments.dumps, *args)
    else:
        copies = run_site_reports(*read_backup_tables(spark, arguments.dumps), *args)
    if copies.replica.row_counts[CONTENTS] == 0:
        raise FileNotFoundError(f"no site in {arguments.dumps} has a dump to report on")


def _deliver(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Deliver per-site reports to one site or all sites. Fails if none is sent or any delivery fails."""
    paths = arguments.folders, arguments.work, arguments.destination
    run = deliver_site_reports(
        spark, *paths, settings, arguments.pick, arguments.site, arguments.collation
    )
    status_counts = dict(run.table(DELIVERIES).groupBy("status").count().collect())
    if "sent" not in status_counts or "undelivered" in status_counts:
        raise TransferError(
            f"the sites' outcomes are {status_counts}; see {run.folder}"
        )


def _export_dump(
    spark: SparkSession, arguments: Namespace, settings: ReportSettings
) -> None:
    """Write a database as a gzipped SQL dump."""
    export_dump(_read_source(spark, arguments), arguments.output, settings.as_of)


def _publish(spark: SparkSession, arguments: Namespace, _: ReportSettings) -> None:
    """Copy a completed backup or report to another location, for example after a failed transfer."""
    replicate(open_dataset(spark, arguments.stored), arguments.replica)


def _query(spark: SparkSession, arguments: Namespace, settings: ReportSettings) -> None:
    """Run a named query, and show its first rows or save all of them."""
    query = named_queries()[arguments.name]
    options = {"settings": settings, "output_dir": arguments.output_dir}
    kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(query).parameters
    }
    result = query(spark, arguments.tables, **kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _read_source(spark: SparkSession, arguments: Namespace) -> Mapping[str, DataFrame]:
    if not arguments.source.startswith("jdbc:"):
        return read_billing_tables(spark, arguments.source)
    return read_database(spark, _build_database(arguments.source, arguments))


def _build_database(url: str, arguments: Namespace) -> Database:
    properties = (
        json.loads(arguments.connection_file.read_text())
        if arguments.connection_file
        else {}
    )
    return Database(url, properties, arguments.connections)


def _build_settings(arguments: Namespace) -> ReportSettings:
    return ReportSettings(
        as_of=arguments.as_of,
        window_days=arguments.window_days,
        paying_threshold=arguments.paying_threshold,
        cashiers=tuple(arguments.cashiers),
        currency=arguments.currency,
    )


def _common_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    now = datetime.now().replace(microsecond=0)
    add("--master", help="Spark master; leave it out under spark-submit")
    add(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="time of the run (default: now)",
    )
    add(
        "--window-days",
        type=int,
        default=ReportSettings.window_days,
        help="how far reports look back",
    )
    add(
        "--paying-threshold",
        type=Decimal,
        default=ReportSettings.paying_threshold,
        help="least paying bill",
    )
    add(
        "--cashiers",
        nargs="+",
        default=ReportSettings.cashiers,
        help="cashiers in the daily money trend",
    )
    add(
        "--currency",
        default=ReportSettings.currency,
        help="code printed before amounts",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardledger", description="Hospital billing jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[..., None], **positional_args: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=[_common_options()], help=handler.__doc__
        )
        command_parser.description = handler.__doc__
        command_parser.set_defaults(run=handler)
        for arg_name, help_text in positional_args.items():
            command_parser.add_argument(arg_name, help=help_text)
        return command_parser

    slots_help = "folder of the weekday slots"
    work_help = "folder for working tables"
    replica_help = "second location"
    backup = add_command(
        "backup", _backup, source=SOURCE_HELP, backups=slots_help, replica=replica_help
    )
    export = add_command(
        "export-dump", _export_dump, source=SOURCE_HELP, output="folder for the dump"
    )
    recover = add_command(
        "recover",
        _recover,
        stored=f"one slot, or the {slots_help}",
        database="jdbc: address",
    )
    recover.add_argument(
        "--replace", action="store_true", help="drop all tables that the database has"
    )
    add_command(
        "publish", _publish, stored="folder of a backup or report", replica=replica_help
    )
    add_command(
        "verify",
        _verify,
        stored="folder of a backup or report",
        copy="folder of its copy",
    )
    add_command(
        "land-dumps",
        _land_dumps,
        folders="holds <site_id>/<file>",
        output="folder for the tables",
    )

    report = add_command(
        "report",
        _report,
        tables="billing tables",
        output="folder for the report",
        replica=replica_help,
    )

    daily = add_command(
        "daily",
        _daily,
        source=SOURCE_HELP,
        backups=slots_help,
        work=work_help,
        published="report folder",
    )
    daily.add_argument("--backup-replica", help="second location for the backup")

    sites = add_command(
        "site-reports",
        _site_reports,
        dumps="tables from land-dumps",
        work=work_help,
        replica=replica_help,
    )
    sites.add_argument(
        "--from-folders",
        action="store_true",
        help="dumps holds <site_id>/<file> instead",
    )

    dest_help = "location with {site_id} in it"
    deliver = add_command(
        "deliver",
        _deliver,
        folders="holds <site_id>/<file>",
        work=work_help,
        destination=dest_help,
    )
    deliver.add_argument("--site", type=int, help="send only this site's report")

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="as shown by the list command",
    )
    query.add_argument("tables", help="folder of tables")
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    query.add_argument("--save", help="new folder for the result, as Parquet")

    for subparser in (backup, export, daily, recover):
        subparser.add_argument(
            "--connection-file", type=Path, help="JSON file with user, password, ..."
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=Database.slices,
            help="per database table",
        )
    for subparser in (report, daily, sites):
        subparser.add_argument(
            "--format", choices=FORMAT_OPTIONS, default="parquet", help="of the report"
        )
    for subparser in (report, daily, sites, deliver):
        subparser.add_argument(
            "--collation", help="such as UNICODE_CI_AI, to ignore case and accents"
        )
    for subparser in (sites, deliver):
        subparser.add_argument(
            "--pick",
            choices=SELECTION_RULES,
            default="time_complete",
            help="which dump to use",
        )
    return parser
