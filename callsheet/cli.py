"""Build, check, publish and sync the golden table and the call list.

The exit status is 1 if a gate or an audit fails, a release is blocked, a batch is not accepted, or
a source is stale, so that a scheduler can act on it. It is 2 if a table or a column is missing, and
3 if a sync, repair or release is refused because another is running or a newer one came first.
"""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from callsheet.params import DEFAULT_PARAMS, Params
from callsheet.plans.refresh import INCREMENTAL_SOURCES, refresh_warehouse
from callsheet.plans.release import POLICIES, run_release
from callsheet.plans.snapshots import CallListHistory
from callsheet.plans.warehouse import Warehouse, build_warehouse, load_market_from_csv
from callsheet.quality.gate import run_gate
from callsheet.quality.queries import source_freshness
from callsheet.quality.rule_audit import run_audit
from callsheet.reports.revenue import get_publisher_profile
from callsheet.session import create_session_builder
from callsheet.sources.csv_files import MissingColumnError
from callsheet.sources.files import escape_glob
from callsheet.sources.inputs import read_table
from callsheet.sources.tables import KeyedTable, StoredTable
from callsheet.sync.destinations import Destination, SenderDestination, TableDestination
from callsheet.sync.repair import run_repair
from callsheet.sync.run import RETRY_DELAY, run_sync, sync_state, sync_turn
from callsheet.sync.turns import LEASE, SyncRefusedError

Command = Callable[[SparkSession, argparse.Namespace, Params], bool]


def build(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Rebuild the ten tables and both exports from CSV extracts."""
    warehouse = build_warehouse(
        spark,
        args.sources,
        args.warehouse,
        params=params,
        multiline=not args.split_files,
    )
    _print_rows(warehouse.row_counts().orderBy("table_name"))
    return True


def refresh(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Load new CRM changes, installs and performance files into a finished build."""
    warehouse = Warehouse(spark, args.warehouse)
    arrivals = (read_table(spark, args.inputs, name) for name in INCREMENTAL_SOURCES)
    changed = refresh_warehouse(warehouse, *arrivals, args.extracted_at)
    warehouse.export()
    kinds = ["table_name", "change_kind"]
    _print_rows(changed.groupBy(kinds).count().orderBy(kinds))
    return True


def gate(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Check a finished build and store the offending rows."""
    verdict = run_gate(spark, args.warehouse, args.offenders, params)
    _print_rows(verdict.report().orderBy("passed", "check_name"))
    return verdict.passed


def audit(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Recompute a build's sales motions, mismatch flags and contract starts; store wrong ones."""
    found = run_audit(spark, args.warehouse, args.offenders)
    places = ["table_name", "column_name"]
    _print_rows(found.differences.groupBy(places).count().orderBy(places))
    return found.passed


def seed(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Fill a CRM table, or a sync state, from an existing Parquet copy."""
    StoredTable(spark, args.table).replace(
        spark.read.parquet(escape_glob(args.parquet))
    )
    return True


def sync(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Push a build's changes into the CRM; give the same run folder again to resume."""
    warehouse = Warehouse(spark, args.warehouse)
    state = sync_state(spark, args.state)
    run = run_sync(
        *warehouse.business_tables(),
        state,
        _crm_destination(spark, args),
        args.run,
        run_date=warehouse.params.as_of_date,
        retry_delay=args.retry_delay,
        turn=sync_turn(state, args.lease),
    )
    return run.pending().isEmpty()


def repair(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Read the CRM back, resend every stale account, and list the ids that it has lost."""
    warehouse = Warehouse(spark, args.warehouse)
    state = sync_state(spark, args.state)
    outcome = run_repair(
        *warehouse.business_tables(),
        state,
        _crm_destination(spark, args),
        args.run,
        export=spark.read.parquet(escape_glob(args.export)) if args.export else None,
        run_date=warehouse.params.as_of_date,
        retry_delay=args.retry_delay,
        turn=sync_turn(state, args.lease),
    )
    _print_rows(outcome.findings.groupBy("finding").count().orderBy("finding"))
    return outcome.run.pending().isEmpty()


def release(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Build and check, then publish and sync only if the gate allows it."""
    state = sync_state(spark, args.state)
    outcome = run_release(
        load_market_from_csv(
            spark, args.sources, params, multiline=not args.split_files
        ),
        args.releases,
        state,
        _crm_destination(spark, args),
        POLICIES[args.policy],
        resume=args.resume,
        retry_delay=args.retry_delay,
        turn=sync_turn(state, args.lease),
    )
    return outcome.published and outcome.sync.pending().isEmpty()


def snapshots(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Backfill daily call lists, up to the as-of date, from a build's staged extracts."""
    market = Warehouse(spark, args.warehouse).market(params)
    history = CallListHistory(spark, args.history)
    stored = history.backfill(
        market, args.first or params.as_of_date, params.as_of_date, args.redo
    )
    print(f"stored {len(stored)} snapshots")
    return True


def profile(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Show what a build knows about a publisher."""
    golden = Warehouse(spark, args.warehouse).read("golden_apps")
    _print_rows(get_publisher_profile(golden, args.name))
    return True


def freshness(spark: SparkSession, args: argparse.Namespace, params: Params) -> bool:
    """Show when each file source and feed was last heard from."""
    report = source_freshness(
        spark, args.inputs, args.at or datetime.now(UTC).replace(tzinfo=None)
    )
    _print_rows(report)
    return report.filter("is_stale").isEmpty()


_OPERANDS = {
    "sources": "folder holding <extract>.csv for each of the five extracts",
    "inputs": "folder holding the feeds and source_files as <table>.parquet",
    "warehouse": "folder of a build",
    "offenders": "folder for the rows that fail a check",
    "releases": "folder for builds and the published tables",
    "state": "folder of the sync state",
    "parquet": "Parquet file or folder to copy",
    "table": "folder of the stored table",
    "run": "folder for this run's batches and receipts",
    "history": "folder of the snapshot history",
    "name": "the publisher's name, exactly",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    parser = _parser()
    args = parser.parse_args(arguments)
    try:
        params = Params(
            as_of_date=args.as_of,
            renewal_window_days=args.renewal_window,
            recent_switch_days=args.recent_switch,
            volume_weight=args.volume_weight,
            home_vendor=args.home_vendor,
            unknown_is_smallest=args.unknown_is_smallest,
        )
    except ValueError as error:
        parser.error(str(error))
    if args.command is repair and args.sender and not args.export:
        parser.error("a repair through --sender needs --export")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return (
            0
            if args.command(
                spark or create_session_builder().getOrCreate(), args, params
            )
            else 1
        )
    except (FileNotFoundError, MissingColumnError, SyncRefusedError) as error:
        logging.getLogger("callsheet").error("%s", error)
        return 3 if isinstance(error, SyncRefusedError) else 2


def _parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    for flag, kind, default, meaning in (
        (
            "--as-of",
            date.fromisoformat,
            DEFAULT_PARAMS.as_of_date,
            "the day to treat as today",
        ),
        (
            "--renewal-window",
            int,
            DEFAULT_PARAMS.renewal_window_days,
            "days in which a renewal is near",
        ),
        (
            "--recent-switch",
            int,
            DEFAULT_PARAMS.recent_switch_days,
            "days in which a switch is recent",
        ),
        (
            "--volume-weight",
            Fraction,
            DEFAULT_PARAMS.volume_weight,
            "volume's share of the score",
        ),
        (
            "--home-vendor",
            str,
            DEFAULT_PARAMS.home_vendor,
            "the vendor whose sales team this is for",
        ),
    ):
        settings.add_argument(
            flag, type=kind, default=default, help=f"{meaning} ({default})"
        )
    settings.add_argument(
        "--unknown-is-smallest",
        action="store_true",
        help="score unknown measures lowest",
    )

    parser = argparse.ArgumentParser(prog="callsheet", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *operands: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            parents=[settings],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for operand in operands:
            subparser.add_argument(operand, help=_OPERANDS[operand])
        return subparser

    building = add(build, "sources", "warehouse")
    add(refresh, "inputs", "warehouse").add_argument(
        "--extracted-at",
        type=datetime.fromisoformat,
        required=True,
        help="the UTC time up to which the build's extracts hold the feeds",
    )
    add(gate, "warehouse", "offenders")
    add(audit, "warehouse", "offenders")
    add(seed, "parquet", "table")
    syncing = add(sync, "warehouse", "state", "run")
    releasing = add(release, "sources", "releases", "state")
    repairing = add(repair, "warehouse", "state", "run")
    repairing.add_argument(
        "--export", help="Parquet export of the accounts behind a --sender"
    )
    for sends in (syncing, releasing, repairing):
        crm = sends.add_mutually_exclusive_group(required=True)
        crm.add_argument("--crm", help="folder of the CRM's account table")
        crm.add_argument(
            "--sender",
            type=pkgutil.resolve_name,
            help="module:function that sends one batch",
        )
        for flag, default, meaning in (
            ("--retry-delay", RETRY_DELAY, "to wait before a failed batch is retried"),
            (
                "--lease",
                LEASE,
                "for which this run, if it is killed, keeps others waiting",
            ),
        ):
            sends.add_argument(
                flag,
                type=lambda seconds: timedelta(seconds=float(seconds)),
                default=default,
                help=f"seconds {meaning} ({default.seconds})",
            )
    releasing.add_argument(
        "--resume",
        action="store_true",
        help="go on with the date's checked build and its sync",
    )
    releasing.add_argument(
        "--policy",
        choices=POLICIES,
        default="strict",
        help="lenient lets untidy sources through",
    )
    for reads_csv in (building, releasing):
        reads_csv.add_argument(
            "--split-files",
            action="store_true",
            help="skip the scan for quoted line breaks; no value may then hold one",
        )
    backfill = add(snapshots, "warehouse", "history")
    backfill.add_argument(
        "--first", type=date.fromisoformat, help="the first date to store"
    )
    backfill.add_argument(
        "--redo", action="store_true", help="also replace dates that are stored"
    )
    add(profile, "warehouse", "name")
    add(freshness, "inputs").add_argument(
        "--at", type=datetime.fromisoformat, help="the UTC time to check at (now)"
    )
    return parser


def _crm_destination(spark: SparkSession, args: argparse.Namespace) -> Destination:
    if args.sender:
        return SenderDestination(args.sender)
    return TableDestination(KeyedTable(spark, args.crm, ["id"]))


def _print_rows(rows: DataFrame) -> None:
    """Print a header and every row, separated by tabs, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
