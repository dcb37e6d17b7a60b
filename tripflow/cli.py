"""The command line: one command per job, for a scheduler or ``spark-submit`` to call."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow.operators.batches import NO_LAG
from tripflow.plans import housekeeping, loads
from tripflow.plans.cleaning import (
    CLEAN_RIDES,
    get_allowed_labels,
    repair_labels,
    split_by_rules,
)
from tripflow.plans.compaction import prepare_compaction
from tripflow.plans.corrections import apply_corrections
from tripflow.plans.database_job import DatabaseSummaryJob
from tripflow.plans.database_load import RideLoader
from tripflow.plans.expiry import expire_versions
from tripflow.plans.feed_merge import merge_feed
from tripflow.plans.partitioned_totals import DAILY_TOTALS, ZONE_PAIR_TOTALS
from tripflow.plans.progress import Followed, Source
from tripflow.plans.summary_job import SummaryJob
from tripflow.queries import QUERIES
from tripflow.session import build_session
from tripflow.sources import schemas
from tripflow.sources.archive import export_days, read_archive
from tripflow.sources.database import Database
from tripflow.sources.scratch import cached
from tripflow.sources.tables import read_table
from tripflow.sources.versioned import VersionedTable
from tripflow.streaming import loads as streaming_loads
from tripflow.streaming import monitors, summaries
from tripflow.streaming.sink import TableSink, read_inbox

Arguments = argparse.Namespace

_REFRESHES = {
    "zone-pairs": ZONE_PAIR_TOTALS.refresh,
    "daily": DAILY_TOTALS.refresh,
    "corrected": apply_corrections,
}
_STREAMS = (
    "summary",
    "ingest",
    "rating",
    "deduplication",
    "demand",
    "quality",
    "silences",
)

_OPTIONS = {
    "--source": dict(
        required=True,
        help="raw rides: Parquet files, an archive, or a table made by ingest or rate",
    ),
    "--target": dict(
        required=True, help="folder of the table that the command works on"
    ),
    "--feed": dict(required=True, help="Parquet files of sender deliveries"),
    "--uploads": dict(required=True, help="Parquet files of meter uploads"),
    "--inbox": dict(required=True, help="folder in which Parquet files arrive"),
    "--data": dict(required=True, help="folder that holds the tables as NAME.parquet"),
    "--lookups": dict(
        default=".",
        help="folder that holds boroughs, rate_card and code_lists as NAME.parquet",
    ),
    "--adopt": dict(help="Parquet files of an existing summary table to start from"),
    "--summary": dict(help="folder of a summary to bring up to date afterwards"),
    "--up-to": dict(
        type=datetime.fromisoformat,
        help="leave rides created after this moment for a later run",
    ),
    "--lag-minutes": dict(
        dest="lag",
        type=lambda minutes: timedelta(minutes=float(minutes)),
        default=NO_LAG,
        help="hold back the newest rides, so that slow inserts can commit",
    ),
    "--url": dict(required=True, help="JDBC URL"),
    "--properties": dict(
        type=Path,
        help="JSON file of connection properties, such as user, password and driver",
    ),
    "--rides-table": dict(required=True, help="table of raw rides"),
    "--summary-table": dict(
        required=True, help="summary table to create, take over or update"
    ),
    "--connections": dict(
        type=int, default=8, help="parallel connections to the database"
    ),
    "--split-column": dict(
        default="created_at",
        help="time or integer column by which rides are fetched in parallel",
    ),
    "--latest-day": dict(
        action="store_true",
        help="export only the archive's newest day and the days since",
    ),
    "--load-id": dict(
        required=True,
        help="name of the batch; a name that is committed already adds nothing",
    ),
    "--file-megabytes": dict(
        type=int, default=128, help="size that files are merged up to"
    ),
    "--keep": dict(
        type=int, required=True, help="how many of the newest versions stay readable"
    ),
    "--follow": dict(
        action="store_true",
        help="keep running instead of ending when the inbox is worked off",
    ),
    "--files-per-batch": dict(type=int, help="most files to take into one batch"),
    "--dataset": dict(
        help="which of the table's row sets to read; needed if it has several"
    ),
    "--version": dict(
        type=int, help="an earlier version to read instead of the current one"
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet; without it, the first rows are shown"
    ),
}


def summarise(spark: SparkSession, args: Arguments) -> None:
    """Merge the rides stored since the last run into the borough-pair summary."""
    source = _build_incremental_source(spark, args)
    job = SummaryJob(spark, args.target)
    if args.adopt:
        job.adopt(_read_parquet(spark, args.adopt, schemas.SUMMARY))
    if isinstance(source, Followed):
        job.catch_up(*source).show()
    else:
        job.run(source, cutoff=args.up_to, lag=args.lag).show()


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Recount the rides that a summary should hold by now, and fail if any borough pair differs."""
    job = SummaryJob(spark, args.target)
    if followed := job.source_version():
        rides = (
            VersionedTable(spark, args.source).version(followed).read(loads.RAW_RIDES)
        )
    else:
        rides = _read_rides(spark, args.source)
    with cached(job.reconcile(rides)) as differing:
        if pairs := differing.count():
            differing.show(truncate=False)
            raise SystemExit(f"{pairs} borough pairs differ from the recount")
    print("The summary agrees with the rides.")


def summarise_database(spark: SparkSession, args: Arguments) -> None:
    """The same, with a relational database as source and target."""
    job = DatabaseSummaryJob(
        _build_database(spark, args),
        args.rides_table,
        args.summary_table,
        args.split_column,
    )
    job.run(cutoff=args.up_to, lag=args.lag).show()


def load_database(spark: SparkSession, args: Arguments) -> None:
    """Insert a batch of rides into a database's raw table, all or nothing and only once."""
    is_new = RideLoader(_build_database(spark, args), args.rides_table).load(
        _read_rides(spark, args.source), args.load_id
    )
    print(
        f"Load {args.load_id} {'is committed' if is_new else 'was committed before'}."
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load sender deliveries into a raw ride table, and optionally on into a summary."""
    feed = _read_parquet(spark, args.feed, schemas.RIDE_FEED)
    raw = VersionedTable(spark, args.target)
    if args.summary:
        for report in loads.ingest_and_summarise(
            feed, raw, SummaryJob(spark, args.summary)
        ):
            report.show()
    else:
        loads.load_deliveries(raw, feed).show()


def merge(spark: SparkSession, args: Arguments) -> None:
    """Add unknown rides to a raw ride table and set aside deliveries that disagree with it."""
    outcomes = merge_feed(
        VersionedTable(spark, args.target),
        _read_parquet(spark, args.feed, schemas.RIDE_FEED),
    )
    outcomes.groupBy("merge_action").count().show()


def rate(spark: SparkSession, args: Arguments) -> None:
    """Locate, measure and price meter uploads, and load them into a raw ride table."""
    uploads = _read_parquet(spark, args.uploads, schemas.METER_TRIPS)
    rater = loads.read_rater(spark, args.lookups)
    print(
        f"{loads.load_uploads(VersionedTable(spark, args.target), uploads, rater)} trips loaded."
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Bring the totals per zone pair, per day or after corrections up to date."""
    table = VersionedTable(spark, args.target)
    source = _build_incremental_source(spark, args)
    version = _REFRESHES[args.name](table, source, args.up_to, args.lag)
    reach = (
        f"source version {source.version.number}"
        if isinstance(source, Followed)
        else version.mark
    )
    print(f"Version {version.number} holds the rides up to {reach}.")


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split rides into those that keep every rule and a quarantine."""
    code_lists = read_table(spark, args.lookups, "code_lists")
    split_by_rules(
        _read_rides(spark, args.source), code_lists, VersionedTable(spark, args.target)
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the rides with misspelt labels repaired."""
    listed = get_allowed_labels(
        read_table(spark, args.lookups, "code_lists"),
        read_table(spark, args.lookups, "boroughs"),
    )
    repair_labels(
        _read_rides(spark, args.source), listed, VersionedTable(spark, args.target)
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files that loads have added to a raw ride table, or corrections to theirs."""
    prepare_compaction(
        VersionedTable(spark, args.target), args.file_megabytes * 2**20
    ).publish().show()


def expire(spark: SparkSession, args: Arguments) -> None:
    """Give up a table's old versions and stopped runs, and list the paths that can then be removed."""
    expire_versions(VersionedTable(spark, args.target), args.keep).show()


def archive(spark: SparkSession, args: Arguments) -> None:
    """Export rides to one folder per ingest day and show the control totals of the newest days."""
    export = housekeeping.export_latest_days if args.latest_day else export_days
    export(_read_rides(spark, args.source), args.target)
    housekeeping.compute_control_totals(read_archive(spark, args.target)).orderBy(
        "ingest_date", ascending=False
    ).show()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files that arrive in an inbox, each exactly once."""
    _start_stream(spark, args).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def read(spark: SparkSession, args: Arguments) -> None:
    """Show what a job has published, or copy it out as plain Parquet."""
    table = VersionedTable(spark, args.target)
    version = table.current() if args.version is None else table.version(args.version)
    names = [
        name
        for name, folders in version.folders.items()
        if folders and not name.startswith("_")
    ]
    chosen = [name for name in names if args.dataset in (None, name)]
    if len(chosen) != 1:
        raise SystemExit(
            f"version {version.number} holds {', '.join(names) or 'nothing'}; name one with --dataset"
        )
    _write_or_show(
        spark.read.parquet(*table.paths(version.folders[chosen[0]])), args.output
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Incremental analytics for taxi trips."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: str, names: Sequence[str] = ()) -> None:
        purpose = command.__doc__
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="NAME", help="one of: %(choices)s"
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    bounds = ("--up-to", "--lag-minutes")
    connection = ("--url", "--properties", "--connections", "--rides-table")
    add(summarise, "--source", "--target", "--adopt", *bounds)
    add(reconcile, "--source", "--target")
    add(summarise_database, *connection, "--split-column", "--summary-table", *bounds)
    add(load_database, "--source", *connection, "--load-id")
    add(ingest, "--feed", "--target", "--summary")
    add(merge, "--feed", "--target")
    add(rate, "--uploads", "--lookups", "--target")
    add(refresh, "--source", "--target", *bounds, names=list(_REFRESHES))
    add(quarantine, "--source", "--lookups", "--target")
    add(repair, "--source", "--lookups", "--target")
    add(compact, "--target", "--file-megabytes")
    add(expire, "--target", "--keep")
    add(archive, "--source", "--target", "--latest-day")
    add(
        stream,
        "--inbox",
        "--lookups",
        "--target",
        "--follow",
        "--files-per-batch",
        names=_STREAMS,
    )
    add(query, "--data", "--output", names=sorted(QUERIES))
    add(read, "--target", "--dataset", "--version", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    args.command(build_session(f"tripflow {args.command.__name__}"), args)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_rides(spark: SparkSession, path: str) -> DataFrame:
    published = VersionedTable(spark, path).current()
    if not published.number:
        return _read_parquet(spark, path, schemas.RIDES)
    return published.read(
        CLEAN_RIDES if published.folders_of(CLEAN_RIDES) else loads.RAW_RIDES
    )


def _build_incremental_source(spark: SparkSession, args: Arguments) -> Source:
    published = VersionedTable(spark, args.source).current()
    if not published.folders_of(loads.RAW_RIDES):
        return _read_rides(spark, args.source)
    if args.up_to or args.lag:
        raise SystemExit(
            "a table made by ingest or rate is followed by version, without --up-to or --lag-minutes"
        )
    return Followed(published, loads.RAW_RIDES)


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties, args.connections)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _start_stream(spark: SparkSession, args: Arguments) -> StreamingQuery:
    schema = {"ingest": schemas.RIDE_FEED, "rating": schemas.METER_TRIPS}.get(
        args.name, schemas.RIDES
    )
    rows = read_inbox(spark, args.inbox, schema, args.files_per_batch)
    sink = TableSink(VersionedTable(spark, args.target), available_now=not args.follow)
    match args.name:
        case "summary":
            return summaries.start_incremental_summary(rows, sink)
        case "ingest":
            return streaming_loads.start_ingest(rows, sink)
        case "rating":
            return streaming_loads.start_rating(
                rows, loads.read_rater(spark, args.lookups), sink
            )
        case "deduplication":
            return streaming_loads.start_deduplication(rows, sink)
        case "demand":
            return monitors.start_demand_monitor(rows, sink)
        case "quality":
            return monitors.start_quality_monitor(
                rows, read_table(spark, args.lookups, "code_lists"), sink
            )
        case _:
            return monitors.start_silence_monitor(
                rows, read_table(spark, args.lookups, "code_lists"), sink
            )
