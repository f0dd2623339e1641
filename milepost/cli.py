"""The command line: one subcommand per job, and ``query`` for the named queries."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from milepost.functions.topics import DEVICE_TOPIC_FILTER, STREAM_TOPIC_PATTERN
from milepost.jobs import exports, ingest, locating, registry, routes, storage
from milepost.jobs.listing import DeviceListing
from milepost.operators import payloads
from milepost.operators.history import read_clustered_history, read_stored_history
from milepost.operators.summaries import LATENESS_SECONDS, WINDOW_SECONDS
from milepost.operators.traces import PUBLISH_PERIOD_MS
from milepost.operators.watermarks import IDLE_SECONDS, Patience
from milepost.plans.catalog import get_named_queries
from milepost.plans.storage import CLUSTERING_COLUMNS
from milepost.session import build_session
from milepost.sources import kafka
from milepost.sources.clustered import ClusteredTable
from milepost.sources.database import RawDatabase, SummaryDatabase
from milepost.sources.inputs import follow, read
from milepost.sources.landing import Landing
from milepost.sources.tables import Table
from milepost.sources.topic_log import TopicLog
from milepost.streaming import alerts, status, thinning, watermarks, windows
from milepost.streaming.closing import Clock
from milepost.streaming.ingest import start_admission, start_ingest
from milepost.streaming.ledger import IngestMonitor, Ledger
from milepost.streaming.runtime import Run, finish

# Streaming jobs from one source to one table, and the input that each reads.
_MONITORING_JOBS = {
    "connectivity": (status.start_connectivity, "connection_events"),
    "snapshot": (status.start_fleet_snapshot, "telemetry"),
    "alerts": (alerts.start_alerts, "telemetry"),
    "silence": (alerts.start_silence_alerts, "telemetry"),
    "thinning": (thinning.start_thinning, "telemetry"),
    "summaries": (windows.start_summaries, "telemetry"),
    "route-speeds": (windows.start_route_speeds, "telemetry"),
    "revised-windows": (windows.start_revised_windows, "telemetry"),
}
_REGISTRY_JOBS = {
    "devices": registry.maintain_devices,
    "accounts": registry.maintain_accounts,
}
_EXPORTS = {
    "summaries": exports.export_summaries,
    "status-cache": exports.export_status_cache,
    "endpoints": exports.export_endpoints,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {_get_doc_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"milepost {args.command}: {error}\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream landed messages into the raw table and forward their envelopes."""
    if args.kafka:
        envelopes = kafka.EnvelopeTopics(args.kafka)
    elif args.log:
        envelopes = TopicLog(spark, args.log)
    else:
        envelopes = Landing(spark, args.envelopes, "envelopes")
    messages = follow(spark, args.source, "messages", args.format)
    run = Run(args.checkpoint, args.every)
    raw = RawDatabase(spark, args.jdbc_url, args.raw) if args.jdbc_url else args.raw
    targets = (raw, envelopes, args.quarantine)
    options = {
        "ledger": args.ledger and Ledger(spark, args.ledger),
        "searchable": args.searchable,
    }
    if args.monitor:
        spark.streams.addListener(IngestMonitor(_print_counts))
    finish(
        start_ingest(messages, *targets, run, args.topic_filter, args.clock, **options)
    )


def _print_counts(query_id: str, batch: int, counts: Mapping[str, int]) -> None:
    print(json.dumps({"query_id": query_id, "batch": batch, **counts}), flush=True)


def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Sum an ingest ledger by hour."""
    _write_or_show(Ledger(spark, args.table).hours().orderBy("hour_start"), args.output)


def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Stream envelopes into window summaries."""
    if args.kafka:
        envelopes = kafka.follow_envelopes(
            spark, args.kafka, args.topic_pattern, args.start
        )
        order = ("ingest_ts", "seq")
    elif args.log:
        log = TopicLog(spark, args.log)
        envelopes = log.subscribe(args.checkpoint, args.topic_pattern, args.start)
        order = ("seq",)
    else:
        envelopes = follow(spark, args.source, "envelopes", args.format)
        order = ("seq",)
    target = (
        SummaryDatabase(spark, args.jdbc_url, args.table)
        if args.jdbc_url
        else args.table
    )
    query = windows.start_aggregation(
        envelopes,
        target,
        args.quarantine,
        Run(args.checkpoint, args.every),
        args.topic_pattern,
        args.window_seconds,
        order,
        args.strict,
    )
    finish(query)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the live jobs over landed reports or connection events."""
    job, name = _MONITORING_JOBS[args.job]
    source = follow(spark, args.source, name, args.format)
    finish(job(source, args.table, Run(args.checkpoint, args.every)), args.last)


def _low_watermark(spark: SparkSession, args: Namespace) -> None:
    """Close device-time windows by the slowest active device, and log which one that is."""
    reports = follow(spark, args.source, "telemetry", args.format)
    targets = args.table, Run(args.checkpoint, args.every), args.log, args.late
    patience = Patience(args.disorder_seconds, args.idle_seconds)
    finish(watermarks.start_low_watermark(reports, *targets, patience), args.last)


def _custom_windows(spark: SparkSession, args: Namespace) -> None:
    """Run your own mergeable aggregate over each device's windows."""
    reports = follow(spark, args.source, "telemetry", args.format)
    run = Run(args.checkpoint, args.every)
    aggregate = resolve_name(args.aggregate)()
    timing = args.time, args.window_seconds, args.lateness_seconds
    finish(
        windows.start_window_aggregate(reports, args.table, run, aggregate, *timing),
        args.last,
    )


def _admit(spark: SparkSession, args: Namespace) -> None:
    """Pass on the landed messages of registered devices and set the others aside."""
    messages = follow(spark, args.source, "messages", args.format)
    targets = (
        Landing(spark, path, "messages") for path in (args.admitted, args.refused)
    )
    devices = read(spark, args.devices, "devices")
    finish(
        start_admission(messages, devices, *targets, Run(args.checkpoint, args.every))
    )


def _deadline(spark: SparkSession, args: Namespace) -> None:
    """Emit each device-time window once, and divert the reports that miss it."""
    reports = follow(spark, args.source, "telemetry", args.format)
    run = Run(args.checkpoint, args.every)
    clock = Clock(args.disorder_seconds, "dev_id", args.idle_seconds)
    job = windows.start_deadline_windows(
        reports, args.table, run, args.late, clock=clock
    )
    finish(job, args.last)


def _tamper(spark: SparkSession, args: Namespace) -> None:
    """Match cargo alarms with the disconnects that follow them."""
    reports = follow(spark, args.reports, "telemetry", args.format)
    events = follow(spark, args.events, "connection_events", args.format)
    finish(
        alerts.start_tamper_watch(
            reports, events, args.table, Run(args.checkpoint, args.every)
        )
    )


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Check reports posted over HTTP and land the good ones as messages."""
    requests = read(spark, args.requests, "api_requests")
    ingest.relay(
        requests, read(spark, args.devices, "devices"), args.landing, args.refused
    )


def _ingress(spark: SparkSession, args: Namespace) -> None:
    """Run broker and HTTP messages through the whole data path in one batch."""
    ingest.run_ingress(
        read(spark, args.messages, "messages"),
        read(spark, args.requests, "api_requests"),
        read(spark, args.devices, "devices"),
        ingest.IngressTables.under(args.tables),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Add the device-seconds of a message backlog that the archive lacks to the raw table."""
    archive = read(spark, args.archive, "telemetry")
    ingest.backfill(read(spark, args.messages, "messages"), archive, args.raw)


def _registry(spark: SparkSession, args: Namespace) -> None:
    """Apply the change log to the device or the user registry."""
    changes = read(spark, args.changes, "registry_changes")
    _REGISTRY_JOBS[args.kind](read(spark, args.seed, args.kind), changes, args.table)


def _import_devices(spark: SparkSession, args: Namespace) -> None:
    """Load the backend's JSON export into a registry and a status table, without key material."""
    registry.import_devices(
        spark, args.export, args.registry, args.status, args.quarantine
    )


def _device_history(spark: SparkSession, args: Namespace) -> None:
    """Store every version of every device, with the number of its reports."""
    registry.store_device_history(
        read(spark, args.seed, "devices"),
        read(spark, args.changes, "registry_changes"),
        read(spark, args.reports, "telemetry"),
        args.table,
    )


def _listing(spark: SparkSession, args: Namespace) -> None:
    """Renew the JSON device listing from the stored registry and status tables."""
    DeviceListing(spark, args.registry, args.status, args.table).rebuild()


def _live_listing(spark: SparkSession, args: Namespace) -> None:
    """Keep registry, statuses and listing current from landed changes and connection events."""
    changes = follow(spark, args.changes, "registry_changes", args.format)
    events = follow(spark, args.events, "connection_events", args.format)
    run = Run(args.checkpoint, args.every)
    seed = read(spark, args.seed, "devices")
    tables = args.registry, args.status
    finish(status.start_device_listing(changes, events, args.table, run, seed, *tables))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table as JSON: summary documents, the status cache or device endpoints."""
    options = {"host": args.host} if args.kind == "endpoints" else {}
    _EXPORTS[args.kind](
        Table.existing(spark, args.table).read(), args.output, **options
    )


def _routes(spark: SparkSession, args: Namespace) -> None:
    """Resolve and check route plans, and store the good ones with their segments."""
    replies = read(spark, args.addresses, "geocode_replies")
    plans = read(spark, args.plans, "route_plans")
    routes.store_routes(plans, replies, args.table, args.quarantine)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Condense recorded GPS samples into device reports."""
    samples = read(spark, args.samples, "gps_samples")
    routes.store_reports(
        samples, read(spark, args.devices, "devices"), args.table, args.period_ms
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Store reports by day and device bucket, replacing the days that they cover."""
    storage.archive(read(spark, args.source, "telemetry"), args.table)


def _retention(spark: SparkSession, args: Namespace) -> None:
    """Drop the expired days of a table."""
    table = Table.existing(spark, args.table)
    expiry = storage.apply_retention(table, args.as_of, timedelta(days=args.days))
    for day in expiry.days:
        print("expired", day)
    for path in expiry.leftovers:
        print("unused", path)


def _rewrite(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table or some of its days as few files; a grown fleet gets more buckets."""
    storage.rewrite_days(Table.existing(spark, args.table), args.day)


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read all rows of a table."""
    _write_or_show(Table.existing(spark, args.table).read(), args.output)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Read the rows of a table for a span of time, a device, a tag or a route."""
    request = args.start, args.end, args.device, args.tag, args.route
    if (clustered := ClusteredTable(spark, args.table)).exists():
        _write_or_show(read_clustered_history(clustered, *request), args.output)
    else:
        _write_or_show(
            read_stored_history(Table.existing(spark, args.table), *request),
            args.output,
        )


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Copy a table so that reads by each of several columns skip most of it."""
    rows = Table.existing(spark, args.source).read()
    ClusteredTable(spark, args.table).rewrite(rows, args.by, args.files)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Search a raw table with searchable payloads by any field."""
    rows = read_stored_history(
        Table.existing(spark, args.table), args.start, args.end, args.device
    )
    _write_or_show(payloads.search(rows, args.path, args.where), args.output)


def _bucket(spark: SparkSession, args: Namespace) -> None:
    """Store raw rows and summaries in the same device buckets, for 'locate'."""
    locating.write_bucketed_tables(
        read(spark, args.source, "telemetry"), args.raw, args.summaries
    )


def _locate(spark: SparkSession, args: Namespace) -> None:
    """Give each bucketed summary its place and its first speeding report."""
    request = args.raw, args.summaries, args.start, args.end, args.device
    _write_or_show(locating.locate_summaries(spark, *request), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="milepost", description="Fleet telemetry jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    streams = ArgumentParser(add_help=False)
    streams.add_argument(
        "--checkpoint", required=True, help="where the job keeps its progress"
    )
    streams.add_argument(
        "--every", help="keep running, e.g. '10 seconds'; by default run once"
    )
    streams.add_argument("--format", choices=("parquet", "json"), default="parquet")
    results = ArgumentParser(add_help=False)
    results.add_argument(
        "--output", help="new folder for the result; by default show its start"
    )
    closing = ArgumentParser(add_help=False, parents=[streams])
    closing.add_argument(
        "--last", action="store_true", help="no input follows: emit what is open"
    )
    slices = ArgumentParser(add_help=False, parents=[results])
    for bound in ("--start", "--end"):
        slices.add_argument(bound, type=datetime.fromisoformat)
    slices.add_argument("--device")

    def command(
        run: Callable, *paths: str, like: ArgumentParser | None = None
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        about = _get_doc_summary(run)
        parents = [like] if like else []
        sub = commands.add_parser(name, help=about, description=about, parents=parents)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True)
        return sub

    sub = command(_query, "data", like=results)
    sub.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see 'milepost list'"
    )

    sub = command(_ingest, "source", "raw", "quarantine", like=streams)
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument("--envelopes", help="folder to forward envelopes to")
    target.add_argument(
        "--log", help="folder for a log that numbers each topic's envelopes"
    )
    target.add_argument("--kafka", help="Kafka servers to forward envelopes to")
    sub.add_argument(
        "--jdbc-url", help="insert into this database; --raw is then a table name"
    )
    sub.add_argument("--topic-filter", default=DEVICE_TOPIC_FILTER)
    sub.add_argument("--clock", choices=("device", "arrival"), default="device")
    sub.add_argument("--ledger", help="table that accounts for every message")
    sub.add_argument(
        "--monitor", action="store_true", help="print the counts of each batch"
    )
    sub.add_argument(
        "--searchable", action="store_true", help="also store payloads for 'search'"
    )

    sub = command(_aggregate, "table", "quarantine", like=streams)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder in which envelopes land")
    source.add_argument("--log", help="folder of a topic log to follow")
    source.add_argument("--kafka", help="Kafka servers to follow")
    sub.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="for a log or Kafka",
    )
    sub.add_argument(
        "--jdbc-url", help="upsert into this database; --table is then a table name"
    )
    sub.add_argument("--topic-pattern", default=STREAM_TOPIC_PATTERN)
    sub.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    sub.add_argument(
        "--strict", action="store_true", help="reject envelopes with unknown keys"
    )

    command(_watch, "source", "table", like=closing).add_argument(
        "job", choices=_MONITORING_JOBS
    )
    command(_admit, "source", "devices", "admitted", "refused", like=streams)
    for sub, idle in (
        (
            command(_deadline, "source", "table", "late", like=closing),
            windows.IDLE_SOURCE_SECONDS,
        ),
        (
            command(_low_watermark, "source", "table", "log", "late", like=closing),
            IDLE_SECONDS,
        ),
    ):
        sub.add_argument("--disorder-seconds", type=int, default=LATENESS_SECONDS)
        sub.add_argument("--idle-seconds", type=int, default=idle)

    sub = command(_custom_windows, "source", "table", like=closing)
    sub.add_argument("aggregate", help="a subclass of WindowAggregate, as MODULE:CLASS")
    sub.add_argument("--time", choices=("ingest_ts", "ts"), default="ingest_ts")
    sub.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    sub.add_argument("--lateness-seconds", type=int, default=LATENESS_SECONDS)

    command(_tamper, "reports", "events", "table", like=streams)
    command(_relay, "requests", "devices", "landing", "refused")
    command(_ingress, "messages", "requests", "devices", "tables")
    command(_backfill, "messages", "archive", "raw")
    command(_registry, "seed", "changes", "table").add_argument(
        "kind", choices=_REGISTRY_JOBS
    )
    command(_import_devices, "export", "registry", "status", "quarantine")
    command(_device_history, "seed", "changes", "reports", "table")
    command(_listing, "registry", "status", "table")
    command(
        _live_listing,
        "seed",
        "changes",
        "events",
        "registry",
        "status",
        "table",
        like=streams,
    )
    command(_routes, "plans", "addresses", "table", "quarantine")
    command(_archive, "source", "table")

    sub = command(_reports, "samples", "devices", "table")
    sub.add_argument("--period-ms", type=int, default=PUBLISH_PERIOD_MS)

    sub = command(_export, "table", "output")
    sub.add_argument("kind", choices=_EXPORTS)
    sub.add_argument(
        "--host", default="localhost", help="the broker that endpoints name"
    )

    sub = command(_retention, "table")
    sub.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now(UTC))
    sub.add_argument("--days", type=float, default=storage.RETENTION.days)

    command(_rewrite, "table").add_argument(
        "--day", type=date.fromisoformat, action="append"
    )
    command(_read, "table", like=results)

    command(_ledger, "table", like=results)
    command(_bucket, "source", "raw", "summaries")
    command(_locate, "raw", "summaries", like=slices)

    sub = command(_history, "table", like=slices)
    for narrowing in ("--tag", "--route"):
        sub.add_argument(narrowing)

    sub = command(_cluster, "source", "table")
    sub.add_argument("--by", nargs="+", default=CLUSTERING_COLUMNS, metavar="COLUMN")
    sub.add_argument("--files", type=int, default=256)

    sub = command(_search, "table", like=slices)
    sub.add_argument("path", help="keys joined by dots, such as position.alt")
    sub.add_argument(
        "--where", default="json_type != 'absent'", help="such as 'number_value < 50'"
    )
    return parser
