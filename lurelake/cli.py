"""Command-line entry point for shells and schedulers. Each subcommand is a function below."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from lurelake import schemas
from lurelake.functions.bands import Thresholds
from lurelake.functions.times import Period, time_literal, utc_now
from lurelake.operators import geo, integrity
from lurelake.operators.events import EVENT_PREFIX, valid_events
from lurelake.operators.neural import ForecastSettings
from lurelake.plans import (
    cycle,
    forecasting,
    geolocation,
    ingest,
    maintenance,
    publishing,
    scoring,
)
from lurelake.queries.catalog import get_query_registry
from lurelake.session import build_session
from lurelake.sources import files
from lurelake.sources.answers import read_geo_responses
from lurelake.sources.database import SETTINGS_PREFIX, Database
from lurelake.sources.exports import publish_json, get_latest_run_path
from lurelake.sources.logs import ACTIVE_FILE, with_arrival_seq, read_log
from lurelake.sources.store import Store
from lurelake.sources.tables import follow_plain
from lurelake.streaming import log_monitors, table_monitors
from lurelake.streaming.ingest import (
    LogSource,
    read_store_streams,
    live_ingest,
    stream_events,
)
from lurelake.streaming.runner import Monitor
from lurelake.streaming.tables import MonitorTable

Command = Callable[[Store, Namespace], None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}

# Other commands require an existing store, or a mistyped path would silently return empty results.
_STORE_CREATING_COMMANDS = {
    "backfill",
    "live-ingest",
    "cycle",
    "monitor",
    "migrate",
    "database",
}


def option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


NOW_OPTION = option(
    "--now", "the time to take as now (default: the clock)", type=datetime.fromisoformat
)
OUT_OPTION = option("--out", "folder to write to", required=True)
ROWS_OPTION = option("--rows", "rows to print", type=int, default=50)
PARQUET_OUT_OPTION = option(
    "--out", "write the whole result to this new Parquet folder instead of printing"
)
MODEL_OPTION = option("--model", "folder of the cluster model (default: the store)")
IP_RANGES_OPTION = option("--ip-ranges", "Parquet table of network and country")
RESPONSES_OPTIONS = (
    option("--responses", "Parquet table of location answers", required=True),
    option(
        "--json",
        "the answers are the service's own JSON files instead",
        action="store_true",
    ),
)
INTO_OPTION = option("--into", "new folder for the resulting store", required=True)
IGNORE_CASE_OPTION = option(
    "--ignore-case", "take other case or accents for a repeat", action="store_true"
)
ONCE_OPTION = option(
    "--once", "stop when all that has arrived is read", action="store_true"
)
FROM_MONITOR_OPTION = option(
    "--from-monitor", "take the counts that a monitor keeps", action="store_true"
)
PATTERN_OPTION = option("pattern", "glob of the log files")
LOG_FORMAT_OPTIONS = (
    option("--event-prefix", "what precedes each event type", default=EVENT_PREFIX),
    option(
        "--active-file",
        "name of the log file that is not rotated yet",
        default=ACTIVE_FILE,
    ),
)
LOG_SOURCE_OPTIONS = (
    option("logs", "folder that finished log files arrive in"),
    option("--files", "glob of the file names to read", default="*"),
    option(
        "--from-start",
        "also read the files that are already there",
        action="store_true",
    ),
    option("--files-per-batch", "most files in one micro-batch", type=int),
    ONCE_OPTION,
    *LOG_FORMAT_OPTIONS,
)

TABLE_MONITOR_INPUTS = {
    "top_usernames": [schemas.AUTH_ATTEMPTS],
    "successful_logins": [schemas.AUTH_ATTEMPTS],
    "country_totals": [schemas.SESSIONS],
    "active_threats": [schemas.SESSIONS, schemas.COMMANDS],
}


@command("backfill", PATTERN_OPTION, *LOG_FORMAT_OPTIONS, IGNORE_CASE_OPTION)
def _backfill(store: Store, args: Namespace) -> None:
    """Replay log files into the store."""
    settings = args.event_prefix, args.active_file, args.ignore_case
    print(f"{ingest.backfill(store, args.pattern, *settings)} routed events")


@command(
    "live-ingest",
    *LOG_SOURCE_OPTIONS,
    IP_RANGES_OPTION,
    IGNORE_CASE_OPTION,
    option(
        "--position", "folder that keeps the place in the log (default: in the store)"
    ),
    option(
        "--interval", "time between batches, such as '5 minutes' (default: 10 seconds)"
    ),
)
def _live_ingest(store: Store, args: Namespace) -> None:
    """Stream incoming log files into the store."""
    source = replace(_build_log_source(args), interval=args.interval)
    ip_ranges = _read_ip_ranges(store, args)
    ingest_job = live_ingest(
        source, store, ip_ranges, not args.once, args.position, args.ignore_case
    )
    print(f"{ingest_job.result()} routed events")


@command(
    "monitor",
    option(
        "name",
        "the table to keep current",
        choices=[
            "events",
            "attack_rate",
            "hourly_volume",
            "attack_logs",
            "attacker_features",
        ],
    ),
    *LOG_SOURCE_OPTIONS,
    IP_RANGES_OPTION,
)
def _monitor(store: Store, args: Namespace) -> None:
    """Incrementally update a table in the store's monitors folder from incoming log files."""
    source = _build_log_source(args)
    folder = _monitor_folder(store, args.name)

    def start_stream(lines: DataFrame, follow: bool) -> Monitor:
        events = valid_events(with_arrival_seq(lines), source.prefix)
        lookups = [_read_ip_ranges(store, args)] if args.name == "attack_logs" else []
        return getattr(log_monitors, f"stream_{args.name}")(
            events, *lookups, folder, follow
        )

    if args.name == "events":
        _await_monitor(stream_events(store.spark, source, folder, follow=not args.once))
    else:
        _await_monitor(
            source.start(store.spark, folder, start_stream, follow=not args.once)
        )


@command(
    "monitor-tables",
    option("name", "the table to keep current", choices=list(TABLE_MONITOR_INPUTS)),
    option(
        "feeds", "follow this folder's <table>.parquet subfolders instead", nargs="?"
    ),
    ONCE_OPTION,
)
def _monitor_tables(store: Store, args: Namespace) -> None:
    """Incrementally update a table in the store's monitors folder from newly ingested rows."""
    specs = TABLE_MONITOR_INPUTS[args.name]
    if args.feeds:
        inputs = [follow_plain(store.spark, args.feeds, spec) for spec in specs]
    else:
        streams = read_store_streams(store)
        inputs = [streams[spec.name] for spec in specs]
    if schemas.SESSIONS in specs:
        inputs.append(store)
    start_stream = getattr(table_monitors, f"stream_{args.name}")
    _await_monitor(
        start_stream(*inputs, _monitor_folder(store, args.name), follow=not args.once)
    )


@command(
    "lookup-queue",
    OUT_OPTION,
    option(
        "--batch-size", "addresses per request", type=int, default=geo.LOOKUP_BATCH_SIZE
    ),
)
def _lookup_queue(store: Store, args: Namespace) -> None:
    """Publish the IP addresses that need a geolocation lookup as JSON."""
    lookup_batches = geo.build_lookup_batches(
        geo.geo_candidates(store.attackers), args.batch_size
    )
    print(publish_json(lookup_batches, args.out))


@command("geolocate", *RESPONSES_OPTIONS, NOW_OPTION)
def _geolocate(store: Store, args: Namespace) -> None:
    """Apply geolocation responses to attackers whose country is unknown."""
    result = geolocation.geolocate_attackers(
        store, _read_geo_responses(store, args), args.now
    )
    print(f"{result.resolved} addresses resolved")


@command(
    "score",
    MODEL_OPTION,
    option("--retrain", "train a new model first", action="store_true"),
    FROM_MONITOR_OPTION,
)
def _score(store: Store, args: Namespace) -> None:
    """Refresh every active attacker's risk score and cluster."""
    features = _read_monitor_table(store, args, log_monitors.ATTACKER_FEATURES)
    print(
        f"{scoring.score_attackers(store, args.model, args.retrain, features)} attackers scored"
    )


@command("refit", MODEL_OPTION)
def _refit(store: Store, args: Namespace) -> None:
    """Refit the saved cluster model on current behaviour, preserving its labels."""
    model, fit_result = scoring.refit_model(store, args.model)
    print(f"{len(model)} clusters refitted in {fit_result.iterations} iterations")


@command(
    "cycle",
    PATTERN_OPTION,
    *LOG_FORMAT_OPTIONS,
    IP_RANGES_OPTION,
    *RESPONSES_OPTIONS,
    MODEL_OPTION,
    NOW_OPTION,
)
def _cycle(store: Store, args: Namespace) -> None:
    """Ingest log files, geolocate and score, in that order."""
    lines = read_log(store.spark, args.pattern, args.active_file)
    inputs = lines, _read_ip_ranges(store, args), _read_geo_responses(store, args)
    print(
        cycle.ingest_enrich_score(
            store, *inputs, args.now, args.model, args.event_prefix
        )
    )


@command(
    "forecast",
    option("--window", "hours that the network looks back", type=int, default=24),
    option("--epochs", "passes of training", type=int, default=10),
    option("--horizon", "hours to forecast", type=int, default=24),
    option(
        "--min-points", "fewest hours to train on (default: three windows)", type=int
    ),
    option("--medium", "hourly attempts that are a medium risk", type=int, default=20),
    option("--high", "hourly attempts that are a high risk", type=int, default=50),
    FROM_MONITOR_OPTION,
    NOW_OPTION,
)
def _forecast(store: Store, args: Namespace) -> None:
    """Forecast hourly login attempts and append the run to the predictions table."""
    thresholds = Thresholds(args.medium, args.high)
    settings = ForecastSettings(
        args.window, args.epochs, args.horizon, args.min_points, thresholds
    )
    hourly_volume = _read_monitor_table(store, args, log_monitors.HOURLY_VOLUME)
    forecasting.forecast_attacks(store, args.now, settings, hourly_volume).show(
        settings.steps, False
    )


@command(
    "export",
    OUT_OPTION,
    option("--limit", "attackers per page", type=int, default=50),
    option("--offsets", "offset of each page", type=int, nargs="+", default=[0, 50]),
    option(
        "--minutes", "how far back an attacker counts as active", type=int, default=60
    ),
    option("--forecast-hours", "rows of the newest forecast", type=int, default=24),
    NOW_OPTION,
)
def _export(store: Store, args: Namespace) -> None:
    """Publish attackers, clusters, active threats and the forecast as JSON."""
    settings = publishing.ExportSettings(
        args.limit, tuple(args.offsets), args.minutes, args.forecast_hours
    )
    for endpoint, path in publishing.export_api_results(
        store, args.now, args.out, settings
    ).items():
        print(endpoint, path)


@command(
    "dashboard",
    OUT_OPTION,
    option("--minutes", "length of the range", type=int, default=60),
    NOW_OPTION,
)
def _dashboard(store: Store, args: Namespace) -> None:
    """Publish the tables for the ten dashboard panels."""
    period = Period.ending(args.now, args.minutes)
    for panel in publishing.refresh_dashboard(store, args.now, args.out, period):
        print(panel, get_latest_run_path(store.spark, f"{args.out}/{panel}"))


@command("check")
def _check(store: Store, args: Namespace) -> None:
    """Report on the store's key constraints and referential integrity."""
    integrity.integrity_report(store.snapshot()).show(truncate=False)


@command("compact", INTO_OPTION)
def _compact(store: Store, args: Namespace) -> None:
    """Write the store to a new folder, compacting its batches into one."""
    maintenance.compact_store(store, Store(store.spark, args.into))


@command("migrate", option("older", "Parquet table of forecasts in either layout"))
def _migrate(store: Store, args: Namespace) -> None:
    """Migrate legacy forecasts into the predictions table."""
    maintenance.migrate_predictions(
        store, _read_parquet(store, args.older, schemas.PREDICTIONS)
    )


@command(
    "purge",
    INTO_OPTION,
    option("--addresses", "remove these attackers", nargs="+", default=[]),
    option(
        "--seen-before", "remove those last seen before", type=datetime.fromisoformat
    ),
)
def _purge(store: Store, args: Namespace) -> None:
    """Write the store to a new folder, excluding the selected attackers and their related rows."""
    if not (args.addresses or args.seen_before):
        raise ValueError("Name the attackers with --addresses or --seen-before.")
    attackers = store.attackers
    purge_condition = attackers.src_ip.isin(args.addresses)
    if args.seen_before:
        purge_condition |= attackers.last_seen < time_literal(args.seen_before)
    target_store = Store(store.spark, args.into)
    print(
        f"{maintenance.purge_attackers(store, attackers.filter(purge_condition), target_store)} attackers removed"
    )


@command(
    "database",
    option("direction", "which way rows go", choices=["to", "from", "update"]),
)
def _database(store: Store, args: Namespace) -> None:
    """Export to, initialise the store from, or upsert into the session's JDBC database."""
    if not store.spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise ValueError(f"Set {SETTINGS_PREFIX}url in the Spark configuration.")
    database = Database.from_session(store.spark)
    if args.direction == "from":
        maintenance.copy_from_database(database, store)
        return
    _require_store(store)
    if args.direction == "to":
        maintenance.copy_to_database(store, database)
    else:
        for table, (inserted, updated) in maintenance.write_back(
            store, database
        ).items():
            print(f"{table}: {inserted} inserted, {updated} updated")


@command(
    "sql",
    option("statement", "Spark SQL over the tables and views"),
    ROWS_OPTION,
    PARQUET_OUT_OPTION,
)
def _sql(store: Store, args: Namespace) -> None:
    """Run a SQL statement over the store."""
    maintenance.register_sql_views(store)
    _write_or_show(store.spark.sql(args.statement), args)


@command(
    "query",
    option(
        "name",
        "one of the queries below",
        choices=sorted(get_query_registry()),
        metavar="name",
    ),
    NOW_OPTION,
    ROWS_OPTION,
    PARQUET_OUT_OPTION,
)
def _query(store: Store, args: Namespace) -> None:
    """Run a named query without modifying the store."""
    query = get_query_registry()[args.name]
    query_kwargs = (
        {"now": args.now} if "now" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(store.spark, store.root, **query_kwargs), args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="lurelake", description="Threat analytics for honeypot logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("store", help="folder of the store")
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler, now=utc_now())
    _list_queries(subparsers.choices["query"])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lurelake").setLevel(logging.INFO)
    store = Store(build_session(), args.store)
    try:
        if args.command not in _STORE_CREATING_COMMANDS:
            _require_store(store)
        args.run(store, args)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _list_queries(parser: ArgumentParser) -> None:
    summaries = (
        f"  {name}\n      {query.__doc__}"
        for name, query in get_query_registry().items()
    )
    parser.epilog = "\n".join(["queries:", *summaries])
    parser.formatter_class = RawDescriptionHelpFormatter


def _require_store(store: Store) -> None:
    if not files.exists(store.spark, store.root):
        raise FileNotFoundError(f"There is no store at {store.root}.")


def _read_parquet(store: Store, path: str, spec: schemas.TableSpec) -> DataFrame:
    return store.spark.read.schema(spec.ddl).parquet(path)


def _read_ip_ranges(store: Store, args: Namespace) -> DataFrame | None:
    return (
        _read_parquet(store, args.ip_ranges, schemas.IP_RANGES)
        if args.ip_ranges
        else None
    )


def _read_geo_responses(store: Store, args: Namespace) -> DataFrame:
    if args.json:
        return read_geo_responses(store.spark, args.responses)
    if "query_ip" not in store.spark.read.parquet(args.responses).columns:
        raise ValueError(f"{args.responses} has no column query_ip.")
    return _read_parquet(store, args.responses, schemas.GEO_RESPONSES)


def _build_log_source(args: Namespace) -> LogSource:
    return LogSource(
        args.logs,
        args.files,
        args.from_start,
        args.files_per_batch,
        args.event_prefix,
        args.active_file,
    )


def _monitor_folder(store: Store, name: str) -> str:
    return f"{store.root}/monitors/{name}"


def _read_monitor_table(
    store: Store, args: Namespace, spec: schemas.TableSpec
) -> DataFrame | None:
    if not args.from_monitor:
        return None
    table = MonitorTable(store.spark, _monitor_folder(store, spec.name), spec)
    if not files.exists(store.spark, table.folder):
        raise FileNotFoundError(f"The {spec.name} monitor has not run on {store.root}.")
    return table.latest()


def _await_monitor(monitor: Monitor) -> None:
    print(f"{monitor.result().count()} rows in {monitor.output.folder}")


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.rows, truncate=False)
