"""Run a telemetry store from the command line."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from fleetlake import application
from fleetlake.functions.times import DAY, HOUR, MINUTE, SECOND, now
from fleetlake.operators import catalog, compaction
from fleetlake.operators.clocks import repair_clocks
from fleetlake.operators.inventory import store_catalog, find_orphan_files
from fleetlake.operators.latest import get_latest_readings, read_latest_readings
from fleetlake.operators.panels import refresh_panels
from fleetlake.operators.refresh import (
    catch_up_rollup,
    read_rollup,
    refresh_coarser_levels,
    refresh_range,
)
from fleetlake.operators.rollup import reconcile
from fleetlake.operators.views import SqlSession
from fleetlake.plans.directory import all_jobs
from fleetlake.policies import Policies
from fleetlake.session import build_session
from fleetlake.sources.exports import BYTES_PER_BATCH
from fleetlake.storage.store import Store
from fleetlake.storage.tables import PANELS, READINGS

Arguments = argparse.Namespace

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_POLICY_NAMES = tuple(Policies().to_seconds())
_LIVE_READER_GRACE = 5 * MINUTE


def duration(text: str) -> timedelta:
    """A length of time written like ``90s``, ``10m``, ``1h`` or ``7d``."""
    parts = re.fullmatch(r"(\d+)([smhd])", text)
    if not parts:
        raise argparse.ArgumentTypeError(
            f"'{text}' is not a duration such as 10m, 1h or 7d"
        )
    return int(parts[1]) * _DURATION_UNITS[parts[2]]


def policy_seconds(text: str) -> float | None:
    """A duration in seconds, or ``None`` for the word ``none``."""
    return None if text == "none" else duration(text).total_seconds()


def instant(text: str) -> datetime:
    """An ISO date and time. Without a zone it is UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _open_store(args: Arguments, reader_grace: timedelta = timedelta(0)) -> Store:
    return Store(build_session(), args.root, reader_grace)


def _setup(args: Arguments) -> Policies:
    """create a store, or change the policies of one"""
    store = _open_store(args)
    saved = application.initialize_store(
        store, chunk_width=args.chunk_width
    ).to_seconds()
    given = {name: value for name, value in vars(args).items() if name in _POLICY_NAMES}
    policies = Policies.from_seconds({**saved, **given})
    application.update_policies(store, policies)
    return policies


def _ingest(args: Arguments) -> application.IngestReport:
    """load some hours of history, then the message feed"""
    return application.ingest(
        _open_store(args),
        args.data,
        args.as_of,
        args.backfill_hours,
        args.bytes_per_batch,
        args.every,
    )


def _run(args: Arguments) -> application.IngestReport:
    """ingest what is waiting, summarise it, apply the policies and write the panels"""
    return application.run_once(
        _open_store(args),
        args.data,
        args.as_of,
        args.backfill_hours,
        args.bytes_per_batch,
    )


def _live(args: Arguments) -> None:
    """like run, then follow the feed and keep everything current until stopped"""
    store = _open_store(args, _LIVE_READER_GRACE)
    application.run_live(store, args.data, args.backfill_hours, args.bytes_per_batch)


def _maintain(args: Arguments) -> application.MaintenanceReport:
    """run one cycle of the saved refresh, compaction and retention policies"""
    store = _open_store(args)
    return application.run_maintenance(
        store, args.as_of, application.initialize_store(store)
    )


def _refresh(args: Arguments) -> None:
    """recompute a range of the rollups, or without one add all outstanding readings"""
    with _open_store(args).transaction() as tx:
        if args.start or args.end:
            refresh_range(tx, args.start, args.end)
        else:
            catch_up_rollup(tx)
        if args.coarser_levels:
            refresh_coarser_levels(tx, args.start, args.end)


def _repair(args: Arguments) -> None:
    """move readings from clocks that ran ahead or were unset to their right time"""
    with _open_store(args).transaction() as tx:
        repair_clocks(tx)


def _compact(args: Arguments) -> str:
    """compact all or chosen chunks, whatever their age"""
    with _open_store(args).transaction() as tx:
        return (
            f"compacted {compaction.compact_chunks(tx, args.as_of, args.chunk)} chunks"
        )


def _archive(args: Arguments) -> str:
    """move old chunks to cheaper storage"""
    with _open_store(args).transaction() as tx:
        return f"archived {compaction.archive_chunks(tx, args.as_of, args.after, args.cold_root)} chunks"


def _rechunk(args: Arguments) -> None:
    """rewrite the readings in chunks of another width"""
    with _open_store(args).transaction() as tx:
        compaction.rechunk(tx, args.width)


def _panels(args: Arguments) -> DataFrame:
    """refresh and show the dashboard panels"""
    store = _open_store(args)
    with store.transaction() as tx:
        refresh_panels(tx, args.as_of)
    return store.read(PANELS).orderBy(*PANELS.key)


def _latest(args: Arguments) -> DataFrame:
    """show the newest readings of every vehicle, or of one"""
    if args.vehicle is None:
        newest = get_latest_readings(_open_store(args).read(READINGS), args.count)
    else:
        newest = read_latest_readings(
            _open_store(args).snapshot(), args.vehicle, args.count
        )
    return newest.orderBy("vehicle_id", "recency")


_REPORTS = {
    "size": lambda snapshot, _: catalog.get_table_size(
        store_catalog(snapshot), READINGS.name
    ),
    "chunks": lambda snapshot, _: catalog.list_chunk_states(
        store_catalog(snapshot), READINGS.name
    ),
    "savings": lambda snapshot, _: catalog.savings(
        store_catalog(snapshot), READINGS.name
    ),
    "health": lambda snapshot, _: catalog.summarize_storage_health(
        store_catalog(snapshot)
    ),
    "plan": lambda snapshot, as_of: catalog.plan_chunk_actions(
        store_catalog(snapshot), as_of
    ),
    "reconcile": lambda snapshot, _: reconcile(
        snapshot.read(READINGS), read_rollup(snapshot)
    ),
    "unlisted": lambda snapshot, as_of: find_orphan_files(
        snapshot, written_before=as_of - DAY
    ),
}


def _report(args: Arguments) -> DataFrame:
    """report on the store's health"""
    return _REPORTS[args.name](_open_store(args).snapshot(), args.as_of)


def _sql(args: Arguments) -> DataFrame:
    """run a Spark SQL query over the store's tables; the clock is available as :as_of"""
    rows = (
        SqlSession(_open_store(args)).query(args.statement, {"as_of": args.as_of}).rows
    )
    if args.explain:
        rows.explain("formatted")
    return rows


def _job(args: Arguments) -> DataFrame:
    """run a ready-made job over an export"""
    job = all_jobs()[args.name]
    options = {
        name: value for name in ("root", "as_of") if (value := getattr(args, name))
    }
    if unused := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.name} has no use for {' or '.join(sorted(unused))}")
    return job(build_session(), args.data, **options)


def _jobs(_: Arguments) -> str:
    """list the ready-made jobs"""
    return "\n".join(
        f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in all_jobs().items()
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``action`` to the function that carries it out."""
    store, clock, data, feed, span, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("root", help="the store's folder")
    clock.add_argument(
        "--as-of", type=instant, default=now(), help="the clock; by default now"
    )
    data.add_argument("data", help="the folder with the input tables")
    feed.add_argument(
        "--backfill-hours", type=int, default=0, help="hours of history to load"
    )
    feed.add_argument(
        "--bytes-per-batch", type=int, default=BYTES_PER_BATCH, help="stream rate"
    )
    span.add_argument("--start", type=instant, help="start of the time range")
    span.add_argument("--end", type=instant, help="end of the time range, excluded")
    result.add_argument("--rows", type=int, default=50, help="how many rows to print")
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, parents=groups, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    setup = command(_setup, store)
    setup.add_argument(
        "--chunk-width", type=duration, default=HOUR, help="for a new store"
    )
    for name in _POLICY_NAMES:
        flag = f"--{name.replace('_', '-')}"
        setup.add_argument(
            flag,
            type=policy_seconds,
            default=argparse.SUPPRESS,
            help="a duration, or none",
        )
    ingest = command(_ingest, store, data, feed, clock)
    ingest.add_argument(
        "--every", type=duration, help="follow the feed at this interval"
    )
    command(_run, store, data, feed, clock)
    command(_live, store, data, feed)
    command(_maintain, store, clock)
    refresh = command(_refresh, store, span)
    refresh.add_argument(
        "--coarser-levels", action="store_true", help="also 5 minutes to a day"
    )
    command(_repair, store)
    compact = command(_compact, store, clock)
    compact.add_argument(
        "--chunk", type=instant, action="append", help="a chunk's start"
    )
    archive = command(_archive, store, clock)
    archive.add_argument("cold_root", help="the folder for cold chunks")
    archive.add_argument(
        "--after", type=duration, default=3 * DAY, help="age of a cold chunk"
    )
    command(_rechunk, store).add_argument("width", type=duration)
    command(_panels, store, clock, result)
    latest = command(_latest, store, result)
    latest.add_argument("--count", type=int, default=1, help="readings per vehicle")
    latest.add_argument("--vehicle", type=int, help="only this vehicle")
    command(_report, store, clock, result).add_argument("name", choices=_REPORTS)
    sql = command(_sql, store, clock, result)
    sql.add_argument("statement")
    sql.add_argument("--explain", action="store_true", help="print the plan first")
    job = command(_job, data, result)
    job.add_argument("name", choices=all_jobs(), metavar="name")
    job.add_argument(
        "--root", help="where the job keeps its tables; by default a new folder"
    )
    job.add_argument(
        "--as-of", type=instant, help="the clock; by default that of the export"
    )
    command(_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command and print or write its result."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    result = args.action(args)
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
