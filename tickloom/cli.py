"""The command line: run a report, keep a stream going, or maintain a store."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans
from tickloom.channels import BOOK, CHANNELS, TRADE
from tickloom.functions.clock import utc
from tickloom.session import build_session
from tickloom.sources import captures, kafka
from tickloom.sources.inputs import read_table, stream_frames, stream_table
from tickloom.sources.tables import Database
from tickloom.store import loading, upkeep
from tickloom.store.market import MarketStore
from tickloom.streaming import consumers, ingest, monitors, quotes, trades
from tickloom.streaming.base import StreamJob, stop_between_batches
from tickloom.streaming.settling import SettlingJob

# Factories for streaming jobs that consume the topic log. Each takes a store and the CLI options.
TOPIC_JOBS: dict[str, Callable[[MarketStore, argparse.Namespace], StreamJob]] = {
    "load-trades": lambda db, opts: consumers.TopicLoader(
        db, TRADE, opts.trade_topic, opts.roll_up
    ),
    "load-quotes": lambda db, opts: consumers.TopicLoader(
        db, BOOK, opts.book_topic, opts.roll_up
    ),
    "tail-trades": lambda db, opts: consumers.TopicTail(db, opts.trade_topic),
    "tail-quotes": lambda db, opts: consumers.TopicTail(db, opts.book_topic),
    "symbol-counts": lambda db, _: consumers.KeyCounts(db),
    "activity-reports": lambda db, opts: monitors.ActivityReports(db, opts.trade_topic),
}
# The remaining streaming jobs and their source tables.
TABLE_JOBS: dict[str, tuple[type[StreamJob], Sequence[str]]] = {
    "ingest-metrics": (ingest.IngestMetrics, ["feed_frames"]),
    "worker-metrics": (monitors.WorkerMetrics, ["feed_frames", "feed_drops"]),
    "latest-quotes": (quotes.LatestQuotes, [BOOK.arrivals]),
    "stale-quotes": (quotes.StaleQuoteAlerts, [BOOK.arrivals]),
    "minute-bars": (trades.LiveMinuteBars, [TRADE.arrivals]),
    "trading-bursts": (trades.TradingBursts, [TRADE.arrivals]),
    "quoted-trades": (trades.TradeQuoteMatch, [TRADE.arrivals, BOOK.arrivals]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(available_jobs().items()):
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    return options.handler(spark or build_session(), options) or 0


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``tickloom.plans``, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in module_names
        if not module.endswith("_sql")
        for name, job in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if job.__module__ == module and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = available_jobs()[options.job]
    result_df = job(spark, options.data_dir, **_parse_job_arguments(job, options.set))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    settings_df = read_table(spark, options.data_dir, "worker_settings")
    if options.validate_only:
        return 0 if ingest.settings_pass(settings_df) else 1
    producer_options = dict(
        f"kafka.{setting}".split("=", 1) for setting in options.producer
    )
    worker = (ingest.CaptureWorker if options.captures else ingest.IngestWorker)(
        Database(spark, options.out_dir),
        {TRADE.name: options.trade_topic, BOOK.name: options.book_topic},
        settings_df,
        sink=(
            kafka.KafkaSink(options.kafka, producer_options) if options.kafka else None
        ),
        keep_failed=options.keep_failed,
    )
    if options.captures:
        stream_df = captures.stream_lines(
            spark, options.captures, options.files_per_batch
        )
    else:
        stream_df = stream_frames(spark, options.data_dir, options.files_per_batch)
    _run_until_stopped(worker, [stream_df], options.every)
    for row in worker.counts().orderBy("vendor", "shard").toLocalIterator():
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    return 0


def _read_topic_stream(store: MarketStore, options: argparse.Namespace) -> DataFrame:
    spark = store.spark
    if options.kafka:
        topics = f"{options.trade_topic},{options.book_topic}"
        return kafka.stream_topic(
            spark, options.kafka, topics, from_beginning=not options.new_only
        )
    stream_df = stream_table(
        spark, options.data_dir, "topic_log", options.files_per_batch
    )
    if not options.new_only:
        return stream_df
    log_df = read_table(spark, options.data_dir, "topic_log")
    return consumers.filter_new_records(
        store, options.job.replace("-", "_"), stream_df, log_df
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MarketStore(spark, options.out_dir)
    if options.job in TOPIC_JOBS:
        job = TOPIC_JOBS[options.job](store, options)
        streams = [_read_topic_stream(store, options)]
    else:
        job_class, input_tables = TABLE_JOBS[options.job]
        job = job_class(store)
        streams = [
            stream_table(spark, options.data_dir, name, options.files_per_batch)
            for name in input_tables
        ]
    if (options.seal_before or options.finish) and not isinstance(job, SettlingJob):
        raise SystemExit(
            f"{options.job} keeps no journal, so it has nothing to seal or finish"
        )
    _run_until_stopped(job, streams, options.every)
    if options.finish:
        job.finish()
    if options.seal_before:
        job.seal(options.seal_before)


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MarketStore(spark, options.store_dir)
    if options.retry_orphans:
        for channel in CHANNELS:
            loading.retry_orphans(store, channel)
    pending_ticks = {}
    if options.arrivals:
        pending_ticks["waiting_trades"] = read_table(
            spark, options.arrivals, TRADE.arrivals
        )
        pending_ticks["waiting_quotes"] = read_table(
            spark, options.arrivals, BOOK.arrivals
        )
    as_of = options.as_of or datetime.now(timezone.utc)
    upkeep.maintain(store, as_of, options.retention_hours, **pending_ticks)
    if options.compact:
        upkeep.compact(store)


def _run_until_stopped(
    job: StreamJob, streams: Sequence[DataFrame], every: timedelta | None
) -> None:
    """Process all available input or, if ``every`` is set, run until SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(sig, lambda *_: stop_requested.set()) for sig in stop_signals
    ]
    try:
        query = job.start(*streams, every=every)
        while not query.awaitTermination(0.5):
            if stop_requested.is_set():
                stop_between_batches(query)
    finally:
        for sig, handler in zip(stop_signals, previous_handlers):
            signal.signal(sig, handler)


def _parse_job_arguments(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` settings into keyword arguments using the job's type hints."""
    parsers = {
        str: str,
        int: int,
        float: float,
        bool: lambda text: text.lower() == "true",
        datetime: utc,
        Sequence[str]: lambda text: text.split(","),
        Sequence[int]: lambda text: [int(part) for part in text.split(",")],
    }
    hints = typing.get_type_hints(job)
    allowed_names = list(inspect.signature(job).parameters)[2:]
    arguments = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in allowed_names:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it takes {allowed_names}"
            )
        parse = next(
            parser
            for arg_type, parser in parsers.items()
            if hints[name] in (arg_type, arg_type | None)
        )
        arguments[name] = parse(text) if text else None
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' knows")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.set_defaults(handler=_run)
    run_parser.add_argument("job", choices=sorted(available_jobs()), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run_parser.add_argument("--output", help="a new folder for the result, as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="publish landed frames as the settings direct"
    )
    ingest_parser.set_defaults(handler=_ingest)
    ingest_parser.add_argument(
        "--captures", metavar="DIR", help="read raw JSON-lines captures instead"
    )
    ingest_parser.add_argument(
        "--keep-failed", action="store_true", help="store the frames that fail"
    )
    ingest_parser.add_argument(
        "--producer",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Kafka setting",
    )
    ingest_parser.add_argument(
        "--validate-only", action="store_true", help="exit 1 on bad settings"
    )

    stream_parser = subparsers.add_parser("stream", help="run a live job")
    stream_parser.set_defaults(handler=_stream)
    stream_parser.add_argument("job", choices=[*TOPIC_JOBS, *TABLE_JOBS])
    stream_parser.add_argument(
        "--new-only", action="store_true", help="skip what the log holds at first"
    )
    stream_parser.add_argument(
        "--roll-up", action="store_true", help="let a loader update the rollups"
    )
    stream_parser.add_argument(
        "--finish", action="store_true", help="then write what is still open"
    )
    stream_parser.add_argument(
        "--seal-before",
        type=utc,
        metavar="MOMENT",
        help="then make earlier results final and trim the journal",
    )

    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument("data_dir", help="the folder in which input files land")
        subparser.add_argument(
            "out_dir", help="the folder of the job's tables and checkpoint"
        )
        subparser.add_argument(
            "--every",
            type=lambda text: timedelta(seconds=float(text)),
            metavar="SECONDS",
            help="keep running at this interval instead of ending with the input",
        )
        subparser.add_argument("--trade-topic", default=TRADE.topic)
        subparser.add_argument("--book-topic", default=BOOK.topic)
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--kafka", metavar="BROKERS", help="use Kafka as the topic log"
        )

    maintain_parser = subparsers.add_parser(
        "maintain", help="update a store's rollups and expire old ticks"
    )
    maintain_parser.set_defaults(handler=_maintain)
    maintain_parser.add_argument("store_dir")
    maintain_parser.add_argument(
        "--arrivals", metavar="DATA_DIR", help="first load its waiting ticks"
    )
    maintain_parser.add_argument(
        "--as-of", type=utc, help="the time of the run; by default now"
    )
    maintain_parser.add_argument(
        "--retention-hours", type=int, default=upkeep.RETENTION_HOURS
    )
    maintain_parser.add_argument(
        "--compact", action="store_true", help="also merge small files"
    )
    maintain_parser.add_argument(
        "--retry-orphans",
        action="store_true",
        help="first reload ticks refused for their names",
    )
    return parser
