"""Jobs that load and maintain a market store and report on its contents.

Each job imports the tables it needs from ``data_dir`` into the store at ``out_dir``, or into a
new store in the shared work directory. Jobs are idempotent when rerun on the same store.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, INSTRUMENT_KEYS, TRADE, Channel
from tickloom.functions.amounts import as_double
from tickloom.functions.clock import MINUTE, floor_time, utc, utc_date
from tickloom.functions.columns import time_id_sort_key
from tickloom.operators import bars, constraints, listings, quotes
from tickloom.session import materialize
from tickloom.sources.inputs import (
    read_frames,
    read_listings,
    read_table,
    read_tables,
    stream_frames,
    stream_records,
    stream_table,
)
from tickloom.store import loading, rollups, upkeep
from tickloom.store.market import DEFAULT_VENDOR, MarketStore
from tickloom.streaming.consumers import ArrivalLoader, TopicLoader, filter_new_records
from tickloom.streaming.ingest import IngestWorker
from tickloom.streaming.retention import load_and_expire

DEFAULT_SWEEP_TIME = utc("2025-03-10 06:30")
DEFAULT_RUN_TIME = utc("2025-03-12 00:00")
DEFAULT_REMOVAL_TIME = utc("2025-03-16 22:00")

_INPUT_TABLES = {
    "vendors": "feed_vendors",
    "symbols": "symbols",
    "trades": TRADE.table,
    "quotes": BOOK.table,
}


def create_market_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    default_vendor: str = DEFAULT_VENDOR,
    passes: int = 2,
) -> DataFrame:
    """Create the six tables, import the input ticks and return a daily summary of them.

    A second pass rechecks every key and inserts only the rows an interrupted first pass missed.
    """
    store = MarketStore(spark, out_dir)
    for _ in range(passes):
        store.create(default_vendor)
        _import_input_tables(store, data_dir, *_INPUT_TABLES)
    return (
        _union_trades_and_quotes(store.trades.read(), store.quotes.read())
        .groupBy("table_name", "event_date", *INSTRUMENT_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.sum("qty").alias("qty_sum"),
        )
    )


def vendor_seed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    default_vendor: str = DEFAULT_VENDOR,
) -> DataFrame:
    """Register the default vendor, listed vendors and those in stored ticks, without duplicates."""
    store = _open_store(spark, data_dir, out_dir, "vendors")
    store.register_vendor(default_vendor)
    ticks = _union_trades_and_quotes(
        *read_tables(spark, data_dir, TRADE.table, BOOK.table)
    )
    store.vendors.insert_absent(ticks.select("vendor").distinct())
    return store.vendors.read()


def load_symbol_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new symbols from the fetched exchange listings, leaving existing rows unchanged."""
    store = _open_store(spark, data_dir, out_dir, "symbols")
    store.symbols.insert_absent(
        listings.get_latest_symbol_metadata(read_listings(spark, data_dir))
    )
    existing = read_table(spark, data_dir, "symbols").select(
        "symbol", F.lit(False).alias("added")
    )
    return store.symbols.read().join(existing, "symbol", "left").fillna({"added": True})


def load_trade_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending trades, enforcing all table constraints, and return each row's outcome."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "trades")
    return _load_batch(store, data_dir, TRADE)


def load_quote_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending quotes, enforcing all table constraints, and return each row's outcome."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "quotes")
    return _load_batch(store, data_dir, BOOK)


def retry_orphan_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover trades for newly listed symbols and return each orphan's retry outcome.

    Loads the pending trades, registers the symbols from the fetched listings, then retries the
    trades quarantined for an unregistered vendor or symbol.
    """
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "trades")
    _load_batch(store, data_dir, TRADE)
    store.symbols.insert_absent(
        listings.get_latest_symbol_metadata(read_listings(spark, data_dir))
    )
    return _build_outcome_report(loading.retry_orphans(store, TRADE))


def load_trade_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the trade topic into the raw trade table and return it with new rows flagged."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "trades")
    return _load_topic(store, data_dir, TRADE)


def load_book_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the quote topic into the raw quote table and return it with new rows flagged."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "quotes")
    return _load_topic(store, data_dir, BOOK)


def frames_to_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate and store landed trade frames, then backfill their one-minute bars."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols")
    outcomes = loading.load_frames(store, read_frames(spark, data_dir), TRADE)
    rollups.refresh_bars(store, loading.accepted(outcomes))
    return store.minute_bars.read()


def frames_to_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill quotes and the snapshot from book frames, defaulting event time to receive time."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols")
    frames = read_frames(spark, data_dir)
    accepted_quotes = loading.accepted(
        loading.load_frames(store, frames, BOOK, assume_time=True)
    )
    latest_quotes = materialize(quotes.latest(accepted_quotes, keep=["time_assumed"]))
    rollups.merge_latest(store.latest_quotes, latest_quotes)
    return (
        store.latest_quotes.read()
        .join(latest_quotes.select(*BOOK.key, "time_assumed"), list(BOOK.key), "left")
        .drop("ingest_ts")
    )


def build_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate stored trades into one-minute bars and upsert them into the bar table."""
    table = MarketStore(spark, out_dir).minute_bars
    table.upsert(bars.minute_bars(read_table(spark, data_dir, TRADE.table)))
    return table.read()


def build_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate the snapshot table with the latest best bid and ask per vendor and symbol."""
    snapshot = MarketStore(spark, out_dir).latest_quotes
    rollups.merge_latest(snapshot, read_table(spark, data_dir, BOOK.table))
    return snapshot.read().drop("update_id", "ingest_ts")


def merge_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid pending quotes into the snapshot; an older quote never replaces a newer one."""
    snapshot = MarketStore(spark, out_dir).latest_quotes
    stored_quotes, arrivals, vendors, symbols = read_tables(
        spark, data_dir, BOOK.table, BOOK.arrivals, "feed_vendors", "symbols"
    )
    rollups.merge_latest(snapshot, stored_quotes)
    valid_quotes = constraints.filter_registered(
        constraints.filter_well_formed(arrivals, BOOK), vendors, symbols
    )
    changes = rollups.merge_latest(snapshot, valid_quotes, tie_break="arrival_id")
    return rollups.with_change_status(snapshot, changes).drop("ingest_ts")


def refresh_minute_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load pending trades and recompute only the affected bars within the raw retention period."""
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols", "trades")
    stored_trades, arrivals = read_tables(spark, data_dir, TRADE.table, TRADE.arrivals)
    _, outcomes = store.run_together(
        lambda: store.minute_bars.insert_absent(bars.minute_bars(stored_trades)),
        lambda: loading.load_arrivals(store, arrivals, TRADE),
    )
    cutoff = upkeep.retention_cutoff(as_of)
    changes = rollups.refresh_bars(store, loading.accepted(outcomes), not_before=cutoff)
    return rollups.with_change_status(store.minute_bars, changes)


def expire_raw_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_SWEEP_TIME,
    retention_hours: int = upkeep.RETENTION_HOURS,
) -> DataFrame:
    """Delete expired ticks and return daily counts of retained and deleted rows."""
    store = _open_store(spark, data_dir, out_dir, "trades", "quotes")
    group_keys = ["table_name", "vendor", "event_date"]

    def count_stored_ticks() -> DataFrame:
        ticks = _union_trades_and_quotes(store.trades.read(), store.quotes.read())
        return ticks.groupBy(*group_keys).agg(
            F.count("*").alias("kept_rows"), F.min("event_ts").alias("oldest_kept_ts")
        )

    counts_before = materialize(
        count_stored_ticks().select(
            *group_keys, F.col("kept_rows").alias("rows_before")
        )
    )
    upkeep.delete_expired_ticks(store, as_of, retention_hours)
    removed_count = (F.col("rows_before") - F.col("kept_rows")).alias("removed_rows")
    return (
        counts_before.join(count_stored_ticks(), group_keys, "left")
        .fillna({"kept_rows": 0})
        .select(*group_keys, "kept_rows", removed_count, "oldest_kept_ts")
    )


def maintain_market_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run one maintenance cycle (load, roll up, expire) and return a per-instrument summary."""
    store = _open_store(spark, data_dir, out_dir, *_INPUT_TABLES)
    new_trades, new_quotes = read_tables(spark, data_dir, TRADE.arrivals, BOOK.arrivals)
    upkeep.maintain(store, as_of, waiting_trades=new_trades, waiting_quotes=new_quotes)
    return upkeep.summarize_instruments(store)


def expire_while_loading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: datetime = DEFAULT_RUN_TIME,
    retention_hours: int = upkeep.RETENTION_HOURS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream in ticks with hourly retention sweeps and compaction, and return the stored ticks."""
    store = _open_store(spark, data_dir, out_dir, *_INPUT_TABLES)
    streams = {
        ArrivalLoader(store, channel): stream_table(
            spark, data_dir, channel.arrivals, files_per_batch
        )
        for channel in CHANNELS
    }
    load_and_expire(store, streams, until, retention_hours)
    ticks = _union_stored_ticks(
        store, "channel", {channel.name: channel.name for channel in CHANNELS}
    )
    return ticks.withColumn("added", F.col("origin").isNotNull()).drop("origin")


def stream_feed_to_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trade_topic: str = "desk.trades",
    book_topic: str = "desk.quotes",
    from_beginning: bool = True,
) -> DataFrame:
    """Run the streaming pipeline from frames to bars and snapshot; return per-minute tick stats.

    The loaders read the topics from the earliest offset. If ``from_beginning`` is false, they
    skip records that were already in the store's topic log when they first subscribed.
    """
    store = _open_store(spark, data_dir, out_dir, "vendors", "symbols")
    topics = {TRADE.name: trade_topic, BOOK.name: book_topic}
    worker = IngestWorker(store, topics, keep_failed=True)
    record_stream = stream_table(spark, store.location, "topic_log")
    if not from_beginning:
        record_stream = filter_new_records(
            store, "loaders", record_stream, worker.topic_log.read()
        )
    worker.drain(stream_frames(spark, data_dir))
    loaders = (
        TopicLoader(store, channel, topics[channel.name], roll_up=True)
        for channel in CHANNELS
    )
    store.run_together(*(partial(loader.drain, record_stream) for loader in loaders))
    return (
        _union_stored_ticks(store, "topic", topics)
        .groupBy(
            "topic",
            *INSTRUMENT_KEYS,
            floor_time("event_ts", MINUTE).alias("bucket_minute")
        )
        .agg(
            F.count("*").alias("ticks"),
            F.sum(as_double("qty")).alias("qty_sum"),
            as_double(F.max_by("price", time_id_sort_key("event_ts", "tick_id"))).alias(
                "last_price"
            ),
        )
    )


def remove_unused_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vendors: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    as_of: datetime = DEFAULT_REMOVAL_TIME,
) -> DataFrame:
    """Expire old ticks, delete unreferenced vendors and symbols, and return the outcome for each.

    Only the given ``vendors`` and ``symbols`` are considered, or all of them if neither is given.
    """
    store = MarketStore(spark, out_dir)
    # A past retention sweep means the import already ran; repeating it would restore deleted names.
    if store.sweeps.latest() is None:
        _import_input_tables(store, data_dir, *_INPUT_TABLES)
    upkeep.maintain(store, as_of)
    candidates = [store.vendors.read(), store.symbols.read()]
    if vendors is not None or symbols is not None:
        candidates = [
            df.filter(F.col(key_col).isin(list(names or ())))
            for df, key_col, names in zip(
                candidates, INSTRUMENT_KEYS, (vendors, symbols)
            )
        ]
    return upkeep.delete_unreferenced_names(store, *candidates)


def _union_stored_ticks(
    store: MarketStore, label_col: str, labels: Mapping[str, str]
) -> DataFrame:
    """Union stored trades and quotes, labelled by channel; quotes use their bid price and size."""
    trades_df, quotes_df = (
        store.ticks(channel)
        .read()
        .select(
            F.lit(labels[channel.name]),
            *channel.key,
            *list(channel.amounts)[:2],
            "origin"
        )
        for channel in CHANNELS
    )
    columns = (
        label_col,
        *INSTRUMENT_KEYS,
        "event_ts",
        "tick_id",
        "price",
        "qty",
        "origin",
    )
    return trades_df.union(quotes_df).toDF(*columns)


def _open_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: str
) -> MarketStore:
    store = MarketStore(spark, out_dir)
    _import_input_tables(store, data_dir, *tables)
    return store


def _import_input_tables(store: MarketStore, data_dir: str, *tables: str) -> None:
    store.import_tables(
        **{
            name: read_table(store.spark, data_dir, _INPUT_TABLES[name])
            for name in tables
        }
    )


def _load_batch(store: MarketStore, data_dir: str, channel: Channel) -> DataFrame:
    arrivals = read_table(store.spark, data_dir, channel.arrivals)
    return _build_outcome_report(loading.load_arrivals(store, arrivals, channel))


def _build_outcome_report(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        F.col("origin.position").alias("arrival_id"),
        "event_ts",
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
    )


def _load_topic(store: MarketStore, data_dir: str, channel: Channel) -> DataFrame:
    TopicLoader(store, channel).drain(stream_records(store.spark, data_dir))
    is_added = F.col("origin.source").eqNullSafe(channel.topic).alias("added")
    return store.ticks(channel).read().select(*channel.key, *channel.values, is_added)


def _union_trades_and_quotes(trades_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Union trades and quotes into a common schema, using the bid size as a quote's ``qty``."""
    common_cols = [
        *INSTRUMENT_KEYS,
        "event_ts",
        utc_date("event_ts").alias("event_date"),
    ]
    return trades_df.select(
        F.lit(TRADE.table).alias("table_name"), *common_cols, "qty"
    ).union(quotes_df.select(F.lit(BOOK.table), *common_cols, "bid_qty"))
