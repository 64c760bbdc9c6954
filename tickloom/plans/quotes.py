"""Reports on stored quotes and on combined trade and quote data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, INSTRUMENT_KEYS, TRADE
from tickloom.functions.clock import (
    MINUTE,
    SECOND,
    collect_timestamps,
    floor_datetime,
    utc,
)
from tickloom.operators import backtest, bars, quotes, tape
from tickloom.sources.inputs import read_table, read_tables
from tickloom.sources.schemas import QUOTE_AMOUNTS
from tickloom.sources.tables import Database, TableSpec
from tickloom.store.market import DEFAULT_VENDOR

DEFAULT_REPLAY_SYMBOL = "ZORVAUSDT"
DEFAULT_REPLAY_START = utc("2025-03-04 12:00")
DEFAULT_REPLAY_END = utc("2025-03-07 12:00")

QUOTE_ARCHIVE = TableSpec(
    "book_ticker_1s",
    f"vendor string, symbol string, second_start timestamp, update_id bigint, {QUOTE_AMOUNTS}",
    key=(*INSTRUMENT_KEYS, "second_start"),
    time="second_start",
    sort=("symbol", "second_start"),
)


def recent_quotes(
    spark: SparkSession, data_dir: str, count: int = 20, symbol: str | None = None
) -> DataFrame:
    """Return the latest stored quotes per symbol across vendors, optionally for one symbol."""
    return tape.get_latest_ticks(
        read_table(spark, data_dir, BOOK.table), BOOK, count, symbol
    )


def tick_range_replay(
    spark: SparkSession,
    data_dir: str,
    vendor: str = DEFAULT_VENDOR,
    symbol: str = DEFAULT_REPLAY_SYMBOL,
    start: datetime = DEFAULT_REPLAY_START,
    end: datetime = DEFAULT_REPLAY_END,
) -> DataFrame:
    """Merge one instrument's trades and quotes in a time range into a single ordered tape."""
    tables = (
        read_table(spark, data_dir, channel.table, (start, end)) for channel in CHANNELS
    )
    filtered_ticks = (
        tape.filter_time_range(ticks, vendor, symbol, start, end) for ticks in tables
    )
    return tape.interleave(*filtered_ticks).drop(*INSTRUMENT_KEYS)


def conflate_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive at most one quote per instrument per second, skipping unchanged prices.

    The archive preserves history beyond raw retention. Each run overwrites the time range
    covered by the raw quotes and leaves older rows unchanged.
    """
    archive = Database(spark, out_dir).table(QUOTE_ARCHIVE)
    raw_quotes = read_table(spark, data_dir, BOOK.table)
    (min_event_ts,) = collect_timestamps(raw_quotes, F.min("event_ts"))
    if min_event_ts:
        archive.replace_from(
            floor_datetime(min_event_ts, SECOND), quotes.conflate(raw_quotes)
        )
    return archive.read()


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly average spread and displayed size, weighted by quote duration."""
    return quotes.compute_hourly_spread(read_table(spark, data_dir, BOOK.table))


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a vendor's book was locked or crossed, which CHECK constraints allow."""
    return quotes.find_crossed_episodes(read_table(spark, data_dir, BOOK.table))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute order flow imbalance (net buying pressure) from top-of-book changes."""
    return quotes.compute_flow_imbalance(read_table(spark, data_dir, BOOK.table))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stored trade to the prevailing best bid and ask."""
    return tape.quoted_trades(*read_tables(spark, data_dir, TRADE.table, BOOK.table))


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute takers' effective spread and price impact relative to the mid price."""
    return tape.compute_taker_costs(
        *read_tables(spark, data_dir, TRADE.table, BOOK.table)
    )


def backtest_bar_crossover(
    spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Simulate moving-average crossover round trips on minute closes, filled at stored quotes."""
    trades, book = read_tables(spark, data_dir, TRADE.table, BOOK.table)
    signals = backtest.compute_crossover_signals(
        bars.get_close_prices(trades, MINUTE, "bucket_minute"), fast, slow
    )
    return backtest.simulate_round_trips(signals, book)
