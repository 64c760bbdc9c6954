"""Streaming jobs that process all currently available input and then stop.

Rerunning a job with the same ``out_dir`` processes only files that arrived since the last run.
To run one continuously, use its class from ``tickloom.streaming`` or the ``stream`` command.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, TRADE
from tickloom.sources.inputs import read_table, stream_frames, stream_table
from tickloom.sources.tables import Database
from tickloom.streaming.ingest import IngestMetrics
from tickloom.streaming.monitors import WorkerMetrics
from tickloom.streaming.quotes import LatestQuotes, StaleQuoteAlerts
from tickloom.streaming.trades import (
    LiveMinuteBars,
    TradeQuoteMatch,
    TradingBursts,
    WatermarkedMinuteBars,
)


def stream_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one-minute bars from deduplicated incoming trades, separating out late trades."""
    job = LiveMinuteBars(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, TRADE.arrivals))
    job.finish()
    return job.bars.read()


def stream_ohlcv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one-minute bars from stored trades using stateful windows, correcting for late data."""
    job = WatermarkedMinuteBars(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, TRADE.table))
    job.finish(read_table(spark, data_dir, TRADE.table))
    return job.bars.read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a snapshot of each instrument's latest best bid and ask from incoming quotes."""
    job = LatestQuotes(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, BOOK.arrivals))
    return job.snapshot.read().drop("ingest_ts")


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count received, published and failed frames over five-minute sliding windows."""
    job = IngestMetrics(Database(spark, out_dir))
    job.drain(stream_frames(spark, data_dir))
    return job.spans.read().drop("last_batch")


def stream_worker_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each connection's counters and wait-time histogram in metrics scrape format."""
    job = WorkerMetrics(Database(spark, out_dir))
    job.drain(
        stream_frames(spark, data_dir), stream_table(spark, data_dir, "feed_drops")
    )
    readings = job.readings.read().drop("last_batch")
    return readings.withColumn("reading", F.col("reading").cast("double"))


def stream_trade_quote_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """As-of join each incoming trade to the prevailing quote, allowing either stream to lag."""
    job = TradeQuoteMatch(Database(spark, out_dir))
    job.drain(
        *(stream_table(spark, data_dir, channel.arrivals) for channel in CHANNELS)
    )
    job.finish()
    return job.matches.read()


def stream_stale_quote_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when an instrument has no quotes for over five minutes, and record when they resume."""
    job = StaleQuoteAlerts(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, BOOK.arrivals))
    return job.alerts.read().drop("until_ts")


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each instrument's trades into bursts separated by gaps of over 30 seconds."""
    job = TradingBursts(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, TRADE.arrivals))
    job.finish()
    return job.bursts.read()
