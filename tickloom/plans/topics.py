"""Topic log jobs: replay, tail, activity counts and audits."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, TRADE, Channel
from tickloom.functions.clock import utc
from tickloom.operators import constraints, log_reports, topics
from tickloom.sources.inputs import read_table, read_tables, stream_table
from tickloom.sources.tables import Database
from tickloom.streaming.consumers import KeyCounts, TopicTail, TopicTailSince
from tickloom.streaming.monitors import ActivityReports

DEFAULT_ATTACH_TIME = utc("2025-03-12 18:00")
DEFAULT_MONITOR_START = utc("2025-03-12 03:00")


def replay_trade_topic(
    spark: SparkSession, data_dir: str, topic: str = TRADE.topic
) -> DataFrame:
    """Return all trade topic records with partition, offset, timestamp, key and decoded value."""
    return topics.decode(
        topics.records(read_table(spark, data_dir, "topic_log"), topic), TRADE
    )


def replay_book_topic(
    spark: SparkSession, data_dir: str, topic: str = BOOK.topic
) -> DataFrame:
    """Return all quote topic records with partition, offset, timestamp, key and decoded value."""
    return topics.decode(
        topics.records(read_table(spark, data_dir, "topic_log"), topic), BOOK
    )


def trades_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the trade topic as table rows with exact amounts and a derived event timestamp."""
    return _read_topic_as_table_rows(spark, data_dir, TRADE)


def book_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the quote topic as table rows with exact amounts and a derived event timestamp."""
    return _read_topic_as_table_rows(spark, data_dir, BOOK)


def tail_book_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = BOOK.topic,
    since: datetime | None = DEFAULT_ATTACH_TIME,
) -> DataFrame:
    """Tail a topic from the ``since`` timestamp, or from the earliest offset if it is ``None``."""
    database = Database(spark, out_dir)
    if since is None:
        consumer = TopicTail(database, topic)
    else:
        read_history = partial(read_table, spark, data_dir, "topic_log")
        consumer = TopicTailSince(database, topic, since, read_history)
    consumer.drain(stream_table(spark, data_dir, "topic_log"))
    return consumer.delivered.read().drop("topic")


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic and symbol key over the entire log."""
    return log_reports.key_counts(read_table(spark, data_dir, "topic_log"))


def stream_symbol_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages per topic and symbol key, updating the output after each micro-batch."""
    job = KeyCounts(Database(spark, out_dir))
    job.drain(stream_table(spark, data_dir, "topic_log"))
    return job.counts.read().drop("last_batch")


def running_symbol_counts(
    spark: SparkSession, data_dir: str, topic: str = TRADE.topic, every: int = 50
) -> DataFrame:
    """Report cumulative counts per key at intervals of ``every`` messages in each partition."""
    return log_reports.compute_running_key_counts(
        read_table(spark, data_dir, "topic_log"), topic, every
    )


def stream_activity_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TRADE.topic,
    since: datetime | None = DEFAULT_MONITOR_START,
    every: int = 50,
) -> DataFrame:
    """Stream cumulative counts per key from ``since``, or from the earliest offset if ``None``."""
    job = ActivityReports(Database(spark, out_dir), topic, since, every)
    job.drain(stream_table(spark, data_dir, "topic_log"))
    return job.reports.read().drop("last_offset")


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for duplicates, offset gaps, out-of-order timestamps and key skew."""
    return log_reports.audit_partitions(read_table(spark, data_dir, "topic_log"))


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published trades against the trade table as matching, differing or missing."""
    return log_reports.reconcile_trades(
        *read_tables(spark, data_dir, "topic_log", TRADE.table)
    )


def _read_topic_as_table_rows(
    spark: SparkSession, data_dir: str, channel: Channel
) -> DataFrame:
    records_df = topics.records(read_table(spark, data_dir, "topic_log"), channel.topic)
    return (
        constraints.with_event_ts(topics.to_ticks(records_df, channel))
        .filter(F.col("reason").isNull())
        .select("partition_no", "record_offset", *channel.required, "event_ts")
    )
