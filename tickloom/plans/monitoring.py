"""Monitoring jobs for ingest connections: counters, rates, wait times and outages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.channels import BOOK, TRADE
from tickloom.functions.clock import SECOND, utc
from tickloom.operators import feed_metrics, scrapes, subscriptions
from tickloom.sources.inputs import read_frames, read_table, read_tables

DEFAULT_HEALTH_SINCE = utc("2025-03-14 12:00")
DEFAULT_SILENT_SINCE = utc("2025-03-09 00:00")


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, published and failed frames and connection failures per vendor and shard."""
    drops = read_table(spark, data_dir, "feed_drops")
    return feed_metrics.compute_connection_counters(read_frames(spark, data_dir), drops)


def wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of frame wait times for each connection."""
    return feed_metrics.compute_wait_histogram(
        read_table(spark, data_dir, "feed_frames")
    )


def shard_rates(
    spark: SparkSession, data_dir: str, step_seconds: int = 15
) -> DataFrame:
    """Compute per-shard time series of receive/publish rates and cumulative connection failures."""
    drops = read_table(spark, data_dir, "feed_drops")
    return feed_metrics.compute_connection_rates(
        read_frames(spark, data_dir), drops, step_seconds * SECOND
    )


def feed_health(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_HEALTH_SINCE
) -> DataFrame:
    """Report whether each expected shard is receiving and publishing frames."""
    settings = read_table(spark, data_dir, "worker_settings")
    return feed_metrics.health(read_frames(spark, data_dir), settings, since)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages per shard, with their retries and time to recovery."""
    return feed_metrics.find_outages(
        *read_tables(spark, data_dir, "feed_drops", "feed_frames")
    )


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute rates from scraped counters, handling restarts and missed scrapes."""
    return scrapes.compute_counter_rates(read_table(spark, data_dir, "metric_samples"))


def scraped_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly p50 and p95 frame wait times from the scraped histogram buckets."""
    return scrapes.compute_wait_quantiles(read_table(spark, data_dir, "metric_samples"))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored ticks that match the current subscriptions."""
    ticks, settings = _read_ticks_and_settings(spark, data_dir)
    return (
        subscriptions.ShardMap(settings).keep_subscribed(ticks).select(*ticks.columns)
    )


def shard_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tick's key with its current shard assignment, if any."""
    ticks, settings = _read_ticks_and_settings(spark, data_dir)
    return subscriptions.ShardMap(settings).tag(ticks).select(*ticks.columns, "shard")


def shard_tick_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily tick count, active symbols and peak ticks per second for each current shard."""
    return subscriptions.compute_daily_shard_load(
        *_read_ticks_and_settings(spark, data_dir)
    )


def silent_symbols(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SILENT_SINCE
) -> DataFrame:
    """Find subscribed symbols with no recent ticks or none at all, such as unlisted pairs."""
    return subscriptions.find_silent_subscriptions(
        *_read_ticks_and_settings(spark, data_dir), since
    )


def _read_ticks_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ticks = subscriptions.union_tick_keys(
        *read_tables(spark, data_dir, TRADE.table, BOOK.table)
    )
    return ticks, read_table(spark, data_dir, "worker_settings")
