"""Subscriptions of each vendor's worker, and the sharding of symbols across connections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CONNECTION_KEYS, TRADE
from tickloom.functions.clock import SECOND, floor_time, utc_date
from tickloom.operators.lookup import LookupTable

# Defaults for missing or invalid settings, and the exchange's limit per connection.
DEFAULT_SYMBOL_LIST = "btcusdt"
DEFAULT_SHARD_SIZE = 100
MAX_SHARD_SIZE = 1024

_SUBSCRIPTION_KEY = ["vendor", "channel", "subscribed"]
_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def build_subscriptions(settings: DataFrame) -> DataFrame:
    """Return one row per vendor, enabled channel and lower-case ``subscribed`` symbol, with its shard.

    Shards are consecutive chunks of ``shard_size`` symbols in list order, numbered from 1.
    """
    shard_size = F.when(F.col("shard_size") >= 1, F.col("shard_size")).otherwise(
        DEFAULT_SHARD_SIZE
    )
    shard_no = F.floor(F.col("position") / shard_size) + 1
    enabled_channels = F.array_compact(
        F.array(F.lit(TRADE.name), F.when(F.col("book_enabled"), BOOK.name))
    )
    return (
        settings.select("*", F.posexplode(_symbols()).alias("position", "subscribed"))
        .withColumn("channel", F.explode(enabled_channels))
        .select(
            *_SUBSCRIPTION_KEY, F.concat_ws("-", "channel", shard_no).alias("shard")
        )
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """Report whether each vendor has at least one symbol and a valid shard size."""
    is_valid_size = F.coalesce("shard_size", F.lit(DEFAULT_SHARD_SIZE)).between(
        1, MAX_SHARD_SIZE
    )
    return (
        settings.select("vendor", F.size(_symbols()).alias("symbols"), "shard_size")
        .withColumns(
            {"symbols_ok": F.col("symbols") > 0, "shard_size_ok": is_valid_size}
        )
        .withColumn("passed", F.col("symbols_ok") & F.col("shard_size_ok"))
    )


class ShardMap:
    """Subscription-to-shard lookup built from a settings table, reusable across tick tables."""

    def __init__(self, settings: DataFrame):
        self._lookup = LookupTable(build_subscriptions(settings), _SUBSCRIPTION_KEY)

    def tag(self, ticks: DataFrame) -> DataFrame:
        """Add ``shard`` by joining on vendor, channel and symbol; null if not subscribed."""
        return self._lookup.join(
            ticks.withColumn("subscribed", F.lower("symbol")), "left"
        )

    def keep_subscribed(self, ticks: DataFrame) -> DataFrame:
        """Return only the rows that match a subscription, with their ``shard``."""
        return self.tag(ticks).filter(F.col("shard").isNotNull())


def union_tick_keys(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union the keys of stored trades and quotes, with ``channel`` identifying the source."""
    trade_keys, quote_keys = (
        ticks.select(
            "vendor",
            F.lit(channel.name).alias("channel"),
            "symbol",
            "event_ts",
            F.col(channel.id_column).alias("tick_id"),
        )
        for ticks, channel in ((trades, TRADE), (quotes, BOOK))
    )
    return trade_keys.unionByName(quote_keys)


def compute_daily_shard_load(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the tick count, active symbol count and peak ticks per second by shard and day."""
    group_keys = [*CONNECTION_KEYS, "event_date"]
    subscribed_ticks = (
        ShardMap(settings)
        .keep_subscribed(ticks)
        .withColumn("event_date", utc_date("event_ts"))
    )
    tick_counts = (
        subscribed_ticks.groupBy(*group_keys, floor_time("event_ts", SECOND))
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("ticks"), F.max("count").alias("peak_per_second"))
    )
    symbol_counts = subscribed_ticks.groupBy(*group_keys).agg(
        F.count_distinct("subscribed").alias("active_symbols")
    )
    return tick_counts.join(symbol_counts, group_keys).select(
        *group_keys, "ticks", "active_symbols", "peak_per_second"
    )


def find_silent_subscriptions(
    ticks: DataFrame, settings: DataFrame, since: datetime
) -> DataFrame:
    """Return subscriptions with no tick at or after ``since``.

    Exchanges silently ignore subscriptions to pairs they do not list.
    """
    last_seen = (
        ticks.groupBy("vendor", "channel", "symbol")
        .agg(F.max("event_ts").alias("event_ts"))
        .groupBy("vendor", "channel", F.lower("symbol").alias("subscribed"))
        .agg(F.max("event_ts").alias("last_event_ts"))
    )
    return (
        build_subscriptions(settings)
        .join(last_seen, _SUBSCRIPTION_KEY, "left")
        .filter(F.col("last_event_ts").isNull() | (F.col("last_event_ts") < since))
        .select(
            "vendor", "channel", F.col("subscribed").alias("symbol"), "last_event_ts"
        )
    )


def _symbols() -> Column:
    symbols = F.split(
        F.lower(F.coalesce("symbol_list", F.lit(DEFAULT_SYMBOL_LIST))), ","
    )
    trimmed = F.transform(
        symbols, lambda symbol: F.regexp_replace(symbol, _TRIM_PATTERN, "")
    )
    return F.array_distinct(F.array_remove(trimmed, ""))
