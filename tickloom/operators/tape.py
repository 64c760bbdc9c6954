"""Queries over trades and quotes: tick lookups, as-of quote joins and transaction costs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS, TRADE, Channel
from tickloom.functions.amounts import as_double
from tickloom.functions.clock import to_micros, micros_between, shift_time, utc_date
from tickloom.functions.columns import weighted_mean
from tickloom.operators.asof import Timeline, asof_join
from tickloom.operators.series import Series, rows_before
from tickloom.operators.trades import filter_executed


def get_latest_ticks(
    ticks: DataFrame, channel: Channel, count: int, symbol: str | None = None
) -> DataFrame:
    """Return the latest ``count`` ticks per symbol across vendors, optionally for one ``symbol``.

    Spark also applies the limit in each scan task, so even a hot symbol shuffles few rows.
    """
    if symbol is not None:
        ticks = ticks.filter(F.col("symbol") == symbol)
    recency_window = Window.partitionBy("symbol").orderBy(
        *map(F.desc, channel.order), "vendor"
    )
    return ticks.select(
        "symbol",
        F.row_number().over(recency_window).alias("recency"),
        "vendor",
        *channel.order,
        *channel.values,
    ).filter(F.col("recency") <= count)


def filter_time_range(
    ticks: DataFrame, vendor: str, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one instrument's ticks from ``start`` (inclusive) to ``end`` (exclusive)."""
    matches_instrument = (F.col("vendor") == vendor) & (F.col("symbol") == symbol)
    return ticks.filter(
        matches_instrument & (F.col("event_ts") >= start) & (F.col("event_ts") < end)
    )


def interleave(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge trades and quotes into one numbered tape per instrument; quotes sort first on ties."""
    trade_rows, quote_rows = (
        ticks.select(
            *INSTRUMENT_KEYS,
            F.lit(channel.name).alias("channel"),
            F.lit(channel is TRADE).alias("is_trade"),
            "event_ts",
            F.col(channel.id_column).alias("tick_id"),
            *channel.values,
        )
        for ticks, channel in ((trades, TRADE), (quotes, BOOK))
    )
    tape = trade_rows.unionByName(quote_rows, allowMissingColumns=True)
    return (
        Series.balanced(tape, INSTRUMENT_KEYS, ["event_ts", "is_trade", "tick_id"])
        .scan(index=rows_before())
        .select((F.col("index") + 1).alias("tick_no"), *tape.columns)
        .drop("is_trade")
    )


def build_quote_timeline(quotes: DataFrame, tie_break: str | None = None) -> Timeline:
    """Build a quote timeline for an as-of join.

    Among duplicate quotes, the one with the smallest integer ``tie_break`` is used.
    """
    quote = F.struct(*BOOK.order, "bid_price", "ask_price")
    tie_breakers = ["update_id", *([F.bitwise_not(tie_break)] if tie_break else [])]
    return Timeline(quotes, "event_ts", quote, tie_breakers)


def with_asof_quote(
    trades: DataFrame, quotes: DataFrame, row_id: str = "trade_id"
) -> DataFrame:
    """Add ``quote``: the time, id and prices of the last quote at or before each trade."""
    return asof_join(
        trades,
        INSTRUMENT_KEYS,
        "event_ts",
        [row_id],
        quote=build_quote_timeline(quotes),
    )


def quoted_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each trade to its prevailing quote and flag prices outside the bid-ask spread."""
    within_spread = F.col("price").between(
        F.col("quote.bid_price"), F.col("quote.ask_price")
    )
    return with_asof_quote(trades.select(*TRADE.key, "price"), quotes).select(
        *TRADE.key,
        "price",
        F.col("quote.event_ts").alias("quote_ts"),
        "quote.update_id",
        "quote.bid_price",
        "quote.ask_price",
        (~within_spread).alias("outside_quote"),
    )


def compute_taker_costs(
    trades: DataFrame,
    quotes: DataFrame,
    horizon: timedelta = timedelta(seconds=30),
    max_age: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Compute the effective spread and the price impact after ``horizon`` per instrument and day."""
    valid_quotes = quotes.filter((F.col("bid_price") > 0) & (F.col("ask_price") > 0))
    trade_sign = F.when(F.col("is_buyer_maker"), -1).otherwise(1)

    def weighted_cost_bps(price: Column) -> Column:
        return weighted_mean(
            20_000 * trade_sign * (price - F.col("then")) / F.col("then"), "qty"
        )

    # Explode each trade into two lookups so the much larger quote table is read and shuffled once.
    lookup_times = F.posexplode(F.array("event_ts", shift_time("event_ts", horizon)))
    lookups = filter_executed(trades).select(
        *TRADE.key, *TRADE.values, lookup_times.alias("turn", "asked_ts")
    )
    mid = (as_double("quote.bid_price") + as_double("quote.ask_price")) / 2
    mid_at_trade, mid_at_horizon = (
        F.max(F.when(F.col("turn") == index, mid)) for index in (0, 1)
    )
    return (
        asof_join(
            lookups,
            INSTRUMENT_KEYS,
            "asked_ts",
            ["trade_id"],
            quote=build_quote_timeline(valid_quotes),
        )
        .filter(micros_between("quote.event_ts", "asked_ts") <= to_micros(max_age))
        .groupBy(*TRADE.key, *TRADE.values)
        .agg(mid_at_trade.alias("then"), mid_at_horizon.alias("later"))
        .dropna(subset=["then", "later"])
        .groupBy(*INSTRUMENT_KEYS, utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("trades"),
            weighted_cost_bps(as_double("price")).alias("effective_bps"),
            weighted_cost_bps(F.col("later")).alias("impact_bps"),
        )
    )
