"""Time series analytics over each instrument's best bid and ask."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS
from tickloom.functions.amounts import as_double, exact_difference, zero_amount
from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    seconds_between,
)
from tickloom.functions.columns import last_by, time_id_sort_key
from tickloom.operators.series import (
    Series,
    max_before,
    previous_value,
    total_before,
    with_next,
    with_previous,
)


def is_two_sided() -> Column:
    """Return whether a quote has a positive bid below its ask."""
    return (F.col("bid_price") > 0) & (F.col("bid_price") < F.col("ask_price"))


def spread_bps() -> Column:
    """Return the spread of a two-sided quote in basis points of its mid price."""
    spread = as_double(exact_difference("ask_price", "bid_price"))
    return 20_000 * spread / (as_double("ask_price") + as_double("bid_price"))


def mid_direction(earlier: Column, later: Column) -> Column:
    """Return the sign (1, -1 or 0) of the mid price change between two quote structs."""
    bid_increase = exact_difference(later["bid_price"], earlier["bid_price"])
    ask_decrease = exact_difference(earlier["ask_price"], later["ask_price"])
    return (bid_increase > ask_decrease).cast("int") - (
        bid_increase < ask_decrease
    ).cast("int")


def latest(
    quotes: DataFrame, tie_break: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each instrument's latest quote by event time and update id, with its ``keep`` columns.

    Duplicates are resolved by the smallest value of the integer ``tie_break`` column.
    """
    value_cols = [*BOOK.values, *keep]
    if not tie_break:
        return quotes.groupBy(*INSTRUMENT_KEYS).agg(*_last_quote_aggs(value_cols))
    return (
        quotes.groupBy(*INSTRUMENT_KEYS)
        .agg(
            last_by([*BOOK.order, F.bitwise_not(tie_break)], *value_cols).alias(
                "newest"
            )
        )
        .select(
            *INSTRUMENT_KEYS, *(f"newest.{name}" for name in (*BOOK.order, *value_cols))
        )
    )


def get_closing_quotes(
    quotes: DataFrame, width: timedelta, start_col: str
) -> DataFrame:
    """Return the last quote per instrument and period, with the period start in ``start_col``."""
    periods = quotes.groupBy(
        *INSTRUMENT_KEYS, floor_time("event_ts", width).alias(start_col)
    )
    return periods.agg(
        *_last_quote_aggs([name for name in BOOK.values if name in quotes.columns])
    )


def _last_quote_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the event time, update id and ``columns`` of a group's last quote."""
    return [
        F.max_by(name, time_id_sort_key(*BOOK.order)).alias(name)
        for name in (*BOOK.order, *columns)
    ]


def get_closes_per_second(quotes: DataFrame) -> DataFrame:
    """Return each second's closing quote, with the previous one's second and prices in ``before``."""
    bucketed_quotes = quotes.withColumn("second_start", floor_time("event_ts", SECOND))
    return with_previous(
        get_closing_quotes(quotes, SECOND, "second_start"),
        INSTRUMENT_KEYS,
        ["second_start"],
        columns=["second_start", "bid_price", "ask_price"],
        like=bucketed_quotes,
    )


def conflate(quotes: DataFrame) -> DataFrame:
    """Downsample to at most one quote per second, dropping quotes whose prices are unchanged."""
    prices = F.struct("bid_price", "ask_price")
    return (
        get_closes_per_second(quotes)
        .filter(prices != F.struct("before.bid_price", "before.ask_price"))
        .select(*INSTRUMENT_KEYS, "second_start", "update_id", *BOOK.values)
    )


def compute_hourly_spread(quotes: DataFrame, max_age: timedelta = MINUTE) -> DataFrame:
    """Compute hourly time-weighted spread and sizes, capping quote durations at ``max_age``."""
    start = F.unix_micros("event_ts")
    end = F.least(F.unix_micros("next.event_ts"), start + to_micros(max_age))
    hours = F.sequence(
        F.unix_micros(floor_time("event_ts", HOUR)), end - 1, F.lit(to_micros(HOUR))
    )
    duration = F.least(end, F.col("hour") + to_micros(HOUR)) - F.greatest(
        start, F.col("hour")
    )

    def time_weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("stood")) / F.sum("stood")

    return (
        with_next(quotes, INSTRUMENT_KEYS, BOOK.order, ["event_ts"])
        .filter(is_two_sided() & (end > start))
        .withColumn("hour", F.explode(hours))
        .withColumn("stood", duration)
        .groupBy(*INSTRUMENT_KEYS, F.timestamp_micros("hour").alias("hour_start"))
        .agg(
            (F.sum("stood") / to_micros(SECOND)).alias("quoted_seconds"),
            time_weighted_mean(spread_bps()).alias("spread_bps"),
            time_weighted_mean(as_double("bid_qty")).alias("mean_bid_qty"),
            time_weighted_mean(as_double("ask_qty")).alias("mean_ask_qty"),
        )
    )


def find_crossed_episodes(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive quotes whose bid is at or above their ask."""
    is_crossed = F.col("bid_price") >= F.col("ask_price")
    first_quote = F.min(F.struct(*BOOK.order))
    # A run and the quote that ends it have the same number of preceding uncrossed quotes.
    return (
        Series.balanced(quotes, INSTRUMENT_KEYS, BOOK.order)
        .scan(episode=total_before(~is_crossed), was_crossed=previous_value(is_crossed))
        .filter(is_crossed | F.col("was_crossed"))
        .groupBy(*INSTRUMENT_KEYS, "episode")
        .agg(
            first_quote["event_ts"].alias("start_ts"),
            first_quote["update_id"].alias("first_update_id"),
            F.max(F.when(~is_crossed, F.col("event_ts"))).alias("end_ts"),
            F.count_if(is_crossed).alias("quotes"),
            F.max(F.when(is_crossed, exact_difference("bid_price", "ask_price"))).alias(
                "max_overlap"
            ),
        )
        .drop("episode")
    )


def compute_flow_imbalance(quotes: DataFrame) -> DataFrame:
    """Compute order flow imbalance per minute: net size added at the bid minus that at the ask."""

    def net_flow(qty_col: str, same_or_better: Column, same_or_worse: Column) -> Column:
        added_qty = F.when(same_or_better, F.col(qty_col)).otherwise(zero_amount())
        removed_qty = F.when(same_or_worse, F.col(f"before.{qty_col}")).otherwise(
            zero_amount()
        )
        return exact_difference(F.sum(added_qty), F.sum(removed_qty))

    bid = F.col("bid_price")
    prev_bid = F.col("before.bid_price")
    ask = F.col("ask_price")
    prev_ask = F.col("before.ask_price")
    bid_flow = net_flow("bid_qty", bid >= prev_bid, bid <= prev_bid)
    ask_flow = net_flow("ask_qty", ask <= prev_ask, ask >= prev_ask)
    return (
        with_previous(quotes, INSTRUMENT_KEYS, BOOK.order, BOOK.values)
        .filter(F.col("before").isNotNull())
        .groupBy(
            *INSTRUMENT_KEYS, floor_time("event_ts", MINUTE).alias("bucket_minute")
        )
        .agg(
            F.count("*").alias("updates"),
            exact_difference(bid_flow, ask_flow).alias("imbalance"),
        )
    )


def measure_out_of_order_quotes(quotes: DataFrame) -> DataFrame:
    """Measure quote lateness against the latest event time already ingested, per vendor and hour."""
    # Break ingest time ties by event time so quotes in one batch are not late relative to each other.
    ingest_series = Series.balanced(quotes, ["vendor"], ["ingest_ts", *BOOK.order])
    lateness = F.greatest(seconds_between("event_ts", "front"), F.lit(0.0))
    return (
        ingest_series.scan(front=max_before("event_ts"))
        .groupBy("vendor", floor_time("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(lateness > 0).alias("behind_any"),
            F.count_if(lateness > 1).alias("behind_1s"),
            F.count_if(lateness > 120).alias("behind_2m"),
            F.max(lateness).alias("max_behind_seconds"),
        )
    )
