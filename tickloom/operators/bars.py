"""OHLCV bars: time bars, rollups, gap filling and volume bars."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import (
    as_double,
    exact_difference,
    count_whole_shares,
    zero_amount,
)
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    period_index,
    shift_time,
)
from tickloom.functions.columns import time_id_sort_key
from tickloom.operators.series import Series, amount_before, next_row, series_total

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def first_price() -> Column:
    """Return an aggregate expression for the price of the first trade."""
    return F.min_by("price", time_id_sort_key(*TRADE.order))


def last_price() -> Column:
    """Return an aggregate expression for the price of the last trade."""
    return F.max_by("price", time_id_sort_key(*TRADE.order))


def ohlcv_aggs() -> list[Column]:
    """Return the aggregate expressions that build an OHLCV bar from a group of trades."""
    return [
        first_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_price().alias("close_price"),
        F.sum("qty").alias("volume"),
    ]


def build_time_bars(trades: DataFrame, width: timedelta, bucket_col: str) -> DataFrame:
    """Build one bar per instrument and period with trades; ``bucket_col`` holds its start time."""
    period = floor_time("event_ts", width).alias(bucket_col)
    return trades.groupBy(*INSTRUMENT_KEYS, period).agg(
        *ohlcv_aggs(), F.count("*").alias("trades")
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute bars matching the bar table schema."""
    return build_time_bars(trades, MINUTE, "bucket_minute").drop("trades")


def get_close_prices(trades: DataFrame, width: timedelta, bucket_col: str) -> DataFrame:
    """Return the ``close_price`` of each time bar."""
    return build_time_bars(trades, width, bucket_col).select(
        *INSTRUMENT_KEYS, bucket_col, "close_price"
    )


def roll_up_bars(trades: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Roll up one-minute bars to each of ``widths``, in minutes, in a single pass."""
    minute_micros = F.unix_micros("bucket_minute")
    width_micros = F.col("bar_minutes").cast("bigint") * to_micros(MINUTE)
    bucket_start = F.timestamp_micros(
        minute_micros - F.pmod(minute_micros, width_micros)
    )
    return (
        build_time_bars(trades, MINUTE, "bucket_minute")
        .withColumn("bar_minutes", F.explode(F.lit(list(widths))))
        .groupBy("bar_minutes", *INSTRUMENT_KEYS, bucket_start.alias("bucket_start"))
        .agg(
            F.min_by("open_price", "bucket_minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "bucket_minute").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
            F.count("*").alias("traded_minutes"),
        )
    )


def forward_fill_bars(bars: DataFrame, longest_gap: int) -> DataFrame:
    """Forward-fill the close price across gaps of at most ``longest_gap`` minutes."""
    gap_minutes = (
        period_index("next.bucket_minute", MINUTE)
        - period_index("bucket_minute", MINUTE)
        - 1
    )
    offsets = F.sequence(
        F.lit(0), F.when(gap_minutes <= longest_gap, gap_minutes).otherwise(0)
    )
    is_filled = F.col("step") > 0
    bucket_start = F.timestamp_micros(
        F.unix_micros("bucket_minute") + F.col("step") * to_micros(MINUTE)
    )
    return (
        Series.by_period(bars, INSTRUMENT_KEYS, "bucket_minute", DAY)
        .scan(next=next_row("bucket_minute"))
        .withColumn("step", F.explode(offsets))
        .select(
            *INSTRUMENT_KEYS,
            bucket_start.alias("bucket_minute"),
            *(
                F.when(is_filled, F.col("close_price")).otherwise(F.col(c)).alias(c)
                for c in OHLC_COLUMNS
            ),
            F.when(is_filled, zero_amount()).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def compute_rolling_ticker(trades: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute ticker statistics over ``lookback`` as of the end of each hour with trades."""
    rolling_window = (
        Window.partitionBy(*INSTRUMENT_KEYS)
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-to_micros(lookback - HOUR), 0)
    )
    price_change = as_double(exact_difference("last_price", "open_price"))
    return (
        build_time_bars(trades.filter(F.col("price") > 0), HOUR, "hour_start")
        .select(
            *INSTRUMENT_KEYS,
            shift_time("hour_start", HOUR).alias("as_of_ts"),
            F.first("open_price").over(rolling_window).alias("open_price"),
            F.max("high_price").over(rolling_window).alias("high_price"),
            F.min("low_price").over(rolling_window).alias("low_price"),
            F.col("close_price").alias("last_price"),
            F.sum("volume").over(rolling_window).alias("volume"),
            F.sum("trades").over(rolling_window).alias("trades"),
        )
        .withColumn("change_percent", 100 * price_change / as_double("open_price"))
    )


def build_equal_volume_bars(trades: DataFrame, count: int) -> DataFrame:
    """Build ``count`` bars of roughly equal volume per instrument without splitting trades."""
    bar_no = count_whole_shares("earlier", "total", count) + 1
    buy_volume = F.sum(
        F.when(~F.col("is_buyer_maker"), F.col("qty")).otherwise(zero_amount())
    )
    return (
        Series.balanced(trades.filter(F.col("qty") > 0), INSTRUMENT_KEYS, TRADE.order)
        .scan(earlier=amount_before("qty"), total=series_total("qty"))
        .groupBy(*INSTRUMENT_KEYS, bar_no.alias("bar_no"))
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            *ohlcv_aggs(),
            (as_double(buy_volume) / as_double(F.sum("qty"))).alias("buy_share"),
        )
    )
