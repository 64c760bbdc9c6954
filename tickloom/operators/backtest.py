"""Backtest a long-only strategy with signals from bars and fills from subsequent quotes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.amounts import as_double, exact_difference
from tickloom.functions.clock import DAY, MINUTE, floor_time, shift_time
from tickloom.functions.columns import time_id_sort_key
from tickloom.operators.asof import Timeline, asof_join
from tickloom.operators.series import Series, next_row
from tickloom.session import materialize

_SIDES = ("bid", "ask")


def compute_crossover_signals(closes: DataFrame, fast: int, slow: int) -> DataFrame:
    """Return entry (``buys``) and exit signals, with ``signal_ts`` set to the end of the bar.

    The strategy is long while the ``fast`` moving average of one-minute closes exceeds the ``slow``
    one, and flat until ``slow`` bars are available. The averages are compared exactly.
    """
    if not 0 < fast < slow:
        raise ValueError("need 0 < fast < slow")
    integer_part = F.floor("close_price")
    fractional_part = F.pmod("close_price", F.lit(1)).cast("decimal(18,18)")

    def is_long(window: WindowSpec, lag: int) -> Column:
        def scaled_sma_diff(part: Column) -> Column:
            fast_sum, slow_sum = (
                F.sum(part).over(window.rowsBetween(1 - num_bars - lag, -lag))
                for num_bars in (fast, slow)
            )
            return fast_sum * slow - slow_sum * fast

        # Sum the integer and fractional parts separately to avoid rounding and overflow.
        is_warmed_up = F.lag("close_price", slow - 1 + lag).over(window).isNotNull()
        return is_warmed_up & (
            scaled_sma_diff(integer_part) > F.floor(-scaled_sma_diff(fractional_part))
        )

    return (
        Series.by_period(materialize(closes), INSTRUMENT_KEYS, "bucket_minute", DAY)
        .within_reach(
            slow,
            lambda window: {"buys": is_long(window, 0), "held": is_long(window, 1)},
        )
        .filter(F.col("buys") != F.col("held"))
        .select(
            *INSTRUMENT_KEYS,
            shift_time("bucket_minute", MINUTE).alias("signal_ts"),
            "buys",
        )
    )


def simulate_round_trips(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per buy signal with the next sell signal, both fill prices and the return.

    Signals are minute-aligned. Each fills at the first quote at or after it with a positive price
    and quantity on the required side, so only the first such quote per minute is needed.
    """

    def first_valid_price(side: str) -> Column:
        is_valid = (F.col(f"{side}_price") > 0) & (F.col(f"{side}_qty") > 0)
        sort_key = F.when(is_valid, time_id_sort_key("event_ts", "update_id"))
        return F.min_by(f"{side}_price", sort_key).alias(side)

    minute = floor_time("event_ts", MINUTE).alias("minute")
    opening_quotes = materialize(
        quotes.groupBy(*INSTRUMENT_KEYS, minute).agg(*map(first_valid_price, _SIDES))
    )
    # Negate timestamps so the as-of join finds the first price at or after each signal.
    timelines = {
        side: Timeline(opening_quotes, -F.unix_micros("minute"), side)
        for side in _SIDES
    }
    fills = asof_join(
        materialize(signals),
        INSTRUMENT_KEYS,
        -F.unix_micros("signal_ts"),
        (),
        **timelines,
    )
    pnl = as_double(exact_difference("exit.bid", "ask"))
    return (
        Series.by_period(materialize(fills), INSTRUMENT_KEYS, "signal_ts", DAY)
        .scan(exit=next_row("signal_ts", "bid"))
        .filter("buys")
        .select(
            *INSTRUMENT_KEYS,
            F.col("signal_ts").alias("entry_signal_ts"),
            F.col("exit.signal_ts").alias("exit_signal_ts"),
            F.col("ask").alias("entry_price"),
            F.col("exit.bid").alias("exit_price"),
            (pnl / as_double("ask")).alias("trade_return"),
        )
    )
