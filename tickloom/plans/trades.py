"""Reports on stored trades: bars, order flow, volatility and trends."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tickloom.channels import TRADE
from tickloom.functions.clock import MINUTE
from tickloom.operators import bars, price_moves, tape, trades, trends
from tickloom.sources.inputs import read_table


def recent_trades(
    spark: SparkSession, data_dir: str, count: int = 20, symbol: str | None = None
) -> DataFrame:
    """The newest stored trades of every symbol, or of one, across vendors."""
    return tape.get_latest_ticks(_stored(spark, data_dir), TRADE, count, symbol)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLCV bars without writing a table."""
    return bars.minute_bars(_stored(spark, data_dir))


def bar_rollups(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Compute exact rollups of the one-minute bars (five-minute, hourly and daily by default)."""
    return bars.roll_up_bars(_stored(spark, data_dir), widths)


def gap_filled_minute_bars(
    spark: SparkSession, data_dir: str, longest_gap: int = 15
) -> DataFrame:
    """Return one-minute bars, forward-filling the last close across short gaps."""
    return bars.forward_fill_bars(minute_bars(spark, data_dir), longest_gap)


def volume_bars(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Build bars of approximately equal volume, each with its share of taker buy volume."""
    return bars.build_equal_volume_bars(_stored(spark, data_dir), count)


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the exchange's rolling 24-hour ticker at the end of each hour with trades."""
    return bars.compute_rolling_ticker(_stored(spark, data_dir))


def bar_trend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs and the 14-period RSI of one-minute close prices."""
    closes_df = bars.get_close_prices(_stored(spark, data_dir), MINUTE, "bucket_minute")
    return trends.with_trend_indicators(closes_df, ema_spans=(12, 26), rsi_span=14)


def hourly_vwap_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly VWAP with buyer- and seller-initiated volume."""
    return trades.compute_hourly_flow(_stored(spark, data_dir))


def taker_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect taker orders with multiple fills and count the price levels they crossed."""
    return trades.sweeps(_stored(spark, data_dir))


def realized_volatility(
    spark: SparkSession, data_dir: str, sampling_minutes: int = 5
) -> DataFrame:
    """Compute daily realized volatility from close prices sampled every ``sampling_minutes``."""
    return trades.compute_daily_volatility(
        _stored(spark, data_dir), sampling_minutes * MINUTE
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery timestamp."""
    return trades.compute_max_drawdown(_stored(spark, data_dir))


def price_move_events(
    spark: SparkSession, data_dir: str, basis_points: int = 50
) -> DataFrame:
    """Return trades where the price has moved by ``basis_points`` since the previous move event."""
    return price_moves.detect_move_events(
        _stored(spark, data_dir), Fraction(basis_points, 10_000)
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's one-minute price impact per unit of net taker buy volume."""
    return trades.estimate_price_impact(_stored(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE.table)
