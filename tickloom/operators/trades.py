"""Per-instrument metrics for trading activity and price behaviour."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import (
    as_double,
    exact_difference,
    to_pico_units,
    zero_amount,
)
from tickloom.functions.clock import HOUR, MINUTE, floor_time, utc_date
from tickloom.functions.columns import first_by
from tickloom.operators import bars
from tickloom.operators.lookup import join_lookup
from tickloom.operators.series import (
    Series,
    next_row,
    max_before,
    previous_value,
    rows_before,
)
from tickloom.session import materialize


def filter_priced(trades: DataFrame) -> DataFrame:
    """Return trades with a positive price, which is safe to use as a divisor."""
    return trades.filter(F.col("price") > 0)


def filter_executed(trades: DataFrame) -> DataFrame:
    """Return trades with a positive price and quantity."""
    return filter_priced(trades).filter(F.col("qty") > 0)


def turnover() -> Column:
    """Sum price times quantity, using doubles so that very small prices do not round to zero."""
    return F.sum(as_double("price") * as_double("qty"))


def taker_buy_volume() -> Column:
    """Sum the quantity of buyer-initiated trades."""
    return F.sum(F.when(F.col("is_buyer_maker"), zero_amount()).otherwise(F.col("qty")))


def taker_sell_volume() -> Column:
    """Sum the quantity of seller-initiated trades."""
    return F.sum(F.when(F.col("is_buyer_maker"), F.col("qty")).otherwise(zero_amount()))


def log_return(start_price: Column, end_price: Column) -> Column:
    """Return the natural logarithm of ``end_price / start_price``."""
    return F.log(as_double(end_price) / as_double(start_price))


def compute_hourly_flow(trades: DataFrame) -> DataFrame:
    """Compute hourly VWAP, taker buy and sell volume, and cumulative volume delta."""
    cumulative_window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("hour_start")
    volume_delta = exact_difference("buy_volume", "sell_volume")
    return (
        filter_executed(trades)
        .groupBy(*INSTRUMENT_KEYS, floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trades"),
            turnover().alias("turnover"),
            (turnover() / F.sum(as_double("qty"))).alias("vwap"),
            taker_buy_volume().alias("buy_volume"),
            taker_sell_volume().alias("sell_volume"),
        )
        .withColumn("cumulative_delta", F.sum(volume_delta).over(cumulative_window))
    )


def sweeps(trades: DataFrame) -> DataFrame:
    """Find aggressive orders with multiple fills: consecutive ids with the same timestamp and side."""
    fill_columns = ("event_ts", "is_buyer_maker", "trade_id")
    current_fill = F.struct(*fill_columns)

    def are_consecutive(first: Column, second: Column) -> Column:
        return (
            first.withField("trade_id", F.try_add(first["trade_id"], F.lit(1)))
            == second
        )

    # Gaps and islands: the id minus the row index is constant within a run of consecutive ids.
    run_id = (F.col("trade_id").cast("decimal(20,0)") - F.col("index")).alias("run")
    group_keys = [*INSTRUMENT_KEYS, "event_ts", "is_buyer_maker"]
    return (
        Series.balanced(trades, INSTRUMENT_KEYS, fill_columns)
        .scan(
            index=rows_before(),
            before=previous_value(current_fill),
            after=next_row(*fill_columns),
        )
        .filter(
            are_consecutive(F.col("before"), current_fill)
            | are_consecutive(current_fill, F.col("after"))
        )
        .groupBy(*group_keys, run_id, "price")
        .agg(
            F.min("trade_id").alias("first"),
            F.max("trade_id").alias("last"),
            F.sum("qty").alias("qty"),
        )
        .groupBy(*group_keys, "run")
        .agg(
            F.min("first").alias("first_trade_id"),
            F.max("last").alias("last_trade_id"),
            F.min_by("price", "first").alias("first_price"),
            F.max_by("price", "last").alias("last_price"),
            F.sum("qty").alias("volume"),
            F.count("*").alias("price_levels"),
        )
        .select(
            *INSTRUMENT_KEYS,
            "event_ts",
            "first_trade_id",
            "last_trade_id",
            "is_buyer_maker",
            "first_price",
            "last_price",
            "volume",
            "price_levels",
        )
    )


def compute_daily_volatility(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Compute daily realised volatility from log returns of closes sampled every ``interval``."""
    daily_window = Window.partitionBy(*INSTRUMENT_KEYS, "event_date").orderBy(
        "span_start"
    )
    bar_return = F.col("move")
    return (
        bars.get_close_prices(filter_priced(trades), interval, "span_start")
        .withColumn("event_date", utc_date("span_start"))
        .withColumn(
            "move",
            log_return(F.lag("close_price").over(daily_window), F.col("close_price")),
        )
        .filter(bar_return.isNotNull())
        .groupBy(*INSTRUMENT_KEYS, "event_date")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(bar_return * bar_return)).alias("volatility"),
            F.max(F.abs(bar_return)).alias("largest_move"),
        )
    )


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown and the time it recovered to the prior peak."""
    priced_trades = filter_priced(trades)
    # The running peak never decreases, so breaking ties by lower peak picks the earliest drawdown.
    drawdown_order = [-F.col("drawdown"), "peak_price"]
    max_drawdowns = materialize(
        Series.balanced(priced_trades, INSTRUMENT_KEYS, TRADE.order)
        .scan(highest=max_before("price"))
        .groupBy(*INSTRUMENT_KEYS, F.greatest("highest", "price").alias("peak_price"))
        .agg(
            F.min("event_ts").alias("peak_ts"),
            first_by(["price", *TRADE.order]).alias("trough"),
        )
        .filter(F.col("trough.price") < F.col("peak_price"))
        .withColumn("drawdown", _drawdown(F.col("peak_price"), F.col("trough.price")))
        .groupBy(*INSTRUMENT_KEYS)
        .agg(first_by(drawdown_order, "drawdown", "peak_ts", "trough").alias("it"))
        .select(
            *INSTRUMENT_KEYS, "it.drawdown", "it.peak_ts", "it.peak_price", "it.trough"
        )
    )
    is_after_trough = F.struct(*TRADE.order) > F.struct(
        *(f"trough.{name}" for name in TRADE.order)
    )
    recoveries = (
        join_lookup(priced_trades, max_drawdowns, INSTRUMENT_KEYS)
        .filter((F.col("price") >= F.col("peak_price")) & is_after_trough)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(F.min("event_ts").alias("recovered_ts"))
    )
    return max_drawdowns.join(recoveries, list(INSTRUMENT_KEYS), "left").select(
        *INSTRUMENT_KEYS,
        "drawdown",
        "peak_ts",
        "peak_price",
        F.col("trough.event_ts").alias("trough_ts"),
        F.col("trough.price").alias("trough_price"),
        "recovered_ts",
    )


def _drawdown(peak: Column, price: Column) -> Column:
    """Return the relative drawdown, using decimal division where possible so equal ratios tie."""
    decline = exact_difference(peak, price)
    decimal_ratio = as_double(to_pico_units(decline) / peak) / 1e12
    return F.when(decimal_ratio > 1e-5, decimal_ratio).otherwise(
        as_double(decline) / as_double(peak)
    )


def estimate_price_impact(trades: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Regress one-minute returns, in basis points, on net taker buy volume for each instrument."""
    x, y = as_double("net_buying"), F.col("move_bps")
    return (
        filter_priced(trades)
        .groupBy(*INSTRUMENT_KEYS, floor_time("event_ts", MINUTE))
        .agg(
            F.count("*").alias("trades"),
            exact_difference(taker_buy_volume(), taker_sell_volume()).alias(
                "net_buying"
            ),
            (10_000 * log_return(bars.first_price(), bars.last_price())).alias(
                "move_bps"
            ),
        )
        .filter(F.col("trades") >= 2)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.try_divide(F.covar_pop(y, x) ** 2, F.var_pop(x) * F.var_pop(y)).alias(
                "r_squared"
            ),
            ((F.min("net_buying") < F.max("net_buying")) & (F.min(y) < F.max(y))).alias(
                "varies"
            ),
        )
        .filter(F.col("varies") & (F.col("observations") >= min_minutes))
        .drop("varies")
    )
