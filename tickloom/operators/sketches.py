"""Approximate quantiles and distinct counts using mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import BOOK, TRADE
from tickloom.functions.amounts import as_double
from tickloom.functions.clock import HOUR, floor_time, micros_between
from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

_QUOTE_KEY = ["vendor", "symbol", "event_time_ms", "update_id"]


def quantile_aggs(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> Sequence[Column]:
    """Return aggregates for the named quantiles, sharing one sketch with a bounded rank error."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), int(4 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_size_quantiles(trades: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trade size per symbol."""
    quantiles = {"p50_qty": 0.5, "p90_qty": 0.9, "p99_qty": 0.99}
    return trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        *quantile_aggs(as_double("qty"), quantiles, rank_error),
    )


def estimate_lag_quantiles(
    trades: DataFrame, quotes: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate event-to-ingestion lag quantiles per vendor, channel and ingestion hour."""
    trade_lags, quote_lags = (
        ticks.select(
            "vendor",
            F.lit(channel.name).alias("channel"),
            floor_time("ingest_ts", HOUR).alias("hour_start"),
            (micros_between("event_ts", "ingest_ts") / 1000).alias("lag_ms"),
        )
        for ticks, channel in ((trades, TRADE), (quotes, BOOK))
    )
    return (
        trade_lags.unionByName(quote_lags)
        .groupBy("vendor", "channel", "hour_start")
        .agg(
            F.count("*").alias("ticks"),
            F.max("lag_ms").alias("max_lag_ms"),
            *quantile_aggs(
                F.col("lag_ms"), {"p50_lag_ms": 0.5, "p99_lag_ms": 0.99}, rank_error
            ),
        )
    )


def hourly_quote_sketches(arrivals: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct quotes per vendor and hour received."""
    return (
        arrivals.dropna(subset=_QUOTE_KEY)
        .groupBy("vendor", floor_time("recv_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("arrivals"),
            F.hll_sketch_agg(F.xxhash64(*_QUOTE_KEY), REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_quotes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct quote count per vendor across all hours in ``sketches``."""
    return sketches.groupBy("vendor").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_quotes")
    )


def estimate_cumulative_distinct_quotes(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct quote counts per vendor."""
    cumulative_window = Window.partitionBy("vendor").orderBy("hour_start")
    return sketches.select(
        "vendor",
        "hour_start",
        "arrivals",
        F.hll_sketch_estimate("sketch").alias("distinct_in_hour"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def find_frequent_prices(
    trades: DataFrame, one_in_n: int = 500, min_trades: int = 3
) -> DataFrame:
    """Return the prices that account for at least ``1 / one_in_n`` of a symbol's trades.

    Prices are discrete, so exact counts reduce the data as well as a sketch would. They also
    distribute a hot symbol across all tasks, whereas its sketches would be merged in one.
    """
    symbol_counts = materialize(
        trades.groupBy("symbol").agg(F.count("*").alias("symbol_trades"))
    )
    price_counts = trades.groupBy("symbol", "price").agg(
        F.count("*").alias("price_trades")
    )
    return (
        join_lookup(
            price_counts.filter(F.col("price_trades") >= min_trades),
            symbol_counts,
            ["symbol"],
        )
        .filter(F.col("price_trades") * one_in_n >= F.col("symbol_trades"))
        .select("symbol", "price", "symbol_trades", "price_trades")
    )
