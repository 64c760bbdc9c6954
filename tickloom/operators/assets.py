"""Asset graph analytics: conversion rates, USDT turnover and triangular arbitrage."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS
from tickloom.functions.amounts import as_double
from tickloom.functions.clock import MINUTE, utc_date
from tickloom.functions.columns import first_by
from tickloom.operators.lookup import join_lookup
from tickloom.operators.quotes import get_closing_quotes
from tickloom.operators.tape import with_asof_quote
from tickloom.operators.trades import filter_executed, turnover
from tickloom.session import materialize

USDT = "USDT"


def daily_pairs(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Sum daily turnover and volume per known symbol across vendors, adding its two assets."""
    return materialize(
        filter_executed(trades)
        .groupBy(utc_date("event_ts").alias("event_date"), "symbol")
        .agg(turnover().alias("turnover"), F.sum(as_double("qty")).alias("volume"))
        .join(symbols.select("symbol", "base_asset", "quote_asset"), "symbol")
    )


def turnover_ranking(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top ``daily_pairs`` by USDT turnover, using that day's direct rate."""
    rates = (
        pairs.filter(F.col("quote_asset") == USDT)
        .groupBy("event_date", F.col("base_asset").alias("quote_asset"))
        .agg((F.sum("turnover") / F.sum("volume")).alias("rate"))
    )
    rate = F.when(F.col("quote_asset") == USDT, 1.0).otherwise(F.col("rate"))
    day_window = Window.partitionBy("event_date")
    rank_window = day_window.orderBy(F.desc("usdt_turnover"), "symbol")
    return (
        pairs.join(rates, ["event_date", "quote_asset"], "left")
        .withColumn("usdt_turnover", F.col("turnover") * rate)
        .filter(F.col("usdt_turnover").isNotNull())
        .select(
            "event_date",
            "symbol",
            F.row_number().over(rank_window).alias("turnover_rank"),
            "usdt_turnover",
            (F.col("usdt_turnover") / F.sum("usdt_turnover").over(day_window)).alias(
                "day_share"
            ),
        )
        .filter(F.col("turnover_rank") <= top_n)
    )


def conversion_routes(pairs: DataFrame) -> DataFrame:
    """Compute each asset's USDT value along the shortest path through ``daily_pairs``.

    Runs a breadth-first search for all days at once, one join per hop, until no new asset is found.
    """
    price = F.col("turnover") / F.col("volume")
    bidirectional_edges = F.array(
        *(
            F.struct(
                F.col(src).alias("nearer"),
                F.col(dst).alias("asset"),
                rate.alias("rate"),
            )
            for src, dst, rate in (
                ("quote_asset", "base_asset", price),
                ("base_asset", "quote_asset", 1 / price),
            )
        )
    )
    edges = pairs.dropna().select("event_date", "symbol", F.inline(bidirectional_edges))
    days = pairs.select("event_date").distinct()
    layers = [days.withColumns({"asset": F.lit(USDT), "usdt_value": F.lit(1.0)})]
    while len(layers) == 1 or not layers[-1].isEmpty():
        layers.append(materialize(_expand_frontier(edges, layers)))
    return reduce(DataFrame.unionByName, layers[1:])


def _expand_frontier(edges: DataFrame, layers: list[DataFrame]) -> DataFrame:
    node_keys = ["event_date", "asset"]
    frontier = layers[-1].select(
        "event_date", F.col("asset").alias("nearer"), "usdt_value"
    )
    # Edges are bidirectional, so any visited neighbour is in one of the last two layers.
    visited = reduce(
        DataFrame.union, (layer.select(*node_keys) for layer in layers[-2:])
    )
    route = first_by(["symbol"], (F.col("rate") * F.col("usdt_value")).alias("value"))
    return (
        edges.join(frontier, ["event_date", "nearer"])
        .join(visited, node_keys, "left_anti")
        .groupBy(*node_keys)
        .agg(
            F.lit(len(layers)).alias("hops"),
            route["symbol"].alias("via_symbol"),
            route["value"].alias("usdt_value"),
        )
    )


def round_trips(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute USDT triangular arbitrage ratios in both directions per cross pair and minute."""
    routes = materialize(_cross_routes(symbols))
    valid_quotes = quotes.filter(
        (F.col("bid_price") > 0) & (F.col("ask_price") > 0)
    ).select(*BOOK.key, "bid_price", "ask_price")
    symbol_roles = (
        routes.select(F.explode("legs").alias("symbol"), F.lit(True).alias("is_leg"))
        .distinct()
        .unionByName(routes.select("symbol", F.lit(False).alias("is_leg")))
    )
    route_quotes = join_lookup(valid_quotes, symbol_roles, ["symbol"])
    cross_quotes = get_closing_quotes(
        route_quotes.filter(~F.col("is_leg")), MINUTE, "bucket_minute"
    )
    cross_legs = materialize(
        join_lookup(cross_quotes, routes, ["symbol"]).select(
            "vendor",
            F.col("symbol").alias("cross"),
            "bucket_minute",
            *BOOK.order,
            as_double("bid_price").alias("cross_bid"),
            as_double("ask_price").alias("cross_ask"),
            F.posexplode("legs").alias("leg_no", "symbol"),
        )
    )
    base_leg, quote_leg = (
        F.max(F.when(F.col("leg_no") == leg_no, F.col("quote"))) for leg_no in (0, 1)
    )
    forward = (
        F.max("cross_bid")
        * as_double(quote_leg["bid_price"])
        / as_double(base_leg["ask_price"])
    )
    backward = as_double(base_leg["bid_price"]) / (
        F.max("cross_ask") * as_double(quote_leg["ask_price"])
    )
    return (
        with_asof_quote(cross_legs, route_quotes.filter("is_leg"), row_id="update_id")
        .groupBy("vendor", F.col("cross").alias("symbol"), "bucket_minute")
        .agg(
            forward.alias("forward_ratio"),
            backward.alias("backward_ratio"),
            F.min("quote.event_ts").alias("oldest_leg_ts"),
        )
        .filter(F.col("forward_ratio").isNotNull())
        .select(
            *INSTRUMENT_KEYS,
            "bucket_minute",
            "forward_ratio",
            "backward_ratio",
            "oldest_leg_ts",
        )
    )


def _cross_routes(symbols: DataFrame) -> DataFrame:
    """Return the pairs whose assets both trade against USDT, with those USDT pairs as ``legs``."""
    legs = (
        symbols.filter((F.col("quote_asset") == USDT) & (F.col("base_asset") != USDT))
        .groupBy("base_asset")
        .agg(F.min("symbol"))
    )
    return (
        symbols.join(legs.toDF("base_asset", "base_leg"), "base_asset")
        .join(legs.toDF("quote_asset", "quote_leg"), "quote_asset")
        .select("symbol", F.array("base_leg", "quote_leg").alias("legs"))
    )
