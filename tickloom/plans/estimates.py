"""Approximate aggregations and machine learning jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS, TRADE
from tickloom.functions.clock import MINUTE, utc
from tickloom.models import (
    feed_anomalies,
    load_forecast,
    market_states,
    mid_moves,
    taker_side,
)
from tickloom.operators import sketches
from tickloom.session import materialize
from tickloom.sources.inputs import read_frames, read_table, read_tables
from tickloom.sources.tables import Database, TableSpec

DEFAULT_TRAINING_END = utc("2025-03-08 00:00")
DEFAULT_FORECAST_DAY = utc("2025-03-09 00:00")

QUOTE_SKETCHES = TableSpec(
    "hourly_quote_sketches",
    "vendor string, hour_start timestamp, arrivals bigint, sketch binary",
    key=["vendor", "hour_start"],
    time="hour_start",
)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trade sizes per symbol, as thresholds for detecting large trades."""
    return sketches.estimate_size_quantiles(read_table(spark, data_dir, TRADE.table))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail exchange-to-storage latency per vendor, channel and hour."""
    return sketches.estimate_lag_quantiles(
        *read_tables(spark, data_dir, TRADE.table, BOOK.table)
    )


def approx_distinct_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches and estimate hourly and cumulative distinct quotes per vendor."""
    sketch_table = Database(spark, out_dir).table(QUOTE_SKETCHES)
    sketch_table.upsert(
        sketches.hourly_quote_sketches(read_table(spark, data_dir, BOOK.arrivals))
    )
    return sketches.estimate_cumulative_distinct_quotes(sketch_table.read())


def approx_busy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent price levels that account for at least 1 in 500 of a symbol's trades."""
    return sketches.find_frequent_prices(read_table(spark, data_dir, TRADE.table))


def taker_side_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train and save a taker-side classifier, then score trades from ``training_end`` onward."""
    trades, quotes = read_tables(spark, data_dir, TRADE.table, BOOK.table)
    labelled_trades = trades.select(*TRADE.key, "price", "is_buyer_maker")
    features = materialize(taker_side.extract_features(labelled_trades, quotes))
    is_training = F.col("event_ts") < training_end
    model = taker_side.TakerSideModel.fit(features.filter(is_training))
    model.save(Database(spark, out_dir))
    return model.predict(features.filter(~is_training).drop("is_buyer_maker"))


def next_mid_move_model(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on book imbalance and predict the probability of a mid-price rise for later quotes."""
    examples = materialize(mid_moves.examples(read_table(spark, data_dir, BOOK.table)))
    model = mid_moves.MidMoveModel.fit(
        examples.filter(F.col("known_ts") < training_end)
    )
    holdout = examples.filter(F.col("event_ts") >= training_end).drop("known_ts")
    return holdout.withColumn("p_up", model.p_up(F.col("imbalance")))


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, midnight: datetime = DEFAULT_FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly quote counts per instrument from earlier days and join actuals."""
    counts = load_forecast.hourly_counts(read_table(spark, data_dir, BOOK.table))
    join_keys = [*INSTRUMENT_KEYS, "hour_start"]
    return (
        load_forecast.forecast_day(counts, midnight)
        .join(counts, join_keys, "left")
        .select(
            *join_keys,
            F.zeroifnull("ticks").alias("actual_quotes"),
            F.col("forecast").alias("forecast_quotes"),
        )
    )


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into four liquidity tiers per day by quote activity and spread."""
    return market_states.liquidity_tiers(read_table(spark, data_dir, BOOK.table))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each instrument's traded hours as calm or turbulent using a fitted model."""
    return market_states.volatility_regimes(
        *read_tables(spark, data_dir, TRADE.table, BOOK.table)
    )


def feed_anomaly_model(
    spark: SparkSession, data_dir: str, period_minutes: int = 15
) -> DataFrame:
    """Fit per-shard baselines for rates, wait times and failures, then score each period."""
    drops, samples = read_tables(spark, data_dir, "feed_drops", "metric_samples")
    frames = read_frames(spark, data_dir)
    signals = materialize(
        feed_anomalies.compute_signals(frames, drops, samples, period_minutes * MINUTE)
    )
    return feed_anomalies.FeedModel.fit(signals).score(signals)
