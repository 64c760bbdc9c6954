"""Unsupervised labels for instruments: daily liquidity tiers and hourly volatility regimes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from tickloom.models.clustering import assign_clusters, standardize
from tickloom.operators import bars
from tickloom.operators.quotes import is_two_sided, spread_bps
from tickloom.operators.series import Series, previous_value
from tickloom.operators.trades import log_return, filter_priced
from tickloom.session import materialize

REGIMES = ("calm", "turbulent")
# Weight of the market-wide prior, as an equivalent number of instrument observations.
MARKET_WEIGHT = 10


def liquidity_tiers(quotes: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Cluster instrument-days by quote count and spread. Tier 1 has the tightest spreads."""
    daily_stats = materialize(
        quotes.filter(is_two_sided())
        .groupBy(*INSTRUMENT_KEYS, utc_date("event_ts").alias("event_date"))
        .agg(
            F.log(F.count("*")).alias("log_quotes"),
            F.log(F.avg(spread_bps())).alias("log_spread"),
        )
    )
    features = standardize(daily_stats, ["log_spread", "log_quotes"])
    # The tiers must explain at least half of the total variance; each feature has unit variance.
    tier = assign_clusters(
        daily_stats, features, num_tiers, F.col("log_spread"), len(features) / 2
    )
    return daily_stats.withColumn("tier", tier)


def volatility_regimes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Label each instrument-hour that has trades as ``calm`` or ``turbulent``.

    The scores measure how far the hour's mean absolute one-minute return and spread exceed the
    instrument's own baseline on a natural log scale, so a volatile pair is not always turbulent.
    Two clusters are fitted on these scores across all instruments.
    """
    spreads = quotes.filter(is_two_sided()).withColumn("bps", spread_bps())
    hourly_scores = materialize(
        _hourly_scores(_minute_moves(trades), "minute", "volatility")
        .join(
            _hourly_scores(spreads, "event_ts", "spread"),
            [*INSTRUMENT_KEYS, "hour_start"],
            "left",
        )
        .fillna({"spread_score": 0.0})
    )
    features = [F.col("volatility_score"), F.col("spread_score")]
    regime = assign_clusters(
        hourly_scores, features, len(REGIMES), ranked_by=sum(features)
    )
    return hourly_scores.withColumn(
        "regime", F.element_at(F.lit(list(REGIMES)), regime)
    )


def _minute_moves(trades: DataFrame) -> DataFrame:
    """Compute absolute close-to-close log returns in bps, scaled to one minute by sqrt(time)."""
    minutes_apart = seconds_between("before.minute", "minute") / MINUTE.total_seconds()
    scaled_return = log_return(
        F.col("before.close_price"), F.col("close_price")
    ) / F.sqrt(minutes_apart)
    closes = materialize(bars.get_close_prices(filter_priced(trades), MINUTE, "minute"))
    return (
        Series.by_period(closes, INSTRUMENT_KEYS, "minute", DAY)
        .scan(before=previous_value(F.struct("minute", "close_price")))
        .withColumn("bps", 10_000 * F.abs(scaled_return))
    )


def _hourly_scores(observations: DataFrame, time_col: str, prefix: str) -> DataFrame:
    """Compute the log-averaged ``bps`` and its score per instrument and hour.

    Hours with few observations are noisy, so scores are shrunk towards that hour's market mean.
    """

    def weighted_mean(value_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.try_divide(
            F.sum(weight * F.col(value_col)).over(window), F.sum(weight).over(window)
        )

    weight, level = F.col("weight"), F.col("level")
    instrument_excess = F.zeroifnull("excess")
    market_excess = F.zeroifnull(weighted_mean("excess", "hour_start"))
    score = (weight * instrument_excess + MARKET_WEIGHT * market_excess) / (
        weight + MARKET_WEIGHT
    )
    return (
        observations.groupBy(
            *INSTRUMENT_KEYS, floor_time(time_col, HOUR).alias("hour_start")
        )
        .agg(F.count("bps").alias("weight"), F.avg(F.log1p("bps")).alias("level"))
        .withColumn("excess", level - weighted_mean("level", *INSTRUMENT_KEYS))
        .withColumns({f"{prefix}_bps": F.expm1(level), f"{prefix}_score": score})
        .drop("weight", "level", "excess")
    )
