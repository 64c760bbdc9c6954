"""Next-day tick count forecasts per instrument and hour, for sizing shards and partitions."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.clock import DAY, HOUR, floor_time, to_micros, period_index
from tickloom.session import materialize

HOURS_PER_DAY = 24


def hourly_counts(ticks: DataFrame) -> DataFrame:
    """Count ``ticks`` per instrument and UTC hour, omitting hours with no ticks."""
    hour = floor_time("event_ts", HOUR).alias("hour_start")
    return materialize(
        ticks.groupBy(*INSTRUMENT_KEYS, hour).agg(F.count("*").alias("ticks"))
    )


def forecast_day(
    counts: DataFrame, day_start: datetime, history_days: int = 7
) -> DataFrame:
    """Forecast each hour of the day from ``day_start`` (midnight), using only earlier counts.

    An instrument's hourly mean is noisy, while allocating its daily total by the market's hourly
    profile ignores its own seasonality. The two are blended by James-Stein shrinkage: the more of
    their difference is explained by day-to-day noise, the more weight the market profile gets.
    The shrinkage factor is halved, which keeps three quarters of the benefit and halves the error
    on days when sharp peaks recur.
    """
    history = counts.filter(F.col("hour_start") < day_start)
    ticks = F.col("ticks").cast("double")
    hourly_stats = (
        history.filter(F.col("hour_start") >= day_start - history_days * DAY)
        .groupBy(
            *INSTRUMENT_KEYS,
            F.pmod(period_index("hour_start", HOUR), F.lit(HOURS_PER_DAY)).alias(
                "hour"
            ),
        )
        .agg(
            (F.sum(ticks) / history_days).alias("mean"),
            (F.sum(ticks * ticks) / history_days).alias("mean_square"),
        )
    )
    instrument_window = Window.partitionBy(*INSTRUMENT_KEYS)
    mean = F.col("mean")
    diff = F.col("by_rhythm") - F.col("mean")
    sampling_variance = (F.col("mean_square") - mean * mean) / max(history_days - 1, 1)
    shrinkage = F.try_divide(
        F.sum(sampling_variance).over(instrument_window),
        F.sum(diff * diff).over(instrument_window),
    )
    forecast = mean + F.least(shrinkage, F.lit(1.0)) / 2 * diff
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(day_start)) + F.col("hour") * to_micros(HOUR)
    )
    return (
        history.select(*INSTRUMENT_KEYS)
        .distinct()
        .select(
            "*",
            F.posexplode(F.lit(_market_hourly_profile(hourly_stats))).alias(
                "hour", "share"
            ),
        )
        .join(hourly_stats, [*INSTRUMENT_KEYS, "hour"], "left")
        .fillna(0.0)
        .withColumn("by_rhythm", F.sum(mean).over(instrument_window) * F.col("share"))
        .select(
            *INSTRUMENT_KEYS,
            hour_start.alias("hour_start"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def _market_hourly_profile(hourly_stats: DataFrame) -> list[float]:
    """Return each hour's share of daily ticks, smoothed over adjacent hours to dampen spikes."""
    totals_by_hour = dict(hourly_stats.groupBy("hour").agg(F.sum("mean")).collect())
    totals = np.array([totals_by_hour.get(hour, 0.0) for hour in range(HOURS_PER_DAY)])
    smoothed = np.roll(totals, 1) + 2 * totals + np.roll(totals, -1)
    return (smoothed / (smoothed.sum() or 1.0)).tolist()
