"""Anomaly detection for feed connections against their own historical baselines.

Signals are computed per connection and period from landed frames, connection failures and
scraped worker counters. The baseline is each signal's median and spread on a log scale, both
of which are robust to outliers. The anomaly score is the absolute robust z-score.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import CONNECTION_KEYS
from tickloom.functions.clock import floor_time, to_micros, shift_time
from tickloom.functions.columns import last_by
from tickloom.operators import scrapes
from tickloom.operators.feed_metrics import outcome_count_aggs
from tickloom.operators.frames import validate_frames
from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize

SCRAPED_SIGNALS = {
    scrapes.FRAMES_RECEIVED: "scraped_received",
    scrapes.RECORDS_PUBLISHED: "scraped_published",
    scrapes.PUBLISH_FAILURES: "scraped_failed",
    scrapes.CONNECTION_FAILURES: "scraped_connection_failures",
}
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Lower bound on the spread, so a single failure on a healthy feed is not flagged as an anomaly.
MIN_SPREAD = 0.3

_PERIOD_KEYS = [*CONNECTION_KEYS, "period_start"]
_SIGNAL_KEYS = [*CONNECTION_KEYS, "signal"]


def compute_signals(
    frames: DataFrame, disconnects: DataFrame, samples: DataFrame, period: timedelta
) -> DataFrame:
    """Return one row per connection, period and ``signal``, with its ``value``.

    Consecutive inactive periods collapse to one zero row per frame or failure count, at the
    start of the gap. ``periods`` holds the gap length.
    """
    scraped = _compute_scraped_signals(samples, period).withColumn("periods", F.lit(1))
    return _compute_frame_signals(frames, disconnects, period).unionByName(scraped)


def _compute_frame_signals(
    frames: DataFrame, disconnects: DataFrame, period: timedelta
) -> DataFrame:
    """Compute counts and mean wait. Gaps last until the connection resumes or the feed ends."""
    traffic = (
        validate_frames(frames)
        .groupBy(*CONNECTION_KEYS, floor_time("recv_ts", period).alias("period_start"))
        .agg(
            *outcome_count_aggs(),
            F.avg(F.col("wait_seconds").cast("double") * 1000).alias("wait_ms"),
        )
    )
    failures = disconnects.groupBy(
        *CONNECTION_KEYS, floor_time("drop_ts", period).alias("period_start")
    ).agg(F.count_distinct("drop_ts").alias("connection_failures"))
    active_periods = materialize(traffic.join(failures, _PERIOD_KEYS, "full"))
    start_micros = F.unix_micros("period_start")
    period_micros = to_micros(period)
    feed_end = F.lit(
        active_periods.agg(F.max(start_micros) + period_micros).first()[0]
    ).cast("bigint")
    next_start = F.lead(start_micros).over(
        Window.partitionBy(*CONNECTION_KEYS).orderBy("period_start")
    )
    periods_apart = F.call_function(
        "div", F.coalesce(next_start, feed_end) - start_micros, F.lit(period_micros)
    )
    gaps = active_periods.select(
        *CONNECTION_KEYS,
        shift_time("period_start", period).alias("period_start"),
        (periods_apart - 1).alias("periods"),
    ).filter(F.col("periods") > 0)
    count_cols = ["received", "failed", "connection_failures"]
    return (
        active_periods.withColumn("periods", F.lit(1))
        .unionByName(gaps, allowMissingColumns=True)
        .fillna(0, count_cols)
        .unpivot(
            [*_PERIOD_KEYS, "periods"], [*count_cols, "wait_ms"], "signal", "value"
        )
        .filter(F.col("value").isNotNull())
    )


def _compute_scraped_signals(samples: DataFrame, period: timedelta) -> DataFrame:
    """Compute mean per-worker counts per period, normalized by observed time to avoid gap bias."""
    metric_to_signal = F.create_map(
        *(F.lit(name) for pair in SCRAPED_SIGNALS.items() for name in pair)
    )
    return (
        scrapes.compute_counter_increases(
            samples.filter(
                F.col("metric").isin(*SCRAPED_SIGNALS) & F.col("le").isNull()
            )
        )
        .groupBy(
            *CONNECTION_KEYS,
            floor_time("scrape_ts", period).alias("period_start"),
            metric_to_signal[F.col("metric")].alias("signal"),
        )
        .agg((F.sum("rise") / F.sum("seconds") * period.total_seconds()).alias("value"))
    )


@dataclass(frozen=True)
class FeedModel:
    """Baseline log-scale median (``level``) and ``spread`` for each connection and signal."""

    baselines: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "FeedModel":
        """Fit on ``compute_signals`` output. Gaps count once, so long outages cannot dominate."""
        quartiles = F.percentile_approx(_level(), [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / NORMAL_IQR, F.lit(MIN_SPREAD)
        )
        baselines = history.groupBy(*_SIGNAL_KEYS).agg(
            quartiles[1].alias("level"), spread.alias("spread")
        )
        return cls(materialize(baselines))

    def score(self, observed: DataFrame, threshold: float = 4.0) -> DataFrame:
        """Return the most anomalous signal per connection and period, among those with a baseline.

        ``periods`` is greater than 1 when the row represents a multi-period gap.
        """
        z_score = (F.abs(_level() - F.col("level")) / F.col("spread")).alias("score")
        top_signal = last_by(
            [z_score, "signal"], "value", F.expm1("level").alias("usual_value")
        )
        return (
            join_lookup(observed, self.baselines, _SIGNAL_KEYS)
            .groupBy(*_PERIOD_KEYS)
            .agg(F.max("periods").alias("periods"), top_signal.alias("worst"))
            .select(*_PERIOD_KEYS, "periods", "worst.*")
            .select(*_PERIOD_KEYS, "periods", "signal", "value", "usual_value", "score")
            .withColumn("anomalous", F.col("score") > threshold)
        )


def _level() -> Column:
    return F.log1p(F.greatest("value", F.lit(0.0)))
