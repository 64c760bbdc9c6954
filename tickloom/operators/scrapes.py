"""Rates and quantiles computed from scraped worker counters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import CONNECTION_KEYS
from tickloom.functions.amounts import is_finite, is_number
from tickloom.functions.clock import HOUR, MINUTE, floor_time, seconds_between
from tickloom.operators.feed_metrics import (
    INF_BUCKET_BOUND,
    bucket_count_aggs,
    outcome_count_aggs,
)
from tickloom.operators.series import with_previous

# Metric names exposed by the workers.
FRAMES_RECEIVED = "vendor_fetch_success_total"
CONNECTION_FAILURES = "vendor_fetch_failure_total"
RECORDS_PUBLISHED = "kafka_publish_success_total"
PUBLISH_FAILURES = "kafka_publish_failure_total"
FRAME_WAIT = "vendor_fetch_latency_seconds"

# Wide enough for any count, and exact for sums of wait times.
READING_TYPE = "decimal(28,6)"

_SERIES_KEY = ["worker", "metric", *CONNECTION_KEYS, "le"]


def compute_metric_increments(events: DataFrame) -> DataFrame:
    """Compute the increment (``reading``) per connection, ``metric`` and bucket bound ``le``.

    An event is either a classified frame or a connection failure, which has a ``drop_ts``. Metrics
    without buckets have an empty ``le``.
    """
    (total, not_rejected, failed), disconnects = outcome_count_aggs(), F.count(
        "drop_ts"
    )
    metric_aggs = {
        (FRAMES_RECEIVED, ""): total - disconnects,
        (CONNECTION_FAILURES, ""): disconnects,
        (RECORDS_PUBLISHED, ""): not_rejected - disconnects,
        (PUBLISH_FAILURES, ""): failed,
        (f"{FRAME_WAIT}_count", ""): F.count("wait_seconds"),
        (f"{FRAME_WAIT}_sum", ""): F.zeroifnull(F.sum("wait_seconds")),
    } | {
        (f"{FRAME_WAIT}_bucket", bound): count
        for bound, count in bucket_count_aggs().items()
    }
    structs = (
        F.struct(*map(F.lit, labels), agg.cast(READING_TYPE))
        for labels, agg in metric_aggs.items()
    )
    totals = events.groupBy(*CONNECTION_KEYS).agg(F.array(*structs).alias("readings"))
    return totals.select(
        *CONNECTION_KEYS, F.inline("readings").alias("metric", "le", "reading")
    )


def compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Compute the increase (``rise``) and elapsed ``seconds`` between a series' consecutive samples.

    A decrease is treated as a counter reset (``restarted``), so the increase is the reading itself.
    """
    reading = F.col("reading")
    valid_samples = samples.filter(is_finite(reading) & (reading >= 0)).fillna(
        "", ["le"]
    )
    is_reset = reading < F.col("before.reading")
    return (
        with_previous(
            valid_samples.distinct(),
            _SERIES_KEY,
            ["scrape_ts"],
            ["scrape_ts", "reading"],
            valid_samples,
        )
        .filter(F.col("before").isNotNull())
        .select(
            *_SERIES_KEY,
            "scrape_ts",
            F.when(is_reset, reading)
            .otherwise(reading - F.col("before.reading"))
            .alias("rise"),
            seconds_between("before.scrape_ts", "scrape_ts").alias("seconds"),
            is_reset.alias("restarted"),
        )
    )


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase, rate and reset count across workers per counter, connection and minute."""
    return (
        compute_counter_increases(
            samples.filter(F.col("metric").endswith("_total") & F.col("le").isNull())
        )
        .groupBy(
            "metric",
            *CONNECTION_KEYS,
            floor_time("scrape_ts", MINUTE).alias("minute_start"),
        )
        .agg(
            F.sum("rise").alias("increase"),
            (F.sum("rise") / MINUTE.total_seconds()).alias("per_second"),
            F.count_if("restarted").alias("restarts"),
        )
    )


def compute_wait_quantiles(samples: DataFrame) -> DataFrame:
    """Interpolate p50 and p95 wait times from histogram buckets, per connection and hour."""
    le = F.col("le")
    bound = F.when(le == INF_BUCKET_BOUND, float("inf")).when(
        is_number(le), le.try_cast("double")
    )
    histogram_keys = [*CONNECTION_KEYS, "hour_start"]
    bucket_window = Window.partitionBy(*histogram_keys).orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        compute_counter_increases(
            samples.filter((F.col("metric") == f"{FRAME_WAIT}_bucket") & le.isNotNull())
        )
        .withColumns({"hour_start": floor_time("scrape_ts", HOUR), "bound": bound})
        .filter(F.col("bound") > 0)
        .groupBy(*histogram_keys, "bound")
        .agg(F.sum("rise").alias("waits"))
        # Missed scrapes can make cumulative bucket counts non-monotonic, so take the running max.
        .withColumn("waits", F.max("waits").over(bucket_window))
        .withColumns(
            {
                "lower_bound": F.lag("bound", default=0.0).over(bucket_window),
                "lower_waits": F.lag("waits", default=0.0).over(bucket_window),
                "observations": F.max(F.when(~is_finite("bound"), F.col("waits"))).over(
                    full_window
                ),
            }
        )
    )
    return (
        buckets.filter(F.col("observations") > 0)
        .groupBy(*histogram_keys)
        .agg(
            F.max("observations").alias("observations"),
            _bucket_quantile(0.5).alias("p50_seconds"),
            _bucket_quantile(0.95).alias("p95_seconds"),
        )
    )


def _bucket_quantile(quantile: float) -> Column:
    rank = F.col("observations") * quantile
    lower = F.col("lower_bound")
    lower_count = F.col("lower_waits")
    interpolated = lower + (F.col("bound") - lower) * F.try_divide(
        rank - lower_count, F.col("waits") - lower_count
    )
    estimate = F.when(is_finite("bound"), interpolated).otherwise(lower)
    return F.min_by(estimate, F.when(F.col("waits") >= rank, F.col("bound")))
