"""Health metrics for ingest connections, computed from landed frames and connection failures."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import CONNECTION_KEYS
from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    seconds_between,
)
from tickloom.operators.asof import Timeline, asof_join
from tickloom.operators.frames import validate_frames
from tickloom.operators.lookup import join_lookup
from tickloom.operators.series import Series, total_before
from tickloom.operators.subscriptions import build_subscriptions
from tickloom.session import materialize

# Upper bounds, in seconds, of the standard latency histogram buckets.
WAIT_BUCKET_BOUNDS = tuple(
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0".split()
)
INF_BUCKET_BOUND = "+Inf"


def outcome_count_aggs() -> list[Column]:
    """Return count aggregates for validated frames: ``received`` = ``published`` + ``failed``."""
    return [
        F.count("*").alias("received"),
        F.count_if(F.col("reason").isNull()).alias("published"),
        F.count("reason").alias("failed"),
    ]


def compute_connection_counters(frames: DataFrame, drops: DataFrame) -> DataFrame:
    """Count received, published and failed frames, and connection failures, per connection."""
    outcomes = (
        validate_frames(frames).groupBy(*CONNECTION_KEYS).agg(*outcome_count_aggs())
    )
    failures = (
        _deduplicate_drops(drops)
        .groupBy(*CONNECTION_KEYS)
        .agg(F.count("*").alias("connection_failures"))
    )
    return outcomes.join(failures, list(CONNECTION_KEYS), "full").fillna(0)


def compute_connection_rates(
    frames: DataFrame, drops: DataFrame, step: timedelta
) -> DataFrame:
    """Compute per-second receive/publish rates and cumulative failures per connection and step."""
    outcomes = (
        validate_frames(frames)
        .groupBy(*CONNECTION_KEYS, floor_time("recv_ts", step).alias("step_start"))
        .agg(*outcome_count_aggs())
    )
    failures = (
        _deduplicate_drops(drops)
        .groupBy(*CONNECTION_KEYS, floor_time("drop_ts", step).alias("step_start"))
        .agg(F.count("*").alias("failures"))
    )
    step_counts = materialize(
        outcomes.join(failures, [*CONNECTION_KEYS, "step_start"], "full").fillna(0)
    )
    return (
        Series.by_period(step_counts, CONNECTION_KEYS, "step_start", HOUR)
        .scan(earlier=total_before("failures"))
        .select(
            *CONNECTION_KEYS,
            "step_start",
            (F.col("received") / step.total_seconds()).alias("receive_rate"),
            (F.col("published") / step.total_seconds()).alias("publish_rate"),
            (F.col("earlier") + F.col("failures")).alias("failures_total"),
        )
    )


def count_outcomes_per_step(validated_frames: DataFrame, step: timedelta) -> DataFrame:
    """Count validated frames by outcome per vendor, channel and ``step`` of receive time."""
    step_start = floor_time("recv_ts", step).alias("step_start")
    return validated_frames.groupBy("vendor", "channel", step_start).agg(
        *outcome_count_aggs()
    )


def compute_sliding_counts(
    step_counts: DataFrame, duration: timedelta, step: timedelta
) -> DataFrame:
    """Sum per-step counts over sliding windows; ``duration`` must be a multiple of ``step``."""
    if duration % step:
        raise ValueError(f"a span of {duration} is no whole number of steps of {step}")
    window = F.window(
        "step_start",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(step)} microseconds",
    )
    return (
        step_counts.withColumn("span", window)
        .groupBy("vendor", "channel", F.col("span.start").alias("span_start"))
        .agg(*(F.sum(name).alias(name) for name in ("received", "published", "failed")))
    )


def bucket_count_aggs(bounds: Sequence[str] = WAIT_BUCKET_BOUNDS) -> dict[str, Column]:
    """Map each bucket bound to an aggregate that counts the wait times at or below it."""
    wait = F.col("wait_seconds")
    return {bound: F.count_if(wait <= Decimal(bound)) for bound in bounds} | {
        INF_BUCKET_BOUND: F.count(wait)
    }


def compute_wait_histogram(
    frames: DataFrame, bounds: Sequence[str] = WAIT_BUCKET_BOUNDS
) -> DataFrame:
    """Compute a cumulative histogram of the wait time for the next frame, per connection."""
    wait = F.col("wait_seconds")
    counts = bucket_count_aggs(bounds)
    return (
        frames.filter(wait.isNotNull())
        .groupBy(*CONNECTION_KEYS)
        .agg(
            F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values())).alias(
                "buckets"
            ),
            F.count("*").alias("wait_count"),
            F.sum(wait.cast("decimal(28,6)")).alias("wait_sum"),
        )
        .select(
            *CONNECTION_KEYS,
            F.explode("buckets").alias("le", "bucket_count"),
            "wait_count",
            "wait_sum",
        )
    )


def health(frames: DataFrame, settings: DataFrame, since: datetime) -> DataFrame:
    """Return the status of each configured shard: ``no_frames``, ``not_publishing`` or ``ok``."""
    recent = validate_frames(frames.filter(F.col("recv_ts") >= since))
    status = (
        F.when(F.col("received") == 0, "no_frames")
        .when(F.col("published") == 0, "not_publishing")
        .otherwise("ok")
    )
    return (
        build_subscriptions(settings)
        .select(*CONNECTION_KEYS)
        .distinct()
        .join(
            recent.groupBy(*CONNECTION_KEYS).agg(*outcome_count_aggs()),
            list(CONNECTION_KEYS),
            "left",
        )
        .fillna(0)
        .select(*CONNECTION_KEYS, "received", "published", status.alias("health"))
    )


def find_outages(drops: DataFrame, frames: DataFrame) -> DataFrame:
    """Group connection failures with no frame between them into outages, with recovery times."""
    failures = materialize(_deduplicate_drops(drops))
    candidates = materialize(_find_recovery_candidates(frames, failures))
    # Negate timestamps so the as-of join looks forward to the next frame.
    next_frame = Timeline(candidates, since=-F.unix_micros("recv_ts"), value="recv_ts")
    just_after_drop = -(F.unix_micros("drop_ts") + 1)
    return (
        asof_join(
            failures,
            CONNECTION_KEYS,
            just_after_drop,
            row_ids=(),
            recovered_ts=next_frame,
        )
        .groupBy(*CONNECTION_KEYS, "recovered_ts")
        .agg(
            F.min("drop_ts").alias("start_ts"),
            F.max("drop_ts").alias("last_drop_ts"),
            F.count("*").alias("drops"),
        )
        .select(*CONNECTION_KEYS, "start_ts", "last_drop_ts", "drops", "recovered_ts")
        .withColumn("outage_seconds", seconds_between("start_ts", "recovered_ts"))
    )


def _find_recovery_candidates(frames: DataFrame, failures: DataFrame) -> DataFrame:
    """Return frames that could end an outage. In a minute with no failures, only the first can."""
    join_keys = [*CONNECTION_KEYS, "minute"]
    failure_minutes = failures.select(
        *CONNECTION_KEYS,
        floor_time("drop_ts", MINUTE).alias("minute"),
        F.lit(True).alias("troubled"),
    ).distinct()
    arrivals = frames.select(
        *CONNECTION_KEYS, "recv_ts", floor_time("recv_ts", MINUTE).alias("minute")
    )
    return (
        join_lookup(arrivals, failure_minutes, join_keys, "left")
        .groupBy(*join_keys, F.when(F.col("troubled"), F.col("recv_ts")))
        .agg(F.min("recv_ts").alias("recv_ts"))
        .select(*CONNECTION_KEYS, "recv_ts")
    )


def _deduplicate_drops(drops: DataFrame) -> DataFrame:
    return drops.select(*CONNECTION_KEYS, "drop_ts").distinct()
