"""Sessionization: group each instrument's events into sessions (spells) split by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.clock import floor_time, to_micros, micros_between


def preaggregate_spans(
    events: DataFrame, time_column: str, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate events into one span, ``start_ts`` to ``end_ts``, per instrument and time bucket.

    Buckets are ``max_gap`` wide, so all events in a bucket belong to the same session. This
    bounds the number of spans per instrument and day, regardless of event volume.
    """
    return (
        events.groupBy(*INSTRUMENT_KEYS, floor_time(time_column, max_gap).alias("cell"))
        .agg(
            F.min(time_column).alias("start_ts"),
            F.max(time_column).alias("end_ts"),
            *aggs
        )
        .drop("cell")
    )


def merge(spans: DataFrame, max_gap: timedelta, *aggs: Column) -> DataFrame:
    """Merge spans, or existing sessions, that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "begins", micros_between(previous_max_end, "start_ts") > to_micros(max_gap)
        )
        .withColumn("spell", F.count_if("begins").over(window))
        .groupBy(*INSTRUMENT_KEYS, "spell")
        .agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *aggs
        )
        .drop("spell")
    )
