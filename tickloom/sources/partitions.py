"""Partitioning of time-series tables by UTC day and by time span within the day.

A change rewrites every partition containing a changed row, so partitions should be small. Each
also costs one file per write, so they should not be tiny. Each write therefore chooses the span
width per day based on row density: usually an hour, a minute for high-volume data, or the whole
day for sparse data. Spans are named by their first and last minute, e.g. ``0600-0659``.
"""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, period_index, utc_date
from tickloom.sources.schemas import DAY_COLUMN, SPAN_COLUMN

# A partition is identified by its (day, span) values, both as strings.
Partition = tuple[str, str]

COLUMNS = (DAY_COLUMN, SPAN_COLUMN)
COLUMN_TYPES = f"{DAY_COLUMN} date, {SPAN_COLUMN} string"
WHOLE_DAY = "0000-2359"

ROWS_WORTH_A_FILE = 50_000
# A day with data in at most this many distinct hours is partitioned hourly even if it is sparse.
FEW_HOURS = 6


def add_partition_columns(rows: DataFrame, time: str) -> DataFrame:
    """Add the partition columns. Choosing span widths takes an extra scan of ``time``."""
    minute = F.pmod(period_index(time, MINUTE), F.lit(1440)).cast("int")
    n_rows = F.count("*")
    hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (minute / 60).cast("int")))
    )
    span_width = (
        F.when(n_rows >= ROWS_WORTH_A_FILE * F.approx_count_distinct(minute, 0.2), 1)
        .when((n_rows >= ROWS_WORTH_A_FILE * hours) | (hours <= FEW_HOURS), 60)
        .otherwise(1440)
    )
    df = rows.withColumn(DAY_COLUMN, utc_date(time))
    # Safe to broadcast: one row per day, so at most 3.7 million rows for the years 1 to 9999.
    widths_df = F.broadcast(df.groupBy(DAY_COLUMN).agg(span_width.alias("_width")))
    start = minute - minute % F.col("_width")
    span = F.concat_ws(
        "-", _format_hhmm(start), _format_hhmm(start + F.col("_width") - 1)
    )
    return df.join(widths_df, DAY_COLUMN).select(
        *rows.columns, DAY_COLUMN, span.alias(SPAN_COLUMN)
    )


def overlaps_time_range(first: datetime | None, last: datetime | None) -> Column:
    """Return a filter for partitions that overlap the inclusive range ``[first, last]``."""
    conditions = ["true"]
    for bound, op, substr_func in ((first, ">", "right"), (last, "<", "left")):
        if bound:
            bound = bound.astimezone(timezone.utc)
            day = f"DATE '{bound.date()}'"
            span_bound = f"{substr_func}({SPAN_COLUMN}, 4)"
            conditions.append(f"{DAY_COLUMN} {op}= {day}")
            conditions.append(
                f"({DAY_COLUMN} {op} {day} OR {span_bound} {op}= '{bound:%H%M}')"
            )
    return F.expr(" AND ".join(conditions))


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Return a filter for rows in any of the given partitions."""
    in_list = ", ".join(f"'{day} {span}'" for day, span in partitions)
    return F.expr(
        f"{DAY_COLUMN} || ' ' || {SPAN_COLUMN} IN ({in_list})" if in_list else "false"
    )


def _format_hhmm(minute: Column) -> Column:
    return F.lpad((F.floor(minute / 60) * 100 + minute % 60).cast("string"), 4, "0")
