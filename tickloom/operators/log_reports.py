"""Activity counts and audits over a topic log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.clock import utc_date
from tickloom.functions.columns import evaluate_once
from tickloom.operators import topics
from tickloom.operators.constraints import with_event_ts
from tickloom.operators.lookup import join_lookup
from tickloom.operators.series import (
    Series,
    next_row,
    rows_before,
    series_total,
    total_before,
    with_previous,
)
from tickloom.session import materialize

_PARTITION_KEY = ["topic", "partition_no"]
_REPORTS_PER_CHUNK = 256


def key_label() -> Column:
    """Return the record key, replacing a missing key with the string ``null``."""
    return F.coalesce("record_key", F.lit("null")).alias("record_key")


def key_counts(log: DataFrame) -> DataFrame:
    """Return the distinct message count and latest record timestamp per topic and key."""
    return (
        log.select(*topics.POSITION_COLUMNS, key_label(), "record_ts")
        .distinct()
        .groupBy("topic", "record_key")
        .agg(F.count("*").alias("messages"), F.max("record_ts").alias("last_record_ts"))
    )


def select_keyed_records(log: DataFrame, topic: str) -> DataFrame:
    """Select the partition, offset, timestamp and key label of each record in a topic."""
    topic_records = log.filter(F.col("topic") == topic)
    return topic_records.select(
        "partition_no", "record_offset", "record_ts", key_label()
    )


def compute_running_key_counts(log: DataFrame, topic: str, every: int) -> DataFrame:
    """Report the cumulative count per key at intervals of ``every`` records in each partition."""
    records = select_keyed_records(log, topic)
    return build_key_reports(records.distinct(), every, like=records).drop(
        "last_offset"
    )


def build_key_reports(
    records: DataFrame,
    every: int,
    base: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build cumulative key count reports, each with the ``last_offset`` it covers.

    ``records`` is the deduplicated output of ``select_keyed_records``. If given, ``base`` holds the
    rows of at most one earlier report per partition, and counting resumes from it.
    """
    series = Series.balanced(records, ["partition_no"], ["record_offset"], like)
    is_report_end = F.pmod(F.col("before") + 1, F.lit(every)) == 0
    increments = materialize(
        series.scan(before=rows_before(), records=series_total(F.lit(1)))
        .groupBy(
            "partition_no",
            "record_key",
            F.expr(f"before div {every} + 1").alias("report"),
        )
        .agg(
            F.count("*").alias("gain"),
            F.max(F.when(is_report_end, F.col("record_ts"))).alias("reported_ts"),
            F.max(F.when(is_report_end, F.col("record_offset"))).alias("last_offset"),
            F.expr(f"max(records) div {every}").alias("last_report"),
        )
    )
    reports = increments.select(
        "partition_no", "report", "reported_ts", "last_offset"
    ).dropna()
    reports = reports.withColumn("records_seen", F.col("report") * every)
    if base is not None:
        increments, reports = _resume_from_base(increments, reports, base)
    count_ranges = (
        Series.by_count(increments, ["partition_no", "record_key"], "report")
        .scan(earlier=total_before("gain"), change=next_row("report"))
        .select(
            "partition_no",
            "record_key",
            (F.col("earlier") + F.col("gain")).alias("messages"),
            "report",
            F.coalesce(F.col("change.report") - 1, "last_report").alias("until"),
        )
    )
    return (
        _forward_fill_counts(count_ranges)
        .join(reports, ["partition_no", "report"])
        .select(
            "partition_no",
            "records_seen",
            "record_key",
            "reported_ts",
            "messages",
            "last_offset",
        )
    )


def _resume_from_base(
    increments: DataFrame, reports: DataFrame, base: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the counts from ``base`` as report 0 and offset ``records_seen`` by its record count."""
    last_reports = increments.select("partition_no", "last_report").distinct()
    base_counts = base.join(last_reports, "partition_no").select(
        "partition_no", "record_key", "last_report", F.col("messages").alias("gain")
    )
    base_totals = base.select(
        "partition_no", F.col("records_seen").alias("seen")
    ).distinct()
    return (
        increments.unionByName(
            base_counts.withColumn("report", F.lit(0)), allowMissingColumns=True
        ),
        join_lookup(reports, base_totals, ["partition_no"], "left").withColumn(
            "records_seen", F.col("records_seen") + F.zeroifnull("seen")
        ),
    )


def _forward_fill_counts(count_ranges: DataFrame) -> DataFrame:
    """Forward-fill each count from ``report`` through ``until``.

    A rare key's count can span many reports, so ranges are chunked and repartitioned first to
    avoid skew.
    """
    chunk_end = F.least(F.col("report") + _REPORTS_PER_CHUNK - 1, F.col("until"))
    return (
        count_ranges.filter(F.col("report") <= F.col("until"))
        .withColumn(
            "report",
            F.explode(F.sequence("report", "until", F.lit(_REPORTS_PER_CHUNK))),
        )
        .repartition("partition_no", "record_key", "report")
        .withColumn("report", F.explode(F.sequence("report", chunk_end)))
    )


def audit_partitions(log: DataFrame) -> DataFrame:
    """Report duplicates, offset gaps, timestamp reversals and the top key per partition."""
    deduplicated = log.groupBy(
        *topics.POSITION_COLUMNS, "record_ts", "record_key"
    ).count()
    key_stats = (
        with_previous(
            deduplicated, _PARTITION_KEY, ["record_offset"], ["record_ts"], like=log
        )
        .groupBy(*_PARTITION_KEY, "record_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count_if(F.col("record_ts") < F.col("before.record_ts")).alias(
                "clock_reversals"
            ),
        )
    )
    has_key = F.col("record_key").isNotNull()
    top_key_order = F.when(has_key, F.struct(-F.col("records"), "record_key"))
    offset_span = F.max("last_offset").cast("decimal(20,0)") - F.min("first_offset") + 1
    return key_stats.groupBy(*_PARTITION_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("repeated_rows").alias("repeated_rows"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (offset_span - F.sum("records")).try_cast("bigint").alias("missing_offsets"),
        F.sum("clock_reversals").alias("clock_reversals"),
        F.min_by("record_key", top_key_order).alias("top_key"),
        F.max(F.when(has_key, F.col("records")).otherwise(0)).alias("top_key_records"),
    )


def reconcile_trades(
    log: DataFrame, trades: DataFrame, topic: str = TRADE.topic
) -> DataFrame:
    """Count published trades that match, differ or are missing in storage, per instrument and day."""
    ticks = with_event_ts(topics.to_ticks(log.filter(F.col("topic") == topic), TRADE))
    decoded = F.struct(
        *TRADE.key, "event_time_ms", F.struct(*TRADE.values).alias("sent")
    )
    published = (
        ticks.select(
            "partition_no", "record_offset", evaluate_once(decoded).alias("tick")
        )
        .select("partition_no", "record_offset", "tick.*")
        .dropna(subset=list(TRADE.key))
        .filter(F.col("event_time_ms") > 0)
        .groupBy(*TRADE.key, "sent")
        .agg(F.count_distinct("partition_no", "record_offset").alias("records"))
    )
    stored = trades.select(*TRADE.key, F.struct(*TRADE.values).alias("stored"))
    match_status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("stored") == F.col("sent"), "matching")
        .otherwise("differing")
    )
    return (
        published.join(stored, list(TRADE.key), "left")
        .groupBy(*INSTRUMENT_KEYS, utc_date("event_ts").alias("event_date"))
        .agg(
            *(
                F.sum(
                    F.when(match_status == name, F.col("records")).otherwise(0)
                ).alias(name)
                for name in ("matching", "differing", "missing")
            )
        )
    )
