"""Streaming monitors for topic activity reports and per-connection worker metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import CONNECTION_KEYS
from tickloom.functions.clock import collect_timestamps
from tickloom.operators import frames, log_reports, scrapes
from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize
from tickloom.sources.tables import Database, TableSpec
from tickloom.streaming.base import StreamJob, accumulate, deduplicate_across_batches

_PARTITION_KEY = ["partition_no"]


class ActivityReports(StreamJob):
    """Reports cumulative counts by key once per ``every`` records in a partition.

    Counting starts at the first offset with a timestamp at or after ``since``, or at the earliest
    offset if unset. Reports are cumulative, so a batch resumes from the last report before its
    lowest offset. In-order batches only append; out-of-order batches recompute later reports.
    """

    def __init__(
        self,
        database: Database,
        topic: str,
        since: datetime | None = None,
        every: int = 50,
    ):
        super().__init__(database)
        self.name = f"activity_{topic}"
        self._topic = topic
        self._since = since
        self._every = every
        self._journal = self.open_table(
            TableSpec(
                "activity_journal",
                "partition_no int, record_offset bigint, record_ts timestamp, record_key string, "
                "first_batch bigint",
                key=[*_PARTITION_KEY, "record_offset"],
                time="record_ts",
            )
        )
        # Each partition's highest offset and the earliest timestamp its next report may need.
        self._heads = self.open_table(
            TableSpec(
                "activity_heads",
                "partition_no int, top bigint, needed_from timestamp",
                _PARTITION_KEY,
            )
        )
        self.reports = self.open_table(
            TableSpec(
                "activity_reports",
                "partition_no int, records_seen bigint, record_key string, reported_ts timestamp, "
                "messages bigint, last_offset bigint",
                key=[*_PARTITION_KEY, "records_seen", "record_key"],
                time="reported_ts",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return log_reports.select_keyed_records(stream, self._topic)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        offset = F.col("record_offset")
        record_ts = F.col("record_ts")
        offset_ranges = materialize(
            deduplicate_across_batches(self._journal, batch, batch_id)
            .groupBy(*_PARTITION_KEY)
            .agg(
                F.min(offset).alias("low"),
                F.max(offset).alias("high"),
                F.min(record_ts).alias("ts"),
            )
            .join(self._heads.read(), _PARTITION_KEY, "left")
        )
        if offset_ranges.isEmpty():
            return
        scan_start = None
        if offset_ranges.filter(F.col("low") <= F.col("top")).isEmpty():
            (scan_start,) = collect_timestamps(
                offset_ranges, F.min(F.least("ts", "needed_from"))
            )
        baseline = self._last_standing_reports(offset_ranges, scan_start)
        baseline_positions = baseline.drop("record_key", "messages").distinct()
        partition_state = materialize(
            offset_ranges.join(baseline_positions, _PARTITION_KEY, "left")
        )
        records = self._to_count(
            join_lookup(
                self._journal.between(scan_start), partition_state, _PARTITION_KEY
            )
        )

        def filter_superseded(reports: DataFrame) -> DataFrame:
            joined = join_lookup(
                reports, partition_state.select(*_PARTITION_KEY, "low"), _PARTITION_KEY
            )
            return joined.filter(F.col("last_offset") >= F.col("low"))

        self.reports.replace_from(
            scan_start,
            log_reports.build_key_reports(records, self._every, baseline),
            filter_superseded,
        )
        start_times = records.groupBy(*_PARTITION_KEY).agg(
            F.min(record_ts).alias("counted_from")
        )
        self._heads.upsert(
            partition_state.join(start_times, _PARTITION_KEY, "left").select(
                *_PARTITION_KEY,
                F.greatest("top", "high").alias("top"),
                F.least("counted_from", "reported_ts").alias("needed_from"),
            )
        )

    def _last_standing_reports(
        self, offset_ranges: DataFrame, scan_start: datetime | None
    ) -> DataFrame:
        """Return the rows of each affected partition's last report before its lowest new offset."""
        previous = join_lookup(
            self.reports.between(scan_start), offset_ranges, _PARTITION_KEY
        )
        previous = previous.filter(F.col("last_offset") < F.col("low")).select(
            *self.reports.columns
        )
        latest = previous.groupBy(*_PARTITION_KEY).agg(
            F.max("records_seen").alias("records_seen")
        )
        return materialize(join_lookup(previous, materialize(latest), latest.columns))

    def _to_count(self, records: DataFrame) -> DataFrame:
        """Return records after each partition's baseline report, or else from its start offset."""
        offset = F.col("record_offset")
        records = records.filter(F.coalesce(offset > F.col("last_offset"), F.lit(True)))
        if self._since:
            is_eligible = F.col("last_offset").isNotNull() | (
                F.col("record_ts") >= self._since
            )
            start_offsets = (
                records.filter(is_eligible)
                .groupBy(*_PARTITION_KEY)
                .agg(F.min(offset).alias("start"))
            )
            records = join_lookup(records, materialize(start_offsets), _PARTITION_KEY)
            records = records.filter(offset >= F.col("start"))
        return materialize(
            records.select(*_PARTITION_KEY, offset, "record_ts", "record_key")
        )


class WorkerMetrics(StreamJob):
    """Maintains per-connection counters and wait-time histograms in the ``worker_metrics`` table.

    Takes two streams: frames, then connection failures. Failures are deduplicated across batches
    so that a redelivered failure counts only once.
    """

    name = "worker_metrics"

    def __init__(self, database: Database):
        super().__init__(database)
        self._failures = self.open_table(
            TableSpec(
                "counted_failures",
                "vendor string, shard string, drop_ts timestamp, first_batch bigint",
                key=[*CONNECTION_KEYS, "drop_ts"],
                time="drop_ts",
            )
        )
        self.readings = self.open_table(
            TableSpec(
                "worker_metrics",
                "vendor string, shard string, metric string, le string, "
                f"reading {scrapes.READING_TYPE}, last_batch bigint",
                key=[*CONNECTION_KEYS, "metric", "le"],
            )
        )

    def prepare(self, raw_frames: DataFrame, failures: DataFrame) -> DataFrame:
        validated = frames.validate_frames(raw_frames).select(
            *CONNECTION_KEYS, "reason", "wait_seconds"
        )
        return validated.unionByName(
            failures.select(*CONNECTION_KEYS, "drop_ts"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        is_frame = F.col("drop_ts").isNull()
        failures = deduplicate_across_batches(
            self._failures, batch.filter(~is_frame), batch_id
        )
        events = batch.filter(is_frame).unionByName(failures, allowMissingColumns=True)
        accumulate(
            self.readings,
            scrapes.compute_metric_increments(events),
            batch_id,
            ["reading"],
        )
