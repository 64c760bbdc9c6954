"""Ingest jobs that publish raw frames as topic records and track outcome counts."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import CONNECTION_KEYS
from tickloom.functions.clock import MINUTE
from tickloom.operators import feed_metrics, frames, topics
from tickloom.operators.subscriptions import MAX_SHARD_SIZE, ShardMap, validate_settings
from tickloom.session import materialize
from tickloom.sources import captures
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import Database, TableSpec
from tickloom.streaming.base import BatchLog, BatchSink, StreamJob, accumulate

logger = logging.getLogger(__name__)

UNSUBSCRIBED = "unsubscribed"
OUTCOMES = ("received", "published", "failed")

_OUTCOME_COLUMNS = ", ".join(f"{name} bigint" for name in OUTCOMES)


def settings_pass(settings: DataFrame) -> bool:
    """Return whether every vendor's settings are valid, logging a warning for each failure."""
    passed = True
    for failure in (
        validate_settings(settings).filter(~F.col("passed")).toLocalIterator()
    ):
        passed = False
        if not failure.symbols_ok:
            logger.warning("%s subscribes to no symbol", failure.vendor)
        if not failure.shard_size_ok:
            message = "%s has shard size %d, outside 1 to %d"
            logger.warning(message, failure.vendor, failure.shard_size, MAX_SHARD_SIZE)
    logger.info("settings validation %s", "passed" if passed else "failed")
    return passed


class IngestWorker(StreamJob):
    """Publishes frames from the channels in ``topic_names`` as keyed JSON records.

    With ``settings``, only subscribed symbols on enabled channels are published, tagged with
    their assigned shard; invalid settings only log warnings. Records go to ``sink``, which
    defaults to the ``topic_log`` table in the job's database, where they are written exactly once.
    With ``keep_failed``, failed frames go to ``failed_frames`` with their reason and raw text.
    """

    name = "ingest"
    # String columns passed through from the input frames to records and failed frames.
    carried: tuple[str, ...] = ()

    def __init__(
        self,
        database: Database,
        topic_names: Mapping[str, str] = topics.DEFAULT_TOPICS,
        settings: DataFrame | None = None,
        sink: BatchSink | None = None,
        keep_failed: bool = False,
    ):
        super().__init__(database)
        connection_ddl = "vendor string, shard string"
        labels_ddl = ", ".join(
            [connection_ddl, *(f"{name} string" for name in self.carried)]
        )
        self.topic_log = BatchLog(
            database, "topic_log", f"{INPUT_SCHEMAS['topic_log']}, {labels_ddl}"
        )
        self.failed_frames = None
        if keep_failed:
            frame_ddl = "record_offset bigint, record_ts timestamp, channel string, frame string"
            self.failed_frames = BatchLog(
                database, "failed_frames", f"{frame_ddl}, reason string, {labels_ddl}"
            )
        self.batch_counts = BatchLog(
            database,
            "ingest_counts",
            f"{connection_ddl}, {_OUTCOME_COLUMNS}, {UNSUBSCRIBED} bigint",
        )
        self._topic_names = topic_names
        self._sink = sink or self.topic_log
        self._shards = None
        if settings is not None:
            settings_pass(settings)
            self._shards = ShardMap(settings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = topics.encode(stream, self._topic_names, carried=self.carried)
        return records if self._shards is None else self._apply_subscriptions(records)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            published = batch.filter(F.col("reason").isNull())
            self._sink.write(published, batch_id)
            if self.failed_frames:
                self.failed_frames.write(
                    batch.filter(F.col("reason") != UNSUBSCRIBED), batch_id
                )
            counts = materialize(_count_outcomes(batch))
        finally:
            batch.unpersist()
        self.batch_counts.write(counts, batch_id)
        for row in counts.filter(F.col("failed") > 0).toLocalIterator(
            prefetchPartitions=True
        ):
            message = "batch %d: %d of %d frames failed on %s %s"
            logger.warning(
                message, batch_id, row.failed, row.received, row.vendor, row.shard
            )

    def counts(self) -> DataFrame:
        """Return cumulative frame counts by outcome for each connection."""
        totals = (F.sum(name).alias(name) for name in (*OUTCOMES, UNSUBSCRIBED))
        return self.batch_counts.read().groupBy(*CONNECTION_KEYS).agg(*totals)

    def _apply_subscriptions(self, records: DataFrame) -> DataFrame:
        """Assign shards and flag unsubscribed frames, which count under their source connection."""
        renamed = records.withColumnRenamed("shard", "label")
        with_symbol = renamed.withColumn("symbol", F.col("record_key"))
        reason = F.coalesce("reason", F.when(F.col("shard").isNull(), UNSUBSCRIBED))
        tagged = self._shards.tag(with_symbol)
        return tagged.withColumns(
            {"shard": F.coalesce("shard", "label"), "reason": reason}
        )


class CaptureWorker(IngestWorker):
    """Publishes lines from raw text captures. Records and failed lines keep their ``line_id``.

    Takes ``captures.stream_lines`` as input. For batch ingestion, pass the result of
    ``captures.read_lines`` to ``process``; a rerun with the same batch ID overwrites its output.
    """

    name = "ingest_captures"
    carried = ("line_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(super().prepare(captures.lines_to_frames(batch)), batch_id)


def _count_outcomes(records: DataFrame) -> DataFrame:
    reason = F.col("reason")
    return records.groupBy(*CONNECTION_KEYS).agg(
        F.count("*").alias("received"),
        F.count_if(reason.isNull()).alias("published"),
        F.count_if(reason != UNSUBSCRIBED).alias("failed"),
        F.count_if(reason == UNSUBSCRIBED).alias(UNSUBSCRIBED),
    )


class IngestMetrics(StreamJob):
    """Maintains sliding-window counts of received, published and failed frames.

    Counts accumulate in the ``ingest_spans`` table, so there is no state to expire and late frames
    are never dropped. Each batch's totals are logged and appear in the query's progress reports.
    """

    name = "ingest_metrics"

    def __init__(
        self,
        database: Database,
        length: timedelta = 5 * MINUTE,
        slide: timedelta = MINUTE,
    ):
        super().__init__(database)
        self._length, self._slide = length, slide
        self.spans = self.open_table(
            TableSpec(
                "ingest_spans",
                f"vendor string, channel string, span_start timestamp, {_OUTCOME_COLUMNS}, "
                "last_batch bigint",
                key=["vendor", "channel", "span_start"],
                time="span_start",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated = frames.validate_frames(stream).select(
            "vendor", "channel", "recv_ts", "reason"
        )
        return validated.observe("frames", *feed_metrics.outcome_count_aggs())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step_counts = materialize(
            feed_metrics.count_outcomes_per_step(batch, self._slide)
        )
        totals = step_counts.agg(
            *(F.zeroifnull(F.sum(name)) for name in OUTCOMES)
        ).collect()[0]
        logger.info("batch %d: %d received, %d published, %d failed", batch_id, *totals)
        increments = feed_metrics.compute_sliding_counts(
            step_counts, self._length, self._slide
        )
        accumulate(self.spans, increments, batch_id, sums=OUTCOMES)
