"""Jobs that load streams into the store, tail a topic, or count its messages by key."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import Channel
from tickloom.functions.clock import MICROSECOND, MINUTE, collect_timestamps, floor_time
from tickloom.operators import topics
from tickloom.operators.log_reports import key_label
from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import Database, TableSpec
from tickloom.store import rollups
from tickloom.store.loading import load_arrivals, load_records
from tickloom.store.market import MarketStore
from tickloom.streaming.base import StreamJob, accumulate

_PARTITION_KEY = ["topic", "partition_no"]
_RANGE_KEY = [*_PARTITION_KEY, "range_no", "minute"]


class TopicLoader(StreamJob):
    """Idempotently loads a channel's topic into its raw table, with no limit on tick lateness.

    With ``roll_up``, the bars and snapshot are refreshed after every batch.
    """

    def __init__(
        self,
        store: MarketStore,
        channel: Channel,
        topic: str | None = None,
        roll_up: bool = False,
    ):
        super().__init__(store)
        self._store = store
        self._channel = channel
        self._topic = topic or channel.topic
        self._roll_up = roll_up
        self.name = f"load_{self._topic}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic") == self._topic)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_records(self._store, batch, self._channel, self._topic)
        if self._roll_up:
            rollups.refresh_rollups(self._store)


class ArrivalLoader(StreamJob):
    """Loads a channel's typed ticks. ``heard_until`` is the latest receive time in this run."""

    def __init__(self, store: MarketStore, channel: Channel):
        super().__init__(store)
        self._store, self._channel = store, channel
        self.name = f"load_{channel.arrivals}"
        self.heard_until: datetime | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        outcomes = load_arrivals(self._store, batch, self._channel)
        max_recv_ts = collect_timestamps(outcomes, F.max("origin.recv_ts"))
        self.heard_until = max(
            filter(None, (*max_recv_ts, self.heard_until)), default=None
        )


def filter_new_records(
    database: Database, consumer: str, stream: DataFrame, log: DataFrame
) -> DataFrame:
    """Filter ``stream`` to records past the end offsets of ``log`` at ``consumer``'s first run."""
    schema = "topic string, partition_no int, skipped_to bigint"
    end_offsets = database.table(
        TableSpec(f"{consumer}_attached_at", schema, key=_PARTITION_KEY)
    )
    attached_marker = database.note(f"{consumer}.attached")
    if not attached_marker.read():
        end_offsets.insert_absent(
            log.groupBy(*_PARTITION_KEY).agg(F.max("record_offset").alias("skipped_to"))
        )
        attached_marker.write(True)
    is_new = F.coalesce(F.col("record_offset") > F.col("skipped_to"), F.lit(True))
    return (
        join_lookup(stream, end_offsets.read(), _PARTITION_KEY, "left")
        .filter(is_new)
        .drop("skipped_to")
    )


class TopicTail(StreamJob):
    """Appends each topic record to the ``delivered`` table once, from the earliest offset."""

    def __init__(self, database: Database, topic: str):
        super().__init__(database)
        self.name = f"tail_{topic}"
        self._topic = topic
        self.delivered = self.open_table(
            TableSpec(
                "delivered",
                INPUT_SCHEMAS["topic_log"],
                topics.POSITION_COLUMNS,
                time="record_ts",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic") == self._topic).select(
            *topics.RECORD_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.delivered.insert_absent(topics.records(batch, self._topic))


class TopicTailSince(TopicTail):
    """Tails each partition from its first offset with a timestamp at or after ``since``.

    Producer clocks can move backwards, so a record skipped as too old may turn out to follow a
    start offset that arrives later. It is then backfilled from ``history``, the log as a table.
    """

    def __init__(
        self,
        database: Database,
        topic: str,
        since: datetime,
        history: Callable[[], DataFrame],
    ):
        super().__init__(database, topic)
        self._since, self._history = since, history
        self.starts = self.open_table(
            TableSpec(
                "starts",
                "topic string, partition_no int, start bigint",
                key=_PARTITION_KEY,
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_recent = F.col("record_ts") >= self._since
        start_offsets = materialize(
            batch.filter(is_recent)
            .groupBy(*_PARTITION_KEY)
            .agg(F.min("record_offset").alias("found"))
            .join(
                self.starts.read().withColumnRenamed("start", "known"),
                _PARTITION_KEY,
                "full",
            )
            .withColumn("start", F.least("found", "known"))
        )
        records = _filter_from_start_offsets(batch, start_offsets)
        changed_offsets = start_offsets.filter(
            ~F.col("start").eqNullSafe(F.col("known"))
        )
        has_changes = not changed_offsets.isEmpty()
        if has_changes and batch_id > 0:
            records = records.unionByName(
                _filter_from_start_offsets(
                    self.prepare(self._history()).filter(~is_recent), changed_offsets
                )
            )
        super().process(records, batch_id)
        if has_changes:
            self.starts.upsert(changed_offsets)


def _filter_from_start_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    joined = join_lookup(records, start_offsets, _PARTITION_KEY)
    return joined.filter(F.col("record_offset") >= F.col("start"))


class KeyCounts(StreamJob):
    """Maintains message counts per topic and key in the ``key_counts`` table.

    Records can be redelivered at any time, so counted offsets are tracked in bitmasks of 64
    offsets each. A batch reads only the masks in its own time range, and days that the log no
    longer retains can be deleted from ``counted``.
    """

    name = "key_counts"

    def __init__(self, database: Database):
        super().__init__(database)
        self.counted = self.open_table(
            TableSpec(
                "counted_offsets",
                "topic string, partition_no int, range_no bigint, minute timestamp, "
                "counted_in bigint, mask bigint",
                key=[*_RANGE_KEY, "counted_in"],
                time="minute",
            )
        )
        self.counts = self.open_table(
            TableSpec(
                "key_counts",
                "topic string, record_key string, messages bigint, last_record_ts timestamp, "
                "last_batch bigint",
                key=["topic", "record_key"],
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*topics.POSITION_COLUMNS, "record_ts", key_label())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = batch.distinct().withColumns(
            {
                "range_no": F.shiftright("record_offset", 6),
                "minute": floor_time("record_ts", MINUTE),
                "bit": F.expr("shiftleft(1L, int(record_offset & 63))"),
            }
        )
        if batch_id:
            new_records = materialize(new_records)
            previous_masks = (
                self.counted.during(new_records, "minute", MICROSECOND)
                .filter(F.col("counted_in") < batch_id)
                .groupBy(*_RANGE_KEY)
                .agg(F.bit_or("mask").alias("mask"))
            )
            is_new = F.zeroifnull("mask").bitwiseAND(F.col("bit")) == 0
            new_records = new_records.join(previous_masks, _RANGE_KEY, "left").filter(
                is_new
            )
        new_records = materialize(
            new_records.withColumn("counted_in", F.lit(batch_id).cast("bigint"))
        )
        masks = new_records.groupBy(*_RANGE_KEY, "counted_in").agg(
            F.bit_or("bit").alias("mask")
        )
        increments = new_records.groupBy("topic", "record_key").agg(
            F.count("*").alias("messages"), F.max("record_ts").alias("last_record_ts")
        )
        self.database.run_together(
            lambda: self.counted.insert_absent(materialize(masks)),
            lambda: accumulate(
                self.counts, increments, batch_id, ["messages"], ["last_record_ts"]
            ),
        )
