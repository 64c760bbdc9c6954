"""Jobs that normalize raw socket frames and publish them to the trade and quote topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, TRADE, Channel
from tickloom.operators import frames, topics
from tickloom.operators.subscriptions import validate_settings
from tickloom.session import materialize
from tickloom.sources import captures
from tickloom.sources.inputs import read_frames, read_table, stream_frames
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import Database, TableSpec
from tickloom.streaming.ingest import CaptureWorker, IngestWorker

REJECTED_FRAMES = TableSpec(
    "rejected_frames",
    f"{INPUT_SCHEMAS['feed_frames']}, reason string, bad_key string",
    key=["frame_id"],
    time="recv_ts",
)


def frames_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw frames received on the trade and book channels."""
    raw_frames = read_table(spark, data_dir, "feed_frames")
    return raw_frames.filter(F.col("channel").isin(TRADE.name, BOOK.name))


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each frame's payload from its envelope as JSON text, skipping frames with none."""
    return (
        frames.unwrap(read_frames(spark, data_dir))
        .filter(F.col("wrapped").isNotNull())
        .select("frame_id", "wrapped", frames.payload_text().alias("payload"))
    )


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid trade frames into flat, typed records."""
    return frames.normalize(read_frames(spark, data_dir), TRADE)


def normalize_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid best bid and ask frames into flat, typed records."""
    return frames.normalize(read_frames(spark, data_dir), BOOK)


def rejected_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the frames that fail to parse or convert, for inspection and later replay."""
    quarantine = Database(spark, out_dir).table(REJECTED_FRAMES)
    quarantine.insert_absent(
        materialize(frames.get_rejected_frames(read_frames(spark, data_dir)))
    )
    return quarantine.read().select(
        "frame_id", "vendor", "shard", "reason", "bad_key", "frame"
    )


def frame_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the envelopes, payload fields and JSON types observed for each vendor."""
    return frames.profile_payload_fields(read_frames(spark, data_dir))


def merge_feeds(
    spark: SparkSession,
    data_dir: str,
    topic_names: Mapping[str, str] = topics.DEFAULT_TOPICS,
) -> DataFrame:
    """Merge frames from all connections into one log of keyed JSON records, tagged by topic."""
    records = topics.encode(read_frames(spark, data_dir), topic_names)
    return records.filter(F.col("reason").isNull()).select(*topics.RECORD_COLUMNS)


def trade_topic_records(
    spark: SparkSession, data_dir: str, topic: str = TRADE.topic
) -> DataFrame:
    """Encode raw trade frames as records for the given topic."""
    return merge_feeds(spark, data_dir, {TRADE.name: topic})


def book_topic_records(
    spark: SparkSession, data_dir: str, topic: str = BOOK.topic
) -> DataFrame:
    """Encode raw book frames as records for the given topic."""
    return merge_feeds(spark, data_dir, {BOOK.name: topic})


def ingest_trade_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream trade frames to the trade topic and return the topic's contents."""
    return _ingest_channel(spark, data_dir, out_dir, TRADE)


def ingest_book_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream book frames to the quote topic and return the topic's contents."""
    return _ingest_channel(spark, data_dir, out_dir, BOOK)


def run_ingest_worker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trade_topic: str = TRADE.topic,
    book_topic: str = BOOK.topic,
    validate_only: bool = False,
) -> DataFrame:
    """Stream frames matching the worker's subscriptions into one log with two topics.

    If ``validate_only`` is set, publish nothing and return the settings validation result for
    each vendor.
    """
    settings = read_table(spark, data_dir, "worker_settings")
    if validate_only:
        return validate_settings(settings)
    topic_names = {TRADE.name: trade_topic, BOOK.name: book_topic}
    worker = IngestWorker(Database(spark, out_dir), topic_names, settings)
    worker.drain(stream_frames(spark, data_dir))
    return worker.topic_log.read().select(
        F.col("record_offset").alias("frame_id"),
        "vendor",
        "shard",
        "topic",
        "record_key",
    )


def ingest_captures(
    spark: SparkSession,
    capture_dir: str,
    out_dir: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Publish a directory of raw JSON Lines captures and return each line's publish status.

    Streaming mode processes only new files. Batch mode reads all files and overwrites the output
    of any previous batch run.
    """
    worker = CaptureWorker(Database(spark, out_dir), keep_failed=True)
    if streaming:
        worker.drain(captures.stream_lines(spark, capture_dir))
    else:
        worker.process(captures.read_lines(spark, capture_dir), batch_id=0)
    metadata_columns = ["line_id", "vendor", "channel", "shard"]
    line_results = worker.failed_frames.read().select(
        *metadata_columns, F.lit(False).alias("published")
    )
    for channel in CHANNELS:
        records = worker.topic_log.read().filter(F.col("topic") == channel.topic)
        parsed_value = F.from_json("record_value", topics.value_schema(channel))
        field_aliases = zip(
            (channel.id_column, *channel.amounts), ("tick_id", "price", "qty")
        )
        published = records.withColumns(
            {"channel": F.lit(channel.name), "value": parsed_value}
        ).select(
            *metadata_columns,
            F.lit(True).alias("published"),
            "record_key",
            *(F.col("value")[field].alias(name) for field, name in field_aliases),
        )
        line_results = line_results.unionByName(published, allowMissingColumns=True)
    return line_results


def _ingest_channel(
    spark: SparkSession, data_dir: str, out_dir: str | None, channel: Channel
) -> DataFrame:
    worker = IngestWorker(Database(spark, out_dir), {channel.name: channel.topic})
    worker.drain(stream_frames(spark, data_dir))
    return (
        worker.topic_log.read()
        .withColumn("value", F.from_json("record_value", topics.value_schema(channel)))
        .select(F.col("record_offset").alias("frame_id"), "record_key", "value.*")
    )
