"""Serialization of ticks to and from keyed JSON topic records.

A topic log has the columns ``topic``, ``partition_no``, ``record_offset``, ``record_ts``,
``record_key`` and ``record_value``. The first three uniquely identify a record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import CHANNELS, Channel
from tickloom.functions import json_values as json
from tickloom.functions.columns import evaluate_once
from tickloom.operators import frames as frame_ops

POSITION_COLUMNS = ("topic", "partition_no", "record_offset")
RECORD_COLUMNS = (*POSITION_COLUMNS, "record_ts", "record_key", "record_value")
DEFAULT_TOPICS = {channel.name: channel.topic for channel in CHANNELS}
DEFAULT_PARTITIONS = 16

_VALUE = json.JsonObject("document")


def encode(
    frames: DataFrame,
    topics: Mapping[str, str] = DEFAULT_TOPICS,
    num_partitions: int = DEFAULT_PARTITIONS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Encode frames from the channels in ``topics`` as records for the corresponding topics.

    The symbol is the record key and determines the partition; the frame id is the offset.
    Null fields are included in the JSON. A frame that cannot be published has a ``reason`` and
    its raw ``frame`` text instead of a value. The ``carried`` columns are passed through.
    """
    enabled_channels = [channel for channel in CHANNELS if channel.name in topics]
    topic = frame_ops.per_channel(
        lambda channel: F.lit(topics[channel.name]), enabled_channels
    )
    value = frame_ops.per_channel(
        lambda channel: F.to_json(
            frame_ops.record(channel), {"ignoreNullFields": "false"}
        ),
        enabled_channels,
    )
    return (
        frame_ops.with_symbol(frames, enabled_channels)
        .withColumn("record_key", F.nullif("symbol", F.lit("")))
        .select(
            topic.alias("topic"),
            F.pmod(F.hash("record_key"), F.lit(num_partitions)).alias("partition_no"),
            F.col("frame_id").alias("record_offset"),
            F.col("recv_ts").alias("record_ts"),
            "record_key",
            F.when(F.col("reason").isNull(), value).alias("record_value"),
            "vendor",
            "channel",
            "shard",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("frame").cast("string")).alias(
                "frame"
            ),
            *carried,
        )
    )


def value_schema(channel: Channel) -> str:
    """Return the schema of the JSON written by ``encode``. Use ``decode`` for other producers."""
    fields = [
        "vendor string",
        "symbol string",
        "event_time bigint",
        f"{channel.id_column} bigint",
    ]
    fields += [f"{name} double" for name in channel.amounts]
    return ", ".join([*fields, *(f"{name} boolean" for name in channel.flags)])


def records(topic_log: DataFrame, topic: str) -> DataFrame:
    """Return the records of one topic with duplicate rows removed."""
    return topic_log.filter(F.col("topic") == topic).select(*RECORD_COLUMNS).distinct()


def decode(topic_records: DataFrame, channel: Channel) -> DataFrame:
    """Parse the ``channel`` fields of each record, keeping its partition, offset, timestamp and key.

    ``decoded`` indicates whether the value is a JSON object. A field that is missing or has
    the wrong type yields null in that column only. Amounts are parsed as doubles.
    """
    return _with_document(topic_records).select(
        "partition_no",
        "record_offset",
        "record_ts",
        "record_key",
        F.col("document").isNotNull().alias("decoded"),
        *_parse_key_columns(channel, time_column="event_time"),
        *(
            json.as_finite_double(_VALUE.member(name)).alias(name)
            for name in channel.amounts
        ),
        *_parse_flags(channel),
    )


def to_ticks(topic_records: DataFrame, channel: Channel) -> DataFrame:
    """Add the channel's table columns to each record, parsing amounts without precision loss."""
    return _with_document(topic_records).select(
        *topic_records.columns,
        F.when(F.col("document").isNull(), "bad_json").alias("reason"),
        *_parse_key_columns(channel, time_column="event_time_ms"),
        *(_parse_amount(name) for name in channel.amounts),
        *_parse_flags(channel),
    )


def _with_document(topic_records: DataFrame) -> DataFrame:
    """Add the parsed value as ``document``, which is null unless the value is a JSON object."""
    valid_document = F.when(_VALUE.is_whole() & _VALUE.exists(), F.col("document"))
    parsed = json.with_parsed_json(topic_records, "record_value")
    return parsed.withColumn("document", evaluate_once(valid_document))


def _parse_key_columns(channel: Channel, time_column: str) -> list[Column]:
    return [
        json.as_string(_VALUE.member("vendor")).alias("vendor"),
        json.as_string(_VALUE.member("symbol")).alias("symbol"),
        json.as_integer(_VALUE.member("event_time")).alias(time_column),
        json.as_integer(_VALUE.member(channel.id_column)).alias(channel.id_column),
    ]


def _parse_amount(name: str) -> Column:
    reparsed = json.reread_amount(json.parsed_text("record_value"), name)
    return json.as_amount(_VALUE.member(name), reparsed).alias(name)


def _parse_flags(channel: Channel) -> list[Column]:
    return [json.as_boolean(_VALUE.member(name)).alias(name) for name in channel.flags]
