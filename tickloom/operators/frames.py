"""Parse raw socket frames into normalised ticks. All transformations are row-wise, with no shuffle.

A malformed frame never fails a job. It is kept with a ``reason``: ``bad_json`` if its payload
is not a JSON object, or ``bad_number`` if an amount is not a finite decimal number.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import (
    CHANNELS,
    ENVELOPE_KEY,
    EVENT_TIME_KEY,
    SYMBOL_KEY,
    Channel,
)
from tickloom.functions import json_values as json
from tickloom.functions.amounts import is_finite, parse_double
from tickloom.functions.columns import evaluate_once

_FRAME = json.JsonObject("document")
_ENVELOPE_PAYLOAD = _FRAME.child(ENVELOPE_KEY)


def unwrap(frames: DataFrame) -> DataFrame:
    """Parse the ``frame`` column (text or UTF-8 bytes) and locate each frame's payload.

    ``wrapped`` is true if the payload is inside an envelope, false if it is the frame itself, and
    null if there is no JSON object payload. Only one envelope level is unwrapped.
    """
    is_bare = _FRAME.member(ENVELOPE_KEY).isNull() & _FRAME.exists()
    wrapped = F.when(
        _FRAME.is_whole(), F.when(_ENVELOPE_PAYLOAD.exists(), True).when(is_bare, False)
    )
    return json.with_parsed_json(frames, _frame_text()).withColumn(
        "wrapped", evaluate_once(wrapped)
    )


def payload_text() -> Column:
    """Return the full payload of an unwrapped frame as JSON text, or null if it has none."""
    wrapped = F.col("wrapped")
    is_simplified = F.col("simplified").isNotNull()
    return F.coalesce(
        json.extract_raw_member(
            F.when(is_simplified & wrapped, _frame_text()), ENVELOPE_KEY
        ),
        F.when(is_simplified & ~wrapped, _frame_text()),
        from_payload(json.JsonObject.text),
    )


def from_payload(extract: Callable[[json.JsonObject], Column]) -> Column:
    """Apply ``extract`` to the payload of an unwrapped frame; return null if it has none."""
    wrapped = F.col("wrapped")
    return F.when(wrapped, extract(_ENVELOPE_PAYLOAD)).when(~wrapped, extract(_FRAME))


def per_channel(
    build_expr: Callable[[Channel], Column], channels: Sequence[Channel]
) -> Column:
    """Select the expression for each row's ``channel``, or null if it is not in ``channels``."""
    return F.coalesce(
        *(
            F.when(F.col("channel") == channel.name, build_expr(channel))
            for channel in channels
        )
    )


def validate_frames(frames: DataFrame, channels: Sequence[Channel] = ()) -> DataFrame:
    """Unwrap frames, optionally filtered to ``channels``, and add a rejection ``reason``.

    ``reason`` is null for a valid frame, and ``bad_key`` names the first invalid amount. A missing
    symbol, time or id, or a negative amount, passes here and is rejected by the table constraints.
    """
    if channels:
        frames = frames.filter(
            F.col("channel").isin(*(channel.name for channel in channels))
        )
    has_payload = F.col("wrapped").isNotNull()
    reason = (
        F.when(F.col("numbers").isNull(), "unknown_channel")
        .when(~has_payload, "bad_json")
        .when(F.col("bad_key").isNotNull(), "bad_number")
    )
    return (
        unwrap(frames)
        .withColumn(
            "numbers", evaluate_once(per_channel(_parse_numbers, channels or CHANNELS))
        )
        .withColumn(
            "bad_key",
            F.when(has_payload, per_channel(_first_bad_key, channels or CHANNELS)),
        )
        .withColumn("reason", reason)
    )


def get_rejected_frames(frames: DataFrame) -> DataFrame:
    """Return the trade and book frames that fail to parse or convert, with their original text."""
    return (
        validate_frames(frames)
        .filter(F.col("reason").isin("bad_json", "bad_number"))
        .select(*frames.columns, "reason", "bad_key")
    )


def with_symbol(frames: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Validate the frames of the given channels and add their ``symbol``."""
    return validate_frames(frames, channels).withColumn(
        "symbol", evaluate_once(_symbol())
    )


def record(channel: Channel) -> Column:
    """Build the normalised record struct for a frame prepared by ``with_symbol``."""
    return F.struct(
        "vendor",
        "symbol",
        _parse_integer(EVENT_TIME_KEY).alias("event_time"),
        _parse_integer(channel.id_key).alias(channel.id_column),
        *(
            F.col("numbers")[index].alias(name)
            for index, name in enumerate(channel.amounts)
        ),
        *_parse_flags(channel),
    )


def normalize(frames: DataFrame, channel: Channel) -> DataFrame:
    """Convert a channel's valid frames to flat records, with amounts as doubles."""
    valid_frames = with_symbol(frames, [channel]).filter(F.col("reason").isNull())
    return valid_frames.withColumn("record", record(channel)).select(
        "frame_id", "record.*"
    )


def to_ticks(
    frames: DataFrame, channel: Channel, *, assume_time: bool = False
) -> DataFrame:
    """Map all of a channel's frames to its table columns, preserving exact amounts.

    Some feeds omit the event time. With ``assume_time``, those ticks fall back to their receive
    time and are flagged with ``time_assumed``.
    """
    use_recv_time = F.lit(assume_time) & _payload_field_text(EVENT_TIME_KEY).isNull()
    event_time = F.when(use_recv_time, F.unix_millis("recv_ts")).otherwise(
        _parse_integer(EVENT_TIME_KEY)
    )
    return validate_frames(frames, [channel]).select(
        "frame_id",
        "recv_ts",
        _frame_text().alias("frame"),
        "reason",
        "vendor",
        _symbol().alias("symbol"),
        _parse_integer(channel.id_key).alias(channel.id_column),
        event_time.alias("event_time_ms"),
        use_recv_time.alias("time_assumed"),
        *(_parse_amount(key).alias(column) for column, key in channel.amounts.items()),
        *_parse_flags(channel),
    )


def profile_payload_fields(frames: DataFrame) -> DataFrame:
    """Profile each vendor's payload fields: JSON types, counts, and first and last seen times.

    Normalisation ignores unknown fields, so schema drift shows up here first.
    """
    fields = unwrap(frames).select(
        "vendor",
        "channel",
        "wrapped",
        "recv_ts",
        F.explode(from_payload(json.JsonObject.members)).alias("member_name", "value"),
    )
    json_type = json.json_type(F.col("value")).alias("json_type")
    return fields.groupBy("vendor", "channel", "wrapped", "member_name", json_type).agg(
        F.count("*").alias("frames"),
        F.min("recv_ts").alias("first_recv_ts"),
        F.max("recv_ts").alias("last_recv_ts"),
    )


def _symbol() -> Column:
    return json.as_string(_payload_field(SYMBOL_KEY))


def _frame_text() -> Column:
    return F.col("frame").cast("string")


def _payload_field(key: str) -> Column:
    return from_payload(lambda payload: payload.member(key))


def _payload_field_text(key: str) -> Column:
    return from_payload(lambda payload: payload.member_text(key))


def _parse_numbers(channel: Channel) -> Column:
    return F.array(
        *(parse_double(_payload_field_text(key)) for key in channel.amounts.values())
    )


def _first_bad_key(channel: Channel) -> Column:
    keys = enumerate(channel.amounts.values())
    return F.coalesce(
        *(F.when(~is_finite(F.col("numbers")[index]), key) for index, key in keys)
    )


def _parse_integer(key: str) -> Column:
    return json.as_integer(_payload_field(key), quoted=True)


def _parse_amount(key: str) -> Column:
    text = json.parsed_text(_frame_text())
    envelope_amount = json.reread_amount(text, ENVELOPE_KEY, key)
    reparsed = F.when(F.col("wrapped"), envelope_amount).otherwise(
        json.reread_amount(text, key)
    )
    return json.as_amount(_payload_field(key), reparsed, quoted=True)


def _parse_flags(channel: Channel) -> list[Column]:
    return [
        json.is_truthy(_payload_field(key)).alias(column)
        for column, key in channel.flags.items()
    ]
