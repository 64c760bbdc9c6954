"""Validate, deduplicate and load ticks into the raw tables.

Every incoming row is either stored or quarantined with a rejection reason. Stored rows record
their origin, so loading one again is detected as a replay: it is reported as accepted again and
nothing is written. This makes loads idempotent and safe to retry after an interruption.
The quarantine is an audit log: a row stays in it even if a later attempt is accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import Channel
from tickloom.operators import frames as frame_ops
from tickloom.operators import topics
from tickloom.operators.constraints import with_rejection_reason
from tickloom.session import materialize
from tickloom.store.market import MarketStore
from tickloom.store.rollups import mark_dirty_minutes

DUPLICATE_KEY = "duplicate_key"


def load_arrivals(
    store: MarketStore, arrivals: DataFrame, channel: Channel, source: str | None = None
) -> DataFrame:
    """Load typed ticks. ``source`` names the sequence in which ``arrival_id`` is unique.

    For duplicate keys, the row with the lowest ID is kept even if it is loaded later. Returns the
    incoming rows with their ``origin`` and rejection ``reason``, which is null if accepted.
    """
    origin = _build_origin(source or channel.arrivals, "arrival_id", "recv_ts")
    incoming_df = arrivals.withColumns(
        {"origin": origin, "reason": _null_text(), "text": _null_text()}
    )
    return _load_or_quarantine(store, incoming_df, channel, may_displace=True)


def load_frames(
    store: MarketStore,
    frames_df: DataFrame,
    channel: Channel,
    *,
    assume_time: bool = False,
) -> DataFrame:
    """Parse and load a channel's raw frames. See ``load_arrivals`` for the return value."""
    incoming_df = frame_ops.to_ticks(
        frames_df, channel, assume_time=assume_time
    ).withColumns(
        {
            "origin": _build_origin("feed_frames", "frame_id", "recv_ts"),
            "text": F.col("frame"),
        }
    )
    return _load_or_quarantine(store, incoming_df, channel, passed_on=("time_assumed",))


def load_records(
    store: MarketStore, log_df: DataFrame, channel: Channel, topic: str
) -> DataFrame:
    """Decode and load a topic's records. See ``load_arrivals`` for the return value.

    For duplicate keys, the record with the lowest offset is kept even if it is in a later batch.
    """
    origin = _build_origin(
        topic, "record_offset", "record_ts", partition="partition_no"
    )
    incoming_df = topics.to_ticks(
        log_df.filter(F.col("topic") == topic), channel
    ).withColumns({"origin": origin, "text": F.col("record_value")})
    return _load_or_quarantine(
        store, incoming_df, channel, may_displace=True, repeats=True
    )


def retry_orphans(store: MarketStore, channel: Channel) -> DataFrame:
    """Retry ticks quarantined for an unknown vendor or symbol, which may now be registered.

    See ``load_arrivals`` for the return value.
    """
    rejected_df = store.quarantine(channel).read()
    orphans_df = rejected_df.filter(F.col("reason").isin("fk_vendor", "fk_symbol"))
    return _load_or_quarantine(
        store, orphans_df.withColumn("reason", _null_text()), channel
    )


def accepted(outcomes_df: DataFrame) -> DataFrame:
    """Filter load outcomes to the accepted rows, which have no rejection reason."""
    return outcomes_df.filter(F.col("reason").isNull())


def _load_or_quarantine(
    store: MarketStore,
    incoming_df: DataFrame,
    channel: Channel,
    *,
    passed_on: tuple[str, ...] = (),
    may_displace: bool = False,
    repeats: bool = False,
) -> DataFrame:
    """Store or quarantine rows that have ``origin``, ``text`` and nullable ``reason`` columns.

    The raw text is kept only for invalid rows, not for duplicates. If ``repeats`` is set, rows are
    deduplicated by origin. The table's lease is held throughout, so that no retention sweep or
    removal of a vendor or symbol can run between validation and the write.
    """
    table = store.ticks(channel)
    reason = F.col("reason")
    with table.writing():
        checked_df = materialize(
            with_rejection_reason(
                incoming_df, channel, store.vendors.read(), store.symbols.read()
            )
            .withColumn("text", F.when(reason.isNotNull(), F.col("text")))
            .select(
                *channel.required, *passed_on, "event_ts", "origin", "reason", "text"
            )
        )
        valid_df = accepted(checked_df)
        winners_df = _resolve_key_conflicts(
            valid_df, table.near(valid_df) or table.read([]), channel, may_displace
        )
        if repeats:
            checked_df = checked_df.dropDuplicates(["origin"])
        # Join on origin, which is unique, so that heavily duplicated keys do not cause skew.
        is_duplicate = F.col("is_new").isNull()
        outcomes_df = materialize(
            checked_df.join(winners_df, "origin", "left")
            .withColumn(
                "reason", F.coalesce(reason, F.when(is_duplicate, DUPLICATE_KEY))
            )
            .withColumn("ingest_ts", store.now())
        )
        mark_dirty_minutes(store, channel, accepted(outcomes_df))
        updates_df = outcomes_df.filter(F.col("displaced").isNotNull())
        *_, has_updates = store.run_together(
            lambda: table.append(outcomes_df.filter("is_new")),
            lambda: _quarantine(store, channel, outcomes_df.filter(reason.isNotNull())),
            lambda: may_displace and not updates_df.isEmpty(),
        )
        if has_updates:
            replaced_df = updates_df.select(
                "displaced.*", F.lit(DUPLICATE_KEY).alias("reason"), "text"
            )
            _quarantine(store, channel, replaced_df)
            table.upsert(updates_df)
    return outcomes_df.drop("text", "displaced")


def _resolve_key_conflicts(
    valid_df: DataFrame, existing_df: DataFrame, channel: Channel, may_displace: bool
) -> DataFrame:
    """Return each key's lowest incoming origin if it is an insert, a replay or a replacement."""
    existing_row = F.struct("*" if may_displace else "origin")
    origin = F.col("origin")
    existing_origin = F.col("held.origin")
    is_new = F.col("held").isNull()
    is_update = (
        F.lit(may_displace)
        & (origin["source"] == existing_origin["source"])
        & (origin < existing_origin)
    )
    replaced_row = F.when(is_update, F.col("held"))
    return (
        valid_df.groupBy(*channel.key)
        .agg(F.min("origin").alias("origin"))
        .join(
            existing_df.select(*channel.key, existing_row.alias("held")),
            list(channel.key),
            "left",
        )
        .filter(is_new | (origin == existing_origin) | is_update)
        .select("origin", is_new.alias("is_new"), replaced_row.alias("displaced"))
    )


def _quarantine(store: MarketStore, channel: Channel, rejected_df: DataFrame) -> None:
    store.quarantine(channel).insert_absent(rejected_df.select("*", "origin.recv_ts"))


def _build_origin(
    source: str, position_col: str, time_col: str, partition: str | None = None
) -> Column:
    return F.struct(
        F.lit(source).alias("source"),
        F.col(position_col).alias("position"),
        (F.col(partition) if partition else F.lit(0)).alias("partition_no"),
        F.col(time_col).alias("recv_ts"),
    )


def _null_text() -> Column:
    return F.lit(None).cast("string")
