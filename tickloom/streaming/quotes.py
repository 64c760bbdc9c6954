"""Streaming jobs for the latest-quote snapshot and stale-quote alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS
from tickloom.functions.clock import (
    MAX_TIMESTAMP,
    MINUTE,
    collect_timestamps,
    shift_time,
)
from tickloom.operators import quotes, spells
from tickloom.operators.constraints import filter_well_formed
from tickloom.session import materialize
from tickloom.sources.tables import Database, TableSpec
from tickloom.store.market import LATEST_QUOTES
from tickloom.store.rollups import rank
from tickloom.streaming.base import StreamJob


class LatestQuotes(StreamJob):
    """Maintains the snapshot table. State holds one quote per instrument and never expires."""

    name = "latest_quotes"
    output_mode = "update"

    def __init__(self, database: Database, state_partitions: int | None = None):
        super().__init__(database, state_partitions)
        self.snapshot = self.open_table(LATEST_QUOTES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return quotes.latest(filter_well_formed(stream, BOOK), tie_break="arrival_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest = materialize(batch.withColumn("ingest_ts", F.current_timestamp()))
        # The streaming state has already resolved duplicates, so the incoming row wins ties.
        self.snapshot.upsert(
            latest, lambda incoming, stored: rank(incoming) >= rank(stored)
        )


class StaleQuoteAlerts(StreamJob):
    """Opens an alert when an instrument is idle for over ``max_gap``; closes it when quotes resume.

    The current time is the latest receive time in the stream, never the wall clock. Each
    instrument's activity sessions are partitioned by ``until_ts``, the end of the gap that follows
    them. A batch recomputes only the sessions whose gap it could overlap. For in-order data, those
    are the open sessions, which have their own partition; sessions that close are appended.
    """

    name = "stale_quote_alerts"

    def __init__(self, database: Database, max_gap: timedelta = 5 * MINUTE):
        super().__init__(database)
        self._patience = max_gap
        self._spells = self.open_table(
            TableSpec(
                "quote_spells",
                "vendor string, symbol string, start_ts timestamp, end_ts timestamp, "
                "until_ts timestamp",
                key=(*INSTRUMENT_KEYS, "start_ts"),
                time="until_ts",
            )
        )
        self.alerts = self.open_table(
            TableSpec(
                "stale_quote_alerts",
                "vendor string, symbol string, last_seen_ts timestamp, alert_ts timestamp, "
                "resumed_ts timestamp, until_ts timestamp",
                key=(*INSTRUMENT_KEYS, "last_seen_ts"),
                time="until_ts",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*INSTRUMENT_KEYS, "recv_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_spans = materialize(
            spells.preaggregate_spans(batch, "recv_ts", self._patience)
        )
        (since,) = collect_timestamps(batch_spans, F.min("start_ts"))
        if since is None:
            return
        stored_sessions = self._spells.between(since).drop("until_ts")
        next_start = F.lead("start_ts").over(
            Window.partitionBy(*INSTRUMENT_KEYS).orderBy("start_ts")
        )
        sessions = materialize(
            spells.merge(batch_spans.unionByName(stored_sessions), self._patience)
            .withColumn("resumed_ts", next_start)
            .withColumn("until_ts", F.coalesce("resumed_ts", F.lit(MAX_TIMESTAMP)))
        )
        # Every instrument's last session is included. Rows with null keys also advance the clock.
        (stream_time,) = collect_timestamps(sessions, F.max("end_ts"))
        alerts = (
            sessions.dropna(subset=list(INSTRUMENT_KEYS))
            .withColumnRenamed("end_ts", "last_seen_ts")
            .withColumn("alert_ts", shift_time("last_seen_ts", self._patience))
            .filter(F.col("alert_ts") < stream_time)
        )
        self.database.run_together(
            lambda: self._spells.replace_from(since, sessions),
            lambda: self.alerts.replace_from(since, alerts),
        )
