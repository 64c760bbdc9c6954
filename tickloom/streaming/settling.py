"""Live results over event time that stay exact when rows are delivered out of order.

A watermark drops what arrives behind it, so its results depend on how the input was batched.
These jobs keep their input in a journal table instead. As receive time advances they append
the results of the event time that has closed. If a delivery reaches back into closed time, the
results from that point on are computed again.
"""

from abc import abstractmethod
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    collect_timestamps,
    floor_datetime,
    to_micros,
    micros_between,
    utc,
)
from tickloom.session import materialize
from tickloom.sources.tables import Database, TimestampLog, Table, TableSpec
from tickloom.streaming.base import StreamJob

DEFAULT_LATENESS = 2 * MINUTE


class SettlingJob(StreamJob):
    """A job over ticks with ``event_ts`` and ``recv_ts``, received at most ``lateness`` late.

    Results are settled in whole multiples of ``grain``.
    """

    grain = MICROSECOND

    def __init__(self, database: Database, journal: TableSpec, lateness: timedelta):
        super().__init__(database)
        self.journal = self.open_table(journal)
        self.lateness = lateness
        self._progress = database.note(f"{self.name}.settled")
        self._seals = TimestampLog(database, f"{journal.name}_seals")

    @abstractmethod
    def settle(self, start: datetime | None, end: datetime | None) -> None:
        """Replace the results from ``start`` on by those of the journal up to ``end``."""

    def admit(self, ticks: DataFrame) -> DataFrame:
        """The ticks of a batch that belong in the journal."""
        return ticks

    def journal_needed_from(self, start: datetime) -> datetime:
        """The oldest event time that settling from ``start`` may read."""
        return start

    def clock(self, ticks: DataFrame) -> datetime | None:
        """The receive time that the input has reached with this batch, if it has one yet."""
        return collect_timestamps(ticks, F.max("recv_ts"))[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ticks = self.admit(materialize(batch))
        if sealed := self._seals.latest():
            self.beyond_repair.insert_absent(ticks.filter(F.col("event_ts") < sealed))
            ticks = ticks.filter(F.col("event_ts") >= sealed)
        (oldest,) = collect_timestamps(ticks, F.min("event_ts"))
        if oldest is None:
            return
        _, now = self.database.run_together(
            lambda: self.journal.insert_absent(ticks), lambda: self.clock(ticks)
        )
        settled = self.settled_until()
        closed = now and floor_datetime(now - self.lateness - MICROSECOND, self.grain)
        start = settled and min(settled, floor_datetime(oldest, self.grain))
        end = max(filter(None, (settled, closed)), default=None)
        if start != end:
            self.settle(start, end)
            self._progress.write(end.isoformat())

    def finish(self) -> None:
        """At the end of the input, settle the time that is still open. The job can yet resume."""
        self.settle(self.settled_until(), None)

    def seal(self, moment: datetime) -> None:
        """Make the settled results before ``moment`` final, and trim the journal to match.

        Call it between runs. Older ticks that still turn up go to ``beyond_repair``.
        """
        if settled := self.settled_until():
            final = floor_datetime(min(moment, settled), self.grain)
            self._seals.record(final)
            self.journal.delete_before(self.journal_needed_from(final))

    @cached_property
    def beyond_repair(self) -> Table:
        """The ticks that were delivered after their time had been sealed."""
        spec = self.journal.spec
        return self.open_table(replace(spec, name=f"{spec.name}_beyond_repair"))

    def settled_until(self) -> datetime | None:
        """The event time before which results have been written."""
        moment = self._progress.read()
        return utc(moment) if moment else self._seals.latest()

    def is_timely(self) -> Column:
        """Whether a tick's event time is within ``lateness`` of its receive time, either way."""
        return F.abs(micros_between("event_ts", "recv_ts")) <= to_micros(self.lateness)
