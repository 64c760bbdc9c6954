"""Query lifecycle and exactly-once write helpers shared by all streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.session import materialize, session_setting
from tickloom.sources import files
from tickloom.sources.inputs import table_path
from tickloom.sources.schemas import BATCH_COLUMN
from tickloom.sources.tables import Database, Table, TableSpec


class StreamJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint in one database.

    Spark replays an interrupted micro-batch, so ``process`` must be idempotent. Small files in
    the job's time-partitioned tables are compacted every ``compact_every`` batches.
    """

    name: str
    output_mode = "append"
    compact_every = 16

    def __init__(self, database: Database, state_partitions: int | None = None):
        """``state_partitions`` is fixed on first start and defaults to the session's setting."""
        self.database = database
        self._state_partitions = state_partitions
        self._tables: list[Table] = []

    def open_table(self, spec: TableSpec) -> Table:
        """Open a table in the job's database and register it for compaction."""
        self._tables.append(self.database.table(spec))
        return self._tables[-1]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Subclasses may accept multiple streams."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        interval = every and f"{every // timedelta(milliseconds=1)} milliseconds"
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.database.location}/_checkpoints/{self.name}",
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._run_batch)
        )
        if not self._state_partitions:
            return writer.start()
        num_partitions = str(self._state_partitions)
        with session_setting(
            self.database.spark, "spark.sql.shuffle.partitions", num_partitions
        ):
            return writer.start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all available input since the last checkpoint, blocking until done."""
        self.start(*streams).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.database.run_together(
                *(table.compact for table in self._tables if table.spec.time)
            )


def stop_between_batches(
    query: StreamingQuery, timeout: timedelta = timedelta(minutes=1)
) -> None:
    """Stop after the running batch ends. A batch exceeding ``timeout`` is replayed on restart."""
    deadline = time.monotonic() + timeout.total_seconds()

    def get_last_batch_id() -> int | None:
        return query.lastProgress.batchId if query.lastProgress else None

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        if time.monotonic() > deadline or query.awaitTermination(0.1):
            break
    query.stop()


class BatchSink(Protocol):
    """A sink for micro-batch output."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch."""


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its partition."""

    def __init__(self, database: Database, name: str, columns: str):
        self.location = table_path(database.location, name)
        self._spark = database.spark
        self._schema = StructType.fromDDL(f"{columns}, {BATCH_COLUMN} bigint")
        files.make_dirs(self._spark, self.location)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch without a shuffle."""
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_id)).select(*self._schema.names)
        writer = df.write.partitionBy(BATCH_COLUMN)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        return self._spark.read.schema(self._schema).parquet(self.location)


def deduplicate_across_batches(
    state_table: Table, df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in earlier batches and record them in ``state_table``.

    ``state_table`` must have a ``first_batch`` column. A replayed batch returns the same rows.
    """
    new_rows = df.withColumn("first_batch", F.lit(batch_id).cast("bigint"))
    new_rows = materialize(new_rows.select(*state_table.columns).distinct())
    if (stored := state_table.near(new_rows)) is not None:
        seen_rows = stored.filter(F.col("first_batch") < batch_id)
        new_rows = materialize(
            new_rows.join(seen_rows, list(state_table.spec.key), "left_anti")
        )
    state_table.insert_absent(new_rows)
    return new_rows


def accumulate(
    totals: Table,
    increments: DataFrame,
    batch_id: int,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Merge a batch's increments into a table of running totals, exactly once.

    Each row stores the ID of the last batch applied to it, so a replayed batch is ignored.
    """
    increments = materialize(
        increments.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
    )
    stored = totals.near(increments)
    if stored is not None:
        key_columns = list(totals.spec.key)
        previous = F.col("before")
        increments = (
            increments.join(
                stored.select(*key_columns, F.struct("*").alias("before")),
                key_columns,
                "left",
            )
            .filter(previous.isNull() | (previous["last_batch"] < batch_id))
            .withColumns(
                {name: F.col(name) + F.zeroifnull(previous[name]) for name in sums}
            )
            .withColumns({name: F.greatest(name, previous[name]) for name in maxima})
        )
    totals.upsert(increments)
