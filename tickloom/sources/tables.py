"""Keyed Parquet tables in the Spark catalog, with writes that are safe to interrupt and retry.

Parquet tables have no ``MERGE`` or ``DELETE``, so updates and deletes overwrite the affected
partitions, while new rows are appended. Each rewrite is staged first and recorded as pending. If
it is interrupted, ``read`` serves the staged rows and the next write completes it. A per-table
lease serializes writers.
"""

import hashlib
import math
import secrets
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import ne, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import (
    MICROSECOND,
    collect_timestamps,
    to_micros,
    moment_at,
    utc_date,
)
from tickloom.session import (
    Result,
    materialize,
    new_work_dir,
    run_together,
    session_setting,
)
from tickloom.sources import files, partitions
from tickloom.sources.inputs import table_path
from tickloom.sources.leases import Lease
from tickloom.sources.partitions import Partition
from tickloom.sources.schemas import DAY_COLUMN, SPAN_COLUMN

LAYOUT = {"layout": 2}
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Maximum number of keys to broadcast, as 8-byte hashes, to prefilter existing rows before a join.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of time ranges to push down to a scan. Above this, whole days are read.
MAX_PUSHED_SPANS = 64

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "maxRecordsPerFile": 20_000_000,
    # Every process defaults to attempt 0, and would commit a killed process's leftover output.
    "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1),
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    If ``time`` is set, the table is partitioned on that column as described in ``partitions``.
    The column must be non-null, and a given key must always have the same timestamp. Files are
    sorted by ``sort`` (default: the key), so lookups can skip most of a partition using Parquet
    statistics.
    """

    name: str
    columns: str
    key: Sequence[str]
    time: str | None = None
    sort: Sequence[str] = ()


class Database:
    """A directory of tables, registered in the catalog so they can also be queried with SQL.

    If ``location`` is omitted, the database is created in the shared work directory. A non-empty
    directory that is not a tickloom database is rejected, so writes never touch unrelated files.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, str(location or new_work_dir(spark)))
        self.name = (
            name
            or f"tickloom_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._opening: dict[str, threading.Lock] = {}
        self._tables: dict[str, Table] = {}
        marker = self.note("tickloom")
        if not marker.exists():
            if files.has_entries(spark, self.location):
                raise ValueError(
                    f"{self.location} is neither empty nor a tickloom database"
                )
            marker.write(LAYOUT)
        elif marker.read() not in (LAYOUT, None):
            raise ValueError(
                f"{self.location} has an older layout; import it into a new folder"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self.location)}"
        )
        if (
            name
            and files.qualify_path(spark, self._registered_location()) != self.location
        ):
            raise ValueError(
                f"database {name} already exists at {self._registered_location()}"
            )

    def table(self, spec: TableSpec) -> "Table":
        """Open a table, creating it if it does not exist."""
        with self._opening.setdefault(spec.name, threading.Lock()):
            if spec.name not in self._tables:
                self._tables[spec.name] = Table(self, spec)
        return self._tables[spec.name]

    def note(self, name: str) -> files.JsonStateFile:
        """Return the named JSON state file, stored alongside the tables."""
        return files.JsonStateFile(self.spark, f"{self.location}/_{name}.json")

    def run_together(self, *steps: Callable[[], Result]) -> list[Result]:
        """Run steps concurrently. They must write to different tables."""
        with _timestamp_encoding_with_stats(self.spark):
            return run_together(self.spark, steps)

    def _registered_location(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri


class Table:
    """A keyed Parquet table in a ``Database``.

    Input DataFrames must be unique by key, and should be materialized or cheap to recompute.
    """

    def __init__(self, database: Database, spec: TableSpec):
        self.spec = spec
        self.name = f"`{database.name}`.`{spec.name}`"
        self.location = table_path(database.location, spec.name)
        self.columns = StructType.fromDDL(spec.columns).names
        self._spark = database.spark
        self._key = list(spec.key)
        self._place = list(partitions.COLUMNS) if spec.time else []
        self._schema = (
            f"{spec.columns}, {partitions.COLUMN_TYPES}" if spec.time else spec.columns
        )
        self._staging = f"{database.location}/_staging"
        self._pending = database.note(f"{spec.name}.pending")
        self._lease = Lease(self._spark, f"{database.location}/_leases/{spec.name}")
        self._create_if_absent()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given UTC days, or the whole table by default."""
        return self._stored(days).select(*self.columns)

    def between(self, start: datetime | None, end: datetime | None = None) -> DataFrame:
        """Read the rows in ``[start, end)``, scanning only the matching partitions."""
        return self._between(start, end).select(*self.columns)

    def days(self) -> list[date]:
        """Return the sorted partition dates, including those of a pending rewrite."""
        values = files.list_partition_values(self._spark, self.location, DAY_COLUMN)
        pending = self._pending.read()
        return sorted(
            map(date.fromisoformat, {*values, *(pending["days"] if pending else ())})
        )

    def during(self, df: DataFrame, time_col: str, duration: timedelta) -> DataFrame:
        """Return a superset of the existing rows in the time windows given by ``df``.

        Each window starts at ``time_col``, lasts for ``duration`` and must not cross midnight.
        """
        existing_df, _ = (
            (None, 0) if self._is_new() else self._in_spans_of(df, time_col, duration)
        )
        return (existing_df or self._stored([])).select(*self.columns)

    def near(self, df: DataFrame) -> DataFrame | None:
        """Return a superset of the existing rows that share a key with ``df``.

        Returns ``None`` if no match is possible. Only the time range that ``df`` covers on each
        day is scanned and, if ``df`` is small, other keys are filtered out before any shuffle.
        This keeps small loads cheap on large tables.
        """
        existing_df = self._near(df)
        return existing_df and existing_df.select(*self.columns)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the table's write lease, first completing any interrupted rewrite.

        Every write does this itself. Use it directly to protect a read-modify-write sequence.
        """
        with self._lease.held():
            if pending := self._pending.read():
                self._complete_rewrite(pending, interrupted=True)
            yield

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        with self.writing():
            self._insert(df)

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Existing rows are never modified."""
        with self.writing():
            existing_df = self._near(df)
            if existing_df is not None:
                df = materialize(df.join(existing_df, self._key, "left_anti"))
            if existing_df is None or not df.isEmpty():
                self._insert(df)

    def upsert(
        self, df: DataFrame, update_condition: Callable[[Column, Column], Column] = ne
    ) -> DataFrame:
        """Insert new keys, update existing ones, and return the written rows with their outcome.

        ``update_condition`` takes the incoming and existing rows as structs and returns whether
        to update. By default, any difference triggers an update. The ``outcome`` column is
        ``inserted`` or ``updated``.
        """
        with self.writing():
            df = df.select(*self.columns)
            if self.spec.time or not self._is_new():
                df = materialize(df)
            existing_df = self._near(df)
            if existing_df is None:
                self._insert(df)
                return df.withColumn("outcome", F.lit("inserted"))
            return self._apply(self._changes(df, existing_df, "left", update_condition))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows by key. ``keys_df`` must include the time column if the table has one."""
        with self.writing():
            if (existing_df := self._near(keys_df)) is not None:
                deletes_df = existing_df.join(keys_df, self._key, "left_semi")
                self._apply(deletes_df.withColumn("outcome", F.lit("deleted")))

    def replace_all(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self.replace_from(None, df)

    def replace_from(
        self,
        start: datetime | None,
        df: DataFrame,
        scope: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
    ) -> None:
        """Replace the rows at or after ``start``, optionally filtered by ``scope``, with ``df``.

        Only the differences are written, atomically. A key's timestamp is allowed to change.
        """
        with self.writing():
            existing_df = None if self._is_new() else scope(self._between(start, None))
            if existing_df is None or existing_df.isEmpty():
                self._insert(materialize(df.select(*self.columns)))
            else:
                self._apply(self._changes(df, existing_df, "full", ne))

    def delete_before(self, cutoff: datetime) -> None:
        """Delete rows before ``cutoff``. Only partitions that straddle it are rewritten."""
        with self.writing():
            cutoff_day = _to_utc_date(cutoff)
            for day in self.days():
                if day < cutoff_day:
                    self._empty(str(day))
            is_expired = F.col(self.spec.time) < cutoff
            expired_df = self._stored([cutoff_day]).filter(
                partitions.overlaps_time_range(None, cutoff) & is_expired
            )
            if affected := self._partitions_of(expired_df):
                self._rewrite(affected, self._within(affected).filter(~is_expired))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Compact partitions with over twice their target file count, and return their dates."""
        with self.writing():
            file_targets = {}
            for day in self.days():
                day_path = f"{self.location}/{DAY_COLUMN}={day}"
                for span in files.list_partition_values(
                    self._spark, day_path, SPAN_COLUMN
                ):
                    path = f"{day_path}/{SPAN_COLUMN}={span}"
                    file_count, total_bytes = files.get_file_count_and_size(
                        self._spark, path
                    )
                    if file_count > 2 * math.ceil(total_bytes / file_bytes):
                        file_targets[str(day), span] = math.ceil(
                            total_bytes / file_bytes
                        )
            if file_targets:
                self._rewrite(
                    set(file_targets),
                    self._within(file_targets),
                    tasks=sum(file_targets.values()),
                )
            return sorted({date.fromisoformat(day) for day, _ in file_targets})

    def _create_if_absent(self) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(self._place)})" if self._place else ""
        )
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in _WRITE_OPTIONS.items()
        )
        files.make_dirs(self._spark, self.location)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema}) "
            f"USING parquet {partitioning} LOCATION {_quote_sql_string(self.location)} OPTIONS ({options})"
        )
        if not self._is_new():
            self._spark.sql(f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({options})")
            if self.spec.time:
                with self._lease.held():
                    self._spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _is_new(self) -> bool:
        return (
            not files.has_entries(self._spark, self.location)
            and not self._pending.read()
        )

    def _filed(self, days: set[date] | None) -> DataFrame:
        """Read the files directly, since writes by other processes can leave the catalog stale."""
        reader = self._spark.read.schema(self._schema).option("basePath", self.location)
        if days is None:
            return reader.parquet(self.location)
        existing_days = files.list_partition_values(
            self._spark, self.location, DAY_COLUMN
        )
        days_to_read = sorted(set(map(str, days)).intersection(existing_days))
        if not days_to_read:
            return self._spark.table(self.name).filter(F.lit(False))
        return reader.parquet(
            *(f"{self.location}/{DAY_COLUMN}={day}" for day in days_to_read)
        )

    def _stored(self, days: Iterable[date] | None) -> DataFrame:
        """Read rows with their partition columns, as if any pending rewrite had completed."""
        days = None if days is None else set(days)
        pending = self._pending.read()
        if not pending:
            return self._filed(days)
        staged_df = self._staged(pending["folder"])
        if not self.spec.time:
            return staged_df
        if days is not None:
            staged_df = staged_df.filter(
                utc_date(self.spec.time).cast("string").isin(*map(str, days))
            )
        unaffected_df = self._filed(days).filter(
            ~partitions.in_partitions(pending["replaced"])
        )
        return staged_df.unionByName(
            unaffected_df.join(staged_df, self._key, "left_anti")
        )

    def _between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        if not start and not end:
            return self._stored(None)
        first_day = _to_utc_date(start) if start else date.min
        last_day = _to_utc_date(end) if end else date.max
        df = self._stored(day for day in self.days() if first_day <= day <= last_day)
        df = df.filter(self._reaching(start, end))
        if start:
            df = df.filter(F.col(self.spec.time) >= start)
        return df.filter(F.col(self.spec.time) < end) if end else df

    def _reaching(self, first: datetime | None, last: datetime | None) -> Column:
        # Staged rows that have not been appended yet have null partition columns.
        return partitions.overlaps_time_range(first, last) | F.col(DAY_COLUMN).isNull()

    def _within(self, target_partitions: Iterable[Partition]) -> DataFrame:
        days = {date.fromisoformat(day) for day, _ in target_partitions}
        return self._filed(days).filter(partitions.in_partitions(target_partitions))

    def _near(self, df: DataFrame) -> DataFrame | None:
        if self._is_new():
            return None
        if not self.spec.time:
            return self._stored(None)
        existing_df, n_rows = self._in_spans_of(df, self.spec.time, MICROSECOND)
        if existing_df is None or n_rows > MAX_BROADCAST_KEYS:
            return existing_df
        key_hash = F.xxhash64(*self._key)
        key_hashes_df = F.broadcast(df.select(key_hash.alias("_wanted")))
        return existing_df.join(
            key_hashes_df, key_hash == F.col("_wanted"), "left_semi"
        )

    def _in_spans_of(
        self, df: DataFrame, time_col: str, duration: timedelta
    ) -> tuple[DataFrame | None, int]:
        """Return existing rows in the daily time ranges of ``df``, and the row count of ``df``."""
        micros = F.unix_micros(time_col)
        days_sql = ", ".join(f"DATE '{d}'" for d in self.days())
        daily_stats = (
            df.withColumn("_day", utc_date(time_col))
            .groupBy(F.expr(f"if(_day IN ({days_sql or 'NULL'}), _day, NULL)"))
            .agg(
                F.min(micros),
                F.max(micros) + to_micros(duration) - 1,
                F.count("*").alias("rows"),
            )
            .collect()
        )
        n_rows = sum(stats.rows for stats in daily_stats)
        bounds_by_day = {day: bounds for day, *bounds, _ in daily_stats if day}
        if not bounds_by_day:
            return None, n_rows
        if len(bounds_by_day) > MAX_PUSHED_SPANS:
            return self._stored(bounds_by_day), n_rows
        range_filters = (
            self._reaching(*map(moment_at, bounds))
            & F.col(self.spec.time).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            for bounds in bounds_by_day.values()
        )
        return self._stored(bounds_by_day).filter(reduce(or_, range_filters)), n_rows

    def _changes(
        self,
        df: DataFrame,
        existing_df: DataFrame,
        how: str,
        update_condition: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return changed rows with their ``outcome`` and the existing row's partition, if any."""
        row_struct = F.struct(*self.columns).cast(f"struct<{self.spec.columns}>")
        after, before = F.col("_after"), F.col("_before")
        outcome = (
            F.when(before.isNull(), "inserted")
            .when(after.isNull(), "deleted")
            .when(update_condition(after, before), "updated")
        )
        # A new timestamp can move a row to another partition, so treat it as a delete and insert.
        join_keys = list(dict.fromkeys([*self._key, self.spec.time or self._key[0]]))
        return (
            df.select(*join_keys, row_struct.alias("_after"))
            .join(
                existing_df.select(
                    *join_keys, *self._place, row_struct.alias("_before")
                ),
                join_keys,
                how,
            )
            .select(
                F.coalesce(after, before).alias("_row"),
                *self._place,
                outcome.alias("outcome"),
            )
            .filter(F.col("outcome").isNotNull())
            .select("_row.*", *self._place, "outcome")
        )

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        changes_df = materialize(changes_df)
        outcome = F.col("outcome")
        upserts_df = changes_df.filter(outcome != "deleted").drop("outcome")
        modified_df = changes_df.filter(outcome != "inserted")
        affected = self._partitions_of(modified_df)
        if affected or not (self.spec.time or modified_df.isEmpty()):
            existing_df = (
                self._within(affected) if self.spec.time else self._filed(None)
            )
            unchanged_df = existing_df.join(modified_df, self._key, "left_anti")
            self._rewrite(affected, unchanged_df.unionByName(upserts_df))
        elif not changes_df.isEmpty():
            self._insert(upserts_df)
        return changes_df.drop(*self._place)

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct (day, span) pairs in ``df``. Span is ``None`` if not yet assigned."""
        if not self.spec.time:
            return set()
        partition = F.struct(utc_date(self.spec.time).cast("string"), SPAN_COLUMN)
        return set(map(tuple, df.agg(F.collect_set(partition)).first()[0]))

    def _insert(self, df: DataFrame) -> None:
        df = df.select(*self.columns)
        output_df = (
            partitions.add_partition_columns(df, self.spec.time)
            if self.spec.time
            else df
        )
        self._lease.confirm()
        with _timestamp_encoding_with_stats(df.sparkSession):
            self._in_file_order(output_df).write.insertInto(self.name)
        if df.sparkSession is not self._spark:
            self._spark.catalog.refreshTable(self.name)

    def _overwrite(self, df: DataFrame, tasks: int | None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        options = _WRITE_OPTIONS | {"partitionOverwriteMode": "dynamic"}
        with _timestamp_encoding_with_stats(self._spark):
            writer = self._in_file_order(df, tasks).write.options(**options)
            writer.parquet(
                self.location, mode="overwrite", partitionBy=self._place or None
            )
        self._spark.catalog.refreshTable(self.name)

    def _in_file_order(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        sort_cols = [*self._place, *(self.spec.sort or self._key)]
        if tasks:
            return df.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        return df.hint("rebalance", *(self._place or sort_cols)).sortWithinPartitions(
            *sort_cols
        )

    def _rewrite(
        self, replaced: set[Partition], df: DataFrame, tasks: int | None = None
    ) -> None:
        """Overwrite the ``replaced`` partitions from ``df`` and append rows with no partition."""
        with self._lease.undisturbed(), files.staging_folder(
            self._spark, self._staging
        ) as folder:
            df.select(*self.columns, *self._place).write.parquet(folder)
            staged_partitions = self._partitions_of(self._staged(folder))
            pending = {
                "folder": folder,
                "days": sorted({day for day, _ in staged_partitions}),
                "replaced": sorted(replaced),
                "emptied": sorted(replaced - staged_partitions),
                "appends": not staged_partitions <= replaced,
                "tasks": tasks,
            }
            self._lease.confirm()
            self._pending.write(pending)
            self._complete_rewrite(pending)

    def _complete_rewrite(self, pending: dict, interrupted: bool = False) -> None:
        staged_df = self._staged(pending["folder"])
        is_new = F.col(DAY_COLUMN).isNull() if self.spec.time else F.lit(False)
        if not self.spec.time or len(pending["emptied"]) < len(pending["replaced"]):
            self._overwrite(staged_df.filter(~is_new), pending["tasks"])
        for day, span in pending["emptied"]:
            self._empty(day, span)
        if pending["appends"]:
            inserts_df = staged_df.filter(is_new)
            if interrupted:
                existing_df = self._filed(set(map(date.fromisoformat, pending["days"])))
                inserts_df = materialize(
                    inserts_df.join(existing_df, self._key, "left_anti")
                )
            self._insert(inserts_df)
        self._pending.write(None)

    def _empty(self, day: str, span: str | None = None) -> None:
        """Truncate one partition or a whole day. ``DROP PARTITION`` would leave the data files."""
        span_spec = f"{SPAN_COLUMN} = '{span}'" if span else SPAN_COLUMN
        nulls = ", ".join(["NULL"] * (len(self.columns) + (span is None)))
        self._lease.confirm()
        self._spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({DAY_COLUMN} = '{day}', {span_spec}) "
            f"SELECT {nulls} WHERE false"
        )

    def _staged(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(folder)


class TimestampLog:
    """A durable, append-only log of timestamps, such as retention cutoffs."""

    def __init__(self, database: Database, name: str):
        self._database = database
        self._spec = TableSpec(name, "moment timestamp", key=["moment"])

    def record(self, timestamp: datetime) -> None:
        """Add a timestamp unless it is already recorded."""
        df = self._database.spark.sql("VALUES (?) AS given(moment)", [timestamp])
        self._database.table(self._spec).insert_absent(df)

    def latest(self) -> datetime | None:
        """Return the maximum recorded timestamp, or ``None`` if the log is empty."""
        location = table_path(self._database.location, self._spec.name)
        if not files.has_entries(self._database.spark, location):
            return None
        return collect_timestamps(
            self._database.table(self._spec).read(), F.max("moment")
        )[0]


def _to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(timezone.utc).date()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _timestamp_encoding_with_stats(spark: SparkSession) -> AbstractContextManager[None]:
    """Use ``TIMESTAMP_MICROS``, since the default encoding has no stats for row group skipping."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
