"""Keep the bar table and the quote snapshot in sync with the raw ticks."""

from datetime import datetime
from operator import ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS, TRADE, Channel
from tickloom.functions.clock import MAX_TIMESTAMP, MINUTE, floor_time
from tickloom.operators import bars, quotes
from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize
from tickloom.sources.tables import Table
from tickloom.store.market import MarketStore


def rebuild_bars(store: MarketStore) -> DataFrame:
    """Recompute every bar whose raw trades are all still stored, and return the changed bars."""
    complete_trades = _filter_complete_minutes(
        store.trades.read(), store.sweeps.latest()
    )
    return store.minute_bars.upsert(bars.minute_bars(complete_trades))


def refresh_bars(
    store: MarketStore, new_trades: DataFrame, not_before: datetime | None = None
) -> DataFrame:
    """Recompute the minutes affected by newly stored trades, and return the changed bars.

    Minutes that start before ``not_before`` or the last retention sweep's cutoff are skipped:
    some of their raw trades may have been deleted, so a recomputed bar would be wrong.
    """
    cutoff = max(filter(None, (not_before, store.sweeps.latest())), default=None)
    affected = _read_ticks_in_same_minutes(
        store.trades, _filter_complete_minutes(new_trades, cutoff)
    )
    return store.minute_bars.upsert(bars.minute_bars(affected))


def merge_latest(
    snapshot: Table,
    new_quotes: DataFrame,
    tie_break: str | None = None,
    copies_replace: bool = False,
) -> DataFrame:
    """Upsert the latest quotes into the snapshot and return the changed rows.

    A stored quote is replaced only by a newer one or, with ``copies_replace``, by a duplicate
    with different values.
    """

    def should_replace(incoming: Column, stored: Column) -> Column:
        values = (
            F.struct(*(quote[name] for name in BOOK.values))
            for quote in (incoming, stored)
        )
        is_correction = (
            F.lit(copies_replace) & (rank(incoming) == rank(stored)) & ne(*values)
        )
        return (rank(incoming) > rank(stored)) | is_correction

    latest = quotes.latest(new_quotes, tie_break).withColumn(
        "ingest_ts", F.current_timestamp()
    )
    return snapshot.upsert(latest, should_replace)


def rank(quote: Column) -> Column:
    """Return the sort key that orders quote structs from oldest to newest."""
    return F.struct(*(quote[name] for name in BOOK.order))


def mark_dirty_minutes(store: MarketStore, channel: Channel, ticks: DataFrame) -> None:
    """Mark the minutes containing ``ticks`` as dirty for the next ``refresh_rollups``.

    Call this before writing the ticks, while holding their table's lease.
    """
    if store.rolled_up.read():
        store.touched_minutes(channel).insert_absent(
            materialize(_distinct_instrument_minutes(ticks))
        )


def refresh_rollups(store: MarketStore) -> None:
    """Incrementally update the bars and snapshot with all ticks loaded since the last call.

    Reads only the minutes that loads marked as dirty, so it does not depend on a clock.
    The first call, and the first after an import, does a full refresh.
    """

    def refresh_channel(channel: Channel, is_incremental: bool) -> None:
        dirty_minutes = store.touched_minutes(channel)
        ticks = store.ticks(channel)
        if is_incremental and not dirty_minutes.days():
            return
        if channel is BOOK:
            affected = (
                _read_ticks_in_same_minutes(ticks, dirty_minutes.read())
                if is_incremental
                else ticks.read()
            )
            merge_latest(store.latest_quotes, affected, copies_replace=True)
        elif is_incremental:
            refresh_bars(store, dirty_minutes.read())
        else:
            rebuild_bars(store)
        dirty_minutes.delete_before(MAX_TIMESTAMP)

    with store.trades.writing(), store.quotes.writing():
        is_incremental = bool(store.rolled_up.read())
        store.run_together(
            lambda: refresh_channel(TRADE, is_incremental),
            lambda: refresh_channel(BOOK, is_incremental),
        )
        if not is_incremental:
            store.rolled_up.write(True)


def with_change_status(table: Table, changes: DataFrame) -> DataFrame:
    """Return the full table with each row marked ``inserted``, ``updated`` or ``unchanged``."""
    outcomes = changes.select(*table.spec.key, "outcome")
    joined = table.read().join(outcomes, list(table.spec.key), "left")
    return joined.fillna({"outcome": "unchanged"})


def _distinct_instrument_minutes(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        *INSTRUMENT_KEYS, floor_time("event_ts", MINUTE).alias("event_ts")
    ).distinct()


def _read_ticks_in_same_minutes(table: Table, ticks: DataFrame) -> DataFrame:
    """Read the stored ticks that match a row of ``ticks`` on instrument and minute."""
    minutes = materialize(
        _distinct_instrument_minutes(ticks).withColumnRenamed("event_ts", "minute")
    )
    stored = table.during(minutes, "minute", MINUTE)
    stored = stored.withColumn("minute", floor_time("event_ts", MINUTE))
    return join_lookup(stored, minutes, minutes.columns, "left_semi")


def _filter_complete_minutes(trades: DataFrame, cutoff: datetime | None) -> DataFrame:
    return trades.filter(floor_time("event_ts", MINUTE) >= cutoff) if cutoff else trades
