"""Retention and scheduled maintenance for the market store."""

from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import zero_amount
from tickloom.functions.clock import HOUR
from tickloom.operators import names
from tickloom.session import materialize
from tickloom.store import rollups
from tickloom.store.loading import load_arrivals
from tickloom.store.market import MarketStore

RETENTION_HOURS = 168


def retention_cutoff(
    as_of: datetime, retention_hours: int = RETENTION_HOURS
) -> datetime:
    """Return the earliest event time still retained at ``as_of``."""
    return as_of - retention_hours * HOUR


def delete_expired_ticks(
    store: MarketStore, as_of: datetime, retention_hours: int = RETENTION_HOURS
) -> None:
    """Delete raw ticks with an event time before the retention cutoff. Rollups are retained."""
    cutoff = retention_cutoff(as_of, retention_hours)
    # Record the cutoff first so that no bar is rebuilt from a partially deleted minute.
    store.sweeps.record(cutoff)
    store.run_together(
        lambda: store.trades.delete_before(cutoff),
        lambda: store.quotes.delete_before(cutoff),
    )


def maintain(
    store: MarketStore,
    as_of: datetime,
    retention_hours: int = RETENTION_HOURS,
    waiting_trades: DataFrame | None = None,
    waiting_quotes: DataFrame | None = None,
) -> None:
    """Load pending ticks, refresh rollups, then apply retention. Safe to rerun if interrupted."""
    pending = ((waiting_trades, TRADE), (waiting_quotes, BOOK))
    store.run_together(
        *(
            partial(load_arrivals, store, df, channel)
            for df, channel in pending
            if df is not None
        )
    )
    rollups.refresh_rollups(store)
    delete_expired_ticks(store, as_of, retention_hours)


def compact(store: MarketStore) -> None:
    """Compact the small files that continuous loading leaves in the partitioned tables."""
    tables = [
        store.trades,
        store.quotes,
        store.minute_bars,
        *map(store.quarantine, CHANNELS),
    ]
    store.run_together(*(table.compact for table in tables))


def delete_unreferenced_names(
    store: MarketStore, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Delete the given vendors and symbols unless a tick, bar or snapshot row references them.

    Returns each requested name that was registered, with its reference counts and an ``outcome``
    of ``removed`` or ``refused``. Loads and rollups are blocked during the delete so that they
    cannot add references concurrently.
    """
    referencing_tables = {
        "trade_rows": store.trades,
        "quote_rows": store.quotes,
        "bar_rows": store.minute_bars,
        "snapshot_rows": store.latest_quotes,
    }
    registries = {"vendor": store.vendors, "symbol": store.symbols}
    with ExitStack() as leases:
        for table in (*referencing_tables.values(), *registries.values()):
            leases.enter_context(table.writing())
        candidates = (
            table.read().join(requested, kind, "left_semi")
            for (kind, table), requested in zip(registries.items(), (vendors, symbols))
        )
        references = {name: table.read() for name, table in referencing_tables.items()}
        outcomes = materialize(names.compute_removal_outcomes(*candidates, references))
        removed = outcomes.filter(F.col("outcome") == "removed")
        for kind, table in registries.items():
            table.delete(
                removed.filter(F.col("key_kind") == kind).select("key_value").toDF(kind)
            )
    return outcomes


def summarize_instruments(store: MarketStore) -> DataFrame:
    """Return tick counts, bar count, bar volume and latest quote time for each instrument."""
    table_aggs = (
        (store.trades, [F.count("*").alias("trades_kept")]),
        (store.quotes, [F.count("*").alias("quotes_kept")]),
        (
            store.minute_bars,
            [F.count("*").alias("bars"), F.sum("volume").alias("bar_volume")],
        ),
        (store.latest_quotes, [F.max("event_ts").alias("latest_quote_ts")]),
    )
    summaries = (
        table.read().groupBy(*INSTRUMENT_KEYS).agg(*aggs) for table, aggs in table_aggs
    )
    return (
        reduce(
            lambda left, right: left.join(right, list(INSTRUMENT_KEYS), "full"),
            summaries,
        )
        .fillna(0, ["trades_kept", "quotes_kept", "bars"])
        .withColumn("bar_volume", F.coalesce("bar_volume", zero_amount()))
    )
