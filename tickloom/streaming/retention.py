"""Run retention and compaction alongside streaming loaders."""

import time
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR, floor_datetime
from tickloom.store import upkeep
from tickloom.store.market import MarketStore
from tickloom.streaming.base import stop_between_batches
from tickloom.streaming.consumers import ArrivalLoader

_POLL_SECONDS = 0.1


def load_and_expire(
    store: MarketStore,
    streams: Mapping[ArrivalLoader, DataFrame],
    until: datetime,
    retention_hours: int = upkeep.RETENTION_HOURS,
    every: timedelta | None = None,
) -> None:
    """Run the loaders while periodically deleting expired ticks and compacting the store.

    A retention sweep runs whenever the latest receive time crosses an hour boundary, up to
    ``until``; overdue sweeps are combined. A final sweep runs as of ``until`` once the loaders
    finish. Table leases serialize loads and sweeps, so neither overwrites the other's changes.
    """

    def expire_and_compact(as_of: datetime) -> None:
        upkeep.delete_expired_ticks(store, as_of, retention_hours)
        upkeep.compact(store)

    queries, last_sweep_ts = [], None
    try:
        for loader, stream in streams.items():
            queries.append(loader.start(stream, every=every))
        while not all([query.awaitTermination(0.001) for query in queries]):
            max_recv_ts = max(
                filter(None, (loader.heard_until for loader in streams)), default=None
            )
            sweep_ts = max_recv_ts and min(floor_datetime(max_recv_ts, HOUR), until)
            if sweep_ts != last_sweep_ts:
                expire_and_compact(last_sweep_ts := sweep_ts)
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            stop_between_batches(query)
    expire_and_compact(until)
