"""Reconcile bars and the quote snapshot against raw ticks, and repair mismatches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK
from tickloom.operators import bars, quotes
from tickloom.session import materialize
from tickloom.sources.tables import Table
from tickloom.store.market import MarketStore
from tickloom.store.upkeep import RETENTION_HOURS, retention_cutoff


def audit_rollups(
    store: MarketStore,
    as_of: datetime,
    retention_hours: int = RETENTION_HOURS,
    *,
    repair: bool = False,
) -> DataFrame:
    """Return one row per bar or snapshot row that is ``missing``, ``surplus`` or ``differing``.

    Skips bars that start before the retention cutoff at ``as_of`` and anything before the last
    retention sweep's cutoff, since their raw ticks may have been deleted. With ``repair``, also
    fixes the mismatches without changing other rows. An interrupted repair is safe to rerun.
    """
    sweep_cutoff = store.sweeps.latest()
    since = max(filter(None, (sweep_cutoff, retention_cutoff(as_of, retention_hours))))

    def audit_bars() -> DataFrame:
        table = store.minute_bars
        with store.trades.writing(), table.writing():
            expected = bars.minute_bars(store.trades.between(since))
            expected = expected.filter(F.col("bucket_minute") >= since)
            mismatches = _find_mismatches(
                table, table.between(since), expected, [*bars.OHLC_COLUMNS, "volume"]
            )
            return _resolve_mismatches(table, mismatches, repair).withColumns(
                {
                    "row_ts": F.col("bucket_minute"),
                    "stored_volume": F.col("stored.volume"),
                    "true_volume": F.col("true.volume"),
                }
            )

    def audit_snapshot() -> DataFrame:
        table = store.latest_quotes
        with store.quotes.writing(), table.writing():
            expected = quotes.latest(store.quotes.between(sweep_cutoff)).withColumn(
                "ingest_ts", store.now()
            )
            mismatches = _find_mismatches(
                table, table.read(), expected, ["event_ts", *BOOK.values]
            )
            mismatches = mismatches.withColumn(
                "row_ts", F.coalesce("true.event_ts", "stored.event_ts")
            )
            in_scope = (
                mismatches.filter(F.col("row_ts") >= sweep_cutoff)
                if sweep_cutoff
                else mismatches
            )
            return _resolve_mismatches(table, in_scope, repair)

    bar_mismatches, snapshot_mismatches = store.run_together(audit_bars, audit_snapshot)
    common_columns = ["table_name", "vendor", "symbol", "row_ts", "finding"]
    return bar_mismatches.select(
        *common_columns, "stored_volume", "true_volume"
    ).unionByName(snapshot_mismatches.select(*common_columns), allowMissingColumns=True)


def _find_mismatches(
    table: Table, stored: DataFrame, expected: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return each mismatched key with its ``finding`` and its ``stored`` and ``true`` rows."""
    key_columns = list(table.spec.key)
    row_struct = F.struct(*table.columns)
    stored_values, expected_values = (
        F.struct(*(F.col(side)[name] for name in compare_columns))
        for side in ("stored", "true")
    )
    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("true").isNull(), "surplus")
        .when(stored_values != expected_values, "differing")
    )
    return (
        stored.select(*key_columns, row_struct.alias("stored"))
        .join(
            expected.select(*key_columns, row_struct.alias("true")), key_columns, "full"
        )
        .withColumns({"table_name": F.lit(table.spec.name), "finding": finding})
        .filter(F.col("finding").isNotNull())
    )


def _resolve_mismatches(table: Table, mismatches: DataFrame, repair: bool) -> DataFrame:
    mismatches = materialize(mismatches)
    is_surplus = F.col("finding") == "surplus"
    if repair:
        table.upsert(mismatches.filter(~is_surplus).select("true.*"))
        table.delete(mismatches.filter(is_surplus).select("stored.*"))
    return mismatches
