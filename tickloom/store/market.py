"""Table definitions for the market store."""

from contextlib import ExitStack
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS, TRADE, Channel
from tickloom.functions.amounts import AMOUNT_TYPE
from tickloom.sources.files import JsonStateFile
from tickloom.sources.schemas import INPUT_SCHEMAS, QUOTE_AMOUNTS
from tickloom.sources.tables import Database, TimestampLog, Table, TableSpec

DEFAULT_VENDOR = "vexmoor"

# Row lineage: the source topic or landing table, and the row's position and receive time in it.
ORIGIN = "struct<source:string, position:bigint, partition_no:int, recv_ts:timestamp>"


def _tick_spec(channel: Channel) -> TableSpec:
    return TableSpec(
        channel.table,
        f"{INPUT_SCHEMAS[channel.table]}, origin {ORIGIN}",
        key=channel.key,
        time="event_ts",
        sort=("symbol", *channel.order),
    )


VENDORS = TableSpec("vendors", "vendor string", key=["vendor"])
SYMBOLS = TableSpec("symbols", INPUT_SCHEMAS["symbols"], key=["symbol"])
TRADES = _tick_spec(TRADE)
QUOTES = _tick_spec(BOOK)
# ``update_id`` is stored to break ties between quotes with the same timestamp across batches.
LATEST_QUOTES = TableSpec(
    "book_ticker_latest",
    "vendor string, symbol string, event_ts timestamp, update_id bigint, "
    f"{QUOTE_AMOUNTS}, ingest_ts timestamp",
    key=INSTRUMENT_KEYS,
)
MINUTE_BARS = TableSpec(
    "trades_1m_bar",
    f"vendor string, symbol string, bucket_minute timestamp, open_price {AMOUNT_TYPE}, "
    f"high_price {AMOUNT_TYPE}, low_price {AMOUNT_TYPE}, close_price {AMOUNT_TYPE}, volume {AMOUNT_TYPE}",
    key=(*INSTRUMENT_KEYS, "bucket_minute"),
    time="bucket_minute",
    sort=("symbol", "bucket_minute"),
)


def _quarantine_spec(channel: Channel) -> TableSpec:
    return TableSpec(
        f"{channel.table}_quarantine",
        f"{_tick_spec(channel).columns}, recv_ts timestamp, reason string, text string",
        key=["origin"],
        time="recv_ts",
    )


class MarketStore(Database):
    """A database of vendors, symbols, raw trades and quotes, latest quotes and one-minute bars.

    Tables are created on first use. Each tick table has a quarantine table for rejected rows.
    Loaded ticks are stamped with the current time, or with ``load_time`` for reproducible runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        name: str | None = None,
        load_time: datetime | None = None,
    ):
        super().__init__(spark, location, name)
        self._load_time = load_time

    def now(self) -> Column:
        """Return the ``ingest_ts`` for new ticks: ``load_time`` if set, else the current time."""
        return F.lit(self._load_time) if self._load_time else F.current_timestamp()

    @cached_property
    def vendors(self) -> Table:
        """The registered vendors."""
        return self.table(VENDORS)

    @cached_property
    def symbols(self) -> Table:
        """The registered trading pairs, with their assets, tick sizes and lot sizes."""
        return self.table(SYMBOLS)

    @cached_property
    def trades(self) -> Table:
        """Raw trades, kept for the retention period."""
        return self.table(TRADES)

    @cached_property
    def quotes(self) -> Table:
        """Raw best bid and ask updates, kept for the retention period."""
        return self.table(QUOTES)

    @cached_property
    def latest_quotes(self) -> Table:
        """The latest quote for each vendor and symbol."""
        return self.table(LATEST_QUOTES)

    @cached_property
    def minute_bars(self) -> Table:
        """One-minute OHLCV bars, retained after the raw trades expire."""
        return self.table(MINUTE_BARS)

    @cached_property
    def sweeps(self) -> TimestampLog:
        """The cutoff of every retention sweep that has started."""
        return TimestampLog(self, "sweeps")

    @cached_property
    def rolled_up(self) -> JsonStateFile:
        """Whether the bars and latest quotes reflect all raw ticks outside ``touched_minutes``."""
        return self.note("rolled_up")

    def touched_minutes(self, channel: Channel) -> Table:
        """Return the table of (instrument, minute start) pairs changed since the last rollup."""
        columns = "vendor string, symbol string, event_ts timestamp"
        key = (*INSTRUMENT_KEYS, "event_ts")
        return self.table(
            TableSpec(f"{channel.table}_touched", columns, key, time="event_ts")
        )

    def ticks(self, channel: Channel) -> Table:
        """Return the raw tick table for a channel."""
        return self.trades if channel is TRADE else self.quotes

    def quarantine(self, channel: Channel) -> Table:
        """Return a channel's table of rejected rows, with any parsed fields and the reason."""
        return self.table(_quarantine_spec(channel))

    def create(self, default_vendor: str = DEFAULT_VENDOR) -> None:
        """Create the six core tables if they do not exist and register the default vendor."""
        for spec in (SYMBOLS, TRADES, QUOTES, LATEST_QUOTES, MINUTE_BARS):
            self.table(spec)
        self.register_vendor(default_vendor)

    def register_vendor(self, vendor: str) -> None:
        """Add a vendor unless it is already registered."""
        self.vendors.insert_absent(
            self.spark.sql("VALUES (?) AS given(vendor)", [vendor])
        )

    def import_tables(
        self,
        *,
        vendors: DataFrame | None = None,
        symbols: DataFrame | None = None,
        trades: DataFrame | None = None,
        quotes: DataFrame | None = None,
    ) -> None:
        """Import rows already validated by another store, skipping existing keys.

        Ticks before the latest retention cutoff are skipped, so rerunning an import does not
        restore expired rows.
        """
        inputs = {
            "trades": trades,
            "quotes": quotes,
            "vendors": vendors,
            "symbols": symbols,
        }
        table_dfs = {
            getattr(self, name): df for name, df in inputs.items() if df is not None
        }
        null_origin = F.lit(None).cast(ORIGIN)
        with ExitStack() as leases:
            for table in [table for table in table_dfs if table.spec.time]:
                leases.enter_context(table.writing())
                table_dfs[table] = self._unswept(table_dfs[table]).withColumn(
                    "origin", null_origin
                )
                if self.rolled_up.read():
                    self.rolled_up.write(False)
            self.run_together(
                *(partial(table.insert_absent, df) for table, df in table_dfs.items())
            )

    def _unswept(self, ticks_df: DataFrame) -> DataFrame:
        cutoff = self.sweeps.latest()
        return ticks_df.filter(F.col("event_ts") >= cutoff) if cutoff else ticks_df
