"""Symbol metadata and trading status history derived from exchange listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import parse_amount
from tickloom.functions.clock import utc_date
from tickloom.operators.asof import Timeline, asof_join
from tickloom.operators.lookup import LookupTable
from tickloom.operators.series import (
    Series,
    previous_value,
    rows_before,
    series_total,
    with_next,
)
from tickloom.session import materialize

TRADING = "TRADING"
# Leveraged token names end with the direction of their exposure.
LEVERAGED_SUFFIXES = ("UP", "DOWN")


def entries(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per entry with its position, dropping null symbols."""
    return (
        listings.select("*", F.posexplode("entries").alias("place", "entry"))
        .select("vendor", "listing_id", "fetched_ts", "place", "entry.*")
        .filter(F.col("symbol").isNotNull())
    )


def _precedence() -> Column:
    """Return a sort key that ranks the first entry of the latest listing highest."""
    return F.struct("fetched_ts", "listing_id", -F.col("place"))


def get_latest_symbol_metadata(listings: DataFrame) -> DataFrame:
    """Return each symbol's metadata from its latest listing, in the symbol table's schema."""
    metadata = F.struct("base_asset", "quote_asset", "tick_size", "lot_size")
    return (
        entries(listings)
        .groupBy("symbol")
        .agg(F.max_by(metadata, _precedence()).alias("entry"))
        .select("symbol", "entry.*")
        .withColumns({name: parse_amount(name) for name in ("tick_size", "lot_size")})
    )


def select_universe(
    listings: DataFrame, quote_asset: str, size: int, leveraged_by: str = "symbol"
) -> DataFrame:
    """Select the first ``size`` trading pairs in ``quote_asset`` from each vendor's latest listing.

    Pairs are sorted by symbol. Leveraged tokens are excluded by the suffix of the ``leveraged_by``
    field. Using ``base_asset`` excludes more of them, but also ordinary assets with those suffixes.
    """

    def is_eligible(entry: Column) -> Column:
        is_leveraged = entry[leveraged_by].rlike(f"({'|'.join(LEVERAGED_SUFFIXES)})\\z")
        is_candidate = (entry["status"] == TRADING) & (
            entry["quote_asset"] == quote_asset
        )
        return (
            is_candidate & entry["symbol"].isNotNull() & ~is_leveraged.eqNullSafe(True)
        )

    latest_listing = F.max_by(
        F.struct("listing_id", "entries"), F.struct("fetched_ts", "listing_id")
    )
    symbols = F.sort_array(
        F.array_distinct(F.filter("current.entries", is_eligible)["symbol"])
    )
    selected_symbols = F.slice(symbols, 1, size)
    return (
        listings.filter(F.size("entries") > 0)
        .groupBy("vendor")
        .agg(latest_listing.alias("current"))
        .select(
            "vendor",
            "current.listing_id",
            F.posexplode(selected_symbols).alias("place", "symbol"),
        )
        .select(*INSTRUMENT_KEYS, (F.col("place") + 1).alias("sort_no"), "listing_id")
    )


def observations(listings: DataFrame) -> DataFrame:
    """Deduplicate to the highest-precedence non-null status per instrument and fetch time."""
    return (
        entries(listings)
        .filter(F.col("status").isNotNull())
        .groupBy(*INSTRUMENT_KEYS, "fetched_ts")
        .agg(F.max_by("status", _precedence()).alias("status"))
    )


def build_status_periods(listings: DataFrame) -> DataFrame:
    """Merge each instrument's consecutive equal statuses into periods valid until the next change."""
    series = Series.balanced(
        observations(listings), INSTRUMENT_KEYS, ["fetched_ts"], entries(listings)
    )
    indexed = series.scan(
        was=previous_value("status"), index=rows_before(), total=series_total(F.lit(1))
    )
    period_starts = materialize(
        indexed.filter(~F.col("status").eqNullSafe(F.col("was")))
    )
    return with_next(
        period_starts, INSTRUMENT_KEYS, ["fetched_ts"], ["fetched_ts", "index"]
    ).select(
        *INSTRUMENT_KEYS,
        F.col("fetched_ts").alias("valid_from"),
        F.col("next.fetched_ts").alias("valid_to"),
        "status",
        (F.coalesce("next.index", "total") - F.col("index")).alias("observations"),
    )


def summarize_halted_trades(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate trades whose as-of listing status is not TRADING, by instrument, day and status."""
    status_rows = entries(listings).select(
        *INSTRUMENT_KEYS, "fetched_ts", "listing_id", "place", "status"
    )
    halted_keys = (
        status_rows.filter(F.col("status") != TRADING)
        .select(*INSTRUMENT_KEYS)
        .distinct()
    )
    halted_lookup = LookupTable(materialize(halted_keys), INSTRUMENT_KEYS)
    candidate_trades = halted_lookup.join(trades.select(*TRADE.key, "qty"), "left_semi")
    status_history = materialize(halted_lookup.join(status_rows.dropna(), "left_semi"))
    timeline = Timeline(
        status_history, "fetched_ts", "status", ranks=["listing_id", -F.col("place")]
    )
    return (
        asof_join(
            candidate_trades, INSTRUMENT_KEYS, "event_ts", ["trade_id"], status=timeline
        )
        .filter(F.col("status") != TRADING)
        .groupBy(*INSTRUMENT_KEYS, utc_date("event_ts").alias("event_date"), "status")
        .agg(
            F.count("*").alias("trades"),
            F.sum("qty").alias("volume"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
