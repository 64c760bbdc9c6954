"""Jobs that derive the subscription universe and trading status history from exchange listings."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.channels import TRADE
from tickloom.operators import listings
from tickloom.sources.inputs import read_listings, read_table


def symbol_universe(
    spark: SparkSession,
    data_dir: str,
    quote_asset: str = "USDT",
    size: int = 100,
    leveraged_by: str = "symbol",
) -> DataFrame:
    """Select the pairs to subscribe to from each vendor's latest listing.

    Defaults to the first 100 USDT pairs that are open for trading.
    """
    listing_snapshots = read_table(spark, data_dir, "exchange_listings")
    return listings.select_universe(listing_snapshots, quote_asset, size, leveraged_by)


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse listing snapshots into validity intervals for each pair's trading status."""
    return listings.build_status_periods(read_listings(spark, data_dir))


def trades_while_halted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades whose pair the vendor listed as not trading as of the trade time."""
    trades = read_table(spark, data_dir, TRADE.table)
    return listings.summarize_halted_trades(trades, read_listings(spark, data_dir))
