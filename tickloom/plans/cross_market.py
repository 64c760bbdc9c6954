"""Reports that compare vendors, symbols or assets with one another."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.channels import BOOK, TRADE
from tickloom.operators import assets, correlation, venues
from tickloom.sources.inputs import read_table, read_tables


def consolidated_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask across vendors per second, with the vendor quoting each."""
    return venues.compute_best_bid_ask(read_table(spark, data_dir, BOOK.table))


def vendor_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one vendor's mid-price moves are followed by another's within seconds."""
    return venues.compute_lead_lag(read_table(spark, data_dir, BOOK.table))


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute round-trip returns from USDT through a cross pair and back."""
    return assets.round_trips(*read_tables(spark, data_dir, BOOK.table, "symbols"))


def usdt_turnover_ranking(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return the top ``places`` pairs per day, ranked by turnover converted to USDT."""
    pairs = assets.daily_pairs(*read_tables(spark, data_dir, TRADE.table, "symbols"))
    return assets.turnover_ranking(pairs, places)


def asset_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily USDT value using the shortest path through traded pairs."""
    pairs = assets.daily_pairs(*read_tables(spark, data_dir, TRADE.table, "symbols"))
    return assets.conversion_routes(pairs)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns between each vendor's symbols."""
    returns = correlation.compute_hourly_returns(
        read_table(spark, data_dir, TRADE.table)
    )
    return correlation.compute_correlations(returns)


def comoving_symbol_groups(
    spark: SparkSession, data_dir: str, at_least: float = 0.45
) -> DataFrame:
    """Group each vendor's symbols into connected components of the return correlation graph."""
    returns = correlation.compute_hourly_returns(
        read_table(spark, data_dir, TRADE.table)
    )
    return correlation.find_correlated_groups(returns, at_least)
