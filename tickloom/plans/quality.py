"""Data quality jobs that validate pending ticks and audit stored ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, INSTRUMENT_KEYS, TRADE, Channel
from tickloom.functions.clock import HOUR
from tickloom.operators import constraints, names, quotes, trade_checks
from tickloom.sources.inputs import read_table, read_tables
from tickloom.store.upkeep import RETENTION_HOURS

_REGISTRY_TABLES = ("feed_vendors", "symbols")


def trade_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all NOT NULL and CHECK constraint violations for each pending trade."""
    return constraints.find_rule_violations(
        read_table(spark, data_dir, TRADE.arrivals), TRADE
    )


def quote_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all NOT NULL and CHECK constraint violations for each pending quote."""
    return constraints.find_rule_violations(
        read_table(spark, data_dir, BOOK.arrivals), BOOK
    )


def fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending ticks with an unregistered vendor or symbol and report the first violated FK."""
    trade_keys, quote_keys = (
        read_table(spark, data_dir, channel.arrivals).select(
            F.lit(channel.name).alias("channel"), "arrival_id", *INSTRUMENT_KEYS
        )
        for channel in CHANNELS
    )
    tick_keys = trade_keys.unionByName(quote_keys)
    checked_keys = constraints.with_missing_parent(
        tick_keys, *read_tables(spark, data_dir, *_REGISTRY_TABLES)
    )
    return checked_keys.filter(F.col("missing_parent").isNotNull())


def orphan_tick_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending ticks that reference each unregistered vendor or symbol."""
    return names.find_orphan_names(
        *read_tables(spark, data_dir, TRADE.arrivals, BOOK.arrivals, *_REGISTRY_TABLES)
    )


def referenced_keys(
    spark: SparkSession, data_dir: str, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Report which vendors and symbols cannot be deleted because stored ticks reference them."""
    tables = read_tables(spark, data_dir, TRADE.table, BOOK.table, *_REGISTRY_TABLES)
    return names.check_name_references(*tables, retention=retention_hours * HOUR)


def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored ticks that violate each constraint, to audit a table before importing it."""
    registries = read_tables(spark, data_dir, *_REGISTRY_TABLES)
    trade_counts, quote_counts = (
        constraints.count_rule_violations(
            read_table(spark, data_dir, channel.table), channel, *registries
        )
        for channel in CHANNELS
    )
    return trade_counts.union(quote_counts)


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid trade arrival per primary key and flag conflicting duplicates."""
    return _deduplicate_arrivals(spark, data_dir, TRADE)


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid quote arrival per primary key and flag conflicting duplicates."""
    return _deduplicate_arrivals(spark, data_dir, BOOK)


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the trade ID sequence, which indicate trades lost during ingestion."""
    return trade_checks.find_id_gaps(
        *read_tables(spark, data_dir, TRADE.table, TRADE.arrivals)
    )


def increment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trades whose price or quantity is not a multiple of the tick or lot size."""
    return trade_checks.find_off_increment_trades(
        *read_tables(spark, data_dir, TRADE.table, "symbols")
    )


def bad_price_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trades over 5% from their neighbours' median price, which would distort bars."""
    return trade_checks.find_price_outliers(read_table(spark, data_dir, TRADE.table))


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each vendor's quotes arrive, to tune watermark delays."""
    return quotes.measure_out_of_order_quotes(read_table(spark, data_dir, BOOK.table))


def _deduplicate_arrivals(
    spark: SparkSession, data_dir: str, channel: Channel
) -> DataFrame:
    arrivals = read_table(spark, data_dir, channel.arrivals)
    return constraints.deduplicate_ticks(
        constraints.filter_well_formed(arrivals, channel), channel
    )
