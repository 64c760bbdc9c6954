"""Referential integrity checks between ticks and the registered vendors and symbols."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.clock import shift_time

_NAME_COLUMNS = ["key_kind", "key_value"]


def find_orphan_names(
    trades: DataFrame, quotes: DataFrame, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Find unregistered names in incoming ticks, with affected row counts and receive time range."""
    return (
        _summarize_usage(trades, quotes, "recv_ts")
        .join(_get_registered_names(vendors, symbols), _NAME_COLUMNS, "left_anti")
        .withColumnsRenamed({"first_ts": "first_recv_ts", "last_ts": "last_recv_ts"})
    )


def check_name_references(
    trades: DataFrame,
    quotes: DataFrame,
    vendors: DataFrame,
    symbols: DataFrame,
    retention: timedelta,
) -> DataFrame:
    """Report whether stored ticks block the removal of each registered name, and until when."""
    return (
        _get_registered_names(vendors, symbols)
        .join(_summarize_usage(trades, quotes, "event_ts"), _NAME_COLUMNS, "left")
        .fillna(0, ["trade_rows", "quote_rows"])
        .select(
            *_NAME_COLUMNS,
            "trade_rows",
            "quote_rows",
            F.col("last_ts").isNotNull().alias("blocked"),
            shift_time("last_ts", retention).alias("free_after_ts"),
        )
    )


def compute_removal_outcomes(
    vendors: DataFrame, symbols: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the references to each name per child table and determine whether it can be removed.

    The ``outcome`` is ``removed`` if the name is unreferenced, otherwise ``refused``.
    """
    labelled_dfs = (
        df.select(*INSTRUMENT_KEYS, F.lit(name).alias("table"))
        for name, df in child_tables.items()
    )
    usage = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in child_tables))
        .unpivot(list(child_tables), list(INSTRUMENT_KEYS), *_NAME_COLUMNS)
        .groupBy(*_NAME_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in child_tables),
            F.lit("refused").alias("outcome"),
        )
    )
    defaults = dict.fromkeys(child_tables, 0) | {"outcome": "removed"}
    return (
        _get_registered_names(vendors, symbols)
        .join(usage, _NAME_COLUMNS, "left")
        .fillna(defaults)
    )


def _get_registered_names(vendors: DataFrame, symbols: DataFrame) -> DataFrame:
    return vendors.unpivot([], "vendor", *_NAME_COLUMNS).union(
        symbols.unpivot([], "symbol", *_NAME_COLUMNS)
    )


def _summarize_usage(trades: DataFrame, quotes: DataFrame, time_col: str) -> DataFrame:
    """Return row counts and time range per name, aggregating by instrument before the unpivot."""
    ticks = trades.select(
        *INSTRUMENT_KEYS, time_col, F.lit(True).alias("is_trade")
    ).union(quotes.select(*INSTRUMENT_KEYS, time_col, F.lit(False)))
    return (
        ticks.groupBy(*INSTRUMENT_KEYS)
        .agg(
            F.count_if("is_trade").alias("trade_rows"),
            F.count_if(~F.col("is_trade")).alias("quote_rows"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
        )
        .unpivot(
            ["trade_rows", "quote_rows", "first_ts", "last_ts"],
            list(INSTRUMENT_KEYS),
            *_NAME_COLUMNS,
        )
        .filter(F.col("key_value").isNotNull())
        .groupBy(*_NAME_COLUMNS)
        .agg(
            F.sum("trade_rows").alias("trade_rows"),
            F.sum("quote_rows").alias("quote_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
