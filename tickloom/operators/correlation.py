"""Pairwise correlation of hourly returns between a vendor's symbols.

Trades are aggregated to one row of returns per symbol. Symbols are partitioned into tiles, and
each task correlates two tiles as matrices, which avoids materializing a row per pair and hour.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.clock import HOUR
from tickloom.operators import bars
from tickloom.operators.graph import find_component_roots
from tickloom.operators.trades import log_return, filter_priced
from tickloom.session import materialize, ship_package

SYMBOLS_PER_TILE = 64

_PAIR_DDL = "vendor string, symbol_a string, symbol_b string, common_hours bigint, correlation double"
_PAIR_SCHEMA = pa.schema(
    {
        "vendor": pa.string(),
        "symbol_a": pa.string(),
        "symbol_b": pa.string(),
        "common_hours": pa.int64(),
        "correlation": pa.float64(),
    }
)


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Return one row per instrument with arrays of its traded ``hours`` and log ``returns``.

    Hour numbers count only the hours in which the vendor had any trade. If an instrument did not
    trade in an hour, its close is unchanged and its return is implicitly zero.
    """
    closes = materialize(
        bars.get_close_prices(filter_priced(trades), HOUR, "hour_start")
    )
    hour_no = F.row_number().over(Window.partitionBy("vendor").orderBy("hour_start"))
    calendar = (
        closes.select("vendor", "hour_start").distinct().withColumn("hour_no", hour_no)
    )
    prev_close = F.lag("close_price").over(
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy("hour_no")
    )
    history = F.sort_array(F.collect_list(F.struct("hour_no", "move")))
    return (
        closes.join(calendar, ["vendor", "hour_start"])
        .withColumn(
            "move", F.coalesce(log_return(prev_close, F.col("close_price")), F.lit(0.0))
        )
        .groupBy(*INSTRUMENT_KEYS)
        .agg(history["hour_no"].alias("hours"), history["move"].alias("returns"))
    )


def compute_correlations(
    returns: DataFrame, min_hours: int = 24, min_corr: float = -1.0
) -> DataFrame:
    """Return Pearson correlations >= ``min_corr`` with at least ``min_hours`` common hours."""
    ship_package(returns.sparkSession)
    vendor_window = Window.partitionBy("vendor")
    tile = F.floor(
        (F.row_number().over(vendor_window.orderBy("symbol")) - 1) / SYMBOLS_PER_TILE
    )
    tile_assignments = returns.select(*INSTRUMENT_KEYS, tile.alias("tile"))
    tiles = tile_assignments.withColumn("last_tile", F.max("tile").over(vendor_window))

    def correlate(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _correlate_tiles(group, min_hours, min_corr), _PAIR_SCHEMA
        )

    return (
        returns.join(tiles, list(INSTRUMENT_KEYS))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last_tile")))
        .withColumn("low_tile", F.least("tile", "other"))
        .withColumn("high_tile", F.greatest("tile", "other"))
        .groupBy("vendor", "low_tile", "high_tile")
        .applyInArrow(correlate, _PAIR_DDL)
    )


def find_correlated_groups(
    returns: DataFrame, min_corr: float, min_hours: int = 24
) -> DataFrame:
    """Find connected components of correlated symbols, each labelled by its smallest symbol."""
    edges = compute_correlations(returns, min_hours, min_corr)
    roots = find_component_roots(edges, ["vendor"], ["symbol_a", "symbol_b"])
    return (
        returns.join(
            roots.withColumnRenamed("node", "symbol"), list(INSTRUMENT_KEYS), "left"
        )
        .select(*INSTRUMENT_KEYS, F.coalesce("root", "symbol").alias("group_symbol"))
        .withColumn(
            "group_size",
            F.count("*").over(Window.partitionBy("vendor", "group_symbol")),
        )
    )


def _correlate_tiles(
    group: pa.Table, min_hours: int, min_corr: float
) -> Iterator[pa.RecordBatch]:
    """Correlate each symbol in the low tile with the high-tile symbols that sort after it."""
    group = group.sort_by("symbol")
    symbols = group["symbol"].combine_chunks()
    tiles = group["tile"].to_numpy()
    returns = _build_return_matrix(group)
    high_tile_indices = np.flatnonzero(tiles == group["high_tile"][0].as_py())
    for index in np.flatnonzero(tiles == group["low_tile"][0].as_py()):
        right_indices = high_tile_indices[high_tile_indices > index]
        hours, correlation = _pearson(returns[index], returns[right_indices])
        mask = (hours >= min_hours) & (correlation >= min_corr)
        left_indices = np.full(mask.sum(), index)
        yield pa.record_batch(
            [
                group["vendor"].take(left_indices).combine_chunks(),
                symbols.take(left_indices),
                symbols.take(right_indices[mask]),
                hours[mask],
                correlation[mask],
            ],
            schema=_PAIR_SCHEMA,
        )


def _build_return_matrix(group: pa.Table) -> np.ndarray:
    """Build a symbol-by-hour matrix, NaN through a symbol's first traded hour and past its last."""
    traded_hours = [hours.values.to_numpy() for hours in group["hours"]]
    matrix = np.full(
        (len(traded_hours), max(hours[-1] for hours in traded_hours) + 1), np.nan
    )
    for row, hours, returns in zip(matrix, traded_hours, group["returns"]):
        row[hours[0] + 1 : hours[-1] + 1] = 0.0
        row[hours[1:]] = returns.values.to_numpy()[1:]
    return matrix


def _pearson(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return common hours and correlation per row of ``others``; NaN if either is constant."""
    overlap = ~np.isnan(series) & ~np.isnan(others)
    hours = overlap.sum(axis=1)
    overlap_start = overlap.argmax(axis=1)[:, None]

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first value so a constant series is exactly zero, with no rounding error.
        shifted = np.where(
            overlap, values - np.take_along_axis(values, overlap_start, axis=1), 0.0
        )
        return np.where(
            overlap, shifted - shifted.sum(axis=1, keepdims=True) / hours[:, None], 0.0
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        x = demean(np.broadcast_to(series, others.shape))
        y = demean(others)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return hours, np.clip(correlation, -1.0, 1.0)
