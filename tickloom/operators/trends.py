"""Exponential moving averages (EMA) and RSI over the full history of minute bars.

The recurrence ``y[n] = d * y[n-1] + c[n]`` unrolls to ``d**n * (y[0] + sum(c[j] / d**j))``.
Within a time slice this is a running sum, and each slice depends on the previous one only through
``y[0]``. Slices can therefore be smoothed in parallel without truncation or approximation.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS
from tickloom.functions.amounts import as_double, exact_difference
from tickloom.functions.clock import DAY, MINUTE
from tickloom.operators.series import SLICE_COLUMN, Series, previous_value, rows_before
from tickloom.session import materialize

# Slice length is capped so that the scale factor 1 / d**j stays below ten to this power.
_MAX_SCALING_DIGITS = 105
# Smoothed price changes below this are close to underflow, so the last RSI is carried forward.
_UNDERFLOW_THRESHOLD = 1e-180


def with_trend_indicators(
    bars: DataFrame, ema_spans: Sequence[int], rsi_span: int
) -> DataFrame:
    """Add ``ema_<span>`` and ``rsi_<span>`` columns computed from one-minute close prices."""
    if min(*ema_spans, rsi_span) < 2:
        raise ValueError("a span must cover at least two bars")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in ema_spans}
    decays |= {"gain": 1 - 1 / rsi_span, "move": 1 - 1 / rsi_span}
    slice_duration = min(
        DAY, int(_MAX_SCALING_DIGITS / -math.log10(min(decays.values()))) * MINUTE
    )

    def to_sliced_series(df: DataFrame) -> Series:
        return Series.by_period(df, INSTRUMENT_KEYS, "bucket_minute", slice_duration)

    indexed_bars = to_sliced_series(materialize(bars)).scan(
        before=previous_value("close_price"), index=rows_before()
    )
    scaled_sums = materialize(
        _compute_scaled_sums(to_sliced_series(indexed_bars), decays)
    )
    smoothed = {
        name: F.pow(decay, F.col("step")) * (F.col(f"{name}_start") + F.col(name))
        for name, decay in decays.items()
    }
    rsi = F.coalesce(_rsi(smoothed.pop("gain"), smoothed.pop("move")), "held_strength")
    return scaled_sums.join(
        _compute_slice_initial_values(scaled_sums, decays),
        [*INSTRUMENT_KEYS, SLICE_COLUMN],
    ).select(
        *bars.columns,
        *(ema.alias(name) for name, ema in smoothed.items()),
        rsi.alias(f"rsi_{rsi_span}"),
    )


def _compute_scaled_sums(series: Series, decays: dict[str, float]) -> DataFrame:
    """Compute the running ``sum(c[j] / d**j)`` within each slice for every smoothed column."""
    price_change = F.coalesce(
        as_double(exact_difference("close_price", "before")), F.lit(0.0)
    )
    # Each entry is (value to smooth, index of the bar that seeds the average at full weight).
    rsi_inputs = {
        "gain": (F.greatest(price_change, F.lit(0.0)), 1),
        "move": (F.abs(price_change), 1),
    }
    cumulative_window = series.window.rowsBetween(Window.unboundedPreceding, 0)
    sum_columns = {}
    for name, decay in decays.items():
        value, seed_index = rsi_inputs.get(name, (as_double("close_price"), 0))
        weight = F.when(F.col("index") == seed_index, 1.0).otherwise(1 - decay)
        sum_columns[name] = F.sum(weight * value / F.pow(decay, F.col("step"))).over(
            cumulative_window
        )
    return series.rows.withColumn(
        "step", F.row_number().over(series.window)
    ).withColumns(sum_columns)


def _compute_slice_initial_values(
    scaled_sums: DataFrame, decays: dict[str, float]
) -> DataFrame:
    """Compute ``y[0]`` for every slice in a single pass over each instrument's slice totals."""

    def propagate_initial_values(totals: pa.Table) -> pa.Table:
        totals = totals.sort_by(SLICE_COLUMN)
        initial_values = totals.select([*INSTRUMENT_KEYS, SLICE_COLUMN])
        for name, decay in decays.items():
            levels = [0.0]
            for steps, total in zip(
                totals["step"].to_pylist(), totals[name].to_pylist()
            ):
                levels.append(decay**steps * (levels[-1] + total))
            initial_values = initial_values.append_column(
                f"{name}_start", [levels[:-1]]
            )
        return initial_values

    start_columns_ddl = ", ".join(f"{name}_start double" for name in decays)
    instrument_window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy(SLICE_COLUMN)
    initial_rsi = _rsi(F.col("gain_start"), F.col("move_start"))
    return (
        scaled_sums.groupBy(*INSTRUMENT_KEYS, SLICE_COLUMN)
        .agg(
            F.max("step").alias("step"),
            *(F.max_by(name, "step").alias(name) for name in decays),
        )
        .groupBy(*INSTRUMENT_KEYS)
        .applyInArrow(
            propagate_initial_values,
            f"vendor string, symbol string, {SLICE_COLUMN} bigint, {start_columns_ddl}",
        )
        .withColumn(
            "held_strength",
            F.last(initial_rsi, ignorenulls=True).over(instrument_window),
        )
    )


def _rsi(avg_gain: Column, avg_abs_change: Column) -> Column:
    return F.when(
        avg_abs_change > _UNDERFLOW_THRESHOLD, 100 * avg_gain / avg_abs_change
    )
