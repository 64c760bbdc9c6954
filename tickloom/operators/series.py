"""Ordered window calculations over series that are too large for a single task.

A window partitioned by symbol sends all ticks of the busiest symbol to a single task. To avoid
this skew, each series is range-partitioned into slices. Windows run within slices in parallel,
and a second, small window over one summary row per slice carries state across slice boundaries.
The results are identical to those of a window over the whole series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.amounts import exact_sum, zero_amount
from tickloom.functions.clock import period_index
from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.session import materialize

SLICE_COLUMN = "_slice"

ROWS_PER_SLICE = 1_000_000
SLICES_PER_SHUFFLE_PARTITION = 4
# Limits the broadcast slice boundaries to a few megabytes regardless of input size.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 16
# Each scan task samples this many leading rows, then later rows with decreasing probability.
_GUARANTEED_SAMPLES = 1024


@dataclass(frozen=True)
class ScanColumn:
    """Definition of one output column of a scan.

    ``summarize`` aggregates a slice's values. ``look`` is the window expression, applied both to
    the rows of a slice and to the slice summaries of a series. ``merge`` combines the two results.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    look: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value: ColumnOrName) -> ScanColumn:
    """Return the last non-null value before the current row."""
    return ScanColumn(
        as_column(value),
        summarize=lambda col, sort_key: F.max_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
        look=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        merge=F.coalesce,
    )


def next_row(*columns: ColumnOrName) -> ScanColumn:
    """Return the next row's ``columns`` as a struct, or null for the last row of a series."""
    return ScanColumn(
        F.struct(*columns),
        summarize=F.min_by,
        look=lambda col, window: F.lead(col).over(window),
        merge=F.coalesce,
    )


def max_before(value: ColumnOrName) -> ScanColumn:
    """Return the maximum over all preceding rows, or null for the first row of a series."""
    return ScanColumn(
        as_column(value),
        summarize=lambda col, _: F.max(col),
        look=lambda col, window: F.max(col).over(_preceding_rows(window)),
        merge=F.greatest,
    )


def total_before(value: ColumnOrName) -> ScanColumn:
    """Return the sum of an integer or boolean column over all preceding rows."""
    return _sum_before(as_column(value).cast("bigint"), F.lit(0), lambda a, b: a + b)


def rows_before() -> ScanColumn:
    """Return the number of preceding rows in the series."""
    return total_before(F.lit(1))


def amount_before(amount: ColumnOrName) -> ScanColumn:
    """Return the exact sum of an amount over all preceding rows."""
    return _sum_before(as_column(amount), zero_amount(), exact_sum)


def series_total(amount: ColumnOrName) -> ScanColumn:
    """Return the exact sum of an integer or an amount over the whole series."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanColumn(
        as_column(amount),
        summarize=lambda col, _: F.sum(col),
        look=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        merge=lambda _, carry: carry,
    )


def _sum_before(
    value: Column, zero: Column, add: Callable[[Column, Column], Column]
) -> ScanColumn:
    return ScanColumn(
        value,
        summarize=lambda col, _: F.sum(col),
        look=lambda col, window: F.sum(col).over(_preceding_rows(window)),
        merge=lambda local, carry: add(
            F.coalesce(local, zero), F.coalesce(carry, zero)
        ),
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys``, sorted by ``order`` and tagged with an ascending ``SLICE_COLUMN``.

    Key and order columns must not be null.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Series":
        """Split into slices of roughly equal size, even when keys or timestamps are skewed.

        Boundaries are randomly sampled, as in range partitioning. They affect only how work is
        distributed, never the result. If ``df`` is expensive to compute, pass a cheaper DataFrame
        with the same key and order columns as ``like`` to sample from instead.
        """
        return cls(_assign_slices(df, keys, order, like).drop("_cuts"), keys, order)

    @classmethod
    def by_period(
        cls, df: DataFrame, keys: Sequence[str], time_column: str, period: timedelta
    ) -> "Series":
        """Split into fixed time periods. Suitable for bars, whose count per period is known."""
        return cls(
            df.withColumn(SLICE_COLUMN, period_index(time_column, period)),
            keys,
            [time_column],
        )

    @classmethod
    def by_count(cls, df: DataFrame, keys: Sequence[str], seq_column: str) -> "Series":
        """Split into fixed ranges of ``seq_column``, which must be positive and unique per series."""
        return cls(
            df.withColumn(SLICE_COLUMN, F.expr(f"{seq_column} div {ROWS_PER_SLICE}")),
            keys,
            [seq_column],
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def scan(self, **steps: ScanColumn) -> DataFrame:
        """Add one column per step, reading and shuffling the input only once."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        # The generator needs every column, which prevents pruning so both branches reuse the exchange.
        payload = F.struct(
            *(name for name in self.rows.columns if name not in slice_keys)
        )
        partitioned = self.rows.repartition(*slice_keys).select(
            *slice_keys, F.inline(F.array(payload))
        )
        sort_key = F.struct(*self.order)
        slice_aggs = [
            step.summarize(step.value, sort_key).alias(name)
            for name, step in steps.items()
        ]
        series_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_df = (
            partitioned.groupBy(*slice_keys)
            .agg(*slice_aggs)
            .select(
                *slice_keys,
                F.struct(
                    *(
                        step.look(F.col(name), series_window).alias(name)
                        for name, step in steps.items()
                    )
                ).alias("_carried"),
            )
        )
        local_columns = {
            name: step.look(step.value, self.window) for name, step in steps.items()
        }
        merged_columns = {
            name: step.merge(F.col(name), F.col("_carried")[name])
            for name, step in steps.items()
        }
        return (
            partitioned.withColumns(local_columns)
            .join(carry_df.hint("merge"), slice_keys)
            .withColumns(merged_columns)
            .drop(SLICE_COLUMN, "_carried")
        )

    def within_reach(
        self, max_offset: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add window ``columns`` that read at most ``max_offset`` rows in either direction.

        Interior rows are computed within their slice. The few rows near a boundary are computed
        in a second window over only the first and last ``2 * max_offset`` rows of each slice.
        """

        def is_near_boundary(distance: int) -> Column:
            lead_slice = F.lead(SLICE_COLUMN, distance).over(self.window)
            return (F.row_number().over(self.window) <= distance) | lead_slice.isNull()

        flagged = self.rows.withColumn("_at_cut", is_near_boundary(max_offset))
        interior_rows = flagged.withColumns(columns(self.window)).filter(
            ~F.col("_at_cut")
        )
        boundary_rows = (
            flagged.withColumn("_needed", is_near_boundary(2 * max_offset))
            .filter("_needed")
            .withColumns(columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
            .filter("_at_cut")
            .drop("_needed")
        )
        return interior_rows.unionByName(boundary_rows).drop(SLICE_COLUMN, "_at_cut")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, a struct of the previous row's ``columns``. This is cheaper than a scan.

    ``order`` must be unique within each series, and every combination of key and order values
    in ``like`` must also exist in ``df``.
    """
    return _with_adjacent(
        _assign_slices(df, keys, order, like), keys, order, F.struct(*columns), "before"
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the next row's ``columns``. ``order`` must be unique per series."""
    return _with_adjacent(
        _assign_slices(df, keys, order), keys, order, F.struct(*columns), "next"
    )


def _with_adjacent(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    direction: str,
) -> DataFrame:
    """Add the adjacent row's ``value``, copying boundary rows so neighbours always share a slice."""
    is_boundary = F.get("_cuts", F.col(SLICE_COLUMN) - 1).eqNullSafe(F.struct(*order))
    slice_ids = F.when(
        F.col("_on_cut"), F.array(SLICE_COLUMN, F.col(SLICE_COLUMN) - 1)
    ).otherwise(F.array(SLICE_COLUMN))
    window = Window.partitionBy(*keys, "_home").orderBy(*order)
    return (
        sliced.withColumn("_on_cut", is_boundary)
        .withColumn("_home", F.explode(slice_ids))
        .withColumn(
            direction, F.lag(value, 1 if direction == "before" else -1).over(window)
        )
        .filter(
            ~F.col("_on_cut")
            | ((F.col("_home") < F.col(SLICE_COLUMN)) == (direction == "before"))
        )
        .drop("_cuts", "_on_cut", "_home", SLICE_COLUMN)
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the series' slice boundaries as ``_cuts`` and the row's slice index as ``SLICE_COLUMN``."""
    boundaries, max_boundaries = _compute_slice_boundaries(
        df if like is None else like, keys, order
    )
    sort_key = f"struct({', '.join(order)})"
    sliced = df.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        SLICE_COLUMN, F.lit(0)
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        boundary_reached = f"get(_cuts, {SLICE_COLUMN} + {stride - 1}) <= {sort_key}"
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            F.expr(f"{SLICE_COLUMN} + if({boundary_reached}, {stride}, 0)"),
        )
    return sliced


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return sorted boundaries for each multi-slice series, and an upper bound on their count."""
    candidates = materialize(_sample_candidates(df.select(*keys, *order)))
    estimated_rows = int(candidates.agg(F.sum(1 / F.col("_chance"))).first()[0] or 0)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        num_partitions * SLICES_PER_SHUFFLE_PARTITION, estimated_rows // ROWS_PER_SLICE
    )
    num_slices = max(
        1, min(target_slices, MAX_SLICES, estimated_rows // SAMPLES_PER_SLICE)
    )
    sample_rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries = (
        candidates.filter(
            F.col("_draw") < num_slices * SAMPLES_PER_SLICE / max(estimated_rows, 1)
        )
        .withColumn("_number", sample_rank)
        .filter(F.col("_number") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(
            F.slice(F.sort_array(F.collect_set(F.struct(*order))), 1, num_slices).alias(
                "_cuts"
            )
        )
    )
    return boundaries, num_slices


def _sample_candidates(df: DataFrame) -> DataFrame:
    """Sample rows without counting them first, keeping those with ``_draw`` below ``_chance``.

    The sum of the inverse probabilities estimates the row count, and ``_draw`` can be reused to
    downsample to any lower rate. Materialize the result so task retries cannot change boundaries.
    """
    partition_row_number = F.monotonically_increasing_id() % 2**33 + 1
    probability = F.greatest(
        _GUARANTEED_SAMPLES / partition_row_number,
        F.lit(SAMPLES_PER_SLICE / ROWS_PER_SLICE),
    )
    candidates = df.withColumns(
        {"_chance": F.least(probability, F.lit(1.0)), "_draw": F.rand(seed=0)}
    )
    return candidates.filter(F.col("_draw") < F.col("_chance"))
