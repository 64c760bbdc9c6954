"""Data quality checks for stored trades, covering issues that table constraints cannot detect."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import to_pico_units, is_multiple
from tickloom.functions.clock import to_micros, micros_between
from tickloom.functions.columns import evaluate_once
from tickloom.operators.lookup import join_lookup
from tickloom.operators.series import Series, previous_value


def find_id_gaps(trades: DataFrame, pending_trades: DataFrame) -> DataFrame:
    """Find gaps in each instrument's trade ids and count the missing ids that are pending load.

    Stored and pending ids are scanned as one sequence, so a gap of any size needs only one row.
    """
    stored_ids = trades.select(
        *INSTRUMENT_KEYS, "trade_id", F.lit(False).alias("waits"), "event_ts"
    )
    pending_ids = (
        pending_trades.select(*INSTRUMENT_KEYS, "trade_id")
        .dropna()
        .withColumns({"waits": F.lit(True), "event_ts": F.timestamp_micros(F.lit(0))})
    )
    is_stored = ~F.col("waits")
    trade_id = F.col("trade_id")
    previous_id = F.col("lower.trade_id")
    is_in_or_ends_gap = F.when(
        trade_id > previous_id, F.col("waits") | (trade_id - 1 > previous_id)
    )
    return (
        Series.balanced(
            stored_ids.unionByName(pending_ids.distinct()),
            INSTRUMENT_KEYS,
            ["trade_id", "waits", "event_ts"],
            like=stored_ids.unionByName(pending_ids),
        )
        .scan(lower=previous_value(F.when(is_stored, F.struct("trade_id", "event_ts"))))
        .filter(is_in_or_ends_gap)
        .groupBy(*INSTRUMENT_KEYS, (previous_id + 1).alias("first_missing_id"))
        .agg(
            F.max(F.when(is_stored, trade_id - 1)).alias("last_missing_id"),
            F.max(F.when(is_stored, F.try_subtract(trade_id - 1, previous_id))).alias(
                "missing_ids"
            ),
            F.max("lower.event_ts").alias("before_ts"),
            F.max(F.when(is_stored, F.col("event_ts"))).alias("after_ts"),
            F.count_if("waits").alias("waiting_ids"),
        )
        .filter(F.col("last_missing_id").isNotNull())
    )


def find_off_increment_trades(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return trades whose price or quantity is not a multiple of the symbol's tick or lot size."""

    def is_off_increment(amount: str, increment: str) -> Column:
        return F.when(
            F.col(increment) > 0, ~is_multiple(F.col(amount), F.col(increment))
        ).otherwise(False)

    return (
        join_lookup(
            trades, symbols.select("symbol", "tick_size", "lot_size"), ["symbol"]
        )
        .select(
            *TRADE.key,
            "price",
            "qty",
            is_off_increment("price", "tick_size").alias("off_tick"),
            is_off_increment("qty", "lot_size").alias("off_lot"),
        )
        .filter(F.col("off_tick") | F.col("off_lot"))
    )


def find_price_outliers(
    trades: DataFrame,
    max_offset: int = 5,
    max_time_diff: timedelta = timedelta(minutes=10),
    tolerance: Fraction = Fraction(5, 100),
    min_neighbours: int = 3,
) -> DataFrame:
    """Return trades whose price deviates from their neighbours' median by more than ``tolerance``.

    Neighbours are the ``max_offset`` trades on each side, limited to those within ``max_time_diff``.
    """

    def get_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        def price_at(offset: int) -> Column:
            time_diff = F.abs(
                micros_between("event_ts", F.lag("event_ts", offset).over(window))
            )
            return F.when(
                time_diff <= to_micros(max_time_diff),
                F.lag("price", offset).over(window),
            )

        offsets = [offset for offset in range(-max_offset, max_offset + 1) if offset]
        return {"nearby": F.array(*map(price_at, offsets))}

    price = F.col("price")
    median = F.col("reference_price")
    deviation = F.try_subtract(
        to_pico_units(F.greatest(price, median)), to_pico_units(F.least(price, median))
    )
    scaled_deviation = F.try_multiply(deviation, F.lit(tolerance.denominator))
    scaled_threshold = to_pico_units(median) * tolerance.numerator
    return (
        Series.balanced(
            trades.select(*TRADE.key, "price"), INSTRUMENT_KEYS, TRADE.order
        )
        .within_reach(max_offset, get_neighbour_prices)
        .withColumn("nearby", evaluate_once(F.sort_array(F.array_compact("nearby"))))
        .select(
            *TRADE.key,
            "price",
            F.get("nearby", ((F.size("nearby") - 1) / 2).cast("int")).alias(
                "reference_price"
            ),
            F.size("nearby").alias("neighbours"),
        )
        .filter((F.col("neighbours") >= min_neighbours) & (median > 0))
        .filter(F.coalesce(scaled_deviation > scaled_threshold, F.lit(True)))
    )
