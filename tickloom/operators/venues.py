"""Cross-vendor quote comparisons for each symbol."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS
from tickloom.functions.amounts import exact_difference, zero_amount
from tickloom.functions.clock import SECOND, period_index, seconds_between
from tickloom.operators.quotes import (
    get_closing_quotes,
    mid_direction,
    get_closes_per_second,
)
from tickloom.session import materialize

# Quotes expire after this many seconds. A bitmask with one bit per second must fit in 64 bits.
QUOTE_TTL_SECONDS = 60


def compute_best_bid_ask(quotes: DataFrame) -> DataFrame:
    """Return the best unexpired bid and ask, with their vendors, per symbol and quoted second.

    Time is bucketed into blocks of ``QUOTE_TTL_SECONDS``. Each quote is replicated to its own
    block and the next so that blocks can be processed independently, and is forward-filled only
    to the seconds in which the symbol was quoted.
    """
    block_keys = ["symbol", "block"]
    block_start = F.col("second") - F.pmod("second", F.lit(QUOTE_TTL_SECONDS))
    offset = F.col("offset")
    next_offset = F.lead("offset").over(
        Window.partitionBy(*block_keys, "vendor").orderBy("offset")
    )
    offset_bit = F.expr("if(offset >= 0, shiftleft(1L, offset), 0L)")
    active_quotes = (
        get_closing_quotes(quotes, SECOND, "second_start")
        .withColumn("second", period_index("second_start", SECOND))
        .withColumn(
            "block", F.explode(F.array(block_start, block_start + QUOTE_TTL_SECONDS))
        )
        .withColumn("offset", (F.col("second") - F.col("block")).cast("int"))
        .withColumn(
            "quoted", F.bit_or(offset_bit).over(Window.partitionBy(*block_keys))
        )
        .withColumns(
            {
                "first": F.greatest(offset, F.lit(0)),
                "last": F.least(
                    next_offset, offset + QUOTE_TTL_SECONDS, F.lit(QUOTE_TTL_SECONDS)
                )
                - 1,
            }
        )
        .filter((F.col("first") <= F.col("last")) & (F.col("quoted") != 0))
        .withColumn("offset", F.explode(F.sequence("first", "last")))
        .filter(F.bit_get("quoted", offset) == 1)
    )

    def get_best_quote(side: str, sort_key: Column) -> Column:
        candidate = F.struct(sort_key, "vendor", F.col(f"{side}_price").alias("price"))
        return F.min(F.when(F.col(f"{side}_qty") > 0, candidate))

    best_bid = get_best_quote("bid", exact_difference(zero_amount(), "bid_price"))
    best_ask = get_best_quote("ask", F.col("ask_price"))
    return (
        active_quotes.groupBy(*block_keys, "offset")
        .agg(
            F.timestamp_seconds(F.col("block") + offset).alias("second_start"),
            F.count("*").alias("live_vendors"),
            best_bid["price"].alias("best_bid"),
            best_bid["vendor"].alias("bid_vendor"),
            best_ask["price"].alias("best_ask"),
            best_ask["vendor"].alias("ask_vendor"),
        )
        .drop("block", "offset")
    )


def compute_lead_lag(
    quotes: DataFrame, max_lag: int = 5, max_gap: int = 10
) -> DataFrame:
    """Count same- and opposite-direction moves per symbol, vendor pair and lag (0-``max_lag`` s).

    A move is a mid-price change between closing quotes at most ``max_gap`` seconds apart. Each
    vendor has at most one move per second, which bounds the fan-out of the (symbol, second) join.
    """
    direction = mid_direction(F.col("before"), F.struct("bid_price", "ask_price"))
    moves = materialize(
        get_closes_per_second(quotes.select(*BOOK.key, "bid_price", "ask_price"))
        .filter(seconds_between("before.second_start", "second_start") <= max_gap)
        .withColumns({"second": period_index("second_start", SECOND), "way": direction})
        .select(*INSTRUMENT_KEYS, "second", "way")
        .filter(F.col("way") != 0)
    )
    leader_moves = (
        moves.withColumnsRenamed({"vendor": "leader", "way": "leading_way"})
        .withColumn("lag_seconds", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("second", F.col("second") + F.col("lag_seconds"))
    )
    is_same_direction = F.col("way") == F.col("leading_way")
    return (
        leader_moves.join(
            moves.withColumnRenamed("vendor", "follower"), ["symbol", "second"]
        )
        .filter(F.col("leader") != F.col("follower"))
        .groupBy("symbol", "leader", "follower", "lag_seconds")
        .agg(
            F.count_if(is_same_direction).alias("same_way"),
            F.count_if(~is_same_direction).alias("opposite_way"),
        )
    )
