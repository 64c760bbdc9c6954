"""Infer the taker side of a trade for feeds that do not report it.

Each trade is mapped to a few discrete features. For every feature combination, the model
estimates how often the seller was the taker, smoothed towards the classic quote rule when
samples are sparse. Vendor and symbol are not features, so the model transfers to other feeds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import TRADE
from tickloom.functions.amounts import exact_difference
from tickloom.functions.clock import seconds_between
from tickloom.operators.lookup import join_lookup
from tickloom.operators.tape import with_asof_quote
from tickloom.session import materialize
from tickloom.sources.tables import Database, TableSpec

FEATURE_COLUMNS = ("side_of_mid", "against_quote", "quote_age")
AGE_BOUNDS_SECONDS = (1, 10, 60, 600)
# Quote rule prior: its weight as a pseudo-count and its assumed accuracy.
RULE_WEIGHT = 30
RULE_ACCURACY = 0.75

_MODEL_TABLE = TableSpec(
    "taker_side_model",
    "side_of_mid int, against_quote string, quote_age int, examples bigint, buyer_makers bigint",
    key=FEATURE_COLUMNS,
)


def extract_features(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to each trade, using only quotes at or before the trade time."""
    price = F.col("price")
    bid = F.col("quote.bid_price")
    ask = F.col("quote.ask_price")
    above_bid = exact_difference(price, bid)
    below_ask = exact_difference(ask, price)
    age = seconds_between("quote.event_ts", "event_ts")
    quote_position = (
        F.when(F.col("quote").isNull(), "unquoted")
        .when((price == bid) | (price == ask), "at")
        .when(price.between(bid, ask), "inside")
        .otherwise("outside")
    )
    return with_asof_quote(trades, quotes).select(
        *trades.columns,
        F.when(above_bid < below_ask, -1)
        .when(above_bid > below_ask, 1)
        .otherwise(0)
        .alias(FEATURE_COLUMNS[0]),
        quote_position.alias(FEATURE_COLUMNS[1]),
        sum(F.when(age > bound, 1).otherwise(0) for bound in AGE_BOUNDS_SECONDS).alias(
            FEATURE_COLUMNS[2]
        ),
    )


@dataclass(frozen=True)
class TakerSideModel:
    """Frequency model holding total and buyer-maker trade counts per feature combination."""

    counts: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "TakerSideModel":
        """Fit the model on trade features labelled with ``is_buyer_maker``."""
        counts = features.groupBy(*FEATURE_COLUMNS).agg(
            F.count("*").alias("examples"),
            F.count_if("is_buyer_maker").alias("buyer_makers"),
        )
        return cls(materialize(counts))

    @classmethod
    def load(cls, database: Database) -> "TakerSideModel":
        """Load the most recently saved model from the database."""
        return cls(database.table(_MODEL_TABLE).read())

    def save(self, database: Database) -> None:
        """Save the model as a small table, overwriting any previous model."""
        database.table(_MODEL_TABLE).replace_all(self.counts)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each trade's key and its predicted probability ``p_buyer_maker``."""
        prior = 0.5 - F.col("side_of_mid") * (RULE_ACCURACY - 0.5)
        probability = (_seen("buyer_makers") + RULE_WEIGHT * prior) / (
            _seen("examples") + RULE_WEIGHT
        )
        with_counts = join_lookup(features, self.counts, FEATURE_COLUMNS, "left")
        return with_counts.select(*TRADE.key, probability.alias("p_buyer_maker"))


def _seen(count: str) -> Column:
    return F.coalesce(count, F.lit(0))
