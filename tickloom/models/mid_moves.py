"""Predict the direction of the next mid-price move from bid/ask size imbalance."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, INSTRUMENT_KEYS
from tickloom.functions.amounts import as_double
from tickloom.functions.clock import MINUTE, to_micros, micros_between
from tickloom.operators.quotes import mid_direction
from tickloom.operators.series import with_next
from tickloom.session import materialize

# Imbalance ranges from -1 to 1, so binning yields at most 2 * (2 * GRID + 1) weighted training rows.
GRID = 2000


def examples(quotes: DataFrame, horizon: timedelta = MINUTE) -> DataFrame:
    """Label quotes with size on both sides whose next quote moves the mid within ``horizon``."""
    bid_qty = as_double("bid_qty")
    ask_qty = as_double("ask_qty")
    direction = mid_direction(F.struct("bid_price", "ask_price"), F.col("next"))
    return (
        with_next(
            quotes, INSTRUMENT_KEYS, BOOK.order, ["event_ts", "bid_price", "ask_price"]
        )
        .filter((F.col("bid_qty") > 0) & (F.col("ask_qty") > 0))
        .filter(
            (micros_between("event_ts", "next.event_ts") <= to_micros(horizon))
            & (direction != 0)
        )
        .select(
            *BOOK.key,
            ((bid_qty - ask_qty) / (bid_qty + ask_qty)).alias("imbalance"),
            (direction > 0).alias("moved_up"),
            F.col("next.event_ts").alias("known_ts"),
        )
    )


@dataclass(frozen=True)
class MidMoveModel:
    """Logistic regression on size imbalance for the probability that the next move is up."""

    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls, training_data: DataFrame, l2_penalty: float = 0.0005
    ) -> "MidMoveModel":
        """Minimize the mean logistic loss plus ``l2_penalty`` times the squared slope.

        Examples are aggregated into narrow bins in one pass, so the optimizer never rescans the
        quotes. If either class is missing, the model always predicts 0.5.
        """
        binned = materialize(
            training_data.groupBy(
                F.col("moved_up").cast("double").alias("label"),
                F.rint(F.col("imbalance") * GRID),
            ).agg(
                array_to_vector(F.array(F.avg("imbalance"))).alias("features"),
                F.count("*").alias("weight"),
            )
        )
        if binned.select("label").distinct().count() < 2:
            return cls()
        model = LogisticRegression(
            weightCol="weight", regParam=2 * l2_penalty, standardization=False, tol=1e-9
        ).fit(binned)
        return cls(model.intercept, float(model.coefficients[0]))

    def p_up(self, imbalance: Column) -> Column:
        """Return the predicted probability of an upward move."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * imbalance))
