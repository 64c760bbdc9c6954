"""Per-class interpolated Kneser-Ney models that back off to shared counts.

In memory, an n-gram is encoded as a base-``symbols`` integer with its first symbol as the most
significant digit. In Spark it is an array of symbols.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import find_sorted_indices
from tickloom.llm.execution import store

DISCOUNT = 0.75


class _NgramLevel(NamedTuple):
    """Tables for one n-gram order, with a column per class and a final row for unseen keys."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class KneserNey:
    """One model per class, built from the highest-order n-gram counts.

    Lower orders use continuation counts: the number of distinct contexts in which an n-gram occurs
    in a class. The final backoff distribution pools the counts of all classes. An n-gram unseen in
    a class therefore gets a small probability, proportional to how widely it occurs in any class.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, symbols: int, order: int
    ):
        """``counts`` has a row for each of the distinct ``ngrams`` and a column per class."""
        self._symbols = symbols
        self._levels: list[_NgramLevel] = []
        for length in range(order, 0, -1):
            ngrams, counts = _sum_by_key(ngrams % symbols**length, counts)
            self._levels.insert(0, self._level(ngrams, counts))
            pooled_counts = counts.sum(axis=1)
            counts = counts > 0
        smoothed_counts = np.bincount(ngrams, pooled_counts, symbols) + 1
        self._shared = smoothed_counts / smoothed_counts.sum()

    def _level(self, ngrams: np.ndarray, counts: np.ndarray) -> _NgramLevel:
        contexts, context_counts = _sum_by_key(ngrams // self._symbols, counts)
        _, successor_counts = _sum_by_key(ngrams // self._symbols, counts > 0)
        denominators = np.maximum(context_counts, 1)[
            find_sorted_indices(contexts, ngrams // self._symbols)
        ]
        discounted = np.maximum(counts - DISCOUNT, 0) / denominators
        backoff = np.where(
            context_counts > 0,
            DISCOUNT * successor_counts / np.maximum(context_counts, 1),
            1,
        )
        unseen_row = np.ones((1, counts.shape[1]))
        return _NgramLevel(
            ngrams,
            np.r_[discounted, 0 * unseen_row],
            contexts,
            np.r_[backoff, unseen_row],
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last symbol given its context."""
        probs = self._shared[ngrams % self._symbols, None]
        for length, level in enumerate(self._levels, 1):
            suffixes = ngrams % self._symbols**length
            backoff = level.backoff[
                find_sorted_indices(level.contexts, suffixes // self._symbols)
            ]
            probs = (
                level.discounted[find_sorted_indices(level.grams, suffixes)]
                + backoff * probs
            )
        return probs


class DistributedKneserNey:
    """``KneserNey`` models backed by checkpointed DataFrames, so they need not fit in memory."""

    def __init__(self, counts: DataFrame, symbols: int, order: int):
        """``counts`` has a ``gram`` column and one count column per class."""
        self._classes = classes = counts.drop("gram").columns
        self._levels: list[tuple[DataFrame, DataFrame]] = []
        for length in range(order, 0, -1):
            suffixes = counts.groupBy(F.slice("gram", -length, length).alias("ending"))
            suffixes = store(
                suffixes.agg(
                    *(F.sum(label).alias(f"{label}_count") for label in classes)
                )
            )
            contexts = suffixes.groupBy(
                F.slice("ending", 1, length - 1).alias("context")
            ).agg(
                *(F.sum(f"{label}_count").alias(f"{label}_seen") for label in classes),
                *(
                    F.count_if(F.col(f"{label}_count") > 0).alias(f"{label}_followers")
                    for label in classes
                ),
            )
            self._levels.insert(0, (suffixes, contexts))
            indicators = (
                (F.col(f"{label}_count") > 0).cast("int").alias(label)
                for label in classes
            )
            counts = suffixes.select(F.col("ending").alias("gram"), *indicators)
        pooled_count = sum(F.zeroifnull(f"{label}_count") for label in classes)
        self._shared = (pooled_count + 1) / (
            (suffixes.agg(F.sum(pooled_count)).first()[0] or 0) + symbols
        )

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the per-class probability of each ``gram``'s last symbol given its context."""
        for length, (suffixes, contexts) in enumerate(self._levels, 1):
            ngrams = (
                ngrams.withColumn("ending", F.slice("gram", -length, length))
                .withColumn("context", F.slice("gram", -length, length - 1))
                .join(suffixes, "ending", "left")
                .join(contexts, "context", "left")
            )
            prob_columns = []
            for label in self._classes:
                backoff_prob = F.col(label) if length > 1 else self._shared
                context_count = F.col(f"{label}_seen")
                discounted = F.greatest(F.col(f"{label}_count") - DISCOUNT, F.lit(0.0))
                interpolated = (
                    discounted + DISCOUNT * F.col(f"{label}_followers") * backoff_prob
                ) / context_count
                prob_columns.append(
                    F.when(context_count > 0, interpolated)
                    .otherwise(backoff_prob)
                    .alias(label)
                )
            ngrams = ngrams.select("gram", *prob_columns)
        return ngrams


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the ``values`` rows for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros((len(unique_keys), values.shape[1]))
    np.add.at(totals, inverse, values)
    return unique_keys, totals
