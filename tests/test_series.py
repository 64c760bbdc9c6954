"""Sliced series match unsliced window results while keeping slice sizes bounded."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    physical_plan,
    records,
    table,
    collect_sorted_tuples,
)
from tickloom.functions.amounts import AMOUNT_TYPE, zero_amount
from tickloom.operators import series
from tickloom.operators.asof import Timeline, asof_join
from tickloom.operators.lookup import LookupTable
from tickloom.operators.series import SLICE_COLUMN, Series

ORDER = ["instant", "id"]


def _reference_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with mostly null values: a hot key has half the rows, most at one instant."""
    rng = random.Random(1)
    return table(
        spark,
        f"key string, instant int, id int, value int, amount {AMOUNT_TYPE}",
        (
            {
                "key": "hot" if row_id % 2 else str(int(rng.expovariate(0.2))),
                "instant": rng.choice((50, 50, rng.randrange(100))),
                "id": row_id,
                "value": rng.randrange(1000) if rng.random() < 0.005 else None,
                "amount": Decimal(rng.randrange(10**20)).scaleb(-18),
            }
            for row_id in range(6000)
        ),
    )


@pytest.mark.side_by_side
def test_scan_matches_unsliced_windows(rows):
    preceding_window = _reference_window().rowsBetween(Window.unboundedPreceding, -1)
    actual_df = Series.balanced(rows, ["key"], ORDER).scan(
        last=series.previous_value("value"),
        next=series.next_row("id"),
        top=series.max_before("value"),
        index=series.rows_before(),
        so_far=series.amount_before("amount"),
        overall=series.series_total("amount"),
    )
    expected_df = rows.select(
        "*",
        F.last("value", ignorenulls=True).over(preceding_window).alias("last"),
        F.lead(F.struct("id")).over(_reference_window()).alias("next"),
        F.max("value").over(preceding_window).alias("top"),
        (F.row_number().over(_reference_window()) - 1).alias("index"),
        F.coalesce(F.sum("amount").over(preceding_window), zero_amount()).alias(
            "so_far"
        ),
        F.sum("amount").over(Window.partitionBy("key")).alias("overall"),
    )
    assert records(actual_df, "id") == records(expected_df, "id")


@pytest.mark.side_by_side
def test_lag_and_lead_cross_slice_boundaries(rows):
    lag_df = series.with_previous(rows, ["key"], ORDER, ["id"])
    lead_df = series.with_next(rows, ["key"], ORDER, ["id"])
    for actual_df, name, offset in ((lag_df, "before", 1), (lead_df, "next", -1)):
        expected_df = rows.withColumn(
            name, F.lag(F.struct("id"), offset).over(_reference_window())
        )
        assert records(actual_df, "id") == records(expected_df, "id")


@pytest.mark.side_by_side
@pytest.mark.parametrize("reach", [1, 5, 300])
def test_rolling_window_spans_multiple_slices(rows, reach):
    def rolling_sum(window):
        return {"around": F.sum("id").over(window.rowsBetween(-reach, reach))}

    actual_df = Series.balanced(rows, ["key"], ORDER).within_reach(reach, rolling_sum)
    assert records(actual_df, "id") == records(
        rows.withColumns(rolling_sum(_reference_window())), "id"
    )


@pytest.mark.side_by_side
def test_skewed_rows_are_balanced_across_slices(rows):
    sizes_df = (
        Series.balanced(rows, ["key"], ORDER).rows.groupBy("key", SLICE_COLUMN).count()
    )
    assert (
        max(count for (count,) in collect_sorted_tuples(sizes_df, "count"))
        < rows.count() / 12
    )


@pytest.mark.side_by_side
def test_scan_of_empty_series_returns_no_rows(rows):
    assert (
        Series.balanced(rows.limit(0), ["key"], ORDER)
        .scan(index=series.rows_before())
        .isEmpty()
    )


@pytest.mark.side_by_side
def test_asof_join_returns_latest_value_at_or_before_each_row(rows):
    changes_df = rows.filter(F.col("value").isNotNull())
    timeline = Timeline(changes_df, since="instant", value="value", ranks=["id"])
    joined_df = asof_join(rows, ["key"], "instant", ["id"], current=timeline)
    history = records(changes_df, *ORDER)
    for row in records(joined_df):
        key_changes = [change for change in history if change["key"] == row["key"]]
        candidates = [
            change for change in key_changes if change["instant"] <= row["instant"]
        ]
        assert row["current"] == (candidates[-1]["value"] if candidates else None)
    assert joined_df.count() == rows.count()


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_matches_regular_join(spark, rows, how):
    label_rows = [{"key": key, "label": key.upper()} for key in ("hot", "3")]
    labels_df = table(spark, "key string, label string", label_rows)
    small = LookupTable(labels_df, ["key"])
    large = LookupTable(labels_df, ["key"], limit=10)
    assert "Broadcast" in physical_plan(small.join(rows, how))
    assert "Broadcast" not in physical_plan(large.join(rows, how))
    assert_same_rows(
        records(large.join(rows, how)), records(rows.join(labels_df, "key", how))
    )
