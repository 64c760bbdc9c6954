"""As-of join: match each row to the latest value at or before its timestamp.

Both sides are unioned into one range-partitioned series and forward-filled. Each row matches at
most one candidate, and a symbol's data does not have to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.operators.series import Series, previous_value


@dataclass(frozen=True)
class Timeline:
    """The right side of an as-of join, where each value is effective from ``since``.

    Timestamp ties are broken by the integer columns ``ranks``; the highest rank wins.
    """

    rows: DataFrame
    since: ColumnOrName
    value: ColumnOrName
    ranks: Sequence[ColumnOrName] = ()


def asof_join(
    rows: DataFrame,
    keys: Sequence[str],
    asof_time: ColumnOrName,
    row_ids: Sequence[ColumnOrName],
    **timelines: Timeline,
) -> DataFrame:
    """Add one column per timeline with its latest value at or before ``asof_time``, or null.

    ``row_ids`` are integer tiebreakers that let rows with the same timestamp span partitions.
    """
    num_ranks = max(
        len(row_ids), *(len(timeline.ranks) for timeline in timelines.values())
    )
    order_by = ["_at", "_asking", *(f"_rank{level}" for level in range(num_ranks))]

    def build_sort_columns(
        time: ColumnOrName, is_left: bool, ranks: Sequence[ColumnOrName]
    ) -> list[Column]:
        columns = [as_column(time), F.lit(is_left), *map(as_column, ranks)]
        return [
            column.alias(name)
            for name, column in zip_longest(order_by, columns, fillvalue=F.lit(0))
        ]

    merged = rows.select("*", *build_sort_columns(asof_time, True, row_ids))
    for name, timeline in timelines.items():
        sort_columns = build_sort_columns(timeline.since, False, timeline.ranks)
        updates = timeline.rows.select(
            *keys, *sort_columns, as_column(timeline.value).alias(name)
        )
        merged = merged.unionByName(updates, allowMissingColumns=True)
    return (
        Series.balanced(merged, keys, order_by)
        .scan(**{name: previous_value(name) for name in timelines})
        .filter("_asking")
        .select(*rows.columns, *timelines)
    )
