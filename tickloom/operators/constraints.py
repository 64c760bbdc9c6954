"""The rules of the tick tables: required columns, checks, references and the primary key."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, Channel
from tickloom.functions.clock import MAX_EPOCH_MS, from_epoch_millis
from tickloom.functions.columns import ColumnOrName
from tickloom.operators.lookup import join_lookup


def with_event_ts(ticks: DataFrame) -> DataFrame:
    """Add ``event_ts``, computed from ``event_time_ms``; null if no timestamp can hold it."""
    return ticks.withColumn("event_ts", from_epoch_millis("event_time_ms"))


def violation_conditions(channel: Channel) -> dict[str, Column]:
    """For each rule's name, whether a row breaks it. As in SQL, a null fails no check."""
    rules = {f"not_null_{name}": F.col(name).isNull() for name in channel.required}
    rules |= {name: ~F.expr(condition) for name, condition in channel.checks.items()}
    return rules | {"event_ts_range": F.col("event_time_ms") > MAX_EPOCH_MS}


def is_complete(channel: Channel) -> Column:
    """Whether all required columns are filled, ``event_ts`` among them."""
    return reduce(
        and_, (F.col(name).isNotNull() for name in (*channel.required, "event_ts"))
    )


def passes_checks(channel: Channel) -> Column:
    """Whether a complete row meets all checks of its table."""
    return reduce(and_, map(F.expr, channel.checks.values()))


def find_rule_violations(arrivals: DataFrame, channel: Channel) -> DataFrame:
    """One row per offered tick and rule that it breaks."""
    names = F.array(
        *(
            F.when(broken, name)
            for name, broken in violation_conditions(channel).items()
        )
    )
    return (
        with_event_ts(arrivals)
        .filter(~(is_complete(channel) & passes_checks(channel)))
        .select("arrival_id", F.explode(F.array_compact(names)).alias("rule_name"))
    )


def filter_well_formed(ticks: DataFrame, channel: Channel) -> DataFrame:
    """The rows that are complete and pass the checks, with ``event_ts``. Names are not judged."""
    return with_event_ts(ticks).filter(is_complete(channel) & passes_checks(channel))


def with_foreign_key_flags(
    rows: DataFrame, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Add ``fk_vendor`` and ``fk_symbol``: whether that name is given but unregistered."""
    marked = rows
    for name, registered in (("vendor", vendors), ("symbol", symbols)):
        known = registered.select(name, F.lit(False).alias(f"fk_{name}"))
        marked = join_lookup(marked, known, [name], "left")
    flags = (
        F.coalesce(f"fk_{it}", F.col(it).isNotNull()).alias(f"fk_{it}")
        for it in INSTRUMENT_KEYS
    )
    return marked.select(*rows.columns, *flags)


def with_missing_parent(
    rows: DataFrame, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Add ``missing_parent``: the first of the flags of ``with_unknown_names`` that is set."""
    missing = F.when(F.col("fk_vendor"), "fk_vendor").when(
        F.col("fk_symbol"), "fk_symbol"
    )
    marked = with_foreign_key_flags(rows, vendors, symbols)
    return marked.select(*rows.columns, missing.alias("missing_parent"))


def filter_registered(
    rows: DataFrame, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """The rows that name no unregistered vendor or symbol."""
    marked = with_missing_parent(rows, vendors, symbols)
    return marked.filter(F.col("missing_parent").isNull()).drop("missing_parent")


def with_rejection_reason(
    ticks: DataFrame, channel: Channel, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Add ``event_ts`` and fill ``reason`` with the first rule that refuses each row.

    A reason that is already there stays. After it come ``not_null``, ``check``, ``fk_vendor``
    and ``fk_symbol``.
    """
    reason = F.coalesce(
        "reason",
        F.when(~is_complete(channel), "not_null").when(
            ~passes_checks(channel), "check"
        ),
        "missing_parent",
    )
    return (
        with_missing_parent(with_event_ts(ticks), vendors, symbols)
        .withColumn("reason", reason)
        .drop("missing_parent")
    )


def deduplicate_ticks(
    ticks: DataFrame, channel: Channel, precedence: ColumnOrName = "arrival_id"
) -> DataFrame:
    """One row per primary key: the copy with the smallest ``precedence``, a unique number.

    ``copies`` counts the key's rows and ``conflicting`` tells whether their values differ.
    Being an aggregate, it shrinks a flood of resends before the shuffle.
    """
    disagree = reduce(or_, (F.min(name) != F.max(name) for name in channel.values))
    return ticks.groupBy(*channel.key).agg(
        *(
            F.min_by(name, precedence).alias(name)
            for name in ("arrival_id", *channel.values)
        ),
        F.count("*").alias("copies"),
        disagree.alias("conflicting"),
    )


def count_rule_violations(
    stored: DataFrame, channel: Channel, vendors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """For every rule of a tick table, the number of stored rows that break it."""
    rules = violation_conditions(channel) | {
        "event_ts_computed": ~F.col("event_ts").eqNullSafe(
            from_epoch_millis("event_time_ms")
        ),
        "fk_vendor": F.col("fk_vendor"),
        "fk_symbol": F.col("fk_symbol"),
    }
    table_name = F.lit(channel.table).alias("table_name")
    by_row = (
        with_foreign_key_flags(stored, vendors, symbols)
        .groupBy(table_name)
        .agg(*(F.count_if(broken).alias(name) for name, broken in rules.items()))
    )
    by_key = (
        stored.groupBy(*channel.key)
        .count()
        .groupBy(table_name)
        .agg(F.sum(F.col("count") - 1).alias("duplicate_key"))
    )
    counts = (
        part.unpivot("table_name", None, "rule_name", "rows")
        for part in (by_row, by_key)
    )
    return reduce(DataFrame.union, counts)
