"""Tests that amounts retain all 18 decimal places through parsing and arithmetic."""

from decimal import Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import records, table
from tickloom.functions.amounts import (
    AMOUNT_TYPE,
    exact_difference,
    exact_sum,
    is_multiple,
    is_number,
    parse_amount,
    parse_integer,
    count_whole_shares,
)

HIGH_PRECISION_CONTEXT = Context(prec=60)
NEARLY_HALF_OF_RANGE = Decimal("49999999999999999999.999999999999999999")

amounts = st.decimals(
    NEARLY_HALF_OF_RANGE.copy_negate(), NEARLY_HALF_OF_RANGE, places=18
)


@settings(max_examples=5, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(amounts, amounts), min_size=20, max_size=50))
@example(
    pairs=[
        (NEARLY_HALF_OF_RANGE, Decimal("2e-18")),
        (Decimal("1e-18"), Decimal("60000")),
    ]
)
def test_sums_and_differences_preserve_precision(spark, pairs):
    rows = [{"n": n, "a": a, "b": b} for n, (a, b) in enumerate(pairs)]
    result_df = table(spark, f"n int, a {AMOUNT_TYPE}, b {AMOUNT_TYPE}", rows).select(
        "n",
        exact_sum("a", "b").alias("sum"),
        exact_difference("a", "b").alias("difference"),
    )
    assert [(row["sum"], row["difference"]) for row in records(result_df, "n")] == [
        (HIGH_PRECISION_CONTEXT.add(a, b), HIGH_PRECISION_CONTEXT.subtract(a, b))
        for a, b in pairs
    ]


def test_shares_and_multiples_are_exact_at_any_magnitude(spark):
    pairs = [
        (
            HIGH_PRECISION_CONTEXT.add(
                HIGH_PRECISION_CONTEXT.multiply(Decimal(total), Decimal("0.6")),
                Decimal(delta),
            ),
            Decimal(total),
        )
        for total in ("0.1", "1e-16", "12345.678", "99999999999999999999.5")
        for delta in ("-1e-18", "0", "1e-18")
    ]
    rows = [
        {"n": n, "part": part, "total": total} for n, (part, total) in enumerate(pairs)
    ]
    rows = [
        row | {"step": HIGH_PRECISION_CONTEXT.divide(row["total"], 50)} for row in rows
    ]
    result_df = table(
        spark,
        f"n int, part {AMOUNT_TYPE}, total {AMOUNT_TYPE}, step {AMOUNT_TYPE}",
        rows,
    ).select(
        "n",
        count_whole_shares("part", "total", 50).alias("shares"),
        is_multiple(F.col("part"), F.col("step")).alias("on_step"),
    )
    actual = [(row["shares"], row["on_step"]) for row in records(result_df, "n")]
    assert actual == [(29, False), (30, True), (30, False)] * 4


def _apply(spark, column_fn, cases: dict) -> dict:
    input_df = table(spark, "text string", [{"text": text} for text in cases])
    return dict(input_df.select("text", column_fn("text")).collect())


def test_is_number_accepts_only_finite_decimal_strings(spark):
    valid = ["1", "-1.5", "+.5", "5.", " 1e-8 ", "\t2\n", "1E+300", "1e-999"]
    invalid = [None, "", ".", *"NaN inf Infinity 1e999 1.5d 1f 0x1p3 1,5 1_0 ٣".split()]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert _apply(spark, is_number, cases) == cases


def test_parse_amount_preserves_precision_and_rounds_half_up(spark):
    cases = {
        "42000.1": Decimal("42000.1"),
        " 1.2345678901234567891e3 ": Decimal("1234.5678901234567891"),
        "5e-19": Decimal("1e-18"),
        "4.9e-19": 0,
        "-5e-19": Decimal("-1e-18"),
        "1e-999999999": 0,
        "0e99": 0,
        "99999999999999999999": Decimal("99999999999999999999"),
        "1e20": None,
        "1e999999999": None,
        "n/a": None,
    }
    assert _apply(spark, parse_amount, cases) == cases


def test_parse_integer_accepts_only_int64_strings(spark):
    cases = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "7.0", "7e0", "7\n", "", None])
    assert _apply(spark, parse_integer, cases) == cases
