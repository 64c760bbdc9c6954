"""Strict parsing and exact decimal arithmetic for prices and quantities.

Spark reduces the scale of decimal results to avoid overflow: adding two ``decimal(38,18)``
columns gives scale 17, and multiplying them gives scale 6. These helpers avoid that precision loss.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(38,18)"

_CARRY_SAFE_TYPE = "decimal(37,18)"
_DECIMAL_PATTERN = r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"


def zero_amount() -> Column:
    """Return a zero literal of type ``AMOUNT_TYPE``."""
    return F.lit(0).cast(AMOUNT_TYPE)


def as_double(amount: ColumnOrName) -> Column:
    """Cast an amount to double, for products and ratios that need relative precision."""
    return as_column(amount).cast("double")


def to_pico_units(amount: ColumnOrName) -> Column:
    """Multiply an amount by 10^12, returning ``decimal(38,6)``.

    Spark preserves a scale of at least 6, so sums and integer multiples of the result stay exact.
    """
    return as_column(amount) * F.lit(10**12)


def exact_sum(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left + right``, preserving all 18 decimal places."""
    return _combine_exact(operator.add, as_column(left), as_column(right))


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, preserving all 18 decimal places."""
    return _combine_exact(operator.sub, as_column(left), as_column(right))


def _combine_exact(
    op: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    result = op(left.try_cast(_CARRY_SAFE_TYPE), right.try_cast(_CARRY_SAFE_TYPE))
    # Twenty integer digits leave no room for a carry; only a string cast rescales without rounding.
    fallback = F.concat(
        op(to_pico_units(left), to_pico_units(right)).cast("string"), F.lit("E-12")
    )
    return F.coalesce(result, fallback.cast(AMOUNT_TYPE))


def is_multiple(amount: Column, step: Column) -> Column:
    """Check whether ``amount`` is a multiple of ``step`` at scale 18. ``step`` must be nonzero."""
    quotient = F.try_divide(amount, step).try_cast("bigint")
    # Decimal modulo is several times slower, so use it only as a fallback on overflow.
    return F.coalesce(
        F.try_multiply(to_pico_units(step), quotient) == to_pico_units(amount),
        amount % step == 0,
    )


def count_whole_shares(
    part: ColumnOrName, total: ColumnOrName, num_shares: int
) -> Column:
    """Return the exact integer part of ``num_shares * part / total`` for a positive ``total``."""
    estimate = num_shares * as_double(part) / as_double(total)
    nearest = F.rint(estimate).cast("int")

    def extract_fraction(amount: ColumnOrName) -> Column:
        return (as_column(amount) % 1).cast("decimal(18,18)")

    # Near a boundary, compare integer and fractional parts separately to stay exact without overflow.
    integer_diff = F.floor(part) * num_shares - F.floor(total) * nearest
    is_below_boundary = integer_diff < F.ceil(
        extract_fraction(total) * nearest - extract_fraction(part) * num_shares
    )
    is_far_from_boundary = F.abs(estimate - nearest) > 1e-6
    return F.when(is_far_from_boundary, estimate.cast("int")).otherwise(
        nearest - is_below_boundary.cast("int")
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is not null, infinite or NaN."""
    return (F.abs(as_column(value)) < float("inf")).eqNullSafe(True)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid. Allows exponents and outer whitespace."""
    return _extract_decimal_text(text).try_cast("double")


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is a decimal number within the range of a double."""
    return is_finite(parse_double(text))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a string directly to decimal, rounding half up to scale 18; null if invalid or too large."""
    decimal_text = _extract_decimal_text(text)
    # Rounding a value such as 1e-999999999 digit by digit would stall the task.
    is_negligible = F.abs(decimal_text.try_cast("double")) < 1e-20
    return F.when(is_negligible, zero_amount()).otherwise(
        decimal_text.try_cast(AMOUNT_TYPE)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer, or null if invalid."""
    text_col = as_column(text)
    return F.when(text_col.rlike(_INTEGER_PATTERN), text_col.try_cast("bigint"))


def _extract_decimal_text(text: ColumnOrName) -> Column:
    """Return the trimmed number, or an empty string if invalid. A plain cast would accept ``1.5d``."""
    return F.regexp_extract(text, _DECIMAL_PATTERN, 1)
