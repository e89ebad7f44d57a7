"""Expressions for monetary amounts, which have six decimal places and are stored as doubles.

Amounts are summed as decimals, so totals do not depend on partitioning. An *exact* value is a
struct of that decimal (``ordinary``) and a double (``huge``) for amounts that could overflow it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    lit,
    replace,
    struct,
    when,
)

from flowtrace.functions.text import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,6)"
# A trillion amounts below this threshold can be summed without overflowing ``MONEY_TYPE``.
HUGE_AMOUNT_THRESHOLD = 1e20


def finite_or_null(amount: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, and normalise negative zero to zero."""
    amount = as_column(amount)
    return when(F.abs(amount) < math.inf, amount + 0.0)


def exact_from_parts(overflow_part: ColumnOrName, decimal_part: ColumnOrName) -> Column:
    return struct(
        as_column(overflow_part).alias("huge"),
        as_column(decimal_part).alias("ordinary"),
    )


def exact_parts(amount: ColumnOrName) -> dict[str, Column]:
    """Split an amount into the two fields of an exact value. Both are 0 if the amount is null."""
    amount = as_column(amount)
    decimal_part = when(
        F.abs(amount) < HUGE_AMOUNT_THRESHOLD, amount.try_cast(MONEY_TYPE)
    ).otherwise(0)
    return {
        "huge": when(F.abs(amount) >= HUGE_AMOUNT_THRESHOLD, amount).otherwise(0.0),
        "ordinary": decimal_part,
    }


def exact_total(amount: ColumnOrName, condition: ColumnOrName | None = None) -> Column:
    """Aggregate function: sum the amounts matching ``condition`` as an exact value; 0 if none match."""
    parts = exact_parts(
        amount if condition is None else when(as_column(condition), as_column(amount))
    )
    return exact_from_parts(*(coalesce(F.sum(part), lit(0)) for part in parts.values()))


def exact_sum(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum exact values, either as an aggregate or over ``window``."""
    sums = (F.sum(as_column(value)[part]) for part in ("huge", "ordinary"))
    return exact_from_parts(
        *(part if window is None else part.over(window) for part in sums)
    )


def apply_sign(value: ColumnOrName, sign: Column) -> Column:
    """Multiply an exact value by 1, 0 or -1."""
    return exact_from_parts(
        *(sign * as_column(value)[part] for part in ("huge", "ordinary"))
    )


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    return exact_from_parts(
        *(
            as_column(left)[part] - as_column(right)[part]
            for part in ("huge", "ordinary")
        )
    )


def as_double(value: ColumnOrName) -> Column:
    return as_column(value)["ordinary"].cast("double") + as_column(value)["huge"]


def total(amount: ColumnOrName, condition: ColumnOrName | None = None) -> Column:
    """Aggregate function: return ``exact_total`` as a double, for final results."""
    return as_double(exact_total(amount, condition))


def to_millionths(amount: ColumnOrName) -> Column:
    """Convert an amount to a digit string in millionths. Positive amounts sort by length, then lexicographically."""
    return replace(format_amount(amount), lit("."))


def from_millionths(millionths: ColumnOrName) -> Column:
    return concat(as_column(millionths).cast("string"), lit("e-6")).cast("double")


def sum_millionths(millionths: ColumnOrName) -> Column:
    """Aggregate function: like ``total``, for amounts encoded by ``to_millionths``."""
    amount = from_millionths(millionths)
    decimal_part = when(
        F.abs(amount) < HUGE_AMOUNT_THRESHOLD,
        as_column(millionths).try_cast("decimal(38,0)"),
    ).otherwise(0)
    return from_millionths(F.sum(decimal_part)) + F.sum(exact_parts(amount)["huge"])


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount of any magnitude with six decimal places and no scientific notation."""
    amount = as_column(amount)
    overflow_fallback = when(amount.isNotNull(), format_string("%.6f", amount))
    return coalesce(amount.try_cast(MONEY_TYPE).cast("string"), overflow_fallback)


def is_pass_through(
    paid: ColumnOrName, received: ColumnOrName, min_percent: int
) -> Column:
    """Return true if ``paid`` is between ``min_percent`` and 100 percent of ``received``, inclusive."""

    def is_in_range(paid: Column, received: Column) -> Column:
        return (paid <= received) & (paid * 100 >= received * min_percent)

    paid, received = as_column(paid), as_column(received)
    fits_decimal = greatest(F.abs(paid), F.abs(received)) < HUGE_AMOUNT_THRESHOLD
    return when(
        fits_decimal,
        is_in_range(paid.try_cast(MONEY_TYPE), received.try_cast(MONEY_TYPE)),
    ).otherwise(is_in_range(paid, received))
