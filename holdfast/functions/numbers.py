"""Range checks and exact arithmetic for scores, money and percentages."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"
ONE_DECIMAL_TYPE = "decimal(18,1)"


def clamp(value: Column, low: object, high: object) -> Column:
    """Clamp the value to the range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_if_out_of_range(value: Column, low: int, high: int) -> Column:
    return F.when(value.between(low, high), value)


def null_if_negative(value: Column) -> Column:
    return F.when(value >= 0, value)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a ``CASE WHEN`` expression from (condition, value) pairs. A null condition does not match."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Round ``factor * numerator / denominator`` half away from zero to one decimal; null for a zero denominator.

    Uses integer division to stay exact. Doubles would round 28.75 to 28.7, and Spark's decimal division
    rounds its own result for high-precision operands.
    """
    dividend = numerator.cast("decimal(22,2)")
    divisor = denominator.cast("decimal(22,2)")
    scaled_quotient = F.call_function(
        "div", dividend * (20 * factor), F.when(divisor != 0, divisor)
    )
    return (scaled_quotient * F.lit(Decimal("0.05"))).cast(ONE_DECIMAL_TYPE)


def percent(part: Column, total: Column) -> Column:
    return rounded_ratio(part, total, factor=100)


def sum_money(amount_col: str, where: Column | None = None) -> Column:
    """Sum the amounts in the rows that match ``where``, returning 0 if there are none."""
    included_amount = (
        F.col(amount_col) if where is None else F.when(where, F.col(amount_col))
    )
    return zero_if_null(F.sum(included_amount)).cast(MONEY_TOTAL_TYPE)
