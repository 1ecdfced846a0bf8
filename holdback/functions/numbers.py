"""Column expressions for counts, monetary totals and ratios, with explicit null and division-by-zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)

from holdback.columns import TOTAL_TYPE


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return null_to_zero(condition.cast("long"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_where(column_name: str, condition: str) -> Column:
    """Sum a column over the rows that match a SQL condition; null if none match.

    FILTER skips the other rows. Nulling them out would still deserialize and reserialize the decimal total per row.
    """
    return expr(f"sum({column_name}) FILTER (WHERE {condition})")


def refund_ratio(refunded: Column, paid: Column) -> Column:
    """Divide refunded by paid. A zero denominator is treated as 1, so refunds without payments stay visible."""
    return refunded.cast("double") / when(paid == 0, 1.0).otherwise(paid.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 when the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_probability(value: Column) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return value.isNotNull() & value.between(0.0, 1.0)


def clip(value: Column, lower: float | Column, upper: float | Column) -> Column:
    """Clip the value to [lower, upper]. Null and NaN return null."""
    return when(
        nan_to_null(value).isNotNull(), least(greatest(value, lit(lower)), lit(upper))
    )


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
