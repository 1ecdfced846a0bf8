"""Column expressions for the collateral policy.

Arithmetic uses doubles in the order written: a blend of 0.175 is 3.4999999999999996 steps of 0.05 and so
rounds down. Thresholds and weights may be scalars or columns, so several policies can be evaluated in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rint, when

from holdback.columns import HELD_AMOUNT_TYPE

FloatOrColumn = float | Column


def risk_weight(
    risk: Column,
    threshold: FloatOrColumn,
    weight_min: FloatOrColumn,
    weight_max: FloatOrColumn,
) -> Column:
    """Interpolate linearly from ``weight_min`` at the threshold to ``weight_max`` at risk 1; null below the threshold."""
    return when(
        risk >= threshold,
        weight_min + (risk - threshold) / (1 - threshold) * (weight_max - weight_min),
    )


def blend_risk(risk: Column, historical_rate: Column, weight: Column) -> Column:
    """Return the weighted mean of the risk and the historical refund rate."""
    return weight * risk + (1 - weight) * historical_rate


def round_to_step(fraction: FloatOrColumn, step: float) -> Column:
    """Round to the nearest multiple of ``step``, using half-even rounding."""
    return rint(lit(fraction) / step) * step


def to_whole_percent(fraction: Column) -> Column:
    """Convert a fraction to an integer percentage, e.g. 0.15 to 15."""
    return rint(fraction * 100).cast("int")


def held_amount(volume: Column, percent: Column) -> Column:
    """Return ``percent`` percent of the payment volume, using exact decimal arithmetic."""
    return (volume * percent.cast("decimal(3,0)") * expr("0.01BD")).cast(
        HELD_AMOUNT_TYPE
    )
