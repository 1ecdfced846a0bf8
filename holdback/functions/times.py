"""Date and time arithmetic on ``timestamp_ntz`` values. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, make_dt_interval, trunc, unix_date

TimestampLike = date | str | None

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, date or ISO string. ``None`` gives null, which matches no row."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def days(num_days: int | Column) -> Column:
    """Return a day-time interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def window_start_condition(
    time_col: str, anchor: TimestampLike, window_days: int
) -> str:
    """Build the SQL predicate ``time_col >= anchor - window_days``. A ``None`` anchor matches no rows."""
    anchor_sql = "NULL" if anchor is None else repr(str(anchor))
    return f"{time_col} >= CAST({anchor_sql} AS timestamp_ntz) - make_dt_interval({window_days})"


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``, rounded down: 23:00 to 01:00 is 0, the reverse is -1."""
    return unix_date((timestamp_ntz_literal(_EPOCH) + (end - start)).cast("date")).cast(
        "long"
    )


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def next_month_start(timestamp: Column) -> Column:
    """Return the first day of the following month."""
    return add_months(month_start(timestamp), 1)
