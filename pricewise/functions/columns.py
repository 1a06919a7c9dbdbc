"""Column expressions shared by the operators.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that windows and filters see one kind of missing value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def unix_day(ts: str | Column) -> Column:
    """Whole days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(unix_day(ts))


def week_monday(d: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week holding a date (pure date arithmetic)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_sub(col, ((F.dayofweek(col) + 5) % 7).cast("int"))


def clip_gain(delta: Column) -> Column:
    """Positive part of a change; a missing change stays missing."""
    return F.when(delta < 0, F.lit(0.0)).otherwise(delta)


def clip_loss(delta: Column) -> Column:
    """Negative part of a change as a positive number; a missing change stays missing."""
    return F.when(delta > 0, F.lit(0.0)).otherwise(-delta)


def fill_gain(delta: Column) -> Column:
    """Positive part of a change; a missing change counts as no change."""
    return F.when(delta > 0, delta).otherwise(F.lit(0.0))


def fill_loss(delta: Column) -> Column:
    """Negative part of a change; a missing change counts as no change."""
    return F.when(delta < 0, -delta).otherwise(F.lit(0.0))


def strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """100 g / (g + l): 100 with no losses, 0 with no gains, NULL on a flat window.

    Algebraically equal to ``100 - 100 / (1 + g / l)`` but without a division by
    a zero loss.
    """
    return F.try_divide(F.lit(100.0) * mean_gain, mean_gain + mean_loss)


def full_window_mean(c: str | Column, spec: WindowSpec, n: int) -> Column:
    """Mean over the trailing ``n`` rows of ``spec``; NULL unless all ``n`` values are present."""
    col = F.col(c) if isinstance(c, str) else c
    frame = spec.rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def all_present(*cols: str) -> Column:
    """True when every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
