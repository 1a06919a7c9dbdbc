"""Technical indicators over row-ordered series windows.

All indicators share one window specification, ``partitionBy(name)`` ordered
by ``date``; Spark plans them as one exchange and one sort, with the window
operators inside whole-stage code generation.  Windows count rows, never
calendar days: the previous bar is the adjacent earlier row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewise.functions import (
    all_present, clip_gain, clip_loss, fill_gain, fill_loss, full_window_mean, strength_index,
)
from pricewise.schemas import BAR_COLUMNS, FEATURES

VARIANTS = ("strict", "zero_fill")
FEATURE_COLUMNS = FEATURES


def series_window(key: str = "name", order: str = "date") -> WindowSpec:
    """The window of one series in date order."""
    return Window.partitionBy(key).orderBy(order)


def change(c: str = "close", spec: WindowSpec | None = None) -> Column:
    """Value minus the previous row's value in the series; NULL on the first row."""
    spec = spec or series_window()
    return F.col(c) - F.lag(c).over(spec)


def price_change(bars: DataFrame) -> DataFrame:
    """Every bar's close and its change from the previous bar of the series."""
    return bars.select("name", "date", "close", change("close").alias("change"))


def rolling_mean(bars: DataFrame, column: str = "close", n: int = 20) -> DataFrame:
    """Trailing mean of ``column`` over ``n`` rows, NULL unless all ``n`` are present."""
    if column not in ("open", "high", "low", "close", "volume"):
        raise ValueError(f"unsupported column {column!r}")
    if n < 1:
        raise ValueError("n must be at least 1")
    return bars.select("name", "date",
                       full_window_mean(F.col(column).cast("double"), series_window(), n).alias("value"))


def with_sma(bars: DataFrame, n: int = 20, out: str = "sma20") -> DataFrame:
    """Append the trailing ``n``-row mean of the close (full windows only)."""
    return bars.withColumn(out, full_window_mean("close", series_window(), n))


def _with_delta(bars: DataFrame) -> DataFrame:
    return bars.withColumn("_delta", change("close"))


def _rsi_from_delta(variant: str, n: int) -> Column:
    d = F.col("_delta")
    spec = series_window()
    if variant == "strict":
        gain, loss = clip_gain(d), clip_loss(d)
    elif variant == "zero_fill":
        gain, loss = fill_gain(d), fill_loss(d)
    else:
        raise ValueError(f"variant must be one of {VARIANTS}, not {variant!r}")
    return strength_index(full_window_mean(gain, spec, n), full_window_mean(loss, spec, n))


def with_rsi(bars: DataFrame, n: int = 14, variant: str = "strict", out: str = "rsi14") -> DataFrame:
    """Relative strength index from simple means of gains and losses.

    ``strict`` keeps a missing change missing (first value on row n + 1);
    ``zero_fill`` counts it as no change (first value on row n, no gap after a
    missing close).
    """
    return _with_delta(bars).withColumn(out, _rsi_from_delta(variant, n)).drop("_delta")


def enrich(bars: DataFrame, variant: str = "strict", sma_n: int = 20, rsi_n: int = 14,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """Every bar with ``sma20`` and ``rsi14`` appended; no row is dropped.

    ``extra`` names further bar columns to carry through unchanged.
    """
    cols = [*BAR_COLUMNS, *extra]
    return (_with_delta(bars.select(*cols))
            .select(*cols,
                    full_window_mean("close", series_window(), sma_n).alias("sma20"),
                    _rsi_from_delta(variant, rsi_n).alias("rsi14")))


def rsi_variant_differences(bars: DataFrame, rsi_n: int = 14, sma_n: int = 20) -> DataFrame:
    """Bars where the strict and zero-filled RSI disagree (one NULL, or a relative gap over 1e-9)."""
    both = _with_delta(bars.select(*BAR_COLUMNS)).select(
        "name", "date",
        full_window_mean("close", series_window(), sma_n).alias("sma20"),
        _rsi_from_delta("strict", rsi_n).alias("rsi_strict"),
        _rsi_from_delta("zero_fill", rsi_n).alias("rsi_zero_fill"),
    )
    s, z = F.col("rsi_strict"), F.col("rsi_zero_fill")
    differ = (s.isNull() != z.isNull()) | (
        s.isNotNull() & z.isNotNull() & (F.abs(s - z) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(s))))
    return both.where(differ)


def latest_complete(enriched: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per series, the latest row whose features are all present (the forecast origin).

    Uses an unordered per-series maximum rather than a descending sort, so it
    reuses the partitioning and ordering the indicator windows produced.
    """
    features = features or FEATURE_COLUMNS
    complete = all_present(*features)
    last = F.max(F.when(complete, F.col("date"))).over(Window.partitionBy("name"))
    return enriched.withColumn("_last", last).where(complete & (F.col("date") == F.col("_last"))).drop("_last")


def subset(bars: DataFrame, names: list[str]) -> DataFrame:
    """Restrict bars to the listed names, exactly as stored, before any window runs.

    The filter sits below the windows, so Catalyst pushes it into the scan;
    restricting whole series never changes their indicators.
    """
    if not names:
        return bars.where(F.lit(False))
    return bars.where(F.col("name").isin(list(names)))
