"""Daily bars and feed-quality measures from individual trade prints.

Re-sent prints share a ``trade_id`` and are identical, so every job first
collapses prints on ``(name, day, trade_id)`` or ``(name, trade_id)``.  That
first shuffle hashes on the print id, which spreads a hot symbol evenly over
all tasks; the per-ticker or per-day aggregation after it runs map-side partial
aggregation, so even a symbol holding a large share of all prints sends only
one partial row per task and key to the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import unix_day, utc_date


def trade_daily_bars(prints: DataFrame) -> DataFrame:
    """Bars per name and UTC trading day from priced prints, each print counted once.

    open/close: price of the earliest/latest print by ``traded_at`` (ties by the
    smaller/larger ``trade_id``); volume: sum of non-NULL volumes, NULL if none;
    trades: distinct prints.  ``reported_at`` plays no part.
    """
    unique = (prints.where(F.col("price").isNotNull())
              .withColumn("date", utc_date("traded_at"))
              .groupBy("name", "date", "trade_id")
              .agg(F.max("traded_at").alias("traded_at"), F.max("price").alias("price"),
                   F.max("volume").alias("volume")))
    order = F.struct("traded_at", "trade_id", "price")
    day = unique.groupBy("name", "date").agg(
        F.min(order).alias("first"), F.max(order).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return day.select("name", "date", F.col("first.price").alias("open"), "high", "low",
                      F.col("last.price").alias("close"), "volume", "trades")


def trade_quality_report(prints: DataFrame) -> DataFrame:
    """Per ticker: rows, distinct prints, re-sent rows, missing fields, late reports, lag and span."""
    per_print = prints.groupBy("name", "trade_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("price").isNull().cast("int")).alias("no_price"),
        F.max(F.col("volume").isNull().cast("int")).alias("no_volume"),
        F.max(F.col("venue").isNull().cast("int")).alias("no_venue"),
        F.max("traded_at").alias("traded_at"),
        F.max("reported_at").alias("reported_at"))
    late = (unix_day("reported_at") > unix_day("traded_at")).cast("long")
    lag_s = (F.unix_micros("reported_at") - F.unix_micros("traded_at")) / F.lit(1e6)
    return per_print.groupBy("name").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("prints"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent_rows"),
        F.sum("no_price").cast("long").alias("null_price"),
        F.sum("no_volume").cast("long").alias("null_volume"),
        F.sum("no_venue").cast("long").alias("null_venue"),
        F.sum(late).alias("late_reports"),
        F.max(lag_s).alias("max_report_lag_s"),
        F.min("traded_at").alias("first_traded_at"), F.max("traded_at").alias("last_traded_at"))
