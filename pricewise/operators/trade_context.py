"""Trade prints seen against the bars of their ticker: the last one-second bar, and suspensions.

A heavily traded ticker can hold a large share of all prints, so nothing here gathers a ticker: prints
and bars meet within time ranges of a ticker, or on its single days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import utc_date

PRINT_COLUMNS = ["trade_id", "name", "traded_at", "price", "volume", "venue"]

#: Seconds of a ticker's time that one group of prints and bars covers.
RANGE_S = 1800


def distinct_prints(prints: DataFrame) -> DataFrame:
    """Every trade_id once; of differing rows under one id, the greatest."""
    values = [c for c in PRINT_COLUMNS if c != "trade_id"]
    return (prints.groupBy("trade_id").agg(F.max(F.struct(*values)).alias("v"))
            .select("trade_id", *(F.col(f"v.{c}").alias(c) for c in values)))


def with_last_bar(prints: DataFrame, second_bars: DataFrame, range_s: int = RANGE_S) -> DataFrame:
    """Each priced print of a ticker with one-second bars, next to the last such bar that had ended before it.

    Adds ``reference_start`` and ``reference_close`` of that bar, ``age_s`` from its end to the print, and
    ``deviation`` of the price from its close, as a share of it. Bars without a close are passed over. A bar
    counts however old it is: prints find it within their own time range, or else take the last
    one of all earlier ranges, of which there is one row per range.
    """
    def in_range(micros):
        return F.floor(micros / F.lit(range_s * 1_000_000))

    names = second_bars.select("name").distinct()
    priced = distinct_prints(prints).where(F.col("price").isNotNull() & ~F.isnan("price")).join(names, "name", "left_semi")
    asked = priced.withColumn("at", F.unix_micros("traded_at"))
    bar = F.struct("bar_start", "close")
    ended = second_bars.where(F.col("close").isNotNull() & ~F.isnan("close")).select(
        "name", (F.unix_micros("bar_start") + 1_000_000).alias("at"), bar.alias("bar"))
    asked, ended = (df.withColumn("range", in_range(F.col("at"))) for df in (asked, ended))

    so_far = Window.partitionBy("name", "range").orderBy("at", F.col("trade_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (asked.unionByName(ended, allowMissingColumns=True)
              .withColumn("bar", F.last("bar", ignorenulls=True).over(so_far)).where(F.col("trade_id").isNotNull()))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ended.groupBy("name", "range").agg(F.max("bar").alias("last"))
              .unionByName(asked.select("name", "range").distinct(), allowMissingColumns=True)
              .groupBy("name", "range").agg(F.max("last").alias("last")))
    carried = ranges.select("name", "range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, ["name", "range"]).withColumn("bar", F.coalesce("bar", "carried"))
    close = F.col("bar.close")
    return found.select(
        *PRINT_COLUMNS, F.col("bar.bar_start").alias("reference_start"), close.alias("reference_close"),
        ((F.col("at") - F.unix_micros("bar.bar_start") - 1_000_000) / 1e6).alias("age_s"),
        F.when(close != 0, (F.col("price") - close) / close).alias("deviation"))


def suspensions(bars: DataFrame) -> DataFrame:
    """Longest runs of adjacent bars with volume 0 in each series: name, suspended_from, suspended_to."""
    series = Window.partitionBy("name").orderBy("date")
    run = F.sum(F.when(F.col("volume") == 0, 0).otherwise(1)).over(series)
    return (bars.withColumn("run", run).where("volume = 0").groupBy("name", "run")
            .agg(F.min("date").alias("suspended_from"), F.max("date").alias("suspended_to")).drop("run"))


def trades_while_suspended(prints: DataFrame, bars: DataFrame) -> DataFrame:
    """Prints whose UTC day lies within a suspension of their ticker, days without a bar included."""
    days = suspensions(bars).withColumn("day", F.explode(F.sequence("suspended_from", "suspended_to")))
    return (distinct_prints(prints).withColumn("day", utc_date("traded_at")).join(days, ["name", "day"])
            .select(*PRINT_COLUMNS, "suspended_from", "suspended_to"))
