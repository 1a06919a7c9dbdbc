"""Distribution of trade prices over any period, from one mergeable summary per ticker and day.

A summary is a KLL sketch of the day's prices. Sketches merge without losing accuracy, so months, quarters or
any other range of days are answered from the summaries alone, without reading a trade again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import utc_date

#: Size of a sketch. The share of prices below an answer is then off by about 0.0025, and a day with few trades is kept exactly.
SKETCH_SIZE = 2000
SHARES = (0.05, 0.25, 0.5, 0.75, 0.95)


def daily_price_summaries(prints: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per ticker and UTC day: name, date, prints and the sketch of their prices.

    Each trade_id counts once, whatever its volume; prints without a price are left out. A ticker's
    prices are sketched where they lie and only sketches meet, so a heavily traded one needs no task of its own.
    """
    unique = (prints.where(F.col("price").isNotNull() & ~F.isnan("price"))
              .groupBy("name", utc_date("traded_at").alias("date"), "trade_id").agg(F.max("price").alias("price")))
    return unique.groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("prints"), F.kll_sketch_agg_double("price", size).alias("sketch"))


def price_quantiles(summaries: DataFrame, period: Column, shares: tuple[float, ...] = SHARES,
                    size: int = SKETCH_SIZE) -> DataFrame:
    """Per ticker and ``period``, a named column over ``date``: prints and the prices at ``shares`` as p05, p25, ..."""
    merged = summaries.groupBy("name", period).agg(
        F.sum("prints").alias("prints"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    answers = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in shares]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *answers)
