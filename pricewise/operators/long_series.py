"""Model rows of series too long for one task.

Bars are numbered in order of series and time and cut into ranges of bounded size. Each range also
gets copies of the bars just before and after it, which the indicators and the label look at, so
every row has the values that windows over its whole series would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import all_present, nan_to_null
from pricewise.operators.bars import ordered_positions
from pricewise.operators.dataset import LABEL, with_label
from pricewise.operators.indicators import FEATURE_COLUMNS, enrich, series_window
from pricewise.schemas import PRICE_COLUMNS

#: Bars that the indicators of one bar reach back.
BEFORE = 20
RANGE_BARS = 100_000


def distinct_bars(raw: DataFrame) -> DataFrame:
    """One bar per series and start, dated by ``bar_start``; copies collapse, of differing bars the greatest stays."""
    values = F.struct(*[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")
    return (raw.where(F.col("name").isNotNull() & F.col("bar_start").isNotNull())
            .groupBy("name", F.col("bar_start").alias("date")).agg(F.max(values).alias("v"))
            .select("name", "date", "v.*"))


def long_model_rows(bars: DataFrame, min_rows: int, train_fraction: float, partitions: int,
                    range_bars: int = RANGE_BARS) -> DataFrame:
    """Train, test and origin rows of every series with ``min_rows`` usable rows, by the rules of ``model_rows``."""
    numbered = ordered_positions(bars.withColumn("key", F.struct("name", "date")), "key", partitions)
    at = F.col("position") - 1
    ranges = F.sequence(F.greatest(F.floor((at - 1) / range_bars), F.lit(0)), F.floor((at + BEFORE) / range_bars))
    pieces = numbered.withColumn("range", F.explode(ranges)).select(
        F.struct("name", "range").alias("name"), "date", *PRICE_COLUMNS, "volume",
        (F.col("range") == F.floor(at / range_bars)).alias("own"))
    usable = all_present(*FEATURE_COLUMNS, LABEL)
    so_far = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (with_label(enrich(pieces, extra=("own",))).where(F.col("own") & all_present(*FEATURE_COLUMNS))
            .select("name.*", "date", *FEATURE_COLUMNS, LABEL, usable.alias("usable"),
                    F.sum(usable.cast("bigint")).over(so_far).alias("number"))
            .checkpoint(eager=True))
    series = Window.partitionBy("name")
    earlier = series.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("name", "range").agg(F.max("number").alias("n"), F.max("date").alias("last")).select(
        "name", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(series).alias("usable_rows"), F.max("last").over(series).alias("last"))
    n_train = F.floor(F.col("usable_rows") * F.lit(train_fraction))
    role = F.when(F.col("usable"), F.when(F.col("before") + F.col("number") <= n_train, "train").otherwise("test"))
    return (rows.join(F.broadcast(counts.where(F.col("usable_rows") >= min_rows)), ["name", "range"])
            .select("name", "date", role.alias("role"), (F.col("date") == F.col("last")).alias("origin"),
                    "usable_rows", LABEL, *FEATURE_COLUMNS)
            .where(F.col("role").isNotNull() | F.col("origin")))
