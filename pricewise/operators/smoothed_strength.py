"""Wilder's strength index, smoothed over a series' whole history, for series too long for one task.

The smoothed gain of a bar is the previous one times (n - 1) / n plus its own gain / n, so it depends on all bars
before. Bars are numbered and cut into spans. Within a span, the smoothed value is a running sum of gains under growing
weights; between spans, only the value at the end of each is handed on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import clip_gain, clip_loss, strength_index

#: Over one span, old values fade by e to this power: two spans fade beyond the smallest double, one span's weights don't overflow.
FADING = 370


def numbered_series(bars: DataFrame, partitions: int) -> DataFrame:
    """Append ``number``: the bar's place in its series by date, from 0. A series may span many tasks.

    ``(name, date)`` must be unique. The order is fixed by a checkpoint; the number of bars that each series has in each
    partition then tells where the series goes on in the next one.
    """
    ordered = (bars.repartitionByRange(partitions, "name", "date").sortWithinPartitions("name", "date")
               .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
               .checkpoint(eager=True))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ordered.groupBy("name", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (ordered.join(shifts, ["name", "part"]).withColumn("number", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def wilder_rsi(bars: DataFrame, partitions: int, n: int = 14) -> DataFrame:
    """Every bar's name, date, close and ``rsi14``; NULL on the first ``n`` bars and where no price has moved.

    Bar n + 1 starts from the plain means of the ``n`` changes so far. ``close`` must not be NULL.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    fade = (n - 1) / n
    length = math.ceil(-FADING / math.log(fade))
    number, start = F.col("number"), F.col("span") * length
    span = F.floor(number / length)
    ends_span = number % length == length - 1
    spans = F.when(ends_span, F.array(span, span + 1)).otherwise(F.array(span))  # the next span needs its close
    pieces = numbered_series(bars.select("name", "date", "close"), partitions).withColumn("span", F.explode(spans))

    within = Window.partitionBy("name", "span").orderBy("number")
    change = F.coalesce(F.col("close") - F.lag("close").over(within), F.lit(0.0))
    # Up to bar n + 1 nothing fades: changes only add up to their mean.
    faded = F.pow(F.lit(fade), F.greatest(number, F.lit(n)) - F.greatest(start - 1, F.lit(n)))
    moves = pieces.withColumn("change", change).where(number >= start).withColumn("faded", faded)
    local = moves.select("name", "span", "date", "close", "number", "faded", *[
        (F.col("faded") * F.sum(part(F.col("change")) / n / F.col("faded")).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias(side)
        for side, part in (("gain", clip_gain), ("loss", clip_loss))])

    series = Window.partitionBy("name").orderBy("span")
    last = F.max(F.struct("number", "faded", "gain", "loss"))
    ends = local.groupBy("name", "span").agg(last.alias("end"))
    handed = ends.select("name", "span", *[
        F.coalesce(F.lag(f"end.{side}").over(series)
                   + F.lag("end.faded").over(series) * F.coalesce(F.lag(f"end.{side}", 2).over(series), F.lit(0.0)),
                   F.lit(0.0)).alias(f"{side}_before") for side in ("gain", "loss")])
    gain, loss = (F.col(side) + F.col("faded") * F.col(f"{side}_before") for side in ("gain", "loss"))
    return local.join(handed, ["name", "span"]).select(
        "name", "date", "close", F.when(number >= n, strength_index(gain, loss)).alias("rsi14"))
