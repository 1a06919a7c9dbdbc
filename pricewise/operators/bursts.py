"""Bursts of trading: runs of a ticker's prints that follow one another closely.

A run is kept as its first and last time and its totals. Runs of any two sets of prints join into the runs of both,
so prints are gathered within short stretches of a ticker's time first, and a stream only keeps runs, not prints.
Runs are further apart than the gap, so their number in a ticker follows its trading time, however many prints it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import nan_to_null
from pricewise.operators.trade_context import RANGE_S

GAP_S = 300
LEAST_PRINTS = 3
RUN_COLUMNS = ["name", "started_at", "ended_at", "prints", "volume", "low", "high"]


def joined_runs(runs: DataFrame, gap_s: int = GAP_S, *within: str) -> DataFrame:
    """Runs of a ticker that overlap or lie at most ``gap_s`` seconds apart become one; ``within`` adds columns to keep apart."""
    keys = ["name", *within]
    series = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(series.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(reached) > gap_s * 1_000_000
    run = F.sum(F.when(F.col("apart"), 1).otherwise(0)).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (runs.withColumn("apart", apart).withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("prints").alias("prints"), F.sum("volume").alias("volume"), F.min("low").alias("low"),
                 F.max("high").alias("high"))
            .select(*RUN_COLUMNS))


def print_runs(unique_prints: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Runs of a ticker's prints within each stretch of its time, single prints included; they still have to be joined."""
    price = nan_to_null("price")
    single = unique_prints.where(F.col("name").isNotNull() & F.col("traded_at").isNotNull()).select(
        "name", F.col("traded_at").alias("started_at"), F.col("traded_at").alias("ended_at"), F.lit(1).cast("bigint").alias("prints"),
        "volume", price.alias("low"), price.alias("high"), F.floor(F.unix_micros("traded_at") / F.lit(RANGE_S * 1_000_000)).alias("stretch"))
    return joined_runs(single, gap_s, "stretch")


def bursts(runs: DataFrame, least: int = LEAST_PRINTS) -> DataFrame:
    """Runs of at least ``least`` prints."""
    return runs.where(F.col("prints") >= least)


def trade_bursts(prints: DataFrame, gap_s: int = GAP_S, least: int = LEAST_PRINTS) -> DataFrame:
    """Bursts of a stored table of prints, each trade_id counted once."""
    unique = prints.dropDuplicates(["trade_id"])
    return bursts(joined_runs(print_runs(unique, gap_s), gap_s), least)
