"""Cleaning and reshaping of bar tables.

A *series* is one ``name`` exactly as stored (case and padding matter),
ordered by ``date``.  Operators that feed per-series windows hash-partition the
raw rows by ``name`` once; the merge on ``(name, date)``, the weekly resample
and every later window reuse that partitioning, so a whole bar job costs one
shuffle.  A daily series is bounded by the trading calendar (about 250 rows a
year), so one series always fits one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import nan_to_null, week_monday
from pricewise.schemas import PRICE_COLUMNS

VERSION_FIELDS = ["ingested_at", "open", "high", "low", "close", "volume"]


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw feed rows with a name and a date, NaN prices turned into NULL."""
    return raw.where(F.col("name").isNotNull() & F.col("date").isNotNull()).select(
        "name", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume", "ingested_at"
    )


def current_bars(raw: DataFrame, by_series: bool = True, partitions: int | None = None) -> DataFrame:
    """One current bar per (name, date): the version with the greatest ``ingested_at``.

    Exact re-deliveries collapse; ties on the greatest ``ingested_at`` resolve
    deterministically by the remaining values.  Versions merge on the full key
    first, so a series delivered many times over never lands in one task.  With
    ``by_series`` the merged bars are then hash-partitioned by name, and
    per-series windows downstream need no further shuffle.
    """
    merged = keyed_rows(raw).groupBy("name", "date").agg(F.max(F.struct(*VERSION_FIELDS)).alias("v"))
    bars = merged.select("name", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_COLUMNS],
                         F.col("v.volume").alias("volume"), F.col("v.ingested_at").alias("ingested_at"))
    if not by_series:
        return bars
    return bars.repartition(partitions, "name") if partitions else bars.repartition("name")


def bar_corrections(raw: DataFrame) -> DataFrame:
    """Change log of restated bars: first and current version of every key delivered twice or more.

    Versions are distinct rows after NaN -> NULL.  The current version is the
    one :func:`current_bars` keeps.  One shuffle on (name, date) serves both the
    distinct and the grouping.
    """
    versions = keyed_rows(raw).repartition("name", "date").distinct()
    s = F.struct(*VERSION_FIELDS)
    grouped = versions.groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.min(s).alias("f"), F.max(s).alias("c"))
    return grouped.where(F.col("versions") >= 2).select(
        "name", "date", "versions",
        F.col("f.ingested_at").alias("first_ingested_at"), F.col("f.close").alias("first_close"),
        F.col("f.volume").alias("first_volume"),
        F.col("c.ingested_at").alias("current_ingested_at"), F.col("c.close").alias("current_close"),
        F.col("c.volume").alias("current_volume"),
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to Monday-to-Sunday weeks, dated by the week's Monday.

    open and close are taken from the week's first and last bar as they are
    (NULL included); high, low and volume skip NULLs.
    """
    return (
        bars.withColumn("week", week_monday("date"))
        .groupBy("name", "week")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("week", "date")
        .select("name", "date", "open", "high", "low", "close", "volume")
    )


def replicate(df: DataFrame, k: int) -> DataFrame:
    """``k`` whole copies of a table, one after another (a union, never a cross join).

    Each copy keeps the scan's own partitions, so written files hold copies of
    the table rather than runs of repeated rows, and sizes grow ``k`` times.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return reduce(DataFrame.unionByName, [df] * k)


def ordered_positions(df: DataFrame, column: str, partitions: int = 8) -> DataFrame:
    """Attach ``position``: the 1-based rank of ``column`` in ascending (byte) order.

    The values are range-partitioned and sorted in parallel.  The layout is
    fixed with a checkpoint, each partition counts its rows, and a running sum
    over that per-partition count table (one row per partition, so its size is
    bounded) gives every partition its offset.  ``column`` values must be
    distinct.
    """
    ranged = (df.repartitionByRange(partitions, column).sortWithinPartitions(column)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn("position", (local + F.col("_offset")).cast("int"))
            .drop("_part", "_offset"))


def series_list(raw: DataFrame, partitions: int = 8) -> DataFrame:
    """Distinct non-NULL names as stored, numbered in ascending UTF-8 byte order."""
    names = raw.where(F.col("name").isNotNull()).select("name").distinct()
    return ordered_positions(names, "name", partitions).select("name", "position")
