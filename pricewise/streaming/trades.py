"""Streaming de-duplication of trade prints and live daily bars.

Re-sent prints are removed by Structured Streaming's own de-duplication
within a seven-day event-time watermark on ``traded_at``: its state holds
each print id until the watermark passes, so it stays bounded however long
the stream runs.  Bars are kept as *partial bars*: every micro-batch of new
unique prints is reduced to one partial row per (name, day) and appended to a
commit log; partial bars merge associatively (earliest and latest print,
extremes, sums). Days behind the lateness allowance are written once as finished
bars, and only partial bars of later days are carried from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions import utc_date
from pricewise.session import source_key, work_dir
from pricewise.sources.streams import stream_table
from pricewise.streaming.commit_log import CommitLog, settle

LATENESS = "7 days"

_EDGE = T.StructType([T.StructField("traded_at", T.TimestampType()), T.StructField("trade_id", T.LongType()),
                      T.StructField("price", T.DoubleType())])
PARTIAL_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("first", _EDGE), T.StructField("last", _EDGE),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("trades", T.LongType()),
])


def unique_prints(prints: DataFrame) -> DataFrame:
    """Each trade id once, at its first arrival (within the lateness allowance)."""
    return prints.withWatermark("traded_at", LATENESS).dropDuplicatesWithinWatermark(["trade_id"])


def partial_bars(prints: DataFrame) -> DataFrame:
    """One partial bar per (name, day) from a micro-batch of unique priced prints."""
    edge = F.struct("traded_at", "trade_id", "price")
    return (prints.where(F.col("price").isNotNull()).withColumn("date", utc_date("traded_at"))
            .groupBy("name", "date")
            .agg(F.min(edge).alias("first"), F.max(edge).alias("last"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("trades")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Final day bars from partial bars."""
    merged = partials.groupBy("name", "date").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").alias("volume"), F.sum("trades").alias("trades"))
    return merged.select("name", "date", F.col("first.price").alias("open"), "high", "low",
                         F.col("last.price").alias("close"), F.col("volume").cast("long").alias("volume"),
                         F.col("trades").cast("long").alias("trades"))


def run_trade_dedup(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Append each print once to a Parquet table (exactly-once file sink); return that table."""
    query = (unique_prints(source).writeStream.format("parquet")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start(f"{state_dir}/prints"))
    query.awaitTermination()
    return spark.read.schema(source.schema).parquet(f"{state_dir}/prints")


BAR_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("trades", T.LongType()),
])


def finished_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """Day bars already written as finished (their day lies wholly behind the lateness allowance)."""
    return CommitLog(spark, f"{state_dir}/finished", BAR_SCHEMA).latest(["name", "date"])


def merged_partials(partials: DataFrame) -> DataFrame:
    """Partial bars combined to one partial per (name, day), in the partial layout."""
    return partials.groupBy("name", "date").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").cast("long").alias("volume"),
        F.sum("trades").cast("long").alias("trades"))


def run_trade_bars(spark: SparkSession, source: DataFrame, state_dir: str, snapshot_every: int = 20) -> DataFrame:
    """Bring the day bars up to date with the prints that have arrived; return finished and still open ones.

    Days that end more than the lateness allowance before the latest print seen are finished.
    """
    log = CommitLog(spark, f"{state_dir}/partials", PARTIAL_SCHEMA)
    finished = CommitLog(spark, f"{state_dir}/finished", BAR_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(partial_bars(batch), batch_id)
        partials = merged_partials(log.rows())
        latest = partials.agg(F.max("last.traded_at")).first()[0]
        if latest is None:
            return
        # One second more, because the stream rounds its own limit for late prints.
        closed = F.col("date") < utc_date(F.lit(latest) - F.expr(f"INTERVAL {LATENESS}") - F.expr("INTERVAL 1 SECOND"))
        settle(log, finished, partials, closed, merge_partials, ["name", "date"], batch_id, snapshot_every)

    query = (unique_prints(source).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    still_open = merge_partials(log.rows())  # may hold finished days in state folders that carried all days on
    done = finished_bars(spark, state_dir).join(still_open.select("name", "date"), ["name", "date"], "left_anti")
    return done.unionByName(still_open)


def streaming_trade_dedup(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Emit each trade print once from the live print stream."""
    state = state_dir or work_dir(spark, "streams", "trade_dedup", source_key(root))
    return run_trade_dedup(spark, stream_table(spark, root, "trade_prints"), state)


def streaming_trade_bars(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Maintain daily bars from the live print stream, each print counted once."""
    state = state_dir or work_dir(spark, "streams", "trade_bars", source_key(root))
    return run_trade_bars(spark, stream_table(spark, root, "trade_prints"), state)


# Reference SQL (DuckDB dialect): one row per print id with its stored columns.
STREAMING_TRADE_DEDUP_SQL = """
SELECT trade_id, name, traded_at, reported_at, price, volume, venue
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY reported_at) AS rn FROM trade_prints)
WHERE rn = 1"""
