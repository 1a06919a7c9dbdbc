"""Streaming upkeep of current bars, indicators and forecast scorecards.

The bar stream is merged by Structured Streaming itself: an update-mode
aggregation keeps, per (name, date), the version with the greatest
``ingested_at`` in its state store, and emits a key only when its current
version changes (an older correction arriving late changes nothing).  Each
micro-batch of changed bars is appended to a commit log; the current-bars
table is the greatest version per key over that log.

Indicators and scorecards are derived per micro-batch for the series the
batch touched only: their current bars are read back, recomputed with the
batch operators, and the affected rows appended to their own commit logs;
readers take each key's row from the latest batch.  A late or corrected bar
thus rewrites its own indicator row and those of the next few bars, which look back at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.models import scoring as SC
from pricewise.models.scoring import FORECAST_PRESET
from pricewise.operators.bars import VERSION_FIELDS, keyed_rows
from pricewise.operators.indicators import enrich, series_window
from pricewise.operators.long_series import BEFORE
from pricewise.schemas import SCORECARD
from pricewise.session import source_key, work_dir
from pricewise.sources.streams import stream_table
from pricewise.streaming.commit_log import CommitLog

CURRENT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
])

INDICATOR_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("sma20", T.DoubleType()),
    T.StructField("rsi14", T.DoubleType()),
])

CARD_LOG_SCHEMA = T.StructType(SCORECARD.fields + [T.StructField("deleted", T.BooleanType())])


def current_updates(source: DataFrame) -> DataFrame:
    """Update-mode merge: the current version of every (name, date) whose version changed."""
    merged = keyed_rows(source).groupBy("name", "date").agg(F.max(F.struct(*VERSION_FIELDS)).alias("v"))
    return merged.select("name", "date", *[F.col(f"v.{c}").alias(c) for c in
                                           ["open", "high", "low", "close", "volume", "ingested_at"]])


SNAPSHOT_EVERY = 20


class BarStreams:
    """State folders of one bar stream and the tables derived from it.

    Every ``snapshot_every`` micro-batches each log records a snapshot of its
    current table, so reads stay proportional to the table, not to its history.
    """

    def __init__(self, spark: SparkSession, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.snapshot_every = snapshot_every
        self.state_dir = state_dir.rstrip("/")
        self.bars = CommitLog(spark, f"{self.state_dir}/current_bars", CURRENT_SCHEMA)
        self.indicators = CommitLog(spark, f"{self.state_dir}/indicators", INDICATOR_SCHEMA)
        self.cards = CommitLog(spark, f"{self.state_dir}/scorecard", CARD_LOG_SCHEMA)

    def current_bars(self, names: list[str] | None = None) -> DataFrame:
        """Current bars, optionally of some names only (the filter reaches the Parquet scans)."""
        rows = self.bars.rows()
        if names is not None:
            rows = rows.where(F.col("name").isin(names))
        merged = rows.groupBy("name", "date").agg(F.max(F.struct(*VERSION_FIELDS)).alias("v"))
        return merged.select("name", "date", *[F.col(f"v.{c}").alias(c) for c in
                                               ["open", "high", "low", "close", "volume", "ingested_at"]])

    def _maybe_snapshot(self, batch_id: int) -> None:
        if (batch_id + 1) % self.snapshot_every:
            return
        self.bars.snapshot(self.current_bars(), batch_id, ["name", "date"])
        if self.indicators._exists("commits"):
            self.indicators.snapshot(self.indicator_table(), batch_id, ["name", "date"])
        if self.cards._exists("commits"):
            self.cards.snapshot(self.cards.latest(["name", "model"]), batch_id, ["name", "model"])

    def indicator_table(self) -> DataFrame:
        return self.indicators.latest(["name", "date"])

    def scorecard_table(self) -> DataFrame:
        return self.cards.latest(["name", "model"]).where(~F.col("deleted")).drop("deleted")

    def _run(self, source: DataFrame, name: str, after_merge) -> None:
        def write(batch: DataFrame, batch_id: int) -> None:
            self.bars.append(batch, batch_id)
            if after_merge is not None:
                changed = self.bars.rows().where(F.col("batch_id") == batch_id).drop("batch_id")
                after_merge(changed, batch_id)
            self._maybe_snapshot(batch_id)

        query = (current_updates(source).writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint_{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def run_upsert(self, source: DataFrame) -> DataFrame:
        self._run(source, "upsert", None)
        return self.current_bars()

    def _refresh_indicators(self, batch: DataFrame, batch_id: int) -> None:
        if self.indicators.is_committed(batch_id):
            return
        changed = batch.select("name", "date", F.lit(True).alias("changed"))
        series = (self.current_bars().join(batch.select("name").distinct(), "name", "left_semi")
                  .join(changed, ["name", "date"], "left"))
        near = F.max("changed").over(series_window().rowsBetween(-BEFORE, 0))
        self.indicators.append(enrich(series, "strict", extra=("changed",)).withColumn("near", near).where("near"), batch_id)

    def run_indicators(self, source: DataFrame) -> DataFrame:
        self._run(source, "indicators", self._refresh_indicators)
        return self.indicator_table()

    def _refresh_scorecard(self, batch: DataFrame, batch_id: int) -> None:
        if self.cards.is_committed(batch_id):
            return
        from pricewise.plans.model_jobs import model_partitions

        names = batch.select("name").distinct()
        series = self.current_bars().join(names, "name", "left_semi")
        bars = series.repartition(model_partitions(self.spark), "name")
        card = SC.scorecard(SC.score(SC.prepare(bars, FORECAST_PRESET), FORECAST_PRESET))
        card = card.withColumn("deleted", F.lit(False))
        models = F.explode(F.array(F.lit("LinearRegression"), F.lit("RandomForest"))).alias("model")
        gone = names.join(card.select("name"), "name", "left_anti").select(
            "name", models, *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCORECARD.fields[2:]],
            F.lit(True).alias("deleted"))
        self.cards.append(card.unionByName(gone), batch_id)

    def run_scorecard(self, source: DataFrame) -> DataFrame:
        self._run(source, "scorecard", self._refresh_scorecard)
        return self.scorecard_table()


def _streams(spark: SparkSession, root: str, job: str, state_dir: str | None) -> BarStreams:
    return BarStreams(spark, state_dir or work_dir(spark, "streams", job, source_key(root)))


def streaming_bars_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Keep the current-bars table up to date from the streamed bar feed."""
    return _streams(spark, root, "bars_upsert", state_dir).run_upsert(stream_table(spark, root, "daily_bars"))


def streaming_indicators(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Keep indicators current as bars, late bars and corrections stream in."""
    return _streams(spark, root, "indicators", state_dir).run_indicators(stream_table(spark, root, "daily_bars"))


def streaming_forecast_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Keep every series' forecast scorecard current as bars stream in."""
    return _streams(spark, root, "forecast", state_dir).run_scorecard(stream_table(spark, root, "daily_bars"))
