"""Bar cleaning, indicator and training-table jobs over the end-of-day bar feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.operators import bars as B
from pricewise.operators import dataset as DS
from pricewise.operators import indicators as IND
from pricewise.operators import level_shifts, smoothed_strength
from pricewise.session import checkpoint_dir, source_key, work_dir
from pricewise.sources import tables
from pricewise.streaming.commit_log import CommitLog
from pricewise.sources.lineitem_bars import lineitem_bars


def load_current_bars(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Current bars of the daily feed, hash-partitioned by series for the windows that follow."""
    return B.current_bars(tables.daily_bars(spark, root), by_series=True, partitions=partitions)


def labelled_indicators(spark: SparkSession, root: str, variant: str = "strict") -> DataFrame:
    """Current bars with ``sma20``, ``rsi14`` and ``target_next_close``, as windows over whole series."""
    return DS.with_label(IND.enrich(load_current_bars(spark, root), variant))


CURRENT_TABLE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
])
_VERSION = ["ingested_at", "open", "high", "low", "close", "volume"]
# Runs between snapshots of the current-bars table (keeps reads proportional to the table).
SNAPSHOT_EVERY = 20


def current_table(log: CommitLog) -> DataFrame:
    """The current-bars table held by a commit log: the greatest version per (name, date)."""
    best = log.rows().groupBy("name", "date").agg(F.max(F.struct(*_VERSION)).alias("v"))
    return best.select("name", "date", *[F.col(f"v.{c}").alias(c) for c in CURRENT_TABLE_SCHEMA.fieldNames()[2:]])


def merge_current_bars(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge a bar feed into the current-bars table at ``table_dir``; return the table.

    Only keys that are new, or whose incoming version is later (greater
    ``ingested_at``, then values), are appended as one committed batch, so
    merging the same input again appends nothing and changes nothing.
    """
    log = CommitLog(spark, table_dir, CURRENT_TABLE_SCHEMA)
    incoming = B.current_bars(raw, by_series=False)
    existing = current_table(log).select("name", "date", F.struct(*_VERSION).alias("_old"))
    changes = (incoming.join(existing, ["name", "date"], "left")
               .where(F.col("_old").isNull() | (F.struct(*_VERSION) > F.col("_old")))
               .drop("_old"))
    last = log.commits().agg(F.max("batch_id")).first()[0]
    batch = 0 if last is None else last + 1
    # Fix the change set once, so the rows appended are the rows compared.
    checkpoint_dir(spark)
    changes = changes.checkpoint(eager=True)
    if changes.limit(1).count():
        log.append(changes, batch)
        if (batch + 1) % SNAPSHOT_EVERY == 0:
            log.snapshot(current_table(log), batch, ["name", "date"])
    return current_table(log)


def current_bars(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the bar feed into the persistent current-bars table of this input; return the table."""
    target = table_dir or work_dir(spark, "current_bars", source_key(root))
    return merge_current_bars(spark, tables.daily_bars(spark, root), target)


def bar_corrections(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the current-bars table and write, next to it, the change log of restated bars."""
    raw = tables.daily_bars(spark, root)
    target = table_dir or work_dir(spark, "current_bars", source_key(root))
    merge_current_bars(spark, raw, target)
    out = f"{target}_corrections/{uuid.uuid4().hex[:12]}"
    B.bar_corrections(raw).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def series_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers as stored, numbered in byte order."""
    return B.series_list(tables.daily_bars(spark, root),
                         int(spark.conf.get("spark.sql.shuffle.partitions")))


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday bars resampled from the current daily bars."""
    return B.weekly_bars(load_current_bars(spark, root))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Every current bar's close and its change from the previous bar."""
    return IND.price_change(load_current_bars(spark, root))


def rolling_mean(spark: SparkSession, root: str, column: str = "close", n: int = 20) -> DataFrame:
    """Trailing ``n``-row mean of one bar column, full windows only."""
    return IND.rolling_mean(load_current_bars(spark, root), column, n)


def sma20(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bar simple moving average of the close."""
    return labelled_indicators(spark, root).select("name", "date", "close", "sma20")


def rsi14_strict(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI with missing changes kept missing."""
    return labelled_indicators(spark, root, "strict").select("name", "date", "close", "rsi14")


def rsi14_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI with missing changes counted as no change."""
    return labelled_indicators(spark, root, "zero_fill").select("name", "date", "close", "rsi14")


def indicator_enrichment(spark: SparkSession, root: str, variant: str = "strict") -> DataFrame:
    """Every current bar with ``sma20`` and ``rsi14``."""
    return labelled_indicators(spark, root, variant).drop(DS.LABEL)


def rsi_variant_differences(spark: SparkSession, root: str) -> DataFrame:
    """Bars where the two RSI forms disagree."""
    return IND.rsi_variant_differences(load_current_bars(spark, root))


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the latest bar with all seven features present."""
    return IND.latest_complete(IND.enrich(load_current_bars(spark, root), "strict"))


def series_subset_indicators(spark: SparkSession, root: str, names: list[str] | None = None,
                             variant: str = "strict") -> DataFrame:
    """Indicators for the listed tickers only; the name filter reaches the Parquet scan.

    Without an explicit list, the tickers named in the request table are used.
    """
    if names is None:
        return series_subset_indicators_for_requests(spark, root, variant)
    return IND.enrich(B.current_bars(IND.subset(tables.daily_bars(spark, root), names)), variant)


def requested_names(requests: DataFrame) -> DataFrame:
    """Distinct tickers of the forecast requests, exactly as written."""
    return requests.where(F.col("name").isNotNull()).select("name").distinct()


def series_subset_indicators_for_requests(spark: SparkSession, root: str, variant: str = "strict") -> DataFrame:
    """Indicators of the tickers named in at least one forecast request, computed for those series only."""
    chosen = requested_names(tables.forecast_requests(spark, root))
    return IND.enrich(B.current_bars(tables.daily_bars(spark, root).join(chosen, "name", "left_semi")), variant)


def price_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Every series' stretches of steady price level, with the jump from one to the next."""
    return level_shifts.price_level_shifts(load_current_bars(spark, root))


def second_bars_wilder_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Strength index smoothed over a symbol's whole history, at every one-second bar with a close."""
    checkpoint_dir(spark)
    bars = (tables.second_bars(spark, root).where(F.col("close").isNotNull() & ~F.isnan("close"))
            .groupBy("name", F.col("bar_start").alias("date")).agg(F.max("close").alias("close")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return smoothed_strength.wilder_rsi(bars, partitions).withColumnRenamed("date", "bar_start")


def next_close_label(spark: SparkSession, root: str) -> DataFrame:
    """Every current bar's close and the next bar's close."""
    return labelled_indicators(spark, root).select("name", "date", "close", DS.LABEL)


def complete_cases(spark: SparkSession, root: str, variant: str = "strict") -> DataFrame:
    """Usable training rows: seven features and the label present."""
    rows = labelled_indicators(spark, root, variant)
    return rows.where(F.col(DS.LABEL).isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull()
                      & F.col("low").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull()
                      & F.col("sma20").isNotNull() & F.col("rsi14").isNotNull())


def min_history_series(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows per series and whether it qualifies for evaluation and forecasting."""
    return DS.min_history(load_current_bars(spark, root))


def time_split(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Chronological 80/20 split of each qualifying series' usable rows."""
    return DS.time_split(load_current_bars(spark, root), min_rows)


def lineitem_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in daily supplier bars from line items."""
    return lineitem_bars(tables.lineitem(spark, root), "day")


def lineitem_weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in weekly supplier bars from line items."""
    return lineitem_bars(tables.lineitem(spark, root), "week")


def lineitem_latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Latest complete indicators of every stand-in supplier series."""
    bars = lineitem_bars(tables.lineitem(spark, root), "day")
    return IND.latest_complete(IND.enrich(bars, "strict"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.  Each
# query runs over views named after the input tables; tests compare the Spark
# jobs with them.

# Current bars: latest ingested version per (name, date), NaN prices as NULL.
CURRENT_BARS_SQL = """
WITH keyed AS (
  SELECT name, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, ingested_at
  FROM daily_bars WHERE name IS NOT NULL AND date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name, date ORDER BY ingested_at DESC,
         open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
         close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed)
SELECT name, date, open, high, low, close, volume, ingested_at FROM ranked WHERE rn = 1
"""

_BARS_CTE = "WITH bars AS (" + CURRENT_BARS_SQL + ")"

# Indicator columns over a CTE named bars (strict and zero-filled RSI, SMA20).
_INDICATORS_CTE = _BARS_CTE + """,
delta AS (
  SELECT *, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS d FROM bars),
parts AS (
  SELECT *,
    CASE WHEN d < 0 THEN 0.0 ELSE d END AS gs, CASE WHEN d > 0 THEN 0.0 ELSE -d END AS ls,
    CASE WHEN d > 0 THEN d ELSE 0.0 END AS gz, CASE WHEN d < 0 THEN -d ELSE 0.0 END AS lz
  FROM delta),
means AS (
  SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(gs) OVER w14 = 14 THEN avg(gs) OVER w14 END AS g_s,
    CASE WHEN count(ls) OVER w14 = 14 THEN avg(ls) OVER w14 END AS l_s,
    CASE WHEN count(gz) OVER w14 = 14 THEN avg(gz) OVER w14 END AS g_z,
    CASE WHEN count(lz) OVER w14 = 14 THEN avg(lz) OVER w14 END AS l_z
  FROM parts
  WINDOW w20 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
ind AS (
  SELECT *,
    CASE WHEN g_s + l_s <> 0 THEN 100.0 * g_s / (g_s + l_s) END AS rsi_strict,
    CASE WHEN g_z + l_z <> 0 THEN 100.0 * g_z / (g_z + l_z) END AS rsi_zero_fill,
    lead(close) OVER (PARTITION BY name ORDER BY date) AS target_next_close
  FROM means)
"""

PRICE_CHANGE_SQL = _BARS_CTE + """
SELECT name, date, close, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS change FROM bars
"""

ROLLING_MEAN_CLOSE_20_SQL = _BARS_CTE + """
SELECT name, date, CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS value FROM bars
WINDOW w AS (PARTITION BY name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

SMA20_SQL = _INDICATORS_CTE + "SELECT name, date, close, sma20 FROM ind"

RSI14_STRICT_SQL = _INDICATORS_CTE + "SELECT name, date, close, rsi_strict AS rsi14 FROM ind"

RSI14_ZERO_FILL_SQL = _INDICATORS_CTE + "SELECT name, date, close, rsi_zero_fill AS rsi14 FROM ind"

INDICATOR_ENRICHMENT_SQL = _INDICATORS_CTE + """
SELECT name, date, open, high, low, close, volume, sma20, rsi_strict AS rsi14 FROM ind"""

RSI_VARIANT_DIFFERENCES_SQL = _INDICATORS_CTE + """
SELECT name, date, sma20, rsi_strict, rsi_zero_fill FROM ind
WHERE (rsi_strict IS NULL) <> (rsi_zero_fill IS NULL)
   OR abs(rsi_strict - rsi_zero_fill) > 1e-9 * greatest(1.0, abs(rsi_strict))"""

LATEST_INDICATORS_SQL = _INDICATORS_CTE + """,
complete AS (
  SELECT name, date, open, high, low, close, volume, sma20, rsi_strict AS rsi14,
         row_number() OVER (PARTITION BY name ORDER BY date DESC) AS rn
  FROM ind WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND sma20 IS NOT NULL AND rsi_strict IS NOT NULL)
SELECT name, date, open, high, low, close, volume, sma20, rsi14 FROM complete WHERE rn = 1"""

NEXT_CLOSE_LABEL_SQL = _INDICATORS_CTE + "SELECT name, date, close, target_next_close FROM ind"

_USABLE = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND sma20 IS NOT NULL AND rsi_strict IS NOT NULL
    AND target_next_close IS NOT NULL"""

COMPLETE_CASES_SQL = _INDICATORS_CTE + f"""
SELECT name, date, open, high, low, close, volume, sma20, rsi_strict AS rsi14, target_next_close
FROM ind WHERE {_USABLE}"""

MIN_HISTORY_SERIES_SQL = _INDICATORS_CTE + f"""
SELECT name, usable_rows, usable_rows >= 50 AS for_evaluation, usable_rows >= 60 AS for_forecast
FROM (SELECT name, sum(CASE WHEN {_USABLE} THEN 1 ELSE 0 END)::BIGINT AS usable_rows FROM ind GROUP BY name)"""

TIME_SPLIT_SQL = _INDICATORS_CTE + f""",
u AS (SELECT name, date,
        row_number() OVER (PARTITION BY name ORDER BY date) AS rn,
        count(*) OVER (PARTITION BY name) AS n
      FROM ind WHERE {_USABLE})
SELECT name, date, rn::INTEGER AS row_number,
       CASE WHEN rn <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS role
FROM u WHERE n >= 50"""

SERIES_LIST_SQL = """
SELECT name, (row_number() OVER (ORDER BY name::BLOB))::INTEGER AS position
FROM (SELECT DISTINCT name FROM daily_bars WHERE name IS NOT NULL)"""

WEEKLY_BARS_SQL = _BARS_CTE + """
SELECT name, date_trunc('week', date)::DATE AS date,
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, date) AS close, sum(volume)::BIGINT AS volume
FROM bars GROUP BY name, date_trunc('week', date)::DATE"""

_LINEITEM_BARS = """
SELECT l_suppkey::VARCHAR AS name, date_trunc('{unit}', l_shipdate)::DATE AS date,
       first(l_extendedprice ORDER BY l_shipdate, l_orderkey, l_linenumber, l_extendedprice) AS open,
       max(l_extendedprice) AS high, min(l_extendedprice) AS low,
       last(l_extendedprice ORDER BY l_shipdate, l_orderkey, l_linenumber, l_extendedprice) AS close,
       sum(l_quantity)::BIGINT AS volume
FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
GROUP BY 1, 2"""

LINEITEM_DAILY_BARS_SQL = _LINEITEM_BARS.format(unit="day")
LINEITEM_WEEKLY_BARS_SQL = _LINEITEM_BARS.format(unit="week")

LINEITEM_LATEST_INDICATORS_SQL = (
    LATEST_INDICATORS_SQL.replace(_BARS_CTE, "WITH bars AS (" + LINEITEM_DAILY_BARS_SQL + ")"))

BAR_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT name, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, ingested_at
  FROM daily_bars WHERE name IS NOT NULL AND date IS NOT NULL),
r AS (
  SELECT *, count(*) OVER k AS versions,
    row_number() OVER (PARTITION BY name, date ORDER BY ingested_at ASC, open ASC NULLS FIRST,
      high ASC NULLS FIRST, low ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY name, date ORDER BY ingested_at DESC, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS last_rn
  FROM v WINDOW k AS (PARTITION BY name, date))
SELECT f.name, f.date, f.versions::BIGINT AS versions,
       f.ingested_at AS first_ingested_at, f.close AS first_close, f.volume AS first_volume,
       c.ingested_at AS current_ingested_at, c.close AS current_close, c.volume AS current_volume
FROM r f JOIN r c ON f.name = c.name AND f.date = c.date AND c.last_rn = 1
WHERE f.first_rn = 1 AND f.versions >= 2"""

# Default subset: the tickers named in the dashboard requests.
SERIES_SUBSET_INDICATORS_SQL = _INDICATORS_CTE + """
SELECT name, date, open, high, low, close, volume, sma20, rsi_strict AS rsi14 FROM ind
WHERE name IN (SELECT name FROM forecast_requests WHERE name IS NOT NULL)"""
