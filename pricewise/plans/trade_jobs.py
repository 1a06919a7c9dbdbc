"""Jobs over the trade-print feed and the raw bar feed's quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import bursts as BU
from pricewise.operators import indicators as IND
from pricewise.operators import price_summaries as PS
from pricewise.operators import quality as Q
from pricewise.operators import trade_context as TC
from pricewise.operators import trades as TR
from pricewise.operators.bars import current_bars
from pricewise.plans.model_jobs import evaluate_bars
from pricewise.plans.price_jobs import CURRENT_BARS_SQL
from pricewise.session import fresh_dir
from pricewise.sources import tables


def trade_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per ticker from unique, priced trade prints."""
    return TR.trade_daily_bars(tables.trade_prints(spark, root))


def trade_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: re-sent prints, missing fields, late reports, lag and span."""
    return TR.trade_quality_report(tables.trade_prints(spark, root))


def bars_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Dirt counts of the raw bar feed per ticker."""
    return Q.bars_quality_report(tables.daily_bars(spark, root))


def trade_bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """SMA and RSI on the daily bars built from trade prints."""
    bars = TR.trade_daily_bars(tables.trade_prints(spark, root))
    return IND.enrich(bars, "strict", extra=("trades",)).select(
        "name", "date", "open", "high", "low", "close", "volume", "trades", "sma20", "rsi14")


def trade_bar_series_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Both models evaluated on daily bars built from trade prints."""
    return evaluate_bars(spark, TR.trade_daily_bars(tables.trade_prints(spark, root)))


def trade_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Every trade's price against the last one-second bar before it, to judge how well it was executed."""
    return TC.with_last_bar(tables.trade_prints(spark, root), tables.second_bars(spark, root))


def trades_while_suspended(spark: SparkSession, root: str) -> DataFrame:
    """Trades of tickers that the bar feed shows as suspended; one of the two feeds must be wrong."""
    return TC.trades_while_suspended(tables.trade_prints(spark, root), current_bars(tables.daily_bars(spark, root)))


def trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and extreme trade prices per ticker and month, answered from stored daily summaries.

    The summaries lie in date order in a new folder of the work area, where a later question about
    any range of days reads only that range.
    """
    path = fresh_dir(spark, "trade_price_summaries")
    daily = PS.daily_price_summaries(tables.trade_prints(spark, root))
    daily.repartitionByRange("date").sortWithinPartitions("date", "name").write.parquet(path)
    return PS.price_quantiles(spark.read.parquet(path), F.trunc("date", "month").alias("month"))


def trade_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a ticker's trades follow one another closely, from the stored prints."""
    return BU.trade_bursts(tables.trade_prints(spark, root))


# Reference SQL (DuckDB dialect) for the jobs above.

TRADE_BURSTS_SQL = """
WITH p AS (SELECT DISTINCT trade_id, name, traded_at, price, volume FROM trade_prints),
s AS (SELECT *, CASE WHEN traded_at - lag(traded_at) OVER w <= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS starts
      FROM p WINDOW w AS (PARTITION BY name ORDER BY traded_at, trade_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY name ORDER BY traded_at, trade_id) AS run FROM s)
SELECT name, min(traded_at) AS started_at, max(traded_at) AS ended_at, count(*)::BIGINT AS prints,
       sum(volume)::BIGINT AS volume, min(price) FILTER (NOT isnan(price)) AS low, max(price) FILTER (NOT isnan(price)) AS high
FROM r GROUP BY name, run HAVING count(*) >= 3"""

TRADE_DAILY_BARS_SQL = """
WITH u AS (
  SELECT name, trade_id, max(traded_at) AS traded_at, max(price) AS price, max(volume) AS volume
  FROM trade_prints WHERE price IS NOT NULL GROUP BY name, trade_id, (traded_at AT TIME ZONE 'UTC')::DATE)
SELECT name, (traded_at AT TIME ZONE 'UTC')::DATE AS date,
       arg_min(price, (traded_at, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, trade_id)) AS close, sum(volume)::BIGINT AS volume,
       count(*)::BIGINT AS trades
FROM u GROUP BY 1, 2"""

TRADE_QUALITY_REPORT_SQL = """
WITH p AS (
  SELECT name, trade_id, count(*) AS copies,
         max((price IS NULL)::INT) AS no_price, max((volume IS NULL)::INT) AS no_volume,
         max((venue IS NULL)::INT) AS no_venue, max(traded_at) AS traded_at, max(reported_at) AS reported_at
  FROM trade_prints GROUP BY name, trade_id)
SELECT name, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS prints,
       (sum(copies) - count(*))::BIGINT AS resent_rows,
       sum(no_price)::BIGINT AS null_price, sum(no_volume)::BIGINT AS null_volume,
       sum(no_venue)::BIGINT AS null_venue,
       sum(((reported_at AT TIME ZONE 'UTC')::DATE > (traded_at AT TIME ZONE 'UTC')::DATE)::INT)::BIGINT
         AS late_reports,
       max(epoch_us(reported_at) - epoch_us(traded_at)) / 1e6 AS max_report_lag_s,
       min(traded_at) AS first_traded_at, max(traded_at) AS last_traded_at
FROM p GROUP BY name"""

BARS_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT date, open, high, low, close, volume, name, ingested_at, count(*) AS cnt
  FROM daily_bars GROUP BY ALL),
pd AS (
  SELECT name, date, sum(cnt) AS rows, count(*) AS versions,
    sum(CASE WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
              OR close IS NULL OR isnan(close) OR volume IS NULL THEN cnt ELSE 0 END) AS missing_rows,
    sum(CASE WHEN date IS NOT NULL AND epoch_us(ingested_at) >= (epoch_us(date::TIMESTAMP) + 2 * 86400000000)
             THEN cnt ELSE 0 END) AS late_rows
  FROM d GROUP BY name, date)
SELECT name, sum(rows)::BIGINT AS rows,
       coalesce(sum(CASE WHEN date IS NULL THEN rows END), 0)::BIGINT AS null_date_rows,
       count(date)::BIGINT AS distinct_dates, (sum(rows) - sum(versions))::BIGINT AS repeated_rows,
       count(CASE WHEN date IS NOT NULL AND versions >= 2 THEN 1 END)::BIGINT AS corrected_dates,
       sum(missing_rows)::BIGINT AS missing_value_rows, sum(late_rows)::BIGINT AS late_rows,
       min(date) AS first_date, max(date) AS last_date
FROM pd GROUP BY name"""

TRADE_BAR_INDICATORS_SQL = """
WITH bars AS (""" + TRADE_DAILY_BARS_SQL + """),
d AS (SELECT *, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS dd FROM bars),
p AS (SELECT *, CASE WHEN dd < 0 THEN 0.0 ELSE dd END AS g, CASE WHEN dd > 0 THEN 0.0 ELSE -dd END AS l FROM d),
m AS (SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(g) OVER w14 = 14 THEN avg(g) OVER w14 END AS mg,
    CASE WHEN count(l) OVER w14 = 14 THEN avg(l) OVER w14 END AS ml
  FROM p
  WINDOW w20 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT name, date, open, high, low, close, volume, trades, sma20,
       CASE WHEN mg + ml <> 0 THEN 100.0 * mg / (mg + ml) END AS rsi14
FROM m"""

TRADE_PRICE_CHECK_SQL = """
WITH p AS (
  SELECT DISTINCT trade_id, name, traded_at, price, volume, venue FROM trade_prints
  WHERE price IS NOT NULL AND NOT isnan(price) AND name IN (SELECT name FROM second_bars)),
b AS (SELECT DISTINCT name, bar_start, close, bar_start + INTERVAL 1 SECOND AS ended
      FROM second_bars WHERE close IS NOT NULL AND NOT isnan(close))
SELECT trade_id, p.name, traded_at, price, volume, venue, bar_start AS reference_start, close AS reference_close,
       (epoch_us(traded_at) - epoch_us(ended)) / 1e6 AS age_s,
       CASE WHEN close <> 0 THEN (price - close) / close END AS deviation
FROM p ASOF LEFT JOIN b ON p.name = b.name AND p.traded_at >= b.ended"""

TRADES_WHILE_SUSPENDED_SQL = """
WITH bars AS (""" + CURRENT_BARS_SQL + """),
runs AS (SELECT *, sum(CASE WHEN volume = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY name ORDER BY date) AS run FROM bars),
s AS (SELECT name, min(date) AS suspended_from, max(date) AS suspended_to
      FROM runs WHERE volume = 0 GROUP BY name, run)
SELECT DISTINCT trade_id, p.name, traded_at, price, volume, venue, suspended_from, suspended_to
FROM trade_prints p JOIN s ON p.name = s.name
 AND (traded_at AT TIME ZONE 'UTC')::DATE BETWEEN suspended_from AND suspended_to"""
