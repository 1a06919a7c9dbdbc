"""Price summaries and bursts of trading; all small prints are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, data_root, same_rows
from pricewise.operators import bursts as BU
from pricewise.operators import price_summaries as PS
from pricewise.plans import trade_jobs as TJ
from pricewise.schemas import TRADE_PRINTS
from pricewise.sources.streams import stream_parquet
from pricewise.streaming import bursts as SB


def _within_bound(prices, row, error=0.01):
    answers = [row[f"p{round(100 * q):02d}"] for q in PS.SHARES]
    assert answers == sorted(answers) and row["prints"] == len(prices)
    for q, price in zip(PS.SHARES, answers):
        assert price in prices
        assert sum(p < price for p in prices) <= (q + error) * len(prices)
        assert sum(p <= price for p in prices) >= (q - error) * len(prices)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_quantiles_keep_their_bound(spark, scale):
    root = data_root(scale)
    prints = spark.read.parquet(f"{root}/trade_prints.parquet").toPandas().drop_duplicates("trade_id").dropna(subset=["price"])
    months = prints.groupby(["name", prints["traded_at"].dt.strftime("%Y-%m-01")])["price"].apply(list).to_dict()
    found = TJ.trade_price_quantiles(spark, root).collect()
    assert {(r.name, str(r.month)) for r in found} == set(months) and len(found) == len(months)
    for row in found:
        _within_bound(months[row.name, str(row.month)], row)


def test_any_period_of_many_prints_from_daily_summaries(spark):
    """A million prints are far more than a sketch holds; the second half of days is three times as dear."""
    prints = spark.range(1_000_000).select(
        F.col("id").alias("trade_id"), F.lit("H").alias("name"),
        F.timestamp_micros(1_672_650_000_000_000 + (F.col("id") % 20) * 86_400_000_000).alias("traded_at"),
        (F.pmod(F.xxhash64("id"), F.lit(100_003)) * F.when(F.col("id") % 20 < 10, 1.0).otherwise(3.0)).alias("price"))
    days = PS.daily_price_summaries(prints)
    row = PS.price_quantiles(days.where("date < '2023-01-12'"), F.lit("first half").alias("period"), (0.05, 0.5, 0.95)).first()
    assert row.period == "first half" and row.prints == 500_000
    assert all(abs(price / 100_003 - q) < 0.01 for q, price in zip((0.05, 0.5, 0.95), (row.p05, row.p50, row.p95)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bursts_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_matches(TJ.trade_bursts(spark, root), root, TJ.TRADE_BURSTS_SQL)


def _prints(spark, days=30):
    rng, start = random.Random(5), dt.datetime(2023, 5, 1, 14, 30)
    rows = []
    for i in range(400):
        at = start + dt.timedelta(days=i * days // 400, seconds=rng.randrange(0, 6000, 50))
        rows.append((i, rng.choice("AAB"), at, at, rng.choice([None, float("nan"), 9.0, 11.0]), rng.choice([None, 100]), "X"))
    resent = [(*rows[i][:3], rows[i][3] + dt.timedelta(minutes=1), *rows[i][4:]) for i in range(0, 400, 40)]
    late = sorted(rows + resent, key=lambda r: (r[2] + dt.timedelta(days=rng.randrange(4)), r[0]))
    return spark.createDataFrame(late, TRADE_PRINTS)


def test_a_gap_of_exactly_the_limit_goes_on_and_odd_values_are_skipped(spark):
    start = dt.datetime(2023, 5, 1, 14, 59)
    times = [0, 300, 600, 900.000001, 1200]
    prints = spark.createDataFrame([(i, "A", start + dt.timedelta(seconds=s), start, float("nan"), None, "X")
                                    for i, s in enumerate(times)], TRADE_PRINTS)
    found = [tuple(r) for r in BU.trade_bursts(prints).collect()]
    assert found == [("A", start, start + dt.timedelta(seconds=600), 3, None, None, None)]
    assert BU.trade_bursts(prints.limit(0)).count() == 0


def test_streamed_bursts_equal_stored_ones_after_restarts(spark, tmp_path):
    prints = _prints(spark)
    rows, landing, state = prints.collect(), str(tmp_path / "landing"), str(tmp_path / "state")
    for i in range(3):
        part = spark.createDataFrame(rows[i * len(rows) // 3:(i + 1) * len(rows) // 3], TRADE_PRINTS)
        part.coalesce(1).write.parquet(f"{landing}/piece={i}")
        found = SB.run_trade_bursts(spark, stream_parquet(spark, landing, TRADE_PRINTS, 1), state, snapshot_every=2)
    want = [tuple(r) for r in BU.trade_bursts(prints).collect()]
    assert len(want) > 10 and same_rows([tuple(r) for r in found.collect()], want) is None
    finished = [tuple(r) for r in SB.finished_bursts(spark, state).collect()]
    assert 0 < len(finished) < len(want) and set(map(str, finished)) <= set(map(str, want))
