"""Stand-in supplier bars from line items: shapes and the linear-model check value."""

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from pricewise.plans import model_jobs as M
from pricewise.plans import price_jobs as P


def test_bar_shapes(spark):
    daily = P.lineitem_daily_bars(spark, data_root("sf0.001"))
    weekly = P.lineitem_weekly_bars(spark, data_root("sf0.001"))
    assert daily.count() == 5334 and daily.select("name").distinct().count() == 10
    assert weekly.count() == 2898
    assert P.lineitem_latest_indicators(spark, data_root("sf0.001")).count() == 10


def test_weekly_linear_check_value(spark):
    m = M.lineitem_weekly_linear_metrics(spark, data_root("sf0.01"))
    r = m.agg(F.count("*").alias("n"), F.avg("lr_mae").alias("mae"), F.avg("lr_rmse").alias("rmse")).collect()[0]
    assert r["n"] == 100
    assert r["mae"] == pytest.approx(26369.8430, abs=5e-4)
    assert r["rmse"] == pytest.approx(30614.1630, abs=5e-4)


def test_weekly_evaluation_carries_the_same_linear_errors(spark):
    ev = M.lineitem_weekly_series_evaluation(spark, data_root("sf0.01"))
    r = ev.agg(F.count("*").alias("n"), F.avg("lr_mae").alias("mae"),
               F.min(F.col("rf_rmse") - F.col("rf_mae")).alias("gap")).collect()[0]
    assert r["n"] == 100 and r["mae"] == pytest.approx(26369.8430, abs=5e-4) and r["gap"] >= 0
