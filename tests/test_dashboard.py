"""Dashboard answers: statuses, exact matching, two-decimal text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from pricewise.functions.text import two_decimals
from pricewise.plans import dashboard_jobs as D
from pricewise.schemas import FORECAST_REQUESTS, SCORECARD


def test_two_decimal_text_rounds_exact_binary_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-1.005,), (None,), (1234567.891,), (0.0,)], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["0.12", "2.67", "-1.00", None, "1234567.89", "0.00"]


def test_request_statuses(spark):
    stamp = dt.datetime(2024, 1, 2)
    card = spark.createDataFrame([
        ("ABCD", "LinearRegression", 1.0, 2.0, 10.125, dt.date(2023, 12, 29)),
        ("ABCD", "RandomForest", 1.5, 2.5, 9.5, dt.date(2023, 12, 29))], SCORECARD)
    reqs = spark.createDataFrame([
        (1, "ABCD", "LinearRegression", stamp), (2, "ABCD", "RandomForest", stamp),
        (3, "abcd", "LinearRegression", stamp), (4, "ABCD", "randomforest", stamp),
        (5, None, "LinearRegression", stamp), (6, "ABCD", None, stamp), (7, "ABCD ", "RandomForest", stamp),
        (8, "ABCD", "", stamp)], FORECAST_REQUESTS)
    got = {r["request_id"]: r for r in D.answer_requests(reqs, card).collect()}
    assert [got[i]["status"] for i in range(1, 9)] == [
        "ok", "ok", "no_forecast", "unknown_model", "no_forecast", "unknown_model", "no_forecast", "unknown_model"]
    assert got[1]["prediction_text"] == "10.12" and got[1]["mae"] == 1.0
    assert got[2]["next_prediction"] == 9.5 and got[2]["last_date"] == dt.date(2023, 12, 29)
    assert all(got[i]["next_prediction"] is None and got[i]["prediction_text"] is None for i in range(3, 9))


def test_backtest_series_follow_answers(spark):
    root = data_root("sf0.01")
    answers = D.dashboard_forecast_requests(spark, root)
    ok = {r["request_id"]: r["name"] for r in answers.where("status = 'ok'").collect()}
    chart = D.dashboard_backtest_series(spark, root)
    ids = {r["request_id"] for r in chart.select("request_id").distinct().collect()}
    assert ids == set(ok)
    # Each chart shows the model that was asked for: its errors are those of the answer.
    errors = {r[0]: r[1] for r in chart.groupBy("request_id").agg(
        F.avg(F.abs(F.col("actual_next_close") - F.col("predicted")))).collect()}
    assert errors == pytest.approx({r["request_id"]: r["mae"] for r in answers.where("status = 'ok'").collect()})
    assert answers.count() == spark.read.parquet(root + "/forecast_requests.parquet").count()


@pytest.mark.parametrize("value,text", [(2.675, "2.67"), (0.125, "0.12"), (-0.125, "-0.12")])
def test_python_formatting_reference(value, text):
    assert f"{value:.2f}" == text
