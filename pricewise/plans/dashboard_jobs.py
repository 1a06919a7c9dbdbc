"""Answer dashboard forecast requests from the forecast job.

The forecast job scores every requested series once; a request is then a lookup: an
equi-join of the requests with the two-rows-per-series scorecard on
(name, model), and with the backtest rows on name for the chart.  Names and
model labels match exactly as written; anything else gets a status instead of
an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.text import two_decimals
from pricewise.models import scoring as SC
from pricewise.plans.model_jobs import forecast_scored
from pricewise.plans.price_jobs import requested_names
from pricewise.session import checkpoint_dir
from pricewise.sources import tables

MODELS = ("LinearRegression", "RandomForest")


def answer_requests(requests: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One answer per request: status, and for 'ok' the forecast, its date, text form and errors."""
    card = scorecard.select(F.col("name").alias("_name"), F.col("model").alias("_model"),
                            "last_date", "next_prediction", "mae", "rmse", F.lit(True).alias("_hit"))
    joined = requests.join(card, (requests["name"] == card["_name"]) & (requests["model"] == card["_model"]),
                           "left")
    known = F.coalesce(F.col("model").isin(*MODELS), F.lit(False))
    status = (F.when(~known, F.lit("unknown_model"))
              .when(F.col("_hit").isNull(), F.lit("no_forecast"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    answered = joined.select(
        "request_id", "name", "model", status.alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ["last_date", "next_prediction", "mae", "rmse"]])
    return answered.withColumn("prediction_text", two_decimals(F.col("next_prediction"))).select(
        "request_id", "name", "model", "status", "last_date", "next_prediction", "prediction_text", "mae", "rmse")


def chart_rows(answers: DataFrame, backtest: DataFrame) -> DataFrame:
    """Actual-against-predicted test rows of the chosen model for every answered request."""
    ok = answers.where(F.col("status") == "ok").select("request_id", "name", "model")
    rows = ok.join(backtest, "name")
    predicted = F.when(F.col("model") == "LinearRegression", F.col("pred_lr")).otherwise(F.col("pred_rf"))
    return rows.select("request_id", "date", "actual_next_close", predicted.alias("predicted"))


def dashboard_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every row of the request table from the forecast job run on the requested series."""
    requests = tables.forecast_requests(spark, root)
    return answer_requests(requests, SC.scorecard(forecast_scored(spark, root, requested_names(requests))))


def dashboard_backtest_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows for every answered request (one fit shared with the answers)."""
    requests = tables.forecast_requests(spark, root)
    # Both outputs use the same fitted rows: checkpoint them so the models run once.
    checkpoint_dir(spark)
    scored = forecast_scored(spark, root, requested_names(requests)).checkpoint(eager=True)
    answers = answer_requests(requests, SC.scorecard(scored))
    return chart_rows(answers, SC.backtest(scored, "pred_lr", "pred_rf"))
