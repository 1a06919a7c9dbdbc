"""Fit, backtest and forecast both models for every series in one distributed job.

Plan shape: the bars are hash-partitioned by series once; indicators, label,
usable-row numbering, split and forecast origin are windows on that
partitioning.  A grouped pandas function on the same partitioning receives whole
series, fits both models on each series' training rows and scores its test rows
and origin row; only those rows, with predictions, leave it.  Jobs that need the
linear model alone aggregate its moments instead and never move rows to Python.

Roles: the first ``floor(train_fraction * n)`` usable rows of a series train,
the rest test; the origin is the latest bar whose seven features are present.
Series with fewer than ``min_rows`` usable rows are not modelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.models import linear
from pricewise.models.forest import forest_predictions, series_rng
from pricewise.operators.dataset import LABEL, model_rows
from pricewise.operators.indicators import FEATURE_COLUMNS


@dataclass(frozen=True)
class Preset:
    """Settings of one model run."""
    min_rows: int
    n_trees: int
    train_fraction: float = 0.8
    seed: int = 42
    sma_n: int = 20
    rsi_n: int = 14


EVALUATION_PRESET = Preset(min_rows=50, n_trees=200)
FORECAST_PRESET = Preset(min_rows=60, n_trees=50)

ROW_COLUMNS = ["name", "date", "role", "origin", "usable_rows", LABEL]


def prepare(bars: DataFrame, preset: Preset, variant: str = "strict") -> DataFrame:
    """Model rows of the series that qualify: train and test rows plus each origin row."""
    rows = model_rows(bars, variant, preset.min_rows, preset.train_fraction, preset.sma_n, preset.rsi_n)
    return rows.where((F.col("usable_rows") >= preset.min_rows)
                      & (F.col("role").isNotNull() | F.col("origin")))


def linear_fit(rows: DataFrame) -> DataFrame:
    """Per-series least-squares fit on the 'train' rows (see :mod:`pricewise.models.linear`)."""
    return linear.fit(rows.where(F.col("role") == "train"), FEATURE_COLUMNS, LABEL)


def _series_scores(n_trees: int, seed: int, use_linear: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        train = pdf[pdf["role"] == "train"]
        wanted = pdf[(pdf["role"] == "test") | pdf["origin"].astype(bool)]
        if train.empty or wanted.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in [*ROW_COLUMNS, "pred_lr", "pred_rf"]})
        x, y, asked = (train[FEATURE_COLUMNS].to_numpy(dtype=float), train[LABEL].to_numpy(dtype=float),
                       wanted[FEATURE_COLUMNS].to_numpy(dtype=float))
        result = wanted[ROW_COLUMNS].copy()
        result["pred_lr"] = linear.predictions(x, y, asked) if use_linear else None
        result["pred_rf"] = forest_predictions(x, y, asked, n_trees, series_rng(seed, str(pdf["name"].iat[0])))
        return result

    return run


SCORED_SCHEMA = (f"name string, date date, role string, origin boolean, usable_rows bigint, {LABEL} double, "
                 "pred_lr double, pred_rf double")


def score(rows: DataFrame, preset: Preset, use_linear: bool = True, use_forest: bool = True) -> DataFrame:
    """Test and origin rows of every modelled series with ``pred_lr`` and/or ``pred_rf``.

    The grouped step runs directly on the series partitioning of ``rows``, so its
    parallelism is the explicit partition count chosen upstream.  It holds each
    series' training rows anyway and solves the linear fit there too; the linear
    model alone is fitted from aggregated moments and needs no grouped step.
    """
    features = [F.col(f).cast("double").alias(f) for f in FEATURE_COLUMNS]
    if use_forest:
        scored = rows.select(*ROW_COLUMNS, *features).groupBy("name").applyInPandas(
            _series_scores(preset.n_trees, preset.seed, use_linear), SCORED_SCHEMA)
        return scored if use_linear else scored.drop("pred_lr")
    wanted = rows.where((F.col("role") == "test") | F.col("origin")).select(*ROW_COLUMNS, *features)
    fit = linear_fit(rows).select("name", "intercept", "coefficients")
    predicted = linear.predict("coefficients", "intercept", FEATURE_COLUMNS)
    return wanted.join(fit, "name").select(*ROW_COLUMNS, predicted.alias("pred_lr"))


def backtest(scored: DataFrame, *preds: str) -> DataFrame:
    """Actual-against-predicted rows of the test period (date is the features' date)."""
    return scored.where(F.col("role") == "test").select(
        "name", "date", F.col(LABEL).alias("actual_next_close"), *preds)


def error_metrics(scored: DataFrame, pred: str, prefix: str) -> DataFrame:
    """Per-series test-row count, MAE, true RMSE and the square root of the RMSE."""
    err = F.col(LABEL) - F.col(pred)
    rmse = F.sqrt(F.avg(err * err))
    return (scored.where(F.col("role") == "test").groupBy("name")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(err)).alias(f"{prefix}_mae"),
                 rmse.alias(f"{prefix}_rmse"))
            .withColumn(f"{prefix}_sqrt_rmse", F.sqrt(F.col(f"{prefix}_rmse"))))


def evaluation(bars: DataFrame, preset: Preset = EVALUATION_PRESET, variant: str = "strict") -> DataFrame:
    """One row per qualifying series: usable rows and both models' test errors, tagged with the variant."""
    return evaluation_from_scored(score(prepare(bars, preset, variant), preset), variant)


def evaluation_from_scored(scored: DataFrame, variant: str) -> DataFrame:
    """Per-series evaluation row from scored test rows carrying ``pred_lr`` and ``pred_rf``."""
    err_lr = F.col(LABEL) - F.col("pred_lr")
    err_rf = F.col(LABEL) - F.col("pred_rf")
    metrics = (scored.where(F.col("role") == "test").groupBy("name")
               .agg(F.max("usable_rows").alias("rows_used"),
                    F.avg(F.abs(err_lr)).alias("lr_mae"), F.sqrt(F.avg(err_lr * err_lr)).alias("lr_rmse"),
                    F.avg(F.abs(err_rf)).alias("rf_mae"), F.sqrt(F.avg(err_rf * err_rf)).alias("rf_rmse")))
    return (metrics.select(
        "name", F.col("rows_used").cast("long"), "lr_mae", "lr_rmse",
        F.sqrt("lr_rmse").alias("lr_sqrt_rmse"), "rf_mae", "rf_rmse", F.sqrt("rf_rmse").alias("rf_sqrt_rmse"),
        F.lit(variant).alias("variant")))


def scorecard(scored: DataFrame) -> DataFrame:
    """Two rows per series (LinearRegression, RandomForest): test MAE and RMSE, forecast at the origin."""
    err_lr = F.col(LABEL) - F.col("pred_lr")
    err_rf = F.col(LABEL) - F.col("pred_rf")
    test = F.col("role") == "test"
    per = scored.groupBy("name").agg(
        F.avg(F.when(test, F.abs(err_lr))).alias("lr_mae"),
        F.sqrt(F.avg(F.when(test, err_lr * err_lr))).alias("lr_rmse"),
        F.avg(F.when(test, F.abs(err_rf))).alias("rf_mae"),
        F.sqrt(F.avg(F.when(test, err_rf * err_rf))).alias("rf_rmse"),
        F.max(F.when(F.col("origin"), F.col("pred_lr"))).alias("lr_next"),
        F.max(F.when(F.col("origin"), F.col("pred_rf"))).alias("rf_next"),
        F.max(F.when(F.col("origin"), F.col("date"))).alias("last_date"),
    )
    both = F.array(
        F.struct(F.lit("LinearRegression").alias("model"), F.col("lr_mae").alias("mae"),
                 F.col("lr_rmse").alias("rmse"), F.col("lr_next").alias("next_prediction")),
        F.struct(F.lit("RandomForest").alias("model"), F.col("rf_mae").alias("mae"),
                 F.col("rf_rmse").alias("rmse"), F.col("rf_next").alias("next_prediction")))
    return per.select("name", F.inline(both), "last_date").select(
        "name", "model", "mae", "rmse", "next_prediction", "last_date")


def forecasts(scored: DataFrame, pred: str, out: str) -> DataFrame:
    """One row per series: the origin's date and the model's next-step prediction."""
    return scored.where(F.col("origin")).select("name", F.col("date").alias("last_date"), F.col(pred).alias(out))

