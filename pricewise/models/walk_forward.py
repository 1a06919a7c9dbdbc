"""Walk-forward test of both models: refitted at the start of every month of the test period."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.models import linear
from pricewise.models.forest import refit_predictions, series_rng
from pricewise.models.scoring import Preset
from pricewise.operators.dataset import LABEL
from pricewise.operators.indicators import FEATURE_COLUMNS

SCHEMA = f"name string, month date, {LABEL} double, naive double, lr double, rf double"


def _monthly_refits(n_trees: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        x, y = pdf[FEATURE_COLUMNS].to_numpy(dtype=float), pdf[LABEL].to_numpy(dtype=float)
        tested = pdf[pdf["role"] == "test"]
        result = tested[["name", "month", LABEL]].assign(naive=tested["close"], lr=np.nan, rf=np.nan)
        months = [rows.index for _, rows in tested.groupby("month")]
        # A month's models know every usable row before its first test row.
        forests = refit_predictions(x, y, [rows[0] for rows in months], [x[rows] for rows in months], n_trees,
                                    lambda: series_rng(seed, str(pdf["name"].iat[0])))
        for rows, found in zip(months, forests):
            result.loc[rows, "lr"] = linear.predictions(x[:rows[0]], y[:rows[0]], x[rows])
            result.loc[rows, "rf"] = found
        return result

    return run


def score(rows: DataFrame, preset: Preset) -> DataFrame:
    """Every test row with its month and three predictions: no change, linear model and forest.

    ``rows`` are model rows as :func:`pricewise.models.scoring.prepare` returns them.
    """
    usable = rows.where(F.col("role").isNotNull()).select(
        "name", "date", "role", F.trunc("date", "month").alias("month"), LABEL,
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    return usable.groupBy("name").applyInPandas(_monthly_refits(preset.n_trees, preset.seed), SCHEMA)


def errors(scored: DataFrame) -> DataFrame:
    """Per series: test rows, refits, and each prediction's mean absolute and root mean squared error."""
    metrics = []
    for model in ("naive", "lr", "rf"):
        error = F.col(LABEL) - F.col(model)
        metrics += [F.avg(F.abs(error)).alias(f"{model}_mae"), F.sqrt(F.avg(error * error)).alias(f"{model}_rmse")]
    return scored.groupBy("name").agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.count_distinct("month").alias("refits"), *metrics)
