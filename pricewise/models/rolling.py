"""Forecasts of a linear model that is refitted at every bar on the latest usable rows before it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import all_present
from pricewise.models import linear
from pricewise.operators.dataset import LABEL, with_label
from pricewise.operators.indicators import FEATURE_COLUMNS, enrich

SCHEMA = "name string, date date, close double, actual_next_close double, pred_lr double"
#: Fits whose rows are held at once.
BLOCK = 512


def rolling_predictions(x: np.ndarray, y: np.ndarray, asked: np.ndarray, known: np.ndarray, window: int) -> np.ndarray:
    """Prediction for each row of ``asked`` by the least-squares fit on the last ``window`` of its first ``known`` rows.

    Every window's moments are taken from its own rows, not from running sums, so volumes a million times
    the prices cost no digits and later rows change no earlier prediction.
    """
    rows, labels = sliding_window_view(x, window, axis=0), sliding_window_view(y, window)
    result = np.empty(len(asked))
    for lo in range(0, len(asked), BLOCK):
        part = slice(lo, lo + BLOCK)
        moved, label = rows[known[part] - window], labels[known[part] - window]
        base = moved[:, :, :1]
        moved = moved - base  # a constant feature becomes exactly zero
        means, label_mean = moved.mean(axis=2, keepdims=True), label.mean(axis=1, keepdims=True)
        centred, label = moved - means, label - label_mean
        cov = centred @ centred.transpose(0, 2, 1) / window
        cxy = (centred @ label[:, :, None])[:, :, 0] / window
        weights = np.stack([linear.solve_one(c, v)[0] for c, v in zip(cov, cxy)])
        result[part] = label_mean[:, 0] + ((asked[part] - (base + means)[:, :, 0]) * weights).sum(axis=1)
    return result


def _series_forecasts(window: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        usable = pdf[LABEL].notna().to_numpy()
        known = np.cumsum(usable) - usable  # usable rows before each bar
        wanted = known >= window
        result = pdf.loc[wanted, ["name", "date", "close", LABEL]].rename(columns={LABEL: "actual_next_close"}).assign(pred_lr=np.nan)
        if wanted.any():
            x, y = pdf[FEATURE_COLUMNS].to_numpy(dtype=float), pdf[LABEL].to_numpy(dtype=float)
            result["pred_lr"] = rolling_predictions(x[usable], y[usable], x[wanted], known[wanted], window)
        return result

    return run


def rolling_linear_forecast(bars: DataFrame, window: int = 250) -> DataFrame:
    """Next-close forecast at every bar with all features and at least ``window`` usable rows before it.

    Each bar has a model of its own, fitted on exactly the latest ``window`` of those rows. ``actual_next_close`` is NULL
    where the series has no next bar or that has no close.
    """
    features = [F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
    rows = with_label(enrich(bars)).where(all_present(*FEATURE_COLUMNS)).select("name", "date", *features, LABEL)
    return rows.groupBy("name").applyInPandas(_series_forecasts(window), SCHEMA)
