"""Stretches of steady price level, to find lasting jumps, unannounced splits and single wrong prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "name string, stretch int, first_date date, last_date date, bars bigint, level double, shift double"


def cheapest_stretches(x: np.ndarray, penalty: float) -> np.ndarray:
    """First positions of the stretches that divide ``x`` at the least cost.

    A division costs the squared distances of all values from the mean of their stretch, plus ``penalty`` per
    stretch. The search goes through all possible last stretches of every beginning of ``x``, but drops a start
    once a later one can replace it at no greater cost, whatever follows.
    """
    moved = x - x[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (moved, moved * moved))
    best, came_from = np.zeros(len(x) + 1), np.zeros(len(x) + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, len(x) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + spread
        cheapest = cost.argmin()
        best[end], came_from[end] = cost[cheapest] + penalty, starts[cheapest]
        starts = np.append(starts[cost <= best[end]], end)
    firsts, end = [], len(x)
    while end:
        end = came_from[end]
        firsts.append(end)
    return np.array(firsts[::-1])


def _stretches(penalty: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x, dates = np.log(pdf["close"].to_numpy(dtype=float)), pdf["date"].to_numpy()
        firsts = cheapest_stretches(x, penalty)
        ends = np.append(firsts[1:], len(x))
        level = np.exp(np.add.reduceat(x, firsts) / (ends - firsts))
        return pd.DataFrame({
            "name": pdf["name"].iat[0], "stretch": np.arange(1, len(firsts) + 1), "first_date": dates[firsts],
            "last_date": dates[ends - 1], "bars": ends - firsts, "level": level,
            "shift": [None, *(level[1:] / level[:-1])]})

    return run


def price_level_shifts(bars: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Every series' stretches of steady log price, numbered by date, and each one's level against the one before.

    Bars without a finite price above 0 are left out. A greater ``penalty`` leaves fewer stretches.
    """
    priced = bars.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("name", "date", "close")
    return priced.groupBy("name").applyInPandas(_stretches(penalty), SCHEMA)
