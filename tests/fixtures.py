"""Small price series with known answers, built in the tests (made-up prices)."""

from __future__ import annotations

import datetime as dt

from pricewise.schemas import DAILY_BARS

START = dt.date(2022, 1, 3)
STAMP = dt.datetime(2024, 1, 1, 12, 0, 0)


def series_rows(name, closes, *, volume=1000, gap_every=None, open_override=None):
    """Raw feed rows (daily_bars layout) with open = high = low = close."""
    rows, day = [], START
    for i, c in enumerate(closes, start=1):
        o = open_override.get(i, c) if open_override else c
        rows.append((day, o, c, c, c, volume, name, STAMP))
        day = day + dt.timedelta(days=1)
        if gap_every and i % gap_every == 0:
            day = day + dt.timedelta(days=14)
    return rows


def raw_bars(spark, rows):
    return spark.createDataFrame(rows, DAILY_BARS)


def rising(n=25):
    return [float(i) for i in range(1, n + 1)]


def zigzag(n=25):
    out, v = [100.0], 100.0
    for i in range(1, n):
        v = v + (2.0 if i % 2 == 1 else -1.0)
        out.append(v)
    return out


def hole(n=60, at=30, missing=None):
    closes = [float(i) for i in range(1, n + 1)]
    closes[at - 1] = missing
    return closes
