"""Jobs over long price histories against plain loops and exhaustive search; all small series are made up."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import START, raw_bars, series_rows
from oracle import data_root
from pricewise.models import linear, rolling
from pricewise.operators import bars as B
from pricewise.operators import level_shifts as LS
from pricewise.operators import smoothed_strength as SS
from pricewise.operators.dataset import LABEL, complete_cases
from pricewise.operators.indicators import FEATURE_COLUMNS
from pricewise.plans import price_jobs


def _plain_wilder(closes, n):
    values, gain, loss = [None] * min(n, len(closes)), 0.0, 0.0
    for i in range(1, len(closes)):
        d = closes[i] - closes[i - 1]
        up, down = max(d, 0.0), max(-d, 0.0)
        if i <= n:
            gain, loss = gain + up / n, loss + down / n
        else:
            gain, loss = ((n - 1) * gain + up) / n, ((n - 1) * loss + down) / n
        if i >= n:
            values.append(100 * gain / (gain + loss) if gain + loss else None)
    return values


def _same(got, want):
    return len(got) == len(want) and all(
        (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)) for a, b in zip(got, want))


@pytest.mark.parametrize("n,partitions", [(2, 3), (3, 1), (14, 5)])
def test_smoothed_strength_equals_a_plain_loop(spark, tmp_path, n, partitions):
    """n = 2 and 3 cut a series into many spans; one series is flat, one shorter than n, one moves only at its start."""
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(n)
    series = {"long": [round(100 + rng.gauss(0, 3), 2) for _ in range(4000)], "flat": [5.0] * 40, "short": [1.0, 2.0],
              "early": [1.0, 2.0, 1.5] + [1.5] * 600, "one": [3.0]}
    start = dt.datetime(2023, 1, 2)
    rows = [(name, start + dt.timedelta(seconds=3 * i), c) for name, closes in series.items() for i, c in enumerate(closes)]
    rng.shuffle(rows)
    found = SS.wilder_rsi(spark.createDataFrame(rows, "name string, date timestamp, close double"), partitions, n).collect()
    for name, closes in series.items():
        mine = sorted((r for r in found if r.name == name), key=lambda r: r.date)
        assert [r.close for r in mine] == closes and _same([r.rsi14 for r in mine], _plain_wilder(closes, n)), name


def test_smoothed_strength_of_second_bars(spark):
    root = data_root("sf0.01")
    found = price_jobs.second_bars_wilder_rsi(spark, root).toPandas().sort_values(["name", "bar_start"])
    bars = spark.read.parquet(f"{root}/second_bars.parquet").toPandas().dropna(subset=["close"]).drop_duplicates(["name", "bar_start"])
    assert len(found) == len(bars) > 1000
    for name, closes in bars.sort_values("bar_start").groupby("name")["close"]:
        mine = [None if math.isnan(v) else v for v in found[found["name"] == name]["rsi14"]]
        assert _same(mine, _plain_wilder(closes.tolist(), 14))


def _cost(x, firsts, penalty):
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(x, firsts[1:]))


@pytest.mark.parametrize("seed", range(8))
def test_stretches_are_the_cheapest_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    x = rng.choice([2.0, 2.1, 4.5], 10) + rng.normal(0, 0.4, 10)
    for penalty in (0.05, 1.0, 20.0):
        every = ([0, *cuts] for k in range(10) for cuts in itertools.combinations(range(1, 10), k))
        found = LS.cheapest_stretches(x, penalty)
        assert math.isclose(_cost(x, found, penalty), min(_cost(x, firsts, penalty) for firsts in every), abs_tol=1e-9)


def test_jumps_and_single_wrong_prices_are_stretches(spark):
    closes = {"J": [10.0] * 10 + [100.0] * 10, "W": [5.0] * 6 + [500.0] + [5.0] * 6, "Z": [0.0, None, float("nan"), float("inf"), -1.0],
              "S": [7.0]}
    raw = raw_bars(spark, [r for name, values in closes.items() for r in series_rows(name, values)])
    found = sorted(LS.price_level_shifts(B.current_bars(raw)).collect())
    day = lambda i: START + dt.timedelta(days=i)
    assert [r[:5] for r in found] == [
        ("J", 1, day(0), day(9), 10), ("J", 2, day(10), day(19), 10), ("S", 1, day(0), day(0), 1),
        ("W", 1, day(0), day(5), 6), ("W", 2, day(6), day(6), 1), ("W", 3, day(7), day(12), 6)]
    assert _same([r.level for r in found], [10, 100, 7, 5, 500, 5])
    assert _same([r.shift for r in found], [None, 10, None, None, 100, 0.01])


def test_rolling_forecast_equals_a_fit_by_hand_at_each_bar(spark):
    """Closes with a gap, a series with collinear features, and one a bar too short."""
    rng = random.Random(3)
    noisy = [round(50 + 5 * math.sin(i / 9) + rng.random(), 2) for i in range(120)]
    noisy[70] = None
    raw = raw_bars(spark, series_rows("N", noisy, open_override={i: 49.0 + i % 7 for i in range(1, 121)})
                   + series_rows("C", [10.0 + i % 5 for i in range(80)]) + series_rows("T", noisy[:49]))
    bars = B.current_bars(raw)
    found = {(r.name, r.date): r for r in rolling.rolling_linear_forecast(bars, 30).collect()}
    assert {name for name, _ in found} == {"N", "C"}
    usable = complete_cases(bars).toPandas().sort_values("date")
    features = rolling.with_label(rolling.enrich(bars)).toPandas().dropna(subset=FEATURE_COLUMNS)
    expected = 0
    for _, bar in features.iterrows():
        before = usable[(usable["name"] == bar["name"]) & (usable["date"] < bar["date"])].tail(30)
        if len(before) < 30:
            continue
        expected += 1
        want = linear.predictions(before[FEATURE_COLUMNS].to_numpy(float), before[LABEL].to_numpy(float),
                                  bar[FEATURE_COLUMNS].to_numpy(float)[None])[0]
        got = found[bar["name"], bar["date"]]
        assert math.isclose(got.pred_lr, want, rel_tol=1e-8) and got.close == bar["close"]
        assert got.actual_next_close == (None if math.isnan(bar[LABEL]) else bar[LABEL])
    assert len(found) == expected


def test_300_complete_bars_have_31_forecasts_that_later_bars_do_not_change(spark):
    closes = [100 + 7 * math.sin(i / 5) + i % 3 for i in range(320)]
    raw = raw_bars(spark, series_rows("L", closes))
    first = B.current_bars(raw.where(F.col("date") < START + dt.timedelta(days=300)))
    early = {r.date: r.pred_lr for r in rolling.rolling_linear_forecast(first).collect()}
    assert sorted(early) == [START + dt.timedelta(days=i) for i in range(269, 300)]
    late = {r.date: r.pred_lr for r in rolling.rolling_linear_forecast(B.current_bars(raw)).collect()}
    assert len(late) == 51 and all(late[day] == value for day, value in early.items())
