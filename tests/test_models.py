"""Per-series models: thresholds, split, linear least squares, forest, metrics, forecasts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import raw_bars, rising, series_rows
from pricewise.models import forest as RF
from pricewise.models import linear
from pricewise.models import scoring as SC
from pricewise.operators import bars as B
from pricewise.operators import dataset as DS


def bars_of(spark, rows, partitions=None):
    return B.current_bars(raw_bars(spark, rows), partitions=partitions)


def test_threshold_series(spark):
    rows = [r for n in (69, 70, 79, 80) for r in series_rows(f"T{n}", rising(n))]
    hist = {r["name"]: r for r in DS.min_history(bars_of(spark, rows)).collect()}
    assert [hist[f"T{n}"]["usable_rows"] for n in (69, 70, 79, 80)] == [49, 50, 59, 60]
    assert [hist[f"T{n}"]["for_evaluation"] for n in (69, 70, 79, 80)] == [False, True, True, True]
    assert [hist[f"T{n}"]["for_forecast"] for n in (69, 70, 79, 80)] == [False, False, False, True]
    split = DS.time_split(bars_of(spark, rows)).groupBy("name").agg(
        F.sum((F.col("role") == "train").cast("int")).alias("train"), F.count("*").alias("n")).collect()
    got = {r["name"]: (r["train"], r["n"]) for r in split}
    assert got == {"T70": (40, 50), "T79": (47, 59), "T80": (48, 60)}


def test_linear_series_forecast_and_rank(spark):
    rows = SC.prepare(bars_of(spark, series_rows("L", rising(100))), SC.FORECAST_PRESET)
    fit = SC.linear_fit(rows).collect()[0]
    assert fit["train_rows"] == 64 and fit["rank"] < 7
    scored = SC.score(rows, SC.FORECAST_PRESET, use_forest=False)
    origin = scored.where("origin").collect()[0]
    assert origin["pred_lr"] == pytest.approx(101.0, abs=1e-6)
    for r in scored.where("role = 'test'").collect():
        assert r["pred_lr"] == pytest.approx(r["target_next_close"], abs=1e-6)


def test_stale_tail_moves_the_origin(spark):
    rows = series_rows("L", rising(100), open_override={100: None})
    prepared = SC.prepare(bars_of(spark, rows), SC.FORECAST_PRESET)
    fc = SC.forecasts(SC.score(prepared, SC.FORECAST_PRESET, use_forest=False), "pred_lr", "next").collect()[0]
    assert fc["last_date"] == rows[98][0] and fc["next"] == pytest.approx(100.0, abs=1e-6)


def _random_walk(rng, n, collinear=False):
    close = 50 + np.cumsum(rng.normal(0, 1, n))
    open_ = close + rng.normal(0, 0.3, n)
    high = np.maximum(open_, close) + np.abs(rng.normal(0, 0.2, n))
    low = np.minimum(open_, close) - np.abs(rng.normal(0, 0.2, n))
    if collinear:
        low = open_ + close - high
    vol = rng.integers(5_000_000, 20_000_000, n).astype(float)
    return np.column_stack([open_, high, low, close, vol])


@pytest.mark.parametrize("collinear", [False, True])
def test_solver_matches_min_norm_lstsq(collinear):
    rng = np.random.default_rng(3)
    for _ in range(10):
        x = np.column_stack([_random_walk(rng, 120, collinear), rng.normal(size=(120, 2))])
        y = x[:, 3] + rng.normal(0, 0.5, 120)
        xc, yc = x - x.mean(0), y - y.mean()
        want = np.linalg.lstsq(xc, yc, rcond=None)[0]
        cov = xc.T @ xc / len(x)
        cxy = xc.T @ yc / len(x)
        got, rank, const = linear.solve_one(cov, cxy)
        assert np.allclose(xc @ got, xc @ want, rtol=1e-7, atol=1e-7 * np.abs(yc).max())
        assert np.allclose(got, want, rtol=1e-5, atol=1e-8 * np.abs(want).max())
        assert rank == (6 if collinear else 7) and const == 0


def test_solver_constant_feature_left_out():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(50, 3))
    x[:, 1] = 5.0
    y = x[:, 0] * 2 + x[:, 2]
    xc, yc = x - x.mean(0), y - y.mean()
    w, rank, const = linear.solve_one(xc.T @ xc / 50, xc.T @ yc / 50)
    assert const == 1 and rank == 2 and w[1] == 0.0
    assert np.allclose(w, [2.0, 0.0, 1.0])


def test_spark_fit_equals_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(4):
        data = _random_walk(rng, 130, collinear=(k == 0))
        for i, (o, h, lo, c, v) in enumerate(data):
            rows.append((dt.date(2022, 1, 3) + dt.timedelta(days=i), float(o), float(h), float(lo), float(c), int(v),
                         f"S{k}", dt.datetime(2024, 1, 1)))
    prepared = SC.prepare(bars_of(spark, rows, partitions=3), SC.EVALUATION_PRESET)
    train = prepared.where("role = 'train'").toPandas()
    fits = {r["name"]: r for r in SC.linear_fit(prepared).collect()}
    for name, g in train.groupby("name"):
        x = g[["open", "high", "low", "close", "volume", "sma20", "rsi14"]].to_numpy(float)
        y = g["target_next_close"].to_numpy(float)
        xc = x - x.mean(0)
        want = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
        got = np.array(fits[name]["coefficients"])
        assert np.allclose(xc @ got, xc @ want, atol=1e-6)


def test_error_metrics_example(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2022, 1, d), "test", False, 10.0 + e, 10.0) for d, e in zip(range(3, 7), [3, -4, 0, 0])],
        "name string, date date, role string, origin boolean, target_next_close double, pred_lr double")
    m = SC.error_metrics(df, "pred_lr", "lr").collect()[0]
    assert (m["test_rows"], m["lr_mae"], m["lr_rmse"]) == (4, 1.75, 2.5)
    assert m["lr_sqrt_rmse"] == pytest.approx(1.581139, abs=1e-6)


def test_forest_bounds_and_determinism(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(5):
        data = _random_walk(rng, 110)
        for i, (o, h, lo, c, v) in enumerate(data):
            rows.append((dt.date(2022, 1, 3) + dt.timedelta(days=i), float(o), float(h), float(lo), float(c), int(v),
                         f"F{k}", dt.datetime(2024, 1, 1)))
    preset = SC.Preset(min_rows=50, n_trees=20)
    runs = []
    for parts in (1, 4):
        prepared = SC.prepare(bars_of(spark, rows, partitions=parts), preset)
        runs.append(sorted(tuple(r) for r in SC.score(prepared, preset, use_linear=False).collect()))
    assert runs[0] == runs[1]
    prepared = SC.prepare(bars_of(spark, rows, partitions=2), preset)
    bounds = {r["name"]: (r["lo"], r["hi"]) for r in prepared.where("role = 'train'").groupBy("name").agg(
        F.min("target_next_close").alias("lo"), F.max("target_next_close").alias("hi")).collect()}
    scored = SC.score(prepared, preset)
    for r in scored.collect():
        lo, hi = bounds[r["name"]]
        assert lo - 1e-9 <= r["pred_rf"] <= hi + 1e-9
    card = SC.scorecard(scored).collect()
    assert len(card) == 10 and all(r["rmse"] >= r["mae"] for r in card)


def test_forest_on_linear_series_stays_below_largest_label(spark):
    rows = SC.prepare(bars_of(spark, series_rows("L", rising(100))), SC.FORECAST_PRESET)
    fc = SC.forecasts(SC.score(rows, SC.FORECAST_PRESET, use_linear=False), "pred_rf", "next").collect()[0]
    assert fc["next"] <= 84.0


def _best_split_score(x, y, w):
    best = -np.inf
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        xs, ws, ys = x[order, f], w[order], y[order]
        cw, cy = np.cumsum(ws), np.cumsum(ws * ys)
        for j in range(len(xs) - 1):
            if xs[j + 1] > xs[j] + RF.FEATURE_GAP:
                best = max(best, cy[j] ** 2 / cw[j] + (cy[-1] - cy[j]) ** 2 / (cw[-1] - cw[j]))
    return best


def test_every_split_is_the_best_split():
    rng = np.random.default_rng(8)
    for trial in range(4):
        n = 50
        x = np.round(rng.normal(size=(n, 3)), 1)
        y = np.round(x[:, 0] + rng.normal(size=n), 1)
        forest = RF.fit_forest(x, y, 1, RF.series_rng(7, f"t{trial}"))
        counts = np.bincount(RF.series_rng(7, f"t{trial}").integers(0, n, size=(1, n)).ravel(), minlength=n)
        stack = [(0, np.flatnonzero(counts > 0))]
        while stack:
            nd, idx = stack.pop()
            f = forest.feature[nd]
            if f < 0:
                assert len(set(y[idx])) == 1 or _best_split_score(x[idx], y[idx], counts[idx]) == -np.inf
                continue
            go = x[idx, f] <= forest.threshold[nd]
            w = counts[idx].astype(float)
            got = (w[go] * y[idx][go]).sum() ** 2 / w[go].sum() + (w[~go] * y[idx][~go]).sum() ** 2 / w[~go].sum()
            best = _best_split_score(x[idx], y[idx], w)
            assert got >= best - 1e-9 * abs(best)
            stack += [(forest.left[nd], idx[go]), (forest.right[nd], idx[~go])]


def test_no_qualifying_series_gives_empty_typed_results(spark):
    rows = series_rows("S", rising(30))
    ev = SC.evaluation(bars_of(spark, rows))
    assert ev.count() == 0
    assert ev.columns == ["name", "rows_used", "lr_mae", "lr_rmse", "lr_sqrt_rmse", "rf_mae", "rf_rmse",
                          "rf_sqrt_rmse", "variant"]


def test_solver_property_against_lstsq():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=40, deadline=None)
    @given(seed=st.integers(0, 10_000), rank=st.integers(1, 7), n=st.integers(20, 80))
    def check(seed, rank, n):
        rng = np.random.default_rng(seed)
        base = rng.normal(size=(n, rank))
        mix = rng.normal(size=(rank, 7)) * rng.choice([1.0, 1e3, 1e-2], size=7)
        x = base @ mix + rng.normal(size=7) * 10
        y = base @ rng.normal(size=rank) + rng.normal(scale=0.1, size=n)
        xc, yc = x - x.mean(0), y - y.mean()
        want = np.linalg.lstsq(xc, yc, rcond=None)[0]
        got, got_rank, _ = linear.solve_one(xc.T @ xc / n, xc.T @ yc / n)
        assert got_rank == np.linalg.matrix_rank(xc)
        assert np.allclose(xc @ got, xc @ want, rtol=1e-6, atol=1e-6 * max(1.0, np.abs(yc).max()))
        assert np.linalg.norm(got) <= np.linalg.norm(want) * (1 + 1e-6) + 1e-9

    check()
