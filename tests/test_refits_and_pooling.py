"""Monthly refits, pooled models, shared variant fits and requested series only."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import raw_bars, rising, series_rows
from oracle import data_root, same_rows
from pricewise.models import forest, large_forest, linear, pooled
from pricewise.models import scoring as SC
from pricewise.models import walk_forward
from pricewise.operators import bars as B
from pricewise.operators.indicators import FEATURE_COLUMNS
from pricewise.plans import model_jobs, price_jobs


def _walk(name, bars, seed):
    """A made-up random walk."""
    rng = np.random.default_rng(seed)
    close = np.round(50 + np.cumsum(rng.normal(size=bars)), 2).tolist()
    return [(dt.date(2022, 1, 3) + dt.timedelta(days=i), c - float(rng.random()), c + 1 + float(rng.random()),
             c - 1 - float(rng.random()), c, int(rng.integers(1, 900)), name, dt.datetime(2024, 1, 1))
            for i, c in enumerate(close)]


def test_monthly_refits_match_fits_by_hand(spark):
    rows = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 220, 1))), SC.FORECAST_PRESET).cache()
    got = walk_forward.errors(walk_forward.score(rows, SC.Preset(min_rows=60, n_trees=5))).collect()[0]
    data = rows.where("role is not null").toPandas().sort_values("date").reset_index(drop=True)
    x, y = data[FEATURE_COLUMNS].to_numpy(float), data[SC.LABEL].to_numpy(float)
    tested = data.index[data["role"] == "test"]
    months = [(d.year, d.month) for d in data["date"]]
    errors = []
    for i in tested:
        known = min(j for j in tested if months[j] == months[i])
        mean, label = x[:known].mean(0), y[:known].mean()
        weights = np.linalg.lstsq(x[:known] - mean, y[:known] - label, rcond=None)[0]
        errors.append(y[i] - label - (x[i] - mean) @ weights)
    assert got["test_rows"] == len(tested) and got["refits"] == len({months[i] for i in tested})
    assert got["lr_mae"] == pytest.approx(np.abs(errors).mean(), rel=1e-6)
    assert got["naive_mae"] == pytest.approx((data["close"] - data[SC.LABEL])[tested].abs().mean())


def test_forests_of_all_months_grow_together(monkeypatch):
    """A made-up series: each month's forest is the one fitted alone on the rows before the month."""
    rng = np.random.default_rng(4)
    x = np.round(np.cumsum(rng.normal(size=(300, 4)), axis=0), 1)
    y = np.round(x[:, 0] + rng.normal(size=300), 1)
    known, asked = [200, 220, 245, 270], [x[200:220], x[220:245], x[245:270], x[270:]]
    alone = [forest.forest_predictions(x[:n], y[:n], q, 10, forest.series_rng(42, "A")) for n, q in zip(known, asked)]
    grow, calls = forest.grow, []
    monkeypatch.setattr(forest, "grow", lambda *args: calls.append(1) or grow(*args))
    found = forest.refit_predictions(x, y, known, asked, 10, lambda: forest.series_rng(42, "A"))
    assert len(calls) == 1 and np.concatenate(found) == pytest.approx(np.concatenate(alone), rel=1e-12)


def test_small_samples_need_one_running_sum(monkeypatch):
    """A made-up series: draws and labels are summed together where they fit one number, with the same forest."""
    rng = np.random.default_rng(5)
    x = np.round(np.cumsum(rng.normal(size=(60, 3)), axis=0), 1)
    y = np.round(x[:, 0] + rng.normal(size=60), 1)
    cumsum, grid, sums, found = np.cumsum, forest._on_grid(y[:48], 48), [], []
    monkeypatch.setattr(forest, "_on_grid", lambda *_: grid)
    monkeypatch.setattr(np, "cumsum", lambda *args, **more: sums.append("out" in more) or cumsum(*args, **more))
    for bits in (40, 60):
        monkeypatch.setattr(forest, "LABEL_BITS", bits)
        sums.clear()
        found.append((forest.forest_predictions(x[:48], y[:48], x[48:], 10, forest.series_rng(42, "A")), sum(sums)))
    (together, one), (apart, two) = found
    assert together.tolist() == apart.tolist() and two == 2 * one > 0


def test_linear_fit_in_memory_equals_fit_from_moments(spark):
    rows = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 120, 2) + series_rows("L", rising(100)))),
                      SC.FORECAST_PRESET)
    alone = {(r.name, r.date): r.pred_lr for r in SC.score(rows, SC.FORECAST_PRESET, use_forest=False).collect()}
    both = {(r.name, r.date): r.pred_lr for r in SC.score(rows, SC.Preset(60, 2)).collect()}
    assert alone.keys() == both.keys()
    assert all(both[k] == pytest.approx(alone[k], abs=1e-6) for k in alone)


def test_constant_feature_gets_no_weight():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=60), np.full(60, 0.1)])
    asked = np.array([[1.0, 0.1], [1.0, 99.0]])
    assert linear.predictions(x, 2 * x[:, 0] + 1, asked) == pytest.approx([3.0, 3.0])


def test_pooled_models_cover_short_series(spark, tmp_path):
    rows = _walk("A", 120, 3) + _walk("B", 120, 4) + _walk("SHORT", 30, 5) + _walk("NONE", 10, 6)
    raw_bars(spark, rows).write.parquet(str(tmp_path / "a" / "daily_bars.parquet"))
    raw_bars(spark, rows[::-1] + rows[:50]).write.parquet(str(tmp_path / "b" / "daily_bars.parquet"))
    first, again = ({r.name: r for r in model_jobs.pooled_series_forecast(spark, str(tmp_path / d)).collect()}
                    for d in ("a", "b"))
    assert set(first) == {"A", "B", "SHORT"}
    assert first["SHORT"].lr_mae is None and first["SHORT"].rf_mae is None and first["SHORT"].usable_rows == 10
    closes = [r[4] for r in rows]
    assert all(min(closes) <= r.next_close_rf <= max(closes) for r in first.values())
    for name, row in first.items():
        assert tuple(again[name])[3:5] == pytest.approx(tuple(row)[3:5])


def test_few_unusual_rows_keep_their_own_leaf_among_many(spark):
    """12 training rows of one series, told apart by two features together, beside 400,000 others."""
    odd, kind = F.col("id") < 13, F.col("id") % 2
    price = F.when(odd, 0).otherwise(kind).cast("double")
    rows = spark.range(400_000).select(
        F.when(odd, "ODD").otherwise("OTHER").alias("name"), F.lit(dt.date(2022, 1, 3)).alias("date"),
        F.when(F.col("id") != 12, "train").alias("role"), (F.col("id") == 12).alias("origin"),
        F.lit(60).cast("bigint").alias("usable_rows"), F.when(odd, 1000.0).otherwise(10 + 10 * kind).alias(SC.LABEL),
        *[F.when(odd, 1.0).otherwise(price).alias(c) if c == "volume" else price.alias(c) for c in FEATURE_COLUMNS])
    found = {r.name: r.next_close_rf for r in pooled.forecasts(rows, SC.Preset(60, 3)).collect()}
    assert found["ODD"] == pytest.approx(1000)


def test_forest_does_not_depend_on_how_many_trees_a_task_fits(spark):
    rows = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 120, 7))), SC.FORECAST_PRESET).cache()
    some, others, reordered = (
        {r.date: r.pred_rf for r in large_forest.distributed_forest(df, "name", 7, 42, trees=n).collect()}
        for n, df in ((1, rows), (5, rows), (7, rows.orderBy(F.desc("date")))))
    assert some and others == pytest.approx(some) and reordered == pytest.approx(some)


def test_regions_bound_the_rows_of_a_task_and_keep_the_forest_good(spark):
    rows = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 900, 8) + _walk("B", 400, 9))), SC.FORECAST_PRESET).cache()
    train = rows.where("role = 'train'").withColumns({"model": F.col("name"), "is_train": F.lit(True)})
    sizes = large_forest.with_regions(train, 100).groupBy("model", "region").count().collect()
    assert sum(r["count"] for r in sizes) == train.count() and max(r["count"] for r in sizes) <= 100
    error = F.avg(F.abs(F.col("pred_rf") - F.col(SC.LABEL)))
    whole, divided = ({r.name: r.e for r in large_forest.distributed_forest(rows, "name", 10, 42, region_rows=n)
                       .where("role = 'test'").groupBy("name").agg(error.alias("e")).collect()} for n in (10_000, 100))
    assert set(whole) == {"A", "B"} and all(divided[name] < 1.3 * whole[name] + 0.2 for name in whole)


def test_regions_are_the_same_whether_one_task_or_many_find_them(spark):
    rows = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 900, 8) + _walk("B", 400, 9))), SC.FORECAST_PRESET)
    rows = rows.where("role is not null").withColumns({"model": F.col("name"), "is_train": F.col("role") == "train"}).cache()
    inside, between, apart = ({(r.name, r.date): r.region for r in large_forest.with_regions(rows, 50, n).collect()}
                              for n in (10_000, 200, 50))
    assert len(set(inside.values())) > 8 and inside == between == apart


def test_second_bars_forest_covers_every_series(spark, tmp_path):
    schema = "bar_start timestamp, open double, high double, low double, close double, volume bigint, name string"
    start = dt.datetime(2022, 1, 3, 15)
    rows = [(start + dt.timedelta(seconds=i), *bar[1:6], name) for name, seed in (("A", 1), ("B", 2))
            for i, bar in enumerate(_walk(name, 150, seed))]
    spark.createDataFrame(rows + rows[:40], schema).write.parquet(str(tmp_path / "second_bars.parquet"))
    found = {r.name: r for r in model_jobs.second_bars_forest(spark, str(tmp_path)).collect()}
    assert set(found) == {"A", "B"}
    assert all(r.train_rows == 104 and r.test_rows == 26 and 0 < r.rf_mae < 10 for r in found.values())


def test_both_variants_have_the_same_usable_rows(spark):
    strict, zero_fill = (price_jobs.complete_cases(spark, data_root("odd"), v).collect() for v in ("strict", "zero_fill"))
    assert same_rows([tuple(r) for r in strict], [tuple(r) for r in zero_fill]) is None


def test_requested_series_only(spark):
    root = data_root("sf0.01")
    names = price_jobs.requested_names(spark.read.parquet(f"{root}/forecast_requests.parquet"))
    want = price_jobs.indicator_enrichment(spark, root).join(names, "name", "left_semi")
    got = price_jobs.series_subset_indicators_for_requests(spark, root)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert got.where(F.col("name").isNull()).count() == 0


def test_forests_of_regions_spread_over_more_tasks_as_rows_grow(spark, monkeypatch, capsys):
    df = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 120, 7))), SC.FORECAST_PRESET).cache()

    def tasks() -> int:
        large_forest.distributed_forest(df, "name", 20, 42).explain()
        return int(re.search(r"first#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1])

    few = tasks()
    assert few >= 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(large_forest, "TASK_ROWS", 2)
    assert tasks() > few


def test_rows_of_a_pooled_forest_stay_spread_over_tasks(spark, monkeypatch):
    """Small rows used to meet in a few tasks, which then found the regions alone."""
    df = SC.prepare(B.current_bars(raw_bars(spark, _walk("A", 120, 7))), SC.FORECAST_PRESET).cache()
    with_regions, parts = large_forest.with_regions, []
    monkeypatch.setattr(large_forest, "with_regions",
                        lambda data, most: parts.append(data.rdd.getNumPartitions()) or with_regions(data, most))
    large_forest.distributed_forest(df, "name", 2, 42)
    assert parts[0] >= 3 * spark.sparkContext.defaultParallelism
