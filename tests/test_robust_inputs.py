"""Repeated deliveries, odd CSV lines, padded names and late lines leave results right."""

import datetime

import numpy as np
import pytest

from pricewise.models import forest as forest_module
from pricewise.plans import model_jobs
from pricewise.plans.feed_load import FeedLoader
from pricewise.session import work_dir

BAR = "date date, open double, high double, low double, close double, volume bigint, name string, ingested_at timestamp"


def _series(name, bars=100, seed=3):
    """A made-up random walk."""
    rng = np.random.default_rng(seed)
    close = np.round(50 + np.cumsum(rng.normal(size=bars)), 2)
    first = datetime.date(2021, 1, 4)
    return [(first + datetime.timedelta(days=i), c - 0.5, c + 1, c - 1, c, int(rng.integers(1, 900)), name,
             datetime.datetime(2023, 1, 1)) for i, c in enumerate(close.tolist())]


def _write(spark, tmp_path, rows, times=1):
    root = str(tmp_path / f"feed{times}")
    frame = spark.createDataFrame(rows, BAR)
    frame.crossJoin(spark.range(times)).drop("id").write.parquet(f"{root}/daily_bars.parquet")
    return root


def test_repeated_deliveries_do_not_change_the_forest(spark, tmp_path):
    rows = _series("ABCD")
    once, often = (model_jobs.forest_forecast(spark, _write(spark, tmp_path, rows, n)).collect() for n in (1, 501))
    assert once == often and len(once) == 1


def test_forest_in_blocks_predicts_alike(monkeypatch):
    """Equally good splits may be taken in another order, so predictions agree closely, not exactly."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = x[:, 0] * 3 + rng.normal(size=300) * 0.1
    whole = forest_module.forest_predictions(x, y, x, 40, np.random.default_rng(5))
    monkeypatch.setattr(forest_module, "BLOCK_ENTRIES", 2000)
    parts = forest_module.forest_predictions(x, y, x, 40, np.random.default_rng(5))
    assert np.abs(whole - parts).mean() < 0.02 * y.std() and np.abs(parts - y).mean() < 0.1


def test_forest_grows_only_branches_that_are_asked_for():
    """A made-up series whose latest rows lie in one corner of the features."""
    rng = np.random.default_rng(1)
    x = np.cumsum(rng.normal(size=(500, 4)), axis=0)
    y = x[:, 0] + rng.normal(size=500)
    whole = forest_module.fit_forest(x[:450], y[:450], 20, np.random.default_rng(5))
    asked = forest_module.fit_forest(x[:450], y[:450], 20, np.random.default_rng(5), asked=x[450:])
    assert (whole.predict(x[450:]) == asked.predict(x[450:])).all()
    assert len(asked.value) < len(whole.value) / 2


def test_splits_do_not_depend_on_the_trees_grown_together(monkeypatch):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(300, 3)), 1)
    y = np.round(x[:, 0] + rng.normal(size=300), 1)
    whole = forest_module.forest_predictions(x, y, x, 40, np.random.default_rng(5))
    monkeypatch.setattr(forest_module, "BLOCK_ENTRIES", 900)
    parts = forest_module.forest_predictions(x, y, x, 40, np.random.default_rng(5))
    assert whole == pytest.approx(parts, rel=1e-12, abs=1e-12)


def test_padded_names_stay_apart_in_variant_comparison(spark, tmp_path):
    root = _write(spark, tmp_path, _series("ABCD") + _series("ABCD ", seed=4))
    details = model_jobs.variant_comparison(spark, root, str(tmp_path / "out"))
    assert sorted((r.name, r.variant) for r in details.collect()) == [
        (name, variant) for name in ("ABCD", "ABCD ") for variant in ("strict", "zero_fill")]
    summary = model_jobs.summarize_variants(details).collect()
    rows = details.where("variant = 'strict'").collect()
    assert {r.variant: r.series_count for r in summary} == {"strict": 2, "zero_fill": 2}
    assert next(r for r in summary if r.variant == "strict").lr_mae == pytest.approx(np.mean([r.lr_mae for r in rows]))


def test_a_file_waits_for_its_lines(spark, tmp_path):
    files = spark.createDataFrame([(1, "a.csv", datetime.datetime(2023, 1, 1), 1)],
                                  "file_id bigint, file_name string, received_at timestamp, declared_rows bigint")
    schema = "file_id bigint, line_no int, text string"
    table = FeedLoader(spark, str(tmp_path / "state"))
    assert table.run(files, spark.createDataFrame([], schema)).count() == 0
    lines = spark.createDataFrame([(1, 1, "date,close,name"), (1, 2, "2021-01-04,1.5,ABCD")], schema)
    assert [r.name for r in table.run(files, lines).collect()] == ["ABCD"]


def test_state_folder_is_the_same_in_every_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark, "state") == f"{configured}/pricewise/state"
