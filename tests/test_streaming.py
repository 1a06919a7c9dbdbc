"""Streaming jobs: deliveries in pieces, restarts from the checkpoint, final tables equal batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import START, hole, raw_bars, rising, series_rows, zigzag
from oracle import same_rows
from pricewise.models import scoring as SC
from pricewise.operators import bars as B
from pricewise.operators import indicators as IND
from pricewise.operators import trades as TR
from pricewise.plans.feed_load import FeedLoader
from pricewise.schemas import DAILY_BARS, FEED_FILES, FEED_LINES, TRADE_PRINTS
from pricewise.sources.streams import stream_parquet
from pricewise.streaming import bars as SB
from pricewise.streaming import feed as SF
from pricewise.streaming import trades as ST


def _deliver(df, folder, pieces):
    """Write the rows of ``df`` in stored order as ``pieces`` numbered files, one call per piece."""
    rows = df.collect()
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        part = df.sparkSession.createDataFrame(rows[i * size:(i + 1) * size], df.schema)
        yield lambda part=part, i=i: part.coalesce(1).write.parquet(f"{folder}/piece={i:03d}")


def _bar_rows():
    rows = series_rows("R", rising(70)) + series_rows("Z", zigzag(90)) + series_rows("H", hole(80))
    late = dt.datetime(2024, 3, 1)
    early = dt.datetime(2023, 1, 1)
    fix = [(rows[30][0], 5.0, 5.0, 5.0, 5.0, 1, "R", late), (rows[31][0], 1.0, 1.0, 1.0, 1.0, 1, "R", early),
           rows[40], (None, 1.0, 1.0, 1.0, 1.0, 1, "R", late)]
    return rows + fix


def _stream_bars(spark, landing):
    return stream_parquet(spark, landing, DAILY_BARS, max_files_per_trigger=1)


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_bars_upsert_and_indicators_survive_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    raw = raw_bars(spark, _bar_rows())
    streams = SB.BarStreams(spark, str(tmp_path / "state"), snapshot_every=2)
    for deliver in _deliver(raw, landing, 5):
        deliver()
        streams.run_indicators(_stream_bars(spark, landing))
    want_cur = B.current_bars(raw)
    cols = ["name", "date", "open", "high", "low", "close", "volume", "ingested_at"]
    assert same_rows(_rows(streams.current_bars(), cols), _rows(want_cur, cols)) is None
    want_ind = IND.enrich(want_cur)
    assert same_rows(_rows(streams.indicator_table(), want_ind.columns), _rows(want_ind)) is None
    assert streams.bars._latest_snapshot() is not None
    again = SB.BarStreams(spark, str(tmp_path / "state"), snapshot_every=2)
    again.run_indicators(_stream_bars(spark, landing))
    assert same_rows(_rows(again.indicator_table(), want_ind.columns), _rows(want_ind)) is None


def test_a_corrected_bar_rewrites_only_bars_that_look_back_at_it(spark, tmp_path):
    streams = SB.BarStreams(spark, str(tmp_path / "state"))
    current = B.current_bars(raw_bars(spark, series_rows("Z", zigzag(90))))
    streams.bars.append(current, 0)
    day = START + dt.timedelta(days=40)
    streams._refresh_indicators(current.where(F.col("date") == day), 1)
    written = sorted(r["date"] for r in streams.indicators.rows().collect())
    assert written == [day + dt.timedelta(days=i) for i in range(21)]


def test_forecast_refresh_matches_batch_scorecard(spark, tmp_path):
    landing = str(tmp_path / "landing")
    raw = raw_bars(spark, series_rows("L", rising(100)) + series_rows("Z", zigzag(120)))
    streams = SB.BarStreams(spark, str(tmp_path / "state"))
    for deliver in _deliver(raw, landing, 2):
        deliver()
        streams.run_scorecard(_stream_bars(spark, landing))
    got = streams.scorecard_table()
    want = SC.scorecard(SC.score(SC.prepare(B.current_bars(raw), SC.FORECAST_PRESET), SC.FORECAST_PRESET))
    assert same_rows(_rows(got, ["name", "model", "last_date"]), _rows(want, ["name", "model", "last_date"])) is None
    lin = ["name", "mae", "rmse", "next_prediction"]
    assert same_rows(_rows(got.where("model = 'LinearRegression'"), lin),
                     _rows(want.where("model = 'LinearRegression'"), lin), rel=1e-7, abs_tol=1e-7) is None


def _prints(spark):
    base = dt.datetime(2023, 5, 1, 14, 30)
    rows = []
    for i in range(60):
        t = base + dt.timedelta(hours=(i % 6), days=i // 6)
        rows.append((1000 + i, "ZVIX" if i % 3 else "ABCD", t, t + dt.timedelta(minutes=1),
                     10.0 + i % 7, None if i % 11 == 0 else 100 * (i % 4 + 1), "V1"))
    resent = [rows[5], rows[17], rows[17], rows[42]]
    return spark.createDataFrame(rows + resent, TRADE_PRINTS)


def test_trade_dedup_and_bars(spark, tmp_path):
    prints = _prints(spark)
    landing = str(tmp_path / "landing")
    for deliver in _deliver(prints, landing, 4):
        deliver()
        src = stream_parquet(spark, landing, TRADE_PRINTS, max_files_per_trigger=1)
        dedup = ST.run_trade_dedup(spark, src, str(tmp_path / "dedup"))
        src = stream_parquet(spark, landing, TRADE_PRINTS, max_files_per_trigger=1)
        bars = ST.run_trade_bars(spark, src, str(tmp_path / "bars"), snapshot_every=2)
    assert dedup.count() == 60 and dedup.select("trade_id").distinct().count() == 60
    want = TR.trade_daily_bars(prints)
    assert same_rows(_rows(bars, want.columns), _rows(want)) is None
    done = ST.finished_bars(spark, str(tmp_path / "bars"))
    last_day = max(r["date"] for r in want.collect())
    assert done.count() > 0 and all((last_day - r["date"]).days >= 7 for r in done.collect())
    assert same_rows(_rows(done, want.columns), _rows(want.join(done.select("name", "date"), ["name", "date"],
                                                                "left_semi"))) is None


def test_feed_ingest_matches_incremental_load(spark, tmp_path):
    stamp = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(1, "x.csv", stamp, 1), (2, "y.csv", stamp + dt.timedelta(hours=1), 1),
                                   (3, "x.csv", stamp + dt.timedelta(hours=2), 1)], FEED_FILES)
    lines = spark.createDataFrame(
        [(f, n, t) for f in (1, 2, 3) for n, t in
         [(1, "date,open,high,low,close,volume,Name"), (2, f"2023-01-02,1,2,1,1.5,10,T{f}")]], FEED_LINES)
    landing = str(tmp_path / "landing")
    for deliver in _deliver(files, landing, 3):
        deliver()
        got = SF.run_feed_ingest(spark, stream_parquet(spark, landing, FEED_FILES, 1), lines, str(tmp_path / "s"))
    want = FeedLoader(spark, str(tmp_path / "batch")).run(files, lines)
    assert sorted(_rows(got)) == sorted(_rows(want))
    assert sorted(r["file_id"] for r in got.collect()) == [1, 2]


@pytest.mark.parametrize("snapshot_every", [1, 20])
def test_feed_ingest_waits_for_lines_of_the_first_delivery(spark, tmp_path, snapshot_every):
    stamp = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(i, name, stamp + dt.timedelta(hours=i), 1)
                                   for i, name in [(1, "x.csv"), (2, "y.csv"), (3, "x.csv")]], FEED_FILES)
    lines = spark.createDataFrame(
        [(f, n, t) for f in (1, 2, 3) for n, t in
         [(1, "date,open,high,low,close,volume,Name"), (2, f"2023-01-02,1,2,1,1.5,10,T{f}")]], FEED_LINES)
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "s"), []

    def run(arrived: str) -> None:
        got = SF.run_feed_ingest(spark, stream_parquet(spark, landing, FEED_FILES, 1), lines.where(arrived), state,
                                 snapshot_every)
        seen.append(sorted(r["file_id"] for r in got.collect()))

    deliver = list(_deliver(files, landing, 3))
    deliver[0]()
    run("file_id > 3")      # the record of x.csv comes before its lines
    deliver[1]()
    run("file_id = 2")
    deliver[2]()
    run("file_id >= 2")     # a later delivery of x.csv is complete before the first one
    run("file_id >= 1")
    run("file_id >= 1")
    assert seen == [[], [2], [2], [1, 2], [1, 2]]


def test_commit_log_snapshot_then_later_batches(spark, tmp_path):
    from pricewise.streaming.commit_log import CommitLog
    schema = spark.createDataFrame([], "k string, v long").schema
    log = CommitLog(spark, str(tmp_path / "log"), schema)
    log.append(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    log.append(spark.createDataFrame([("a", 3)], schema), 1)
    log.snapshot(log.latest(["k"]), 1, ["k"])
    log.append(spark.createDataFrame([("b", 9)], schema), 2)
    assert sorted(tuple(r) for r in log.rows().collect()) == [("a", 3, 1), ("b", 2, 1), ("b", 9, 2)]
    assert {r["k"]: r["v"] for r in log.latest(["k"]).collect()} == {"a": 3, "b": 9}


def test_commit_log_skips_replayed_batches(spark, tmp_path):
    from pricewise.streaming.commit_log import CommitLog
    schema = "k string, v long"
    log = CommitLog(spark, str(tmp_path / "log"), spark.createDataFrame([], schema).schema)
    df = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    assert log.append(df, 0) is True
    assert log.append(df, 0) is False
    log.append(spark.createDataFrame([("a", 5)], schema), 1)
    latest = {r["k"]: r["v"] for r in log.latest(["k"]).collect()}
    assert latest == {"a": 5, "b": 2}
    assert log.rows().where(F.col("batch_id") == 0).count() == 2
