"""Indicators on small series whose values are known in closed form."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fixtures import hole, raw_bars, rising, series_rows, zigzag
from pricewise.operators import bars as B
from pricewise.operators import dataset as DS
from pricewise.operators import indicators as IND


def enriched(spark, rows, variant="strict"):
    out = IND.enrich(B.current_bars(raw_bars(spark, rows)), variant).orderBy("name", "date").collect()
    by = {}
    for r in out:
        by.setdefault(r["name"], []).append(r)
    return by


def test_rising_series(spark):
    s = enriched(spark, series_rows("R", rising()))["R"]
    assert all(r["sma20"] is None for r in s[:19])
    assert s[19]["sma20"] == pytest.approx(10.5) and s[24]["sma20"] == pytest.approx(15.5)
    assert s[13]["rsi14"] is None and s[14]["rsi14"] == pytest.approx(100.0)
    z = enriched(spark, series_rows("R", rising()), "zero_fill")["R"]
    assert z[12]["rsi14"] is None and z[13]["rsi14"] == pytest.approx(100.0)


def test_falling_and_flat(spark):
    rows = series_rows("F", list(reversed(rising()))) + series_rows("C", [10.0] * 25)
    got = enriched(spark, rows)
    assert got["F"][19]["sma20"] == pytest.approx(15.5)
    assert all(r["rsi14"] == pytest.approx(0.0) for r in got["F"][14:])
    assert all(r["sma20"] == pytest.approx(10.0) for r in got["C"][19:])
    assert all(r["rsi14"] is None for r in got["C"])


def test_zigzag_variants_differ_on_row_14(spark):
    s = enriched(spark, series_rows("Z", zigzag()))["Z"]
    z = enriched(spark, series_rows("Z", zigzag()), "zero_fill")["Z"]
    assert s[13]["rsi14"] is None and s[14]["rsi14"] == pytest.approx(200.0 / 3.0)
    assert z[13]["rsi14"] == pytest.approx(70.0)
    assert s[19]["sma20"] == pytest.approx(105.5)


@pytest.mark.parametrize("missing", [None, float("nan")], ids=["null", "nan"])
def test_hole_gaps(spark, missing):
    s = enriched(spark, series_rows("H", hole(missing=missing)))["H"]
    sma_null = [i + 1 for i, r in enumerate(s) if r["sma20"] is None]
    assert sma_null == list(range(1, 20)) + list(range(30, 50))
    rsi_null = [i + 1 for i, r in enumerate(s) if r["rsi14"] is None]
    assert rsi_null == list(range(1, 15)) + list(range(30, 45))
    z = enriched(spark, series_rows("H", hole(missing=missing)), "zero_fill")["H"]
    assert [i + 1 for i, r in enumerate(z) if r["rsi14"] is None] == list(range(1, 14))
    usable = DS.complete_cases(B.current_bars(raw_bars(spark, series_rows("H", hole(missing=missing)))))
    days = sorted(r["date"] for r in usable.collect())
    all_days = [r[0] for r in series_rows("H", hole())]
    assert [all_days.index(d) + 1 for d in days] == list(range(20, 29)) + list(range(50, 60))


def test_calendar_gaps_do_not_matter(spark):
    plain = enriched(spark, series_rows("R", rising()))["R"]
    gapped = enriched(spark, series_rows("R", rising(), gap_every=5))["R"]
    assert [(r["sma20"], r["rsi14"]) for r in plain] == [(r["sma20"], r["rsi14"]) for r in gapped]


def test_mixed_series_are_independent_and_order_free(spark):
    parts = {"R": series_rows("R", rising()), "Z": series_rows("Z", zigzag()), "H": series_rows("H", hole())}
    alone = {k: [(r["sma20"], r["rsi14"]) for r in enriched(spark, v)[k]] for k, v in parts.items()}
    rows = [r for v in parts.values() for r in v]
    random.Random(5).shuffle(rows)
    together = enriched(spark, rows)
    for k in parts:
        assert [(r["sma20"], r["rsi14"]) for r in together[k]] == alone[k]


def test_later_rows_never_change_earlier_values(spark):
    short = enriched(spark, series_rows("H", hole()[:40]))["H"]
    full = enriched(spark, series_rows("H", hole()))["H"]
    assert [(r["sma20"], r["rsi14"]) for r in short] == [(r["sma20"], r["rsi14"]) for r in full[:40]]


def test_rsi_in_range_and_flat_window_null(spark, ):
    rows = series_rows("W", [100 + 10 * math.sin(i / 3.0) for i in range(200)])
    vals = [r["rsi14"] for r in enriched(spark, rows)["W"] if r["rsi14"] is not None]
    assert vals and all(0.0 <= v <= 100.0 for v in vals)


def test_duplicates_and_corrections_merge_to_latest(spark):
    import datetime as dt
    rows = series_rows("A", rising(3))
    day = rows[1][0]
    late = dt.datetime(2024, 2, 1)
    rows += [rows[1], (day, 9.0, 9.0, 9.0, 9.0, 5, "A", late), (day, 7.0, 7.0, 7.0, 7.0, 5, "A", dt.datetime(2023, 1, 1))]
    rows += [(day, 1.0, 1.0, 1.0, 1.0, 1, "a", late), (None, 1.0, 1.0, 1.0, 1.0, 1, "A", late),
             (day, 1.0, 1.0, 1.0, 1.0, 1, None, late)]
    cur = B.current_bars(raw_bars(spark, rows)).orderBy("name", "date").collect()
    assert [(r["name"], r["close"]) for r in cur] == [("A", 1.0), ("A", 9.0), ("A", 3.0), ("a", 1.0)]
    fixes = B.bar_corrections(raw_bars(spark, rows)).collect()
    assert len(fixes) == 1 and fixes[0]["versions"] == 3
    assert fixes[0]["first_close"] == 7.0 and fixes[0]["current_close"] == 9.0


def test_weekly_bars_keep_null_open_and_close(spark):
    import datetime as dt
    rows = series_rows("W", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0])
    rows[0] = (rows[0][0], None) + rows[0][2:]
    wk = B.weekly_bars(B.current_bars(raw_bars(spark, rows))).orderBy("date").collect()
    assert wk[0]["date"] == dt.date(2022, 1, 3) and wk[0]["open"] is None
    assert wk[0]["close"] == 7.0 and wk[0]["high"] == 7.0 and wk[0]["volume"] == 7000
    assert wk[1]["date"] == dt.date(2022, 1, 10) and wk[1]["open"] == 8.0


def test_series_list_orders_by_bytes(spark):
    rows = [r for n in ["b", "ABCD ", "ABCD", "B", "a"] for r in series_rows(n, [1.0])]
    got = [(r["name"], r["position"]) for r in B.series_list(raw_bars(spark, rows), 3).orderBy("position").collect()]
    assert got == [("ABCD", 1), ("ABCD ", 2), ("B", 3), ("a", 4), ("b", 5)]


def test_subset_matches_full_enrichment(spark):
    rows = series_rows("R", rising(40)) + series_rows("Z", zigzag(40)) + series_rows("R ", rising(40))
    raw = raw_bars(spark, rows)
    full = IND.enrich(B.current_bars(raw)).where(F.col("name") == "R").orderBy("date").collect()
    sub = IND.enrich(B.current_bars(IND.subset(raw, ["R", "nope"]))).orderBy("date").collect()
    assert full == sub
    assert IND.enrich(B.current_bars(IND.subset(raw, []))).count() == 0


def test_current_bars_table_merge_is_idempotent(spark, tmp_path):
    import datetime as dt
    from pricewise.plans.price_jobs import merge_current_bars
    rows = series_rows("A", rising(5))
    table = str(tmp_path / "current")
    first = sorted(tuple(r) for r in merge_current_bars(spark, raw_bars(spark, rows), table).collect())
    again = sorted(tuple(r) for r in merge_current_bars(spark, raw_bars(spark, rows), table).collect())
    assert first == again
    from pricewise.streaming.commit_log import CommitLog
    from pricewise.plans.price_jobs import CURRENT_TABLE_SCHEMA
    assert CommitLog(spark, table, CURRENT_TABLE_SCHEMA).commits().count() == 1
    older = [(rows[0][0], 99.0, 99.0, 99.0, 99.0, 1, "A", dt.datetime(2020, 1, 1))]
    newer = [(rows[1][0], 7.0, 7.0, 7.0, 7.0, 1, "A", dt.datetime(2030, 1, 1))]
    merged = {r["date"]: r["close"] for r in merge_current_bars(spark, raw_bars(spark, older + newer), table).collect()}
    assert merged[rows[0][0]] == 1.0 and merged[rows[1][0]] == 7.0
