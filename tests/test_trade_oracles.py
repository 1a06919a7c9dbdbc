"""Trade-print and feed-quality jobs against DuckDB reference SQL."""

import datetime as dt
import random

import pytest

from oracle import assert_matches, data_root
from pricewise.operators import trade_context as TC
from pricewise.plans import trade_jobs as TJ

CASES = [
    (TJ.trade_daily_bars, TJ.TRADE_DAILY_BARS_SQL),
    (TJ.trade_quality_report, TJ.TRADE_QUALITY_REPORT_SQL),
    (TJ.bars_quality_report, TJ.BARS_QUALITY_REPORT_SQL),
    (TJ.trade_bar_indicators, TJ.TRADE_BAR_INDICATORS_SQL),
    (TJ.trade_price_check, TJ.TRADE_PRICE_CHECK_SQL),
    (TJ.trades_while_suspended, TJ.TRADES_WHILE_SUSPENDED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_matches(job(spark, root), root, sql, rel=1e-9, abs_tol=1e-8)


@pytest.mark.parametrize("range_s", [1, 7, 10**6])
def test_last_bar_before_each_trade_by_plain_search(spark, range_s):
    """Made-up bars and prints of two tickers; one has no bar with a close before its first prints."""
    start = dt.datetime(2023, 5, 2, 15)
    rng = random.Random(range_s)
    bars = [(start + dt.timedelta(seconds=s), rng.choice([0.0, 10.0, 11.0, None, float("nan")]), name)
            for name in "AB" for s in rng.sample(range(20, 90), 25)]
    prints = [(i, rng.choice("ABC"), start + dt.timedelta(milliseconds=rng.randrange(100_000)), rng.choice([9.0, 12.0, None]), 1, "X")
              for i in range(300)]
    found = TC.with_last_bar(
        spark.createDataFrame(prints + prints[:50], "trade_id bigint, name string, traded_at timestamp, price double, "
                                                    "volume bigint, venue string"),
        spark.createDataFrame(bars + bars[:5], "bar_start timestamp, close double, name string"), range_s).collect()
    expected = {}
    for i, name, at, price, *_ in prints:
        if price is not None and name != "C":
            ended = [(s, c) for s, c, n in bars if n == name and c is not None and c == c and s + dt.timedelta(seconds=1) <= at]
            expected[i] = max(ended, default=(None, None))
    assert len(found) == len(expected) and {r.trade_id: (r.reference_start, r.reference_close) for r in found} == expected
