"""Day boundaries are UTC whatever the session time zone."""

import pytest

from oracle import data_root, duckdb_rows, same_rows
from pricewise.plans import price_jobs as P
from pricewise.plans import trade_jobs as TJ


@pytest.mark.parametrize("job,sql,cols", [
    (TJ.trade_daily_bars, TJ.TRADE_DAILY_BARS_SQL, None),
    (TJ.bars_quality_report, TJ.BARS_QUALITY_REPORT_SQL, None),
    (TJ.trade_quality_report, TJ.TRADE_QUALITY_REPORT_SQL,
     ["name", "rows", "prints", "resent_rows", "late_reports", "max_report_lag_s"]),
    (P.weekly_bars, P.WEEKLY_BARS_SQL, None),
], ids=lambda v: getattr(v, "__name__", "x"))
def test_results_ignore_session_time_zone(spark, job, sql, cols):
    root = data_root("sf0.01")
    names, expected = duckdb_rows(root, sql)
    cols = cols or names
    idx = [names.index(c) for c in cols]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in job(spark, root).select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert same_rows(got, [tuple(row[i] for i in idx) for row in expected]) is None
