"""Bar, indicator and training-table jobs against DuckDB reference SQL."""

import pytest

from oracle import assert_matches, data_root
from pricewise.plans import price_jobs as P

CASES = [
    (P.price_change, P.PRICE_CHANGE_SQL),
    (P.rolling_mean, P.ROLLING_MEAN_CLOSE_20_SQL),
    (P.sma20, P.SMA20_SQL),
    (P.rsi14_strict, P.RSI14_STRICT_SQL),
    (P.rsi14_zero_fill, P.RSI14_ZERO_FILL_SQL),
    (P.indicator_enrichment, P.INDICATOR_ENRICHMENT_SQL),
    (P.rsi_variant_differences, P.RSI_VARIANT_DIFFERENCES_SQL),
    (P.latest_indicators, P.LATEST_INDICATORS_SQL),
    (P.next_close_label, P.NEXT_CLOSE_LABEL_SQL),
    (P.complete_cases, P.COMPLETE_CASES_SQL),
    (P.min_history_series, P.MIN_HISTORY_SERIES_SQL),
    (P.time_split, P.TIME_SPLIT_SQL),
    (P.series_list, P.SERIES_LIST_SQL),
    (P.weekly_bars, P.WEEKLY_BARS_SQL),
    (P.current_bars, P.CURRENT_BARS_SQL),
    (P.bar_corrections, P.BAR_CORRECTIONS_SQL),
    (P.lineitem_daily_bars, P.LINEITEM_DAILY_BARS_SQL),
    (P.lineitem_weekly_bars, P.LINEITEM_WEEKLY_BARS_SQL),
    (P.lineitem_latest_indicators, P.LINEITEM_LATEST_INDICATORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_matches(job(spark, root), root, sql, rel=1e-9, abs_tol=1e-8)
