"""Streaming jobs over whole tables against the reference SQL of their batch counterparts."""

import pytest

from oracle import assert_matches, data_root
from pricewise.plans import price_jobs as P
from pricewise.plans import trade_jobs as TJ
from pricewise.streaming import bars as SB
from pricewise.streaming import trades as ST


@pytest.mark.parametrize("job,sql", [
    (ST.streaming_trade_dedup, ST.STREAMING_TRADE_DEDUP_SQL),
    (ST.streaming_trade_bars, TJ.TRADE_DAILY_BARS_SQL),
    (SB.streaming_bars_upsert, P.CURRENT_BARS_SQL),
    (SB.streaming_indicators, P.INDICATOR_ENRICHMENT_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_stream_matches_reference(spark, tmp_path, job, sql):
    root = data_root("odd")
    assert_matches(job(spark, root, state_dir=str(tmp_path / "state")), root, sql, rel=1e-9, abs_tol=1e-8)


def test_subset_default_matches_reference(spark):
    root = data_root("sf0.01")
    assert_matches(P.series_subset_indicators(spark, root), root, P.SERIES_SUBSET_INDICATORS_SQL,
                   rel=1e-9, abs_tol=1e-8)
