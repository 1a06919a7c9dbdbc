"""Indicators against a plain pandas computation on random series with gaps (property test)."""

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import raw_bars, series_rows
from pricewise.operators import bars as B
from pricewise.operators import indicators as IND


def pandas_indicators(closes, variant):
    s = pd.Series(closes, dtype="float64")
    sma = s.rolling(20).mean()
    d = s.diff()
    if variant == "strict":
        g, l = d.clip(lower=0), (-d).clip(lower=0)
    else:
        g, l = d.where(d > 0, 0.0), (-d).where(d < 0, 0.0)
    mg, ml = g.rolling(14).mean(), l.rolling(14).mean()
    rsi = 100 * mg / (mg + ml)
    rsi[(mg + ml) == 0] = np.nan
    return sma.tolist(), rsi.tolist()


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


closes = st.lists(st.one_of(st.none(), st.integers(1, 4000).map(lambda c: c / 100)), min_size=1, max_size=70)


@settings(max_examples=15, deadline=None)
@given(closes=closes, variant=st.sampled_from(["strict", "zero_fill"]))
def test_matches_pandas_rolling(spark, closes, variant):
    got = IND.enrich(B.current_bars(raw_bars(spark, series_rows("P", closes))), variant).orderBy("date").collect()
    sma, rsi = pandas_indicators([math.nan if c is None else c for c in closes], variant)
    assert len(got) == len(closes)
    for row, want_sma, want_rsi in zip(got, sma, rsi):
        assert _same(row["sma20"], want_sma)
        assert _same(row["rsi14"], want_rsi)
        assert row["rsi14"] is None or 0.0 <= row["rsi14"] <= 100.0
