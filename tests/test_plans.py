"""Physical-plan checks: shuffles, Python steps, window partitioning and scan pruning."""

import re

from oracle import data_root
from pricewise.operators import bars as B
from pricewise.operators import indicators as IND
from pricewise.plans import price_jobs as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)


def test_enrichment_merges_by_key_then_partitions_by_series(spark):
    raw = spark.read.parquet(data_root("sf0.01") + "/daily_bars.parquet")
    plan = _plan(IND.enrich(B.current_bars(raw)))
    assert len(re.findall(r"Exchange ", plan)) == 2
    assert "Python" not in plan and "ArrowEval" not in plan
    assert all(keys.strip() for keys in _windows(plan))


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(P.series_subset_indicators(spark, data_root("sf0.01"), names=["ZVIX"]))
    assert "PushedFilters: [IsNotNull(name), IsNotNull(date), In(name, [ZVIX])]" in plan or \
        "EqualTo(name,ZVIX)" in plan
    plan = _plan(P.lineitem_daily_bars(spark, data_root("sf0.01")))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "l_discount" not in scan and "l_partkey" not in scan
