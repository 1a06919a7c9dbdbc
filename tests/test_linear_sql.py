"""Linear metrics against a SQL solution of the normal equations (full-rank weekly series)."""

import pytest

from oracle import assert_matches, data_root
from pricewise.plans import model_jobs as M


@pytest.mark.parametrize("job,sql,scale", [
    (M.lineitem_weekly_linear_metrics, M.LINEITEM_WEEKLY_LINEAR_METRICS_SQL, "sf0.01"),
    (M.weekly_linear_metrics, M.WEEKLY_LINEAR_METRICS_SQL, "sf0.01"),
    (M.weekly_linear_metrics, M.WEEKLY_LINEAR_METRICS_SQL, "odd"),
    (M.linear_metrics, M.LINEAR_METRICS_SQL, "sf0.01"),
    (M.linear_metrics, M.LINEAR_METRICS_SQL, "odd"),
    (M.linear_backtest, M.LINEAR_BACKTEST_SQL, "sf0.01"),
    (M.linear_forecast, M.LINEAR_FORECAST_SQL, "sf0.01"),
    (M.linear_forecast, M.LINEAR_FORECAST_SQL, "odd"),
], ids=["lineitem", "weekly", "weekly-odd", "daily", "daily-odd", "backtest", "forecast", "forecast-odd"])
def test_linear_metrics_match_sql_solution(spark, job, sql, scale):
    root = data_root(scale)
    assert_matches(job(spark, root), root, sql, rel=1e-6, abs_tol=1e-6)
