"""Per-series model jobs: linear fit and checks, forest, evaluation, forecasts and backtests.

Bar sources: the current daily bars of the bar feed (default), weekly bars
resampled from them, or stand-in bars built from line items.  Every job
hash-partitions the bars by series into an explicit number of partitions
(see :func:`model_partitions`), so adaptive execution cannot fold the
CPU-heavy forest step into a handful of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.models import pooled, rolling, walk_forward
from pricewise.models import scoring as SC
from pricewise.models.scoring import EVALUATION_PRESET, FORECAST_PRESET, Preset
from pricewise.operators import bars as B
from pricewise.operators.dataset import model_rows
from pricewise.operators.long_series import distinct_bars, long_model_rows
from pricewise.plans import price_jobs as price_sql
from pricewise.schemas import FEATURES
from pricewise.session import checkpoint_dir, fresh_dir
from pricewise.sources import csv_io, tables
from pricewise.sources.lineitem_bars import lineitem_bars


def model_partitions(spark: SparkSession, partitions: int | None = None) -> int:
    """Partitions for per-series model work: at least three tasks per core, so the
    CPU-heavy forest step balances whole series across cores."""
    if partitions:
        return partitions
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               3 * spark.sparkContext.defaultParallelism)


def daily_model_bars(spark: SparkSession, root: str, partitions: int | None = None,
                     names: DataFrame | None = None) -> DataFrame:
    """Current daily bars, hash-partitioned by series into the model partition count.

    ``names``, a table of distinct tickers, restricts the work to those series.
    """
    raw = tables.daily_bars(spark, root)
    if names is not None:
        raw = raw.join(names, "name", "left_semi")
    return B.current_bars(raw, by_series=True, partitions=model_partitions(spark, partitions))


def weekly_model_bars(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Weekly bars resampled from the current daily bars, partitioned by series."""
    return B.weekly_bars(daily_model_bars(spark, root, partitions))


def lineitem_weekly_model_bars(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Stand-in weekly supplier bars from line items, partitioned by series."""
    bars = lineitem_bars(tables.lineitem(spark, root), "week")
    return bars.repartition(model_partitions(spark, partitions), "name")


def daily_scored(spark: SparkSession, root: str, preset: Preset, variant: str = "strict",
                 use_linear: bool = True, use_forest: bool = True) -> DataFrame:
    """Test and origin rows of every series of the bar feed with the requested predictions."""
    rows = SC.prepare(daily_model_bars(spark, root), preset, variant)
    return SC.score(rows, preset, use_linear, use_forest)


def evaluate_bars(spark: SparkSession, bars: DataFrame, preset: Preset = EVALUATION_PRESET,
                  variant: str = "strict") -> DataFrame:
    """All-series evaluation of any bar table (name, date, OHLCV).

    Derived bars are checkpointed once to the shared checkpoint folder, so both
    models read them instead of rebuilding them.
    """
    checkpoint_dir(spark)
    bars = bars.checkpoint(eager=True)
    return SC.evaluation(bars.repartition(model_partitions(spark), "name"), preset, variant)


# -- linear model ------------------------------------------------------------

def linear_rows(spark: SparkSession, root: str, preset: Preset) -> DataFrame:
    """Model rows for the linear jobs."""
    return SC.prepare(daily_model_bars(spark, root), preset)


def linear_coefficients(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Per-series intercept and seven weights fitted on the training rows."""
    rows = linear_rows(spark, root, Preset(min_rows=min_rows, n_trees=0))
    return SC.linear_fit(rows).select("name", "train_rows", "intercept", "coefficients")


def linear_rank_check(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Per series: constant features, rank of the feature correlation matrix, full rank or not."""
    rows = linear_rows(spark, root, Preset(min_rows=min_rows, n_trees=0))
    return SC.linear_fit(rows).select("name", "train_rows", "constant_features", "rank",
                                      (F.col("rank") == 7).alias("full_rank"))


def _linear_scored(bars: DataFrame, preset: Preset) -> DataFrame:
    return SC.score(SC.prepare(bars, preset), preset, use_linear=True, use_forest=False)


def _linear_scored_daily(spark: SparkSession, root: str, preset: Preset) -> DataFrame:
    return daily_scored(spark, root, preset, use_linear=True, use_forest=False)


def linear_backtest(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Linear predictions on every test row (dated by the features' bar)."""
    return SC.backtest(_linear_scored_daily(spark, root, Preset(min_rows=min_rows, n_trees=0)), "pred_lr")


def linear_metrics(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Per-series linear test errors: MAE, RMSE and the square root of the RMSE."""
    scored = _linear_scored_daily(spark, root, Preset(min_rows=min_rows, n_trees=0))
    return SC.error_metrics(scored, "pred_lr", "lr")


def linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-step linear forecast from each series' latest complete bar (forecast preset)."""
    return SC.forecasts(_linear_scored_daily(spark, root, FORECAST_PRESET), "pred_lr", "next_close_lr")


def weekly_linear_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Linear test errors on weekly bars."""
    scored = _linear_scored(weekly_model_bars(spark, root), EVALUATION_PRESET)
    return SC.error_metrics(scored, "pred_lr", "lr")


def lineitem_weekly_linear_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Linear test errors on stand-in weekly supplier bars."""
    scored = _linear_scored(lineitem_weekly_model_bars(spark, root), EVALUATION_PRESET)
    return SC.error_metrics(scored, "pred_lr", "lr")


# -- random forest -----------------------------------------------------------

def forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest predictions on every test row (200 trees, seed 42)."""
    return SC.backtest(daily_scored(spark, root, EVALUATION_PRESET, use_linear=False), "pred_rf")


def forest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-series random-forest test errors."""
    return SC.error_metrics(daily_scored(spark, root, EVALUATION_PRESET, use_linear=False), "pred_rf", "rf")


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-step random-forest forecast from each series' latest complete bar (50 trees)."""
    scored = daily_scored(spark, root, FORECAST_PRESET, use_linear=False)
    return SC.forecasts(scored, "pred_rf", "next_close_rf")


# -- evaluation jobs -----------------------------------------------------------

def _write_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> DataFrame:
    spark = df.sparkSession
    out = df.coalesce(1) if single_file else df
    if fmt == "csv":
        csv_io.write_csv(out, path)
        return csv_io.read_csv(spark, path, df.schema)
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def daily_evaluation(spark: SparkSession, root: str, variant: str = "strict",
                     preset: Preset = EVALUATION_PRESET) -> DataFrame:
    """Evaluation of every series of the bar feed, see :func:`daily_scored`."""
    return SC.evaluation_from_scored(daily_scored(spark, root, preset, variant), variant)


def series_evaluation(spark: SparkSession, root: str, variant: str = "strict",
                      out_dir: str | None = None) -> DataFrame:
    """The all-series evaluation; writes the per-series results table and returns it."""
    result = daily_evaluation(spark, root, variant)
    target = out_dir or fresh_dir(spark, "series_evaluation", variant)
    return _write_table(result, target)


def weekly_series_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Both models evaluated on weekly bars."""
    return evaluate_bars(spark, B.weekly_bars(B.current_bars(tables.daily_bars(spark, root), by_series=False)))


def lineitem_weekly_series_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Both models evaluated on stand-in weekly supplier bars."""
    return evaluate_bars(spark, lineitem_bars(tables.lineitem(spark, root), "week"))


def variant_details(spark: SparkSession, root: str) -> DataFrame:
    """Per-series evaluation rows of the strict and of the zero-filled RSI variant.

    A usable row has its last 20 closes, hence all 14 changes its RSI needs, so
    both variants have the same model rows: every series is fitted once.
    """
    variants = F.explode(F.array(F.lit("strict"), F.lit("zero_fill"))).alias("variant")
    return daily_evaluation(spark, root).drop("variant").select("*", variants)


def summarize_variants(details: DataFrame) -> DataFrame:
    """Macro average per variant: every series weighs the same."""
    return details.groupBy("variant").agg(
        F.count(F.lit(1)).alias("series_count"),
        *[F.avg(c).alias(c) for c in ["lr_mae", "lr_rmse", "rf_mae", "rf_rmse", "lr_sqrt_rmse", "rf_sqrt_rmse"]])


def variant_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate both RSI variants; save details (CSV) and the summary (one CSV file); return details."""
    base = out_dir or fresh_dir(spark, "variant_comparison")
    details = _write_table(variant_details(spark, root), f"{base}/series_details", "csv")
    _write_table(summarize_variants(details), f"{base}/variant_summary", "csv", single_file=True)
    return details


def variant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Macro-averaged errors per RSI variant."""
    return summarize_variants(variant_details(spark, root))


# -- forecast job --------------------------------------------------------------

def forecast_scored(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame:
    """Test and origin rows with both models' predictions (forecast preset), of all series or of ``names``."""
    return SC.score(SC.prepare(daily_model_bars(spark, root, names=names), FORECAST_PRESET), FORECAST_PRESET)


def series_forecast_scorecard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit once, then write the scorecard and the backtest rows from the same scored rows."""
    base = out_dir or fresh_dir(spark, "forecast")
    scored = _write_table(forecast_scored(spark, root), f"{base}/scored")
    _write_table(SC.backtest(scored, "pred_lr", "pred_rf"), f"{base}/backtest")
    return _write_table(SC.scorecard(scored), f"{base}/scorecard")


def series_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Both models' predictions on every test row (forecast preset)."""
    return SC.backtest(forecast_scored(spark, root), "pred_lr", "pred_rf")


def walk_forward_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Test errors of both models refitted every month, beside those of predicting no change."""
    return walk_forward.errors(walk_forward.score(SC.prepare(daily_model_bars(spark, root), FORECAST_PRESET),
                                                  FORECAST_PRESET))


def pooled_series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-step forecasts of every series, short ones too, from models trained on all series together.

    The model rows are laid out by their key and sorted, so the order of the
    input doesn't reach the forest, and checkpointed, as both fits pass over them.
    """
    rows = model_rows(daily_model_bars(spark, root), min_rows=FORECAST_PRESET.min_rows)
    rows = rows.where(F.col("role").isNotNull() | F.col("origin")).select(*SC.ROW_COLUMNS, *FEATURES)
    checkpoint_dir(spark)
    rows = (rows.repartition(model_partitions(spark), "name", "date").sortWithinPartitions("name", "date")
            .checkpoint(eager=True))
    return pooled.forecasts(rows, FORECAST_PRESET)


def forest_large_series(spark: SparkSession, root: str, names: list[str] | None = None,
                        min_train_rows: int | None = None) -> DataFrame:
    """Evaluate the random forest of very large series, none of which has to fit one task.

    Series run this way: the listed ``names``; else those with at least
    ``min_train_rows`` training rows; else every series with the most training
    rows.
    """
    preset = EVALUATION_PRESET
    rows = SC.prepare(daily_model_bars(spark, root), preset).where(F.col("role").isNotNull())
    if names is not None:
        return _distributed_evaluation(rows.where(F.col("name").isin(names)), preset)
    sizes = rows.where(F.col("role") == "train").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    least = sizes.agg(F.max("n")).first()[0] if min_train_rows is None else min_train_rows
    return _distributed_evaluation(rows.join(sizes.where(F.col("n") >= F.lit(least)), "name", "left_semi"), preset)


def rolling_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-close forecasts as a user who refits the linear model at every bar would have seen them."""
    return rolling.rolling_linear_forecast(daily_model_bars(spark, root))


def second_bars_forest(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the random forest of every series of one-second bars; no task holds a whole series."""
    preset = EVALUATION_PRESET
    checkpoint_dir(spark)
    rows = long_model_rows(distinct_bars(tables.second_bars(spark, root)), preset.min_rows, preset.train_fraction,
                           model_partitions(spark)).where(F.col("role").isNotNull())
    return _distributed_evaluation(rows, preset)


def _distributed_evaluation(rows: DataFrame, preset: Preset) -> DataFrame:
    """Test errors of a forest for each series, all fitted together."""
    from pricewise.models.large_forest import distributed_forest

    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    metrics = SC.error_metrics(distributed_forest(rows, "name", preset.n_trees, preset.seed), "pred_rf", "rf")
    train_rows = rows.where(F.col("role") == "train").groupBy("name").agg(F.count(F.lit(1)).alias("train_rows"))
    return metrics.join(train_rows, "name").select(
        "name", "train_rows", "test_rows", "rf_mae", "rf_rmse", "rf_sqrt_rmse", F.lit(preset.n_trees).alias("trees"))


def weekly_forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The forecast scorecard on weekly bars (forecast preset), the better-conditioned grain."""
    bars = weekly_model_bars(spark, root)
    return SC.scorecard(SC.score(SC.prepare(bars, FORECAST_PRESET), FORECAST_PRESET))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the linear jobs on full-rank series:
# indicators, label, usable rows, split and forecast origin as in the jobs,
# then per-series moments and the normal equations solved by Gauss-Jordan
# elimination, one CTE per pivot (covariance matrices of full rank need no
# pivoting).  Collinear series need the minimum-norm rule, which this SQL
# does not state; tests pair it with data whose series are all full rank.

def _linear_sql(bars_sql: str, output: str = "metrics", min_rows: int = 50, k: int = 7) -> str:
    feats = ", ".join(f"x{i}" for i in range(k))
    means = ", ".join(f"m{i}" for i in range(k))
    cells = [(i, j) for i in range(k) for j in range(k + 1)]
    moments = ", ".join(
        [f"avg(x{i}) AS m{i}" for i in range(k)]
        + [f"covar_pop(x{i}, {'y' if j == k else f'x{j}'}) AS a_{i}_{j}" for i, j in cells])
    steps = []
    prev = "mom"
    for p in range(k):
        exprs = []
        for i, j in cells:
            if i == p:
                exprs.append(f"a_{p}_{j} / a_{p}_{p} AS a_{i}_{j}")
            else:
                exprs.append(f"a_{i}_{j} - a_{i}_{p} * (a_{p}_{j} / a_{p}_{p}) AS a_{i}_{j}")
        steps.append(f"s{p} AS (SELECT name, my, {means}, {', '.join(exprs)} FROM {prev})")
        prev = f"s{p}"
    pred = " + ".join(f"a_{i}_{k} * (x{i} - m{i})" for i in range(k))
    usable = " AND ".join(f"x{i} IS NOT NULL" for i in range(k)) + " AND y IS NOT NULL"
    return f"""
WITH bars AS ({bars_sql}),
d AS (SELECT *, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS dd FROM bars),
p AS (SELECT *, CASE WHEN dd < 0 THEN 0.0 ELSE dd END AS g, CASE WHEN dd > 0 THEN 0.0 ELSE -dd END AS l FROM d),
m AS (SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(g) OVER w14 = 14 THEN avg(g) OVER w14 END AS mg,
    CASE WHEN count(l) OVER w14 = 14 THEN avg(l) OVER w14 END AS ml,
    lead(close) OVER (PARTITION BY name ORDER BY date) AS y
  FROM p
  WINDOW w20 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
f AS (SELECT name, date, open AS x0, high AS x1, low AS x2, close AS x3, volume::DOUBLE AS x4, sma20 AS x5,
        CASE WHEN mg + ml <> 0 THEN 100.0 * mg / (mg + ml) END AS x6, y FROM m),
u AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date) AS rn, count(*) OVER (PARTITION BY name) AS n
      FROM f WHERE {usable}),
tr AS (SELECT * FROM u WHERE n >= {min_rows} AND rn <= floor(n * 0.8)),
te AS (SELECT * FROM u WHERE n >= {min_rows} AND rn > floor(n * 0.8)),
origin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date DESC) AS back
                          FROM f WHERE {usable.replace(" AND y IS NOT NULL", "")}) WHERE back = 1),
mom AS (SELECT name, avg(y) AS my, {moments} FROM tr GROUP BY name),
{', '.join(steps)},
scored AS (SELECT te.name, te.date, te.y, s{k - 1}.my + {pred.replace('a_', f's{k - 1}.a_')} AS pred
           FROM te JOIN s{k - 1} ON te.name = s{k - 1}.name),
ahead AS (SELECT origin.name, origin.date, s{k - 1}.my + {pred.replace('a_', f's{k - 1}.a_')} AS pred
          FROM origin JOIN s{k - 1} ON origin.name = s{k - 1}.name)
""" + {
        "metrics": """SELECT name, count(*)::BIGINT AS test_rows, avg(abs(y - pred)) AS lr_mae,
       sqrt(avg((y - pred) * (y - pred))) AS lr_rmse, sqrt(sqrt(avg((y - pred) * (y - pred)))) AS lr_sqrt_rmse
FROM scored GROUP BY name""",
        "backtest": "SELECT name, date, y AS actual_next_close, pred AS pred_lr FROM scored",
        "forecast": "SELECT name, date AS last_date, pred AS next_close_lr FROM ahead",
    }[output]


LINEITEM_WEEKLY_LINEAR_METRICS_SQL = _linear_sql(price_sql.LINEITEM_WEEKLY_BARS_SQL)
WEEKLY_LINEAR_METRICS_SQL = _linear_sql(price_sql.WEEKLY_BARS_SQL)
LINEAR_METRICS_SQL = _linear_sql(price_sql.CURRENT_BARS_SQL)
LINEAR_BACKTEST_SQL = _linear_sql(price_sql.CURRENT_BARS_SQL, "backtest")
LINEAR_FORECAST_SQL = _linear_sql(price_sql.CURRENT_BARS_SQL, "forecast", min_rows=60)
