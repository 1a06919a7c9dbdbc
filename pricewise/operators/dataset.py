"""Training-table steps: next-close label, usable rows, minimum history, time split.

The order of steps is part of the result: indicators first, then the label on
all bars (the next *raw* bar's close, even if that bar is later dropped), then
the complete-case filter, the minimum-history filter and the chronological
split.  Everything is computed with windows on the one series partitioning,
so the whole table costs a single shuffle and a single sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import all_present
from pricewise.operators.indicators import FEATURE_COLUMNS, enrich, series_window

LABEL = "target_next_close"


def with_label(df: DataFrame) -> DataFrame:
    """Append ``target_next_close``: the close of the next bar of the same series."""
    return df.withColumn(LABEL, F.lead("close").over(series_window()))


def next_close_label(bars: DataFrame) -> DataFrame:
    """Every bar's close and the next bar's close (NULL on a series' last bar)."""
    return with_label(bars.select("name", "date", "close"))


def model_rows(bars: DataFrame, variant: str = "strict", min_rows: int = 50,
               train_fraction: float = 0.8, sma_n: int = 20, rsi_n: int = 14) -> DataFrame:
    """Every enriched bar with its label and its place in the model data.

    Added columns: ``target_next_close``; ``complete`` (seven features present);
    ``usable`` (complete with a label); ``usable_rows`` (per series);
    ``row_number`` (1-based among usable rows, by date); ``role`` ('train' for
    the first ``floor(train_fraction * n)`` usable rows, 'test' for the rest,
    NULL otherwise or when the series has under ``min_rows`` usable rows);
    ``origin`` (the series' latest complete bar).
    """
    w = series_window()
    whole = Window.partitionBy("name")
    complete = all_present(*FEATURE_COLUMNS)
    rows = with_label(enrich(bars, variant, sma_n, rsi_n)).withColumn("complete", complete)
    rows = rows.withColumn("usable", F.col("complete") & F.col(LABEL).isNotNull())
    flag = F.col("usable").cast("int")
    rows = rows.select(
        "*",
        F.sum(flag).over(whole).cast("long").alias("usable_rows"),
        F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
        .alias("row_number"),
        (F.col("complete") & (F.col("date") == F.max(F.when(F.col("complete"), F.col("date"))).over(whole)))
        .alias("origin"),
    )
    n_train = F.floor(F.col("usable_rows") * F.lit(train_fraction))
    role = (F.when(~F.col("usable") | (F.col("usable_rows") < min_rows), F.lit(None).cast("string"))
            .when(F.col("row_number") <= n_train, F.lit("train"))
            .otherwise(F.lit("test")))
    return rows.withColumn("role", role).withColumn(
        "row_number", F.when(F.col("usable"), F.col("row_number")))


def complete_cases(bars: DataFrame, variant: str = "strict") -> DataFrame:
    """Usable rows: all seven features and the next-close label present."""
    rows = with_label(enrich(bars, variant))
    return rows.where(all_present(*FEATURE_COLUMNS, LABEL))


def min_history(bars: DataFrame, evaluation_rows: int = 50, forecast_rows: int = 60) -> DataFrame:
    """Usable rows per series and whether the series qualifies for evaluation and forecasting."""
    rows = with_label(enrich(bars, "strict"))
    usable = all_present(*FEATURE_COLUMNS, LABEL).cast("long")
    return (rows.groupBy("name").agg(F.sum(usable).alias("usable_rows"))
            .select("name", "usable_rows",
                    (F.col("usable_rows") >= evaluation_rows).alias("for_evaluation"),
                    (F.col("usable_rows") >= forecast_rows).alias("for_forecast")))


def time_split(bars: DataFrame, min_rows: int = 50, train_fraction: float = 0.8) -> DataFrame:
    """Usable rows of qualifying series, numbered by date, with role 'train' or 'test'."""
    rows = model_rows(bars, "strict", min_rows, train_fraction)
    return rows.where(F.col("role").isNotNull()).select("name", "date", "row_number", "role")
