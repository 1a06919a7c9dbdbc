"""One linear model and one forest trained on the rows of all series together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.models import linear
from pricewise.models.large_forest import distributed_forest
from pricewise.models.scoring import Preset
from pricewise.operators.dataset import LABEL
from pricewise.operators.indicators import FEATURE_COLUMNS

SCHEMA = ("name string, last_date date, usable_rows bigint, next_close_lr double, next_close_rf double, "
          "lr_mae double, rf_mae double")

def forecasts(rows: DataFrame, preset: Preset) -> DataFrame:
    """Per series, both pooled models' forecasts at its latest complete bar and errors on its test rows.

    ``rows`` holds the train and test rows of the series with enough history and
    the latest complete bar of every series.  Without train rows there is no
    model and the result is empty; a series without test rows has NULL errors.
    """
    train = rows.where(F.col("role") == "train").withColumn("name", F.lit("all series"))
    fit = linear.fit(train, FEATURE_COLUMNS, LABEL).first()
    if fit is None:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    scored = distributed_forest(rows, "'all series'", preset.n_trees, preset.seed)
    scored = scored.withColumns({"intercept": F.lit(fit["intercept"]),
                                 "coefficients": F.array(*[F.lit(w) for w in fit["coefficients"]])})
    scored = scored.withColumn("pred_lr", linear.predict("coefficients", "intercept", FEATURE_COLUMNS))
    origin, test = F.col("origin"), F.col("role") == "test"
    return scored.groupBy("name").agg(
        F.max(F.when(origin, F.col("date"))).alias("last_date"), F.max("usable_rows").alias("usable_rows"),
        *[F.max(F.when(origin, F.col(f"pred_{m}"))).alias(f"next_close_{m}") for m in ("lr", "rf")],
        *[F.avg(F.when(test, F.abs(F.col(LABEL) - F.col(f"pred_{m}")))).alias(f"{m}_mae") for m in ("lr", "rf")])
