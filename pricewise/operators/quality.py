"""Dirt counts of the raw end-of-day bar feed, per ticker as stored.

Three pre-aggregating steps keep every shuffle small and skew-proof: distinct
rows with their multiplicity (hash of all eight columns), then per
(name, date), then per name.  Grouping treats NULL as equal to NULL and NaN as
equal to NaN, which is how rows are compared here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import MICROS_PER_DAY

ALL_COLUMNS = ["date", "open", "high", "low", "close", "volume", "name", "ingested_at"]


def bars_quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker as stored: rows, NULL dates, distinct dates, repeats, corrections, missing values, late loads, date range."""
    distinct_rows = raw.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    missing = F.lit(False)
    for c in ["open", "high", "low", "close"]:
        missing = missing | F.col(c).isNull() | F.isnan(c)
    missing = missing | F.col("volume").isNull()
    late = F.col("date").isNotNull() & (
        F.unix_micros("ingested_at") >= (F.unix_date("date") + 2).cast("long") * F.lit(MICROS_PER_DAY))
    per_date = distinct_rows.groupBy("name", "date").agg(
        F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(missing, F.col("cnt")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(late, F.col("cnt")).otherwise(0)).alias("late_rows"))
    has_date = F.col("date").isNotNull()
    return per_date.groupBy("name").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~has_date, F.col("rows"))), F.lit(0)).cast("long").alias("null_date_rows"),
        F.count("date").alias("distinct_dates"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("repeated_rows"),
        F.count(F.when(has_date & (F.col("versions") >= 2), True)).alias("corrected_dates"),
        F.sum("missing_rows").cast("long").alias("missing_value_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
