"""Read the input tables by declared schema.

Each table is one Parquet file or folder named ``<root>/<name>.parquet``.  A
missing input raises Spark's ``PATH_NOT_FOUND`` error, which fails the job.
Callers select columns after reading; Catalyst prunes the scan to them and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.schemas import LINEITEM_COLUMNS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; declared schema where the table has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if name == "lineitem":
        df = df.select(*LINEITEM_COLUMNS)
    return df


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The end-of-day bar feed."""
    return read_table(spark, root, "daily_bars")


def second_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-second bars of the most traded symbols."""
    return read_table(spark, root, "second_bars")


def trade_prints(spark: SparkSession, root: str) -> DataFrame:
    """Individual trade prints."""
    return read_table(spark, root, "trade_prints")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files."""
    return read_table(spark, root, "feed_files")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the delivered CSV files."""
    return read_table(spark, root, "feed_lines")


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard forecast requests."""
    return read_table(spark, root, "forecast_requests")


def lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Order line items (for stand-in bars)."""
    return read_table(spark, root, "lineitem")
