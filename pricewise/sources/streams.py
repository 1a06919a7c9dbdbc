"""Streaming readers over table folders (or single-file tables) by declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pricewise.schemas import TABLE_SCHEMAS
from pricewise.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder that receives new files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, base = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", base).parquet(parent)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table of ``root`` by its declared schema."""
    return stream_parquet(spark, table_path(root, name), TABLE_SCHEMAS[name], max_files_per_trigger)
