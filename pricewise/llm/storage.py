"""Intermediate tables in the shared folder, so that no result hangs on one executor's disk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewise.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared work area and read it back.

    Cuts the lineage: a lost executor costs only its running tasks, and what follows
    reads the table instead of computing it again.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
