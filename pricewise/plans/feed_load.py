"""Incremental, restartable loading of CSV deliveries into the bars table.

State lives in one folder on shared storage:

* ``bars/attempt=<id>/``       typed bar rows written by one load attempt;
* ``quarantine/attempt=<id>/`` lines with a wrong field count from that attempt;
* ``registry/attempt=<id>/``   one single-file record per attempt listing the
                               files it loaded (file_name, file_id, batch).

An attempt first appends its rows, then writes its registry record as a single
file; that record is the commit.  Readers only see rows of committed attempts,
so a run stopped anywhere - even in the middle of writing a file's rows -
leaves nothing visible, and the next run loads those files again under a new
attempt.  Nothing is ever deleted or overwritten: rows of an uncommitted
attempt simply stay invisible.

A file is skipped when a delivery with the same ``file_name`` is already
committed; among pending deliveries of one name only the first received
(ties by ``file_id``) is loaded.  Files are taken in ``received_at`` order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.session import checkpoint_dir
from pricewise.sources import feed_csv

REGISTRY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType()),
])


class FeedLoader:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        checkpoint_dir(spark)

    def _path(self, part: str) -> str:
        return f"{self.state_dir}/{part}"

    def _exists(self, part: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(part))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def registry(self) -> DataFrame:
        """Committed load records (one per loaded file)."""
        if not self._exists("registry"):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._path("registry"))

    def next_batch(self) -> int:
        last = self.registry().agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def _committed(self, part: str, schema: T.StructType) -> DataFrame:
        if not self._exists(part):
            return self.spark.createDataFrame([], schema)
        stored = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(self._path(part))
        done = self.registry().select("attempt").distinct()
        return rows.join(done, "attempt", "left_semi").select(*schema.fieldNames())

    def bars(self) -> DataFrame:
        return self._committed("bars", BARS_SCHEMA)

    def quarantined(self) -> DataFrame:
        return self._committed("quarantine", QUARANTINE_SCHEMA)

    def pending(self, files: DataFrame) -> DataFrame:
        """Deliveries still to load: first received per name, names not yet committed."""
        fresh = files.join(self.registry().select("file_name"), "file_name", "left_anti")
        first = F.row_number().over(Window.partitionBy("file_name").orderBy("received_at", "file_id"))
        return fresh.withColumn("_rank", first).where(F.col("_rank") == 1).drop("_rank")

    def load(self, files: DataFrame, lines: DataFrame, batch: int, max_files: int | None = None) -> int:
        """Load pending files (optionally only the first ``max_files`` by arrival) as one attempt.

        Returns the number of files committed.
        """
        # A record may arrive before its lines; such a file waits for a later load.
        todo = (self.pending(files).select("file_id", "file_name", "received_at")
                .join(lines.select("file_id").distinct(), "file_id", "left_semi"))
        if max_files is not None:
            todo = todo.orderBy("received_at", "file_id").limit(max_files)
        # Fix the chosen files once, so the rows written and the record committed agree.
        chosen = todo.select("file_id", "file_name").checkpoint(eager=True)
        n = chosen.count()
        if n == 0:
            return 0
        attempt = f"a{uuid.uuid4().hex}"
        picked = lines.join(chosen.select("file_id"), "file_id", "left_semi")
        classified = feed_csv.classified_lines(picked)
        tag = F.lit(attempt).alias("attempt")
        (feed_csv.typed_bars(classified).select("*", tag)
         .write.mode("append").partitionBy("attempt").parquet(self._path("bars")))
        (feed_csv.quarantine(classified).select("*", tag)
         .write.mode("append").partitionBy("attempt").parquet(self._path("quarantine")))
        record = chosen.select("file_name", "file_id", F.lit(batch).cast("long").alias("batch"), tag)
        record.coalesce(1).write.mode("append").partitionBy("attempt").parquet(self._path("registry"))
        return n

    def run(self, files: DataFrame, lines: DataFrame, files_per_batch: int | None = None) -> DataFrame:
        """Load everything pending, in batches of ``files_per_batch`` files; return the committed bars."""
        batch = self.next_batch()
        while self.load(files, lines, batch, files_per_batch):
            batch += 1
            if files_per_batch is None:
                break
        return self.bars()


BARS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("name", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("fields", T.IntegerType()),
    T.StructField("expected", T.IntegerType()),
])
