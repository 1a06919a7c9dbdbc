"""An append-only table written once per micro-batch, with periodic snapshots.

``foreachBatch`` may run a batch again after a failure.  Each batch is written
as one *attempt* - rows under ``data/attempt=<id>`` - followed by a single-file
commit record under ``commits/attempt=<id>``.  A batch whose id is already
committed is skipped; readers see only committed attempts.  Nothing is
deleted: the rows of an attempt that never committed stay invisible.

Reads would grow with the number of batches, so the owner of a log writes a
*snapshot* now and then: the compacted table as of a batch (one row per key),
sorted by key so that key filters skip Parquet row groups.  Readers take the
latest committed snapshot plus the batches after it; both are located by
partition (attempt) pruning, never by scanning older batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


class CommitLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        self._stored = T.StructType(self._with_batch.fields + [T.StructField("attempt", T.StringType())])

    def _exists(self, part: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _records(self, part: str) -> DataFrame:
        if not self._exists(part):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/{part}")

    def commits(self) -> DataFrame:
        return self._records("commits")

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _commit(self, part: str, batch_id: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").partitionBy("attempt").parquet(f"{self.path}/{part}")

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = f"a{uuid.uuid4().hex}"
        (df.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("attempt").parquet(f"{self.path}/data"))
        self._commit("commits", batch_id, attempt)
        return True

    def snapshot(self, compacted: DataFrame, batch_id: int, keys: list[str]) -> None:
        """Record ``compacted`` (the table as of ``batch_id``, one row per key) as a snapshot."""
        attempt = f"a{uuid.uuid4().hex}"
        (compacted.select(*self.schema.fieldNames()).repartitionByRange(*keys).sortWithinPartitions(*keys)
         .withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("attempt").parquet(f"{self.path}/snapshots"))
        self._commit("snapshot_commits", batch_id, attempt)

    def _latest_snapshot(self) -> tuple[int, str] | None:
        row = self._records("snapshot_commits").orderBy(F.desc("batch_id"), "attempt").limit(1).collect()
        return (row[0]["batch_id"], row[0]["attempt"]) if row else None

    def rows(self) -> DataFrame:
        """Committed rows with their ``batch_id``: the latest snapshot and the batches after it."""
        snap = self._latest_snapshot()
        after = -1 if snap is None else snap[0]
        firsts = (self.commits().where(F.col("batch_id") > after).groupBy("batch_id")
                  .agg(F.min("attempt").alias("attempt")).collect())
        attempts = [r["attempt"] for r in firsts]
        parts = []
        if attempts and self._exists("data"):
            data = self.spark.read.schema(self._stored).parquet(f"{self.path}/data")
            parts.append(data.where(F.col("attempt").isin(attempts)).select(*self._with_batch.fieldNames()))
        if snap is not None:
            snaps = self.spark.read.schema(self._stored).parquet(f"{self.path}/snapshots")
            parts.append(snaps.where(F.col("attempt") == snap[1]).select(*self._with_batch.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], self._with_batch)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self, keys: list[str]) -> DataFrame:
        """Per key, the row written by the greatest batch."""
        values = [c for c in self.schema.fieldNames() if c not in keys]
        best = self.rows().groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def settle(carried: CommitLog, finished: CommitLog, rows: DataFrame, settled: Column, result: Callable[[DataFrame], DataFrame],
           keys: list[str], batch_id: int, snapshot_every: int) -> None:
    """End a batch: ``result`` of the ``settled`` rows goes to ``finished`` once, only the other rows are carried on.

    What a later batch reads thus depends on what is still open, not on how long the stream has run. ``finished`` is
    written first: a batch that stopped in between finds the same rows again and skips what is committed.
    """
    finished.append(result(rows.where(settled)), batch_id)
    carried.snapshot(rows.where(~settled), batch_id, keys)
    if (batch_id + 1) % snapshot_every == 0:
        finished.snapshot(finished.latest(keys), batch_id, keys)
