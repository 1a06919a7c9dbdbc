"""Continuous ingestion of CSV deliveries as their file records arrive.

Each micro-batch of new ``feed_files`` records is handed to the same
:class:`~pricewise.plans.feed_load.FeedLoader` the batch job uses, with the
micro-batch id as its batch number; the loader's commit record makes a
replayed batch a no-op, and its registry makes a re-delivered file name a
skip, so the stream ends with exactly the table the incremental load builds.

A record may arrive before its file's lines. Records are therefore kept in a log of their own until
their file is loaded; every batch and every start of the stream tries the waiting ones again. A
waiting delivery holds back later ones of the same name, as the first received counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.plans.feed_load import FeedLoader
from pricewise.schemas import TABLE_SCHEMAS
from pricewise.session import source_key, work_dir
from pricewise.sources import tables
from pricewise.sources.streams import stream_table
from pricewise.streaming.commit_log import CommitLog

#: Batches after which the log of records is cut down to the waiting ones.
SNAPSHOT_EVERY = 20


def run_feed_ingest(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str,
                    snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Ingest streamed file records through the restartable loader; return the bars table."""
    loader = FeedLoader(spark, f"{state_dir}/load")
    records = CommitLog(spark, f"{state_dir}/records", TABLE_SCHEMAS["feed_files"])
    loader.load(records.rows(), lines, loader.next_batch())  # lines may have come since the last run

    def write(batch: DataFrame, batch_id: int) -> None:
        records.append(batch, batch_id)
        loader.load(records.rows(), lines, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            records.snapshot(loader.pending(records.rows()), batch_id, ["file_id"])

    query = (files.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader.bars()


def streaming_feed_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Ingest CSV deliveries continuously as their file records arrive."""
    state = state_dir or work_dir(spark, "streams", "feed_ingest", source_key(root))
    return run_feed_ingest(spark, stream_table(spark, root, "feed_files"), tables.feed_lines(spark, root), state)
