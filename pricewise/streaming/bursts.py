"""Bursts of trading from the live print stream.

Each micro-batch of new unique prints is reduced to runs, which join those that are still open. A run that ended longer
ago than the lateness allowance and the greatest gap can no longer grow: if it is a burst, it is written once to the table
of finished ones. Only open runs are carried on, so a batch costs no more however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.bursts import GAP_S, LEAST_PRINTS, RUN_COLUMNS, bursts, joined_runs, print_runs
from pricewise.schemas import D, L, S, TS, struct
from pricewise.session import source_key, work_dir
from pricewise.sources.streams import stream_table
from pricewise.streaming.commit_log import CommitLog, settle
from pricewise.streaming.trades import LATENESS, unique_prints

RUN_SCHEMA = struct(("name", S), ("started_at", TS), ("ended_at", TS), ("prints", L), ("volume", L), ("low", D), ("high", D))


def finished_bursts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Bursts that no later print can change."""
    return CommitLog(spark, f"{state_dir}/finished", RUN_SCHEMA).rows().select(*RUN_COLUMNS)


def run_trade_bursts(spark: SparkSession, source: DataFrame, state_dir: str, gap_s: int = GAP_S, least: int = LEAST_PRINTS,
                     snapshot_every: int = 20) -> DataFrame:
    """Bring the bursts up to date with the prints that have arrived; return finished and still open ones."""
    runs = CommitLog(spark, f"{state_dir}/open", RUN_SCHEMA)
    finished = CommitLog(spark, f"{state_dir}/finished", RUN_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        runs.append(print_runs(batch, gap_s), batch_id)
        joined = joined_runs(runs.rows(), gap_s)
        latest = joined.agg(F.max("ended_at")).first()[0]
        if latest is None:
            return
        # One second more, because the stream rounds its own limit for late prints.
        settled = F.col("ended_at") < F.lit(latest) - F.expr(f"INTERVAL {LATENESS}") - F.expr(f"INTERVAL {gap_s + 1} SECONDS")
        settle(runs, finished, joined, settled, lambda df: bursts(df, least), ["name", "started_at"], batch_id, snapshot_every)

    query = (unique_prints(source).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return finished_bursts(spark, state_dir).unionByName(bursts(joined_runs(runs.rows(), gap_s), least))


def streaming_trade_bursts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Find bursts of trading while prints stream in out of order, each print counted once."""
    state = state_dir or work_dir(spark, "streams", "trade_bursts", source_key(root))
    return run_trade_bursts(spark, stream_table(spark, root, "trade_prints"), state)
