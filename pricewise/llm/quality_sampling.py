"""Selection of documents that resemble good text, by importance resampling.

Two generative models over hashed byte n-grams are counted: one of documents known to be good,
one of all documents. The logarithm of their ratio is a document's importance weight. Adding
Gumbel noise to the weights and taking the k largest draws k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricewise.llm.byte_grams import class_counts, grams
from pricewise.llm.storage import stored
from pricewise.llm.words import buffers, chunks

GRAM = 4
BUCKETS = 1 << 18

#: Good documents that the target model learns from at most; their ids are sent to every task.
MOST_TARGETS = 50_000

#: Grams that each bucket holds beforehand, in either model.
PRIOR = 2

#: Ranges into which the search for the k-th largest key divides what is left.
_RANGES = 4096


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that every label calls good and none calls toxic."""
    return (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("doc_id is not null and quality = 1 and coalesce(toxic, 0) = 0").select("doc_id"))


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``; only counts of ranges reach the driver."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        part = F.least(F.floor((F.col("key") - low) / (high - low) * _RANGES), F.lit(_RANGES - 1))
        ranges = (keys.where(F.col("key").between(low, high)).groupBy(part.alias("part"))
                  .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                  .orderBy(F.desc("part")).collect())
        for row in ranges:
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
    return low


def importance_weight(docs: DataFrame, targets: DataFrame) -> Callable[[Column, Column], Column]:
    """Learn both models; the result gives the log importance weight of rows of ``docs`` by id and text.

    ``targets`` holds the ids (``doc_id``) of good documents among ``docs``; the target model
    learns from at most ``MOST_TARGETS`` of them, the raw model from all rows. A document is weighed
    by what both models learned from the others, so one known to be good has no advantage over an
    equally good one that isn't. A null or empty text has no weight (null). Without other targets
    every other weight is one, its logarithm zero.
    """
    known = (targets.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS).withColumn("kind", F.lit("target")))
    counts = class_counts(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
                          .select("text", F.coalesce("kind", F.lit("other")).alias("kind")),
                          "kind", GRAM, BUCKETS, lambda data: data)
    learned = docs.sparkSession.sparkContext.broadcast(
        (known.toArrow().column("doc_id").combine_chunks(), counts.get("target", np.zeros(BUCKETS)),
         sum(counts.values(), np.zeros(BUCKETS))))

    @F.arrow_udf(DoubleType())
    def weigh(ids: pa.Array, texts: pa.Array) -> pa.Array:
        known, target, raw = learned.value
        target_size, raw_size = target.sum(), raw.sum()
        weights = []
        for batch in chunks([pa.RecordBatch.from_arrays([pc.is_in(ids, known), texts], ["known", "text"])]):
            data, offsets = buffers(batch.column("text"))
            sizes, is_target = np.diff(offsets), batch.column("known").to_numpy(zero_copy_only=False)
            found, own = np.unique(np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
                                   + grams(data, GRAM, BUCKETS).astype(np.int64), return_counts=True)
            doc, gram = np.divmod(found, BUCKETS)
            share = ((target_size - sizes * is_target) / np.maximum(raw_size - sizes, 1))[doc]
            # Prior grams are spread as in the raw model, so a gram too rare to judge counts for little.
            ratio = np.log(np.divide(target[gram] - own * is_target[doc] + PRIOR * share,
                                     share * (raw[gram] - own + PRIOR), out=np.ones(len(doc)), where=share > 0))
            weights.append(pa.array(np.bincount(doc, own * ratio, len(sizes)), mask=sizes == 0))
        return pa.chunked_array(weights, pa.float64()).combine_chunks()

    return weigh


def importance_sample(docs: DataFrame, targets: DataFrame, keep: int | None = None,
                      seed: int = 0) -> tuple[Column, Column]:
    """Draw documents by how much likelier the target model makes them than the raw one.

    Returns two columns for ``docs``: the log weight (see :func:`importance_weight`) and whether
    the row is drawn. ``keep`` is the number to draw; without it, as many are drawn as would pass
    if each passed with its own weight, or surely with a weight of one and more. Rows without a
    weight are never drawn. The draw depends on ``seed``, the id and the text alone, so equal
    rows share their fate and may exceed ``keep`` by ties.
    """
    weight = importance_weight(docs, targets)("doc_id", "text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(2.0**53)
    key = weight - F.log(-F.log(uniform))
    keys = stored(docs.select(weight.alias("weight"), key.alias("key")), "weights").where("weight is not null")
    if keep is None:
        keep = round(keys.agg(F.sum(F.least(F.exp("weight"), F.lit(1.0)))).first()[0] or 0)
    least = _kth_largest(keys, keep) if keep and not keys.isEmpty() else float("inf")
    return weight, F.coalesce(key >= least, F.lit(False))


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document against labelled good ones, and which are drawn."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    weight, selected = importance_sample(docs, good_documents(spark.read.parquet(f"{root}/labels.parquet")))
    return docs.select("doc_id", weight.alias("log_weight"), selected.alias("selected"))
