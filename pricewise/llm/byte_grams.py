"""Hashed byte n-grams of whole texts, and their counts over a corpus by class."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.words import buffers, chunks


def grams(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each byte; the last ones run into zero bytes."""
    code = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.uint64)
    for i in range(size):
        code |= padded[i: i + len(data)] << np.uint64(8 * i)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(buckets)


def class_counts(docs: DataFrame, label: str, size: int, buckets: int,
                 prepare: Callable[[np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """Counts of every n-gram bucket for each value of ``label``, over all rows.

    Tasks add up their own rows first. What reaches the driver is ``buckets`` numbers for each
    label, however large the corpus is.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            data, offsets = buffers(batch.column("text"))
            found = grams(prepare(data), size, buckets).astype(np.int64)
            labels = batch.column("label").to_pylist()
            kinds = {value: i for i, value in enumerate(dict.fromkeys(labels))}
            kind = np.repeat([kinds[value] for value in labels], np.diff(offsets))
            counted = np.bincount(kind * buckets + found, minlength=len(kinds) * buckets).reshape(-1, buckets)
            for value, i in kinds.items():
                totals[value] = totals.get(value, 0) + counted[i]
        for value, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                ["label", "bucket", "n"])

    rows = (docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
            .select(F.col(label).cast("string").alias("label"), "text")
            .mapInArrow(count, "label string, bucket bigint, n bigint")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = rows.column("label").to_pylist()
    values = sorted(set(labels))
    out = np.zeros((len(values), buckets))
    where = {value: i for i, value in enumerate(values)}
    out[[where[x] for x in labels], rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return dict(zip(values, out, strict=True))
