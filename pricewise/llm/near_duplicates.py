"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds its distinct word shingles. Each of ``REGISTERS`` buckets keeps the
smallest hash of the set under the bucket's own hash function, compressed to its count of
leading zeros and ten mantissa bits. Registers are compared in bands to find candidates; a
Jaccard estimate, corrected for registers that agree by chance, drops hopeless ones; the
rest are confirmed on the full sets.

Equal sets become one class first. Within a band's bucket every class is compared with the
smallest one, which joins most of a group of near copies. Only classes that are still apart
are compared further, and only until each has a link to every component it can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.groups import dealt_out, parts
from pricewise.llm.storage import stored
from pricewise.llm.words import chunks, find_words, mix, span_hashes

BANDS = 24
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10

#: What tells the buckets' hash functions apart.
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, REGISTERS, dtype=np.uint64)

#: An estimate from 96 registers strays by 0.041 at a similarity of 0.8; five times that is allowed.
ESTIMATE_SLACK = 0.2

#: Classes whose full sets one task holds while it looks for their links.
ASKING_SETS = 256

#: Shingle hashes handled at once, so that the work stays in the processor's cache.
_BLOCK = 1 << 15


def shingle_sets(words_per_shingle: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and the bounds between texts.

    A text with fewer words than a shingle has one shingle of all its words; a text without
    words has none.
    """
    words = find_words(batch.column("text"))
    hashes, bounds = words.hashes(lower=True), words.bounds
    counts = np.diff(bounds)
    shingles = np.where(counts >= words_per_shingle, counts - words_per_shingle + 1, np.minimum(counts, 1))
    ends = np.cumsum(shingles)
    text = np.repeat(np.arange(len(counts)), shingles)
    starts = bounds[:-1][text] + np.arange(ends[-1] if len(ends) else 0) - (ends - shingles)[text]
    stops = np.minimum(starts + words_per_shingle, bounds[1:][text])
    values = span_hashes(hashes, starts, stops)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each non-empty set: leading zeros above ten mantissa bits."""
    full = np.flatnonzero(np.diff(bounds))
    least = np.full((len(full), REGISTERS), np.uint64(2**64 - 1))
    at = 0
    while at < len(full):  # whole sets, about a block of values at a time; one large set alone
        stop = max(at + 1, int(np.searchsorted(bounds[full], bounds[full[at]] + _BLOCK)))
        low, high = bounds[full[at]], bounds[full[stop - 1] + 1]
        for i, seed in enumerate(_SEEDS):
            hashed = (values[low:high] ^ seed) * (seed | np.uint64(1))
            hashed ^= hashed >> np.uint64(32)
            least[at:stop, i] = np.minimum.reduceat(hashed * np.uint64(0x9E3779B97F4A7C15),
                                                    bounds[full[at:stop]] - low)
        at = stop
    top = least >> np.uint64(11)  # 53 bits, exact as a double
    exponent = np.frexp(top.astype(np.float64))[1]
    zeros = 53 - exponent
    kept = (top << zeros.astype(np.uint64)) >> np.uint64(53 - 1 - MANTISSA_BITS)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | kept & np.uint64(2**MANTISSA_BITS - 1)).astype("<u2")


def _chance_agreement() -> float:
    """Chance that registers of two disjoint large sets of like size agree."""
    # The minimum's fraction after its leading one is close to uniform; its exponent is spread over few values.
    return 2.0**-MANTISSA_BITS / 3


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard estimate from registers (last axis), corrected for agreement by chance."""
    agree = (left == right).mean(-1)
    chance = _chance_agreement()
    return (agree - chance) / (1 - chance)


def _sketch_schema() -> str:
    return "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"


def _sketch_batches(words_per_shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values, bounds = shingle_sets(words_per_shingle, batch)
            sizes = np.diff(bounds)
            keys = []
            for shift in (np.uint64(1), np.uint64(2)):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + shift))])
                keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            registers: list = [None] * len(sizes)
            for i, row in zip(np.flatnonzero(sizes).tolist(), sketches(values, bounds), strict=True):
                registers[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys[0]), pa.array(keys[1]), pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return run


def _set_batches(words_per_shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values, bounds = shingle_sets(words_per_shingle, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))],
                ["doc_id", "shingles"])
    return run


def _band_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "<u2")
        keys = registers.reshape(len(batch), BANDS, BAND_REGISTERS).copy().view("<i8")[:, :, 0]
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(batch))),
             pa.array(keys.ravel()), pa.array(np.repeat(ids, BANDS))], ["band", "key", "id"])


def _likely(threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                           for c in ("sketch_a", "sketch_b"))
            keep = estimated_similarity(left, right) >= threshold - ESTIMATE_SLACK
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))
    return run


def _links_between(percent: int):
    """Links from each asking class to other components of its buckets, one for each component.

    Partners are tried on their full sets, the likeliest first, until one links. A pair that
    shares several bands is tried in the first of them only.
    """
    least = percent / 100

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking: list[tuple] = []
        for answers, table in parts(batches):
            ids, components, bands = (table.column(c).to_numpy() for c in ("id", "component", "number"))
            registers = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u2").reshape(-1, REGISTERS)
            lists = table.column("shingles").combine_chunks()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            values = lists.flatten().to_numpy().view(np.uint64)
            if not answers:
                asking = [(ids[i], registers[i], values[bounds[i]: bounds[i + 1]], {components[i]})
                          for i in range(len(ids))]
                continue
            before = int(bands[0])
            sizes = np.diff(bounds)
            found = []
            for own, sketch, shingles, joined in asking:
                score = estimated_similarity(registers, sketch)
                fits = np.flatnonzero((score >= least - ESTIMATE_SLACK) & ~np.isin(components, list(joined))
                                      & (100 * np.minimum(sizes, len(shingles)) >= percent * np.maximum(sizes, len(shingles))))
                same = registers[fits, : before * BAND_REGISTERS] == sketch[: before * BAND_REGISTERS]
                fits = fits[~same.reshape(len(fits), before, BAND_REGISTERS).all(2).any(1)]
                for i in fits[np.argsort(-score[fits], kind="stable")].tolist():
                    if components[i] in joined:
                        continue
                    other = values[bounds[i]: bounds[i + 1]]
                    at = np.searchsorted(shingles, other)
                    shared = int((shingles[np.minimum(at, len(shingles) - 1)] == other).sum())
                    if 100 * shared >= percent * (len(shingles) + len(other) - shared):
                        joined.add(components[i])
                        found.append((own, ids[i]))
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough. Both joins can split a much-wanted class's pairs."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return (pairs.join(right, "b").join(left, "a").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * union).select("a", "b"))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that new links connect; labels are ``id, component`` of every class."""
    ends = [labels.select(F.col("id").alias(c), F.col("component").alias(f"{c}_component")) for c in ("a", "b")]
    between = (links.join(ends[0], "a").join(ends[1], "b")
               .select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    merged = connected_components(between).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))
    return stored(labels.join(merged, "component", "left")
                  .select("id", F.coalesce("merged", "component").alias("component")), "labels")


def near_duplicate_components(docs: DataFrame, percent: int = 80, words_per_shingle: int = 5) -> DataFrame:
    """Near-duplicate groups of documents: one row per document.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    word shingles; words are split at ASCII white space after lower-casing A to Z. Returns
    ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest doc_id reachable over
    links, itself included) and ``kept`` (whether that is its own id).

    A null, empty or blank text has an empty set, is linked with nothing and is kept. Rows
    with the same doc_id and text come back once each with the same component; a null doc_id
    comes back with nulls in ``component_id`` and ``kept``. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = stored(texts.mapInArrow(_sketch_batches(words_per_shingle), _sketch_schema()), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                     .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")

    banded = classes.select("id", "sketch").mapInArrow(_band_batches, "band int, key bigint, id bigint")
    # Written out, so that the join below reads both sides as they are and can split a full bucket.
    shared = stored(banded.groupBy("band", "key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").drop("last"), "shared-keys")
    buckets = stored(banded.join(shared, ["band", "key"]).select("band", "key", "id", "first"), "buckets")

    members = buckets.select("id").distinct()
    sets = stored(texts.join(members.withColumnRenamed("id", "doc_id"), "doc_id")
                  .mapInArrow(_set_batches(words_per_shingle), "doc_id bigint, shingles array<bigint>")
                  .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "sets")

    with_first = buckets.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    sketch_of = classes.select("id", "sketch")
    likely = (with_first.join(sketch_of.toDF("b", "sketch_b"), "b").join(sketch_of.toDF("a", "sketch_a"), "a")
              .mapInArrow(_likely(percent / 100), "a bigint, b bigint"))
    labels = _joined(members.withColumn("component", F.col("id")), _confirmed(stored(likely, "pairs"), sets, percent))

    placed = buckets.join(labels, "id").select("band", "key", "id", "component")
    held = placed.groupBy("band", "key", "component").agg(F.count("*").alias("rows"))
    split = stored(held.groupBy("band", "key")
                   .agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "split-buckets")
    apart = (placed.join(split, ["band", "key"]).join(sketch_of, "id").join(sets, "id")
             .select("band", "key", "id", "component", "sketch", "shingles", F.col("band").alias("number"),
                     (F.col("component") != F.col("main")).alias("apart")))
    between = dealt_out(apart, ["band", "key"], "apart", ASKING_SETS).mapInArrow(
        _links_between(percent), "a bigint, b bigint")
    labels = _joined(labels, stored(between, "links"))

    found = classes.join(labels, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    return (sketched.join(found, same_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by their word pairs, at a similarity of 0.8."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_components(docs, percent=80, words_per_shingle=2)
