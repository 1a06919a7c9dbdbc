"""Packing token sequences of documents into training sequences of fixed capacity.

Harmonic packing sorts lengths into classes by how many of them fill a bin: the k-th class
holds what fits k times into the capacity, and each of its bins takes exactly k pieces. Here
documents may be cut, so they are cut to lengths that fill their bins almost to the last
token. No bin depends on another, and every worker numbers its own share of a class.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import stored
from pricewise.llm.word_codes import WordCodes, flat
from pricewise.llm.words import chunks, find_words

#: Stands between words that are encoded together; words that hold it are encoded by themselves.
BETWEEN = "\x01"
#: Words encoded together. The tokenizer holds a hundred bytes and more for each of their characters.
TOGETHER = 2048

#: Of a bin's capacity, the share that may stay empty in a class: 8 tokens of 2,048.
SPARE = 1 / 256


@cache
def class_lengths(capacity: int) -> list[int]:
    """Lengths, in ascending order, that fill a bin up to the spare share when repeated."""
    return sorted({capacity // k for k in range(1, capacity + 1)
                   if capacity - k * (capacity // k) <= capacity * SPARE})


@cache
def _cut_rest(length: int, capacity: int) -> tuple[int, ...]:
    lengths, cuts = class_lengths(capacity), []
    while length:
        cuts.append(lengths[bisect_right(lengths, length) - 1])
        length -= cuts[-1]
    return tuple(cuts)


def cut(length: int, capacity: int) -> list[int]:
    """Piece lengths of a document: whole bins first, then ever smaller classes."""
    return [capacity] * (length // capacity) + list(_cut_rest(length % capacity, capacity))


@cache
def _codes(path: str) -> WordCodes:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def plain(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    mark = plain([BETWEEN])[0]

    def together(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one text with marks between them, which costs half as much."""
        if len(mark) == 1 and not any(BETWEEN in word for word in words):
            ids = np.array(plain([f" {BETWEEN} ".join(words)])[0], np.int32)
            marks = ids == mark[0]
            ends = np.append(np.flatnonzero(marks), len(ids))
            if len(ends) == len(words):
                return ids[~marks], np.diff(ends, prepend=-1) - 1
        return flat(plain(words))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [together(words[i: i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    return WordCodes(encode)


def _pieces(path: str, end_id: int, capacity: int, id_column: str, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _codes(path)
        for batch in chunks(batches):
            words = find_words(batch.column("text"))
            ids, counts = codes.encode(words.data, words.starts, words.ends, words.hashes())
            bounds = np.concatenate([[0], np.cumsum(counts)])[words.bounds]
            rows, starts, lengths, totals, sums, held = [], [], [], [], [], []
            for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                tokens = np.append(ids[low:high], end_id).astype("<u4")
                at = 0
                for length in cut(len(tokens), capacity):
                    piece = tokens[at: at + length]
                    rows.append(i)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(len(tokens))
                    sums.append(zlib.crc32(piece.tobytes()))
                    if with_ids:
                        held.append(piece.astype(np.int32))
                    at += length
            columns = [batch.column(id_column).take(pa.array(rows, pa.int64())),
                       *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = [id_column, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(held, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def _fill(capacity: int):
    """Best fit, longest piece first, for the few pieces that no full bin took."""
    def run(frames):
        held = list(frames)
        if not held:
            return
        frame = pd.concat(held, ignore_index=True)
        order = np.argsort(-frame["length"].to_numpy(), kind="stable")
        room: list[int] = []
        number, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
        for i, length in zip(order.tolist(), frame["length"].to_numpy()[order].tolist(), strict=True):
            fits = [(left, k) for k, left in enumerate(room) if left >= length]
            if not fits:
                fits = [(capacity, len(room))]
                room.append(capacity)
            left, k = min(fits)
            number[i], offset[i] = k, capacity - left
            room[k] = left - length
        yield frame.assign(sequence_id=frame["sequence_id"] + number, offset=offset)
    return run


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Cut every document's tokens into pieces and place them in sequences of ``capacity``.

    ``tokenizer_path`` is a tokenizers file whose model never joins text across white space;
    ``end_id`` follows each document. Returns one row per piece: the id column, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence; with ``with_ids`` also the
    ids. Pieces of a sequence follow each other without gaps from offset 0.

    A null or empty text is a document of the end id alone. Rows are documents of their own even
    if they repeat an id; other columns are ignored; an empty table gives no rows.

    What doesn't fill a class's last bin is less than one bin for each class length, whatever
    the corpus holds, so one task places all of that.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
              + ", ids array<int>" * with_ids)
    pieces = stored(docs.select(id_column, "text").mapInArrow(
        _pieces(tokenizer_path, end_id, capacity, id_column, with_ids), schema), "pieces")

    order = [id_column, "start", "ids_crc32", "doc_tokens"]
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    counts = shared.groupBy("length", "share").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "share", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    per_bin = F.floor(F.lit(capacity) / F.col("length"))
    classes = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).withColumn(
        "bins", F.floor(F.col("pieces") / per_bin))
    # One row per class length, so a single ordered window is as small as the list of lengths.
    running = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    classes = stored(classes.select("length", "bins", F.coalesce(F.sum("bins").over(running), F.lit(0)).alias("base"),
                                    F.sum("bins").over(Window.partitionBy()).alias("all_bins")), "classes")

    numbered = (shared.withColumn("number", F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)))
                .join(first, ["length", "share"]).join(F.broadcast(classes), "length")
                .withColumn("number", F.col("number") - 1 + F.col("before")))
    columns = [*pieces.columns, "sequence_id", "offset"]
    full = (numbered.where(F.col("number") < F.col("bins") * per_bin)
            .withColumn("sequence_id", F.col("base") + F.floor(F.col("number") / per_bin))
            .withColumn("offset", F.col("number") % per_bin * F.col("length")).select(*columns))
    rest = (numbered.where(F.col("number") >= F.col("bins") * per_bin)
            .select(*pieces.columns, F.col("all_bins").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))
    filled = rest.repartition(1).mapInPandas(_fill(capacity), rest.schema)
    return full.union(filled)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' word-level BPE tokens in sequences of 2,048."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_sequences(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/word_bpe_49k.json")
