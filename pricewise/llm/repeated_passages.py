"""Removal of passages that occur more than once in a corpus, found by recompression.

Recompression shortens a word sequence in rounds. Each round names runs of one symbol, then
names pairs of a left and a right symbol, the side being a bit of the symbol's own name. Names
are hashes of what they stand for, so all Spark tasks agree on them without talking to each
other, and equal passages get equal symbols except near their ends. For every symbol the
operator also knows which stretch of words settled it. A symbol whose stretch lies within a
window therefore turns up in every copy of that window, whatever surrounds the copies.

Each window is filed under the least such symbol, neighbouring windows mostly under the same
one. Symbols that occur once settle all their windows at once. Where a symbol recurs, whole
surroundings are compared first, and single windows only where those differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.storage import stored
from pricewise.llm.words import Words, buffers, chunks, find_words, mix, pack_texts, span_hashes, unpack_texts

ROUNDS = 3

#: A symbol settled by words outside its document gets a stretch that no window can hold.
_FAR = 1 << 40

_RUN = np.uint64(0xD6E8FEB86659FD93)
_PAIR = np.uint64(0xA0761D6478BD642F)


class Symbols:
    """A word sequence in symbols: names, and the first and last word that settled each."""

    def __init__(self, names: np.ndarray, document: np.ndarray):
        self.names, self.document = names, document
        self.low = np.arange(len(names))
        self.high = self.low + 1

    def _neighbours(self, values: np.ndarray, step: int, outside: int) -> np.ndarray:
        """The value of each symbol's neighbour, or ``outside`` where the document ends."""
        out = np.full(len(values), outside, values.dtype)
        same = self.document[1:] == self.document[:-1]
        if step > 0:
            out[:-1] = np.where(same, values[1:], outside)
        else:
            out[1:] = np.where(same, values[:-1], outside)
        return out

    def _merge(self, first: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        at = np.flatnonzero(first)
        if len(at):
            self.low, self.high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        self.names, self.document = names, self.document[at]

    def name_runs(self) -> None:
        """Replace each longest run of one symbol; its neighbours settle where it ends."""
        if not len(self.names):
            return
        first = np.ones(len(self.names), bool)
        first[1:] = (self.names[1:] != self.names[:-1]) | (self.document[1:] != self.document[:-1])
        at = np.flatnonzero(first)
        length = np.diff(np.append(at, len(self.names))).astype(np.uint64)
        names = np.where(length > 1, mix(self.names[at] * _RUN + length), self.names[at])
        self._merge(first, names, np.minimum(self.low, self._neighbours(self.low, -1, -_FAR)),
                    np.maximum(self.high, self._neighbours(self.high, 1, _FAR)))

    def name_pairs(self, number: int) -> None:
        """Replace each left symbol and the right symbol after it."""
        if not len(self.names):
            return
        right = (mix(self.names + np.uint64(number)) & np.uint64(1)).astype(np.int8)
        pairs = (right == 0) & (self._neighbours(right, 1, 0) == 1)
        second = np.zeros(len(pairs), bool)
        second[1:] = pairs[:-1]
        # A left symbol stays alone because of what follows it, a right one because of what precedes it.
        low = np.where((right == 1) & ~second, np.minimum(self.low, self._neighbours(self.low, -1, -_FAR)), self.low)
        high = np.where((right == 0) & ~pairs, np.maximum(self.high, self._neighbours(self.high, 1, _FAR)), self.high)
        after = np.roll(self.names, -1)
        names = np.where(pairs, mix(self.names * _PAIR + after), self.names)
        self._merge(~second, names[~second], low, high)


def _least_within(low: np.ndarray, high: np.ndarray, windows: int, width: int) -> np.ndarray:
    """For every window start, the first listed stretch that lies within the window, or -1.

    A stretch suits an interval of starts. Two overlapping powers of two cover each interval;
    halving them level by level brings the least index down to single starts.
    """
    start, stop = np.maximum(high - width, 0), np.minimum(low, windows - 1)
    index = np.arange(len(low))
    usable = (start <= stop) & (low >= 0) & (high - low <= width)
    start, stop, index = start[usable], stop[usable], index[usable]
    level = np.frexp((stop - start + 1).astype(np.float64))[1] - 1
    best = np.full(windows, len(low))
    for k in range(int(level.max(initial=0)), -1, -1):
        chosen = level == k
        np.minimum.at(best, start[chosen], index[chosen])
        np.minimum.at(best, stop[chosen] - (1 << k) + 1, index[chosen])
        if k:
            half = 1 << (k - 1)
            shifted = best.copy()
            shifted[half:] = np.minimum(shifted[half:], best[:-half])
            best = shifted
    return np.where(best < len(low), best, -1)


def _windows(words: Words, width: int) -> np.ndarray:
    """First words of all windows that lie within one text."""
    inside = np.zeros(len(words.starts) + 1, np.int32)
    has = np.diff(words.bounds) >= width
    np.add.at(inside, words.bounds[:-1][has], 1)
    np.add.at(inside, words.bounds[1:][has] - width + 1, -1)
    return np.flatnonzero(np.cumsum(inside))


def filed_windows(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows that are filed under one symbol.

    Returns for each group its first window, its number of windows, the key it is filed
    under and a hash of everything the group covers, the symbol's place included. Equal
    windows have equal keys wherever they lie. A window that holds no settled symbol, as in
    one endless run, is its own key.
    """
    hashes = words.hashes()
    starts = _windows(words, width)
    symbols = Symbols(hashes, np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)))
    for number in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(number)
    settled = (symbols.low >= 0) & (symbols.high - symbols.low <= width)
    low, high = symbols.low[settled], symbols.high[settled]
    content = span_hashes(hashes, low, high)
    order = np.argsort(content, kind="stable")
    low, high, content = low[order], high[order], content[order]
    symbol = _least_within(low, high, len(hashes), width)[starts] if len(starts) else starts
    first = np.ones(len(starts), bool)
    first[1:] = (starts[1:] != starts[:-1] + 1) | (symbol[1:] != symbol[:-1]) | (symbol[1:] < 0)
    at = np.flatnonzero(first)
    count = np.diff(np.append(at, len(starts)))
    begin, symbol = starts[at], symbol[at]
    whole = span_hashes(hashes, begin, begin + count - 1 + width)
    alone = symbol < 0
    place = np.where(alone, 0, low[symbol] - begin) if len(low) else np.zeros(len(begin), np.int64)
    key = np.where(alone, whole, content[symbol]) if len(low) else whole
    return begin, count, key, mix(whole + place.astype(np.uint64))


def _stretches(begin: np.ndarray, count: np.ndarray, text: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Join groups of windows that follow each other in a text, then cut them to at most ``most`` windows."""
    first = np.ones(len(begin), bool)
    first[1:] = (begin[1:] != begin[:-1] + count[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(first)
    total = np.add.reduceat(count, at) if len(at) else count
    pieces = -(-total // most)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return (np.repeat(begin[at], pieces) + most * number, np.minimum(most, np.repeat(total, pieces) - most * number),
            np.repeat(text[at], pieces))


def _file(width: int):
    """Groups of windows under their keys, and stretches without a key that are known to recur.

    A group that occurs more than once in a batch is settled there: it is filed once, for others
    to find, and all its copies become stretches. Endlessly repeated words thus cost few rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = find_words(batch.column("text"))
            begin, count, key, whole = filed_windows(words, width)
            text = np.searchsorted(words.bounds, begin, "right") - 1
            _, once, group, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            known = copies[group] > 1
            known_begin, known_count, known_text = _stretches(
                begin[known], count[known], text[known], width)
            begin, count, text = (np.concatenate([x[once], more]) for x, more in (
                (begin, known_begin), (count, known_count), (text, known_text)))
            unnamed = pa.nulls(len(known_begin), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(key[once].view(np.int64)), unnamed]),
                 pa.concat_arrays([pa.array(whole[once].view(np.int64)), unnamed]),
                 batch.column("row").take(pa.array(text)),
                 pa.array((begin - words.bounds[text]) * 64 + count)], ["key", "whole", "row", "place"])
    return run


def _single_windows(width: int):
    """Hash every window of the listed groups of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("groups").to_pylist()
            for texts in unpack_texts(batch.column("packed"), batch.column("size")):
                words = find_words(texts.column("text"))
                listed = [(bound + g["place"] // 64, g["place"] % 64, g["context"], g["copies"] > 1)
                          for bound, i in zip(words.bounds.tolist(), texts.column("index").to_pylist())
                          for g in groups[i]]
                begin, count, context, copied = (np.array(x) for x in zip(*listed, strict=True))
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                starts = np.repeat(begin, count) + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(words.hashes(), starts, starts + width).view(np.int64)),
                     pa.array(np.repeat(context, count)), pa.array(number.astype(np.int32)),
                     pa.array(np.repeat(copied, count))], ["window", "context", "number", "copied"])
    return run


def _cut(width: int):
    """Take the words under repeated windows out of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("row_id"), batch.column("repeated")
            for texts in unpack_texts(batch.column("packed"), batch.column("size")):
                words = find_words(texts.column("text"))
                indexes = texts.column("index")
                listed = found.take(indexes)
                begin, mask = (listed.flatten().field(c).to_numpy() for c in ("place", "mask"))
                text = pc.list_parent_indices(listed).to_numpy()
                begin = words.bounds[text] + begin // 64
                repeated = np.zeros(len(words.starts) + 1, bool)
                for number in range(width):
                    repeated[begin[mask >> number & 1 == 1] + number] = True
                so_far = np.cumsum(repeated[:-1])
                removed = so_far > 0
                removed[width:] = so_far[width:] > so_far[:-width]
                lost = np.concatenate([[0], np.cumsum(removed)])[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(indexes), pa.array(np.diff(words.bounds)), pa.array(np.diff(lost)),
                     _without(texts.column("text"), words, removed)], ["row_id", "n_words", "n_removed", "kept_text"])
    return run


def _without(texts: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts less the marked words and the white space after them."""
    if not removed.any():
        return texts
    offsets = buffers(texts)[1]
    # A word reaches to the next one of its text, the last word to the end of the text.
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    stops = np.minimum(np.append(words.starts[1:], offsets[-1]), offsets[text + 1])
    edges = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edges, words.starts[removed], np.int8(1))
    np.add.at(edges, stops[removed], np.int8(-1))
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data.compress(kept))).cast(pa.string())


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed, sizes = pack_texts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("row"), packed, sizes], ["row_id", "row", "packed", "size"])


def without_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words occurring more than once.

    ``docs`` has ``doc_id`` and ``text``; words are runs of anything but ASCII white space.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the text without the
    removed words and the white space after each. Windows are judged on the input: all copies
    of a repeated passage go, the first one too, also within one document.

    A null text counts as empty and comes back empty; a text shorter than a window keeps every
    word. Rows that repeat a document are copies of each other. Other columns are ignored.
    ``width`` may be at most 63.
    """
    texts = docs.select(F.col("doc_id").alias("row_id"), "text").withColumn("row", F.xxhash64("row_id", "text"))
    spans = stored(texts.where("text is not null").select("row", "text")
                   .mapInArrow(_file(width), "key bigint, whole bigint, row bigint, place bigint"), "windows")
    # Written out, so that the join below reads both sides as they are and can split a frequent key.
    recurring = stored(spans.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                                F.max("whole").alias("high"))
                       .where("n > 1 and key is not null").drop("n"), "keys")
    found = stored(spans.join(recurring, "key").select(
        F.xxhash64("key", "whole").alias("context"), "row", "place", (F.col("low") == F.col("high")).alias("same")),
        "recurring")

    packed = texts.select("row_id", "row", "text").mapInArrow(
        _pack, f"row_id {texts.schema['row_id'].dataType.simpleString()}, row bigint, packed binary, size bigint")
    groups = (found.where("not same").groupBy("context")
              .agg(F.count("*").alias("copies"), F.min(F.struct("row", "place")).alias("first"))
              .groupBy("first.row").agg(F.collect_list(F.struct("first.place", "context", "copies")).alias("groups")))
    windows = stored(packed.drop("row_id").join(groups, "row")
                     .mapInArrow(_single_windows(width), "window bigint, context bigint, number int, copied boolean"),
                     "single-windows")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("copied").alias("copied"))
    bit = F.expr("shiftleft(1L, number)")
    masks = (windows.join(repeated.where("n > 1 or copied").select("window"), "window")
             .groupBy("context").agg(F.bit_or(bit).alias("mask")))

    every = F.expr("shiftrightunsigned(-1L, 64 - cast(place % 64 as int))")
    marked = (found.where("same").union(spans.where("key is null").select("key", "row", "place", F.lit(True)))
              .select("row", "place", every.alias("mask"))
              .union(found.where("not same").join(masks, "context").select("row", "place", "mask"))
              .distinct().groupBy("row").agg(F.collect_list(F.struct("place", "mask")).alias("repeated")))
    return (packed.join(marked, "row", "left")
            .mapInArrow(_cut(width), f"row_id {texts.schema['row_id'].dataType.simpleString()}, "
                                     "n_words bigint, n_removed bigint, kept_text string")
            .withColumnRenamed("row_id", "doc_id"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that recur in the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs, width=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
