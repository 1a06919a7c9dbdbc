"""Hard negatives for training on vectors: rows of other labels that score almost like a positive.

All rows are dealt out in blocks, and each block becomes an R-tree, packed by sorting and tiling along
one coordinate after the other. A box of the tree bounds every inner product with the rows in it,
coordinate by coordinate. A search opens the most promising box first and leaves out
boxes that lie outside all wanted ranges of scores or can't beat the worst row held.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.groups import parts
from pricewise.llm.storage import stored

#: Rows in a box of the lowest level, and boxes in one above.
LEAF = 256
FAN = 16

#: Most rows of a block, which one task holds.
BLOCK_ROWS = 1 << 17


class Tree:
    """An R-tree over the rows of one label."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        order = np.concatenate(list(self._tiles(points, np.argsort(ids, kind="stable"), 0)))
        self.points, self.ids = points[order], ids[order]
        cuts = np.arange(0, len(ids), LEAF)
        low, high = np.minimum.reduceat(self.points, cuts), np.maximum.reduceat(self.points, cuts)
        least = np.minimum.reduceat(self.ids, cuts)
        self.levels = [(low, high, least)]
        while len(low) > 1:
            cuts = np.arange(0, len(low), FAN)
            low, high, least = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((low, high, least))

    def _tiles(self, points: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
        """Cut rows into slabs along an axis, and each slab along the next, down to single boxes."""
        boxes = -(-len(rows) // LEAF)
        if boxes > 1:
            rows = rows[np.argsort(points[rows, axis], kind="stable")]
        left = points.shape[1] - axis
        if boxes == 1 or left == 1:
            yield rows
            return
        slabs = max(2, round(boxes ** (1 / left)))
        size = -(-boxes // slabs) * LEAF
        for start in range(0, len(rows), size):
            yield from self._tiles(points, rows[start: start + size], axis + 1)

    def bounds(self, level: int, start: int, stop: int, up: np.ndarray, down: np.ndarray):
        """Least and greatest inner product with any row of some boxes, and the boxes' smallest ids."""
        low, high, least = (x[start:stop] for x in self.levels[level])
        return low @ up + high @ down, high @ up + low @ down, least


class _Best:
    """The best rows of one range of scores: higher scores first, ties by smaller id."""

    def __init__(self, low: float, high: float, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def wants(self, low: float, high: float, least: int) -> bool:
        """Whether a box can hold a row that belongs here."""
        if low > self.high or high < self.low:
            return False
        most = min(high, self.high)
        return len(self.ids) < self.most or (most, -least) > (self.scores[-1], -self.ids[-1])

    def floor(self) -> float:
        """No row with a lower score is wanted any more."""
        return self.low if len(self.ids) < self.most else self.scores[-1]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]


def search(trees: list[Tree], query: np.ndarray, wanted: list[_Best], without: int | None = None) -> None:
    """Fill ``wanted`` with rows of all trees but the one with the id ``without``."""
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    queue = []
    for number, tree in enumerate(trees):
        level = len(tree.levels) - 1
        low, high, least = tree.bounds(level, 0, 1, up, down)
        queue.append((-high[0], number, level, 0, low[0], least[0]))
    heapify(queue)
    while queue:
        high, number, level, box, low, least = heappop(queue)
        if -high < min(best.floor() for best in wanted):
            return
        useful = [best for best in wanted if best.wants(low, -high, least)]
        if not useful:
            continue
        tree = trees[number]
        if level:
            start, stop = box * FAN, (box + 1) * FAN
            found = zip(*(x.tolist() for x in tree.bounds(level - 1, start, stop, up, down)), strict=True)
            for child, (low, high, least) in enumerate(found, start):
                heappush(queue, (-high, number, level - 1, child, low, least))
            continue
        rows = slice(box * LEAF, (box + 1) * LEAF)
        scores, ids = tree.points[rows] @ query, tree.ids[rows]
        if without is not None:
            scores, ids = scores[ids != without], ids[ids != without]
        for best in useful:
            best.add(scores, ids)


def _whole(steps: int):
    """Components as whole numbers, or null for vectors that can't be compared exactly."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.maximum(lists.value_lengths().fill_null(0).to_numpy(), 0)
            ends = np.cumsum(sizes)
            values = np.floor(steps * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            raw = []
            for start, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
                vector = values[start:end]
                exact = end > start and np.abs(vector).max() < 1 << 26 and vector @ vector < 1 << 52
                raw.append(vector.astype(np.int32).tobytes() if exact else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "is_anchor")), pa.array(raw, pa.binary())],
                ["vec_id", "label", "is_anchor", "raw"])
    return run


def _vector(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.int32).astype(np.float64)


def _searched(same_label: bool, most: int):
    """Per asking row and range of scores, the best rows of each block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[tuple[int, str], Tree] = {}
        for asking, table in parts(batches):
            labels, raw, ids = (table.column(c).to_pylist() for c in ("label", "raw", "vec_id"))
            if not asking:
                groups: dict[tuple[int, str], list[int]] = {}
                for i, label in enumerate(labels):
                    groups.setdefault((len(raw[i]), label), []).append(i)
                trees = {key: Tree(np.stack([_vector(raw[i]) for i in rows]), np.array([ids[i] for i in rows]))
                         for key, rows in groups.items()}
                continue
            out = []
            for vec_id, label, vector, ranges in zip(ids, labels, raw, table.column("ranges").to_pylist(), strict=True):
                wanted = [_Best(r["low"], r["high"], most) for r in ranges]
                search([tree for (size, own), tree in trees.items()
                        if size == len(vector) and (own == label) == same_label], _vector(vector), wanted, vec_id)
                out += [(vec_id, r["key"], found, int(score)) for r, best in zip(ranges, wanted, strict=True)
                        for found, score in zip(best.ids.tolist(), best.scores.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 4)],
                ["anchor_id", "key", "found_id", "score"])
    return run


def _best_rows(rows: DataFrame, asking: DataFrame, blocks: int, same_label: bool, most: int) -> DataFrame:
    """Let every asking row search all blocks, and keep the best of what they find, with a rank from 1."""
    columns = ["label", "raw", "vec_id", "ranges"]
    ranges = asking.schema["ranges"].dataType
    every = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = (rows.withColumn("ranges", F.lit(None).cast(ranges)).select("part", F.lit(False).alias("answers"), *columns)
           .union(every.select("part", F.lit(True).alias("answers"), *columns)))
    found = met.repartition(blocks, "part").sortWithinPartitions("part", "answers").mapInArrow(
        _searched(same_label, most), "anchor_id bigint, key bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), steps: int = 256) -> DataFrame:
    """Find rows of other labels whose score comes close to that of an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``; ``anchors`` is a
    condition on these columns. Components are rounded down to whole numbers of ``1 / steps``. A row's
    score is its inner product with the anchor in these units, so scores are exact; higher ones
    come first, ties by smaller vec_id. An anchor's positives are its best ``positives`` other rows of
    the same label. For each of them, the result holds the best ``negatives`` rows of other
    labels whose score is within ``percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Fewer are fewer rows, and
    without any there is none.

    Rows with a null id or label take no part, nor do vectors that are null or empty, hold a null or
    non-finite component, or are so long that scores would leave the range of exact doubles. Only
    vectors of equal size meet. Of rows that repeat a vec_id, the one with the least label and
    vector counts. Other columns are ignored.

    Each anchor is sent to every block once in either search, so the work grows with anchors times
    rows, while a task holds one block of at most about ``BLOCK_ROWS`` rows.
    """
    whole = F.when(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.col("vector"))
    found = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                            F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"),
                            F.col("embedding").cast("array<double>").alias("vector"))
             .withColumn("vector", whole)
             .mapInArrow(_whole(steps), "vec_id bigint, label string, is_anchor boolean, raw binary")
             .where("vec_id is not null and label is not null and raw is not null"))
    distinct = stored(found.groupBy("vec_id").agg(F.min(F.struct("label", "raw", "is_anchor")).alias("row"))
                      .select("vec_id", "row.*"), "vectors")
    spark = vectors.sparkSession
    blocks = max(spark.sparkContext.defaultParallelism, -(-distinct.count() // BLOCK_ROWS))
    rows = distinct.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    every = F.array(F.struct(F.lit(0).cast("bigint").alias("key"), F.lit(float("-inf")).alias("low"),
                             F.lit(float("inf")).alias("high")))
    asking = distinct.where("is_anchor")
    near = stored(_best_rows(rows, asking.withColumn("ranges", every), blocks, True, positives), "positives")

    low, high = percent
    scores = near.select("anchor_id", F.col("score").alias("key")).distinct().withColumns({
        "low": F.expr(f"cast((key * {low} + pmod(-key * {low}, 100)) div 100 as double)"),
        "high": F.expr(f"cast((key * {high} - pmod(key * {high}, 100)) div 100 as double)")})
    ranges = scores.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("key", "low", "high")).alias("ranges"))
    far = _best_rows(rows, asking.join(ranges, "vec_id"), blocks, False, negatives)
    return (near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(far.withColumnRenamed("key", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
