"""Near-duplicate vectors by spherical-cap filters, confirmed by their exact cosine.

The filters are directions from a random product code: one codeword for the first half of
the dimensions and one for the second, after a random rotation that spreads any vector evenly
over both. Each vector is decoded to all directions that exceed its own threshold, which is set so that
``CAPS`` do; with one threshold for all, some vectors would exceed none and lose their links. Vectors
within a small angle share most of their caps, others hardly any, so a join on label and cap finds
the pairs to verify. At a cosine of 0.98 two vectors share 18 to 20 of 32 caps on average; none
of 2,000 simulated pairs shared none, however unevenly their length was spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.groups import dealt_out, parts
from pricewise.llm.storage import stored

CAPS = 32

#: Codewords of either half. They follow the number of vectors, so that caps stay as full as they are.
LEAST_CODEWORDS, MOST_CODEWORDS = 1024, 1 << 15

#: Members compared with the asking ones at once.
_ROWS = 2048


def codewords(vectors: int) -> int:
    """A power of two whose square, the number of caps, is about as large as the number of places in them."""
    return min(MOST_CODEWORDS, max(LEAST_CODEWORDS, 1 << ((CAPS * vectors).bit_length() + 1) // 2))


@cache
def _codebooks(dimensions: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit codewords, as columns, for either half of the rotated dimensions."""
    random = np.random.Generator(np.random.PCG64(dimensions))
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    books = []
    for part in (rotation[:, :half], rotation[:, half:]):
        book = random.normal(size=(part.shape[1], size))
        books.append(part @ (book / np.maximum(np.linalg.norm(book, axis=0), 1e-300)))
    return tuple(books)


def exceeded_caps(vectors: np.ndarray, size: int = LEAST_CODEWORDS) -> np.ndarray:
    """The ``CAPS`` directions of the product code nearest to each unit vector.

    A pair of codewords can be among them only if the product of its ranks within the two
    halves is at most ``CAPS``, so few combinations are scored.
    """
    best, scores = [], []
    for book in _codebooks(vectors.shape[1], size):
        score = vectors @ book
        top = np.argpartition(-score, CAPS, axis=1)[:, :CAPS]
        value = np.take_along_axis(score, top, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        best.append(np.take_along_axis(top, order, 1))
        scores.append(np.take_along_axis(value, order, 1))
    ranks = np.arange(1, CAPS + 1)
    first, second = np.nonzero(np.multiply.outer(ranks, ranks) <= CAPS)
    total = scores[0][:, first] + scores[1][:, second]
    chosen = np.argpartition(-total, CAPS - 1, axis=1)[:, :CAPS]
    caps = best[0][:, first] * size + best[1][:, second]
    return np.sort(np.take_along_axis(caps, chosen, 1), axis=1).astype(np.int32)


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components as bytes, or null for vectors that can't be compared."""
    for batch in batches:
        lists = batch.column("vector")
        sizes = [-1 if size is None else size for size in lists.value_lengths().to_pylist()]
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        ends = np.cumsum(np.maximum(sizes, 0))
        raw = []
        for end, size in zip(ends.tolist(), sizes, strict=True):
            vector = values[end - max(size, 0): end] + 0.0  # makes -0.0 equal to 0.0
            length = np.linalg.norm(vector)
            if length > 0 and np.isfinite(length):
                raw.append(vector.tobytes())
            else:  # also rescues components so large or small that their squares don't fit
                most = np.abs(vector).max() if size > 0 else 0.0
                raw.append((vector / most).tobytes() if most > 0 and np.isfinite(most) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(raw, pa.binary())],
            ["vec_id", "label", "raw"])


def _caps(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            caps: list = [None] * len(batch)
            raw = batch.column("raw").to_pylist()
            for size in {len(x) for x in raw}:
                rows = [i for i, x in enumerate(raw) if len(x) == size]
                for start in range(0, len(rows), _ROWS):
                    some = rows[start: start + _ROWS]
                    for i, found in zip(some, exceeded_caps(_unit([raw[i] for i in some]), words), strict=True):
                        caps[i] = found
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(caps, pa.list_(pa.int32()))], ["id", "caps"])
    return run


class _Part:
    """Asking vectors of one cap: how many links each has found here, and which hang together."""

    def __init__(self, table: pa.Table):
        self.ids, self.cap = table.column("id").to_numpy(), table.column("cap")[0].as_py()
        self.unit = _unit(table.column("raw").to_pylist())
        self.caps = np.array(table.column("caps").to_pylist())
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))
        self.outside: list[tuple[int, int]] = []
        # A pair is counted in the first cap that both are in, so the earlier ones matter.
        self.earlier = np.append(np.unique(self.caps[self.caps < self.cap]), np.int32(-1))
        self.own = self._flags(self.caps)

    def _flags(self, caps: np.ndarray) -> np.ndarray:
        flags = np.zeros((len(caps), len(self.earlier)), np.float32)
        at = np.searchsorted(self.earlier[:-1], caps)
        known = self.earlier[at] == caps
        flags[np.nonzero(known)[0], at[known]] = 1
        return flags

    def meet(self, table: pa.Table, cosine: float) -> None:
        ids, caps = table.column("id").to_numpy(), np.array(table.column("caps").to_pylist())
        linked = self.unit @ _unit(table.column("raw").to_pylist()).T >= cosine
        itself = self.ids[:, None] == ids
        linked &= ~itself
        linked &= self.own @ self._flags(caps).T == 0
        if not linked.any():
            return
        self.links += linked @ table.column("copies").to_numpy()
        met = np.flatnonzero(linked.any(0))
        linked = (linked | itself)[:, met]
        while True:  # spread the smallest group over links until nothing changes
            least = np.where(linked, self.group[:, None], len(self.ids)).min(0)
            new = np.minimum(self.group, np.where(linked, least, len(self.ids)).min(1))
            if (new == self.group).all():
                break
            parent = np.arange(len(self.ids))
            np.minimum.at(parent, self.group, new)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]
        away = ~np.isin(ids[met], self.ids)
        self.outside += zip(ids[met][away].tolist(), self.ids[least[away]].tolist(), strict=True)

    def result(self) -> pa.RecordBatch:
        found = np.flatnonzero(self.links)
        more = np.array(self.outside, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([self.ids[found], more[:, 0]])),
             pa.array(np.concatenate([self.links[found], np.zeros(len(more), np.int64)])),
             pa.array(np.concatenate([self.ids[self.group[found]], more[:, 1]]))], ["id", "links", "near"])


def _verified(cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for answers, table in parts(batches):
            if not answers:
                if part:
                    yield part.result()
                part = _Part(table)
                continue
            for start in range(0, len(table), _ROWS):
                part.meet(table.slice(start, _ROWS), cosine)
        if part:
            yield part.result()
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Returns one
    row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable over links, itself included) and ``kept`` (whether that is its
    own id). Vectors that are null, empty or zero, or hold a null or non-finite component, and
    vectors without a label are linked with nothing. Only vectors of equal length are
    compared. Rows that repeat a vec_id count as vectors of their own; a null vec_id takes no
    part and comes back with nulls. Other columns are ignored.

    Equal vectors are counted as one with a weight. The rest meet within a cap in parts of
    bounded size, and a pair counts only in the first cap that both share, so links are summed
    without a row for any pair.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    whole = F.when(~F.exists("vector", lambda x: x.isNull() | F.isnan(x)), F.col("vector"))
    packed = stored(rows.withColumn("vector", whole)
                    .mapInArrow(_packed, "vec_id bigint, label string, raw binary"), "vectors")
    usable = "raw is not null and label is not null and vec_id is not null"
    classes = stored(packed.where(usable).groupBy("label", "raw")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    capped = stored(classes.mapInArrow(_caps(codewords(classes.count())), "id bigint, caps array<int>"), "caps")

    exploded = capped.join(classes.select("id", "label"), "id").select(
        "id", "label", F.explode("caps").alias("cap"))
    shared = exploded.groupBy("label", "cap").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    meeting = (exploded.join(shared.where("low < high").drop("low", "high"), ["label", "cap"])
               .join(capped, "id").join(classes.select("id", "raw", "copies"), "id")
               .withColumns({"asks": F.lit(True), "size": F.length("raw"), "cap_number": F.col("cap")}))
    found = stored(
        dealt_out(meeting.select("label", "cap_number", "size", "asks", "id", "cap", "caps", "raw", "copies"),
                  ["label", "cap_number", "size"], "asks")
        .mapInArrow(_verified(cosine), "id bigint, links bigint, near bigint"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    placed = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "raw", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (packed.join(placed, ["label", "raw"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within each label, at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=0.98)
