"""The tree of all beginnings that conversations share, for scoring or caching each beginning once.

Every prefix of a conversation has a digest that follows from the one before it. A count-min
sketch of all digests tells which prefixes occur once for certain: an estimate of one can't be too
low. From such a prefix on, a conversation shares nothing, and its rest becomes nodes on the spot.
Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import stored

#: Rows of the sketch, and cells of which a task sends what it has counted together.
ROWS = 4
SLICE = 1 << 16

#: Most cells of the sketch. Beyond a sixteenth as many turns it finds fewer lone prefixes.
MOST_CELLS = 1 << 26

#: Ids of conversations that end at one node travel in texts of so many.
IDS = 4096

_SIZE = 16


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: the digests of its prefixes and the characters of its turns.

    Turns come in order; 24 bytes are held for each turn of the one conversation being read.
    """
    done: list[tuple[int, bytes, bytes]] = []
    held, current = 0, None
    digests, chars, last = bytearray(), bytearray(), b""

    def out() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
            ["conv_id", "digests", "chars"])

    for batch in batches:
        for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")),
                                          strict=True):
            if conv != current:
                if current is not None:
                    done.append((current, bytes(digests), bytes(chars)))
                    held += len(digests)
                digests, chars, last, current = bytearray(), bytearray(), b"", conv
            if turn:
                said = role.encode()
                last = hashlib.blake2b(b"%s%d %s%s" % (last, len(said), said, text.encode()), digest_size=_SIZE).digest()
                digests += last
                chars += len(text).to_bytes(8, "little")
        if held > 1 << 20:
            yield out()
            done.clear()
            held = 0
    if current is not None:
        done.append((current, bytes(digests), bytes(chars)))
    yield out()


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The sketch's cell of each digest, in every one of its rows."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    row = np.arange(ROWS, dtype=np.uint64)
    return ((halves[:, :1] + row * halves[:, 1:]) % np.uint64(width) + row * np.uint64(width)).astype(np.int64)


def _recurring_cells(paths: DataFrame, width: int) -> np.ndarray:
    """For each cell of the sketch, whether it counts more than one prefix, as packed bits."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * width, np.uint8)  # two stands for more, too
        for batch in batches:
            cells, times = np.unique(_cells(batch.column("digests"), width), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(times, 2), 2)
        parts = counts.reshape(-1, min(SLICE, width))
        at = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), *(pa.array([np.packbits(parts[i] >= n).tobytes() for i in at], pa.binary()) for n in (1, 2))],
            ["slice", "once", "more"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *planes in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                once, more = (np.frombuffer(x, np.uint8) for x in planes)
                if at in merged:
                    known = merged[at]
                    once, more = once | known[0], more | known[1] | (once & known[0])
                merged[at] = once, more
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(merged), pa.int64()), pa.array([x.tobytes() for _, x in merged.values()], pa.binary())],
            ["slice", "more"])

    found = (paths.select("digests").mapInArrow(count, "slice bigint, once binary, more binary")
             .repartition("slice").mapInArrow(merge, "slice bigint, more binary").collect())
    bits = np.zeros((ROWS * width // min(SLICE, width), min(SLICE, width) // 8), np.uint8)
    for row in found:
        bits[row.slice] = np.frombuffer(row.more, np.uint8)
    return bits.ravel()


def _screened(recurring: np.ndarray, width: int):
    """One row per turn; ``place`` is negative before the first lone prefix, zero there, positive after it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                raw = batch.column("digests").to_pylist()
                turns = np.array([len(x) // _SIZE for x in raw])
                cells = _cells(batch.column("digests"), width)
                alone = ~(recurring[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool).all(1)
                before = np.cumsum(turns) - turns
                depth = np.arange(len(alone)) - np.repeat(before, turns)
                first = np.full(len(raw), 1 << 40)
                np.minimum.at(first, np.repeat(np.arange(len(raw)), turns)[alone], depth[alone])
                joined = b"".join(raw)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column("conv_id").to_numpy(), turns)), pa.array(depth + 1),
                     pa.array([joined[i: i + _SIZE] for i in range(0, len(joined), _SIZE)], pa.binary()),
                     pa.array(np.frombuffer(b"".join(batch.column("chars").to_pylist()), np.int64)),
                     pa.array(depth + 1 == np.repeat(turns, turns)), pa.array(depth - np.repeat(first, turns))],
                    ["conv_id", "depth", "digest", "chars", "ends", "place"])
    return run


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of conversations in order, as comma-separated texts of one node each."""
    for whole in batches:
        for start in range(0, len(whole), IDS):
            batch = whole.slice(start, IDS)
            held: dict[bytes, list[int]] = {}
            for digest, conv in zip(batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                held.setdefault(digest, []).append(conv)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()), pa.array([x[0] for x in held.values()], pa.int64()),
                 pa.array([",".join(map(str, x)) for x in held.values()], pa.string())], ["digest", "first", "ids"])


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read piece by piece."""
    current, state = None, None
    for batch in batches:
        done = []
        for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if digest != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = digest, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if done:
            yield _hashes(done)
    if state:
        yield _hashes([(current, state.hexdigest())])


def _hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    digest, value = zip(*done, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(value)], ["digest", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      most_cells: int = MOST_CELLS) -> DataFrame:
    """Every distinct beginning of the conversations, as a node of their common tree.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``,
    nulls first, then by role and text; a null role or text counts as empty. ``conversations`` may
    list more ``conv_id``, for conversations without turns; repeats don't matter. Rows without a
    ``conv_id`` take no part, other columns are ignored, and without a conversation there is no node.

    A node of depth d stands for all conversations that begin with the same d turns; the root,
    of depth 0, for all of them. Returns for each node ``conv_id`` (its smallest conversation),
    ``depth``, ``parent_conv_id`` (that of its parent; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes from here on), ``saved_tokens`` (summed
    from here on: the characters of a node's last turn for each of its conversations but one) and
    ``ends_sha256`` (of the comma-separated ids of conversations that end here, ascending).

    One task reads a conversation's turns in order, and one hashes the ids that end at a node;
    both go through them as a stream. ``most_cells`` bounds the sketch, in bits that reach the driver.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(True).alias("is_turn"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(False).alias("is_turn")).distinct()
        rows = rows.unionByName(more.withColumns({"role": F.lit(""), "text": F.lit("")}), allowMissingColumns=True)
    paths = stored(rows.where("conv_id is not null").repartition("conv_id")
                   .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "is_turn", "role", "text")
                   .mapInArrow(_paths, "conv_id bigint, digests binary, chars binary"), "paths")
    all_convs, least, all_turns = paths.agg(
        F.count("*"), F.min("conv_id"), F.sum(F.expr(f"octet_length(digests) div {_SIZE}"))).first()
    width = 1 << min(max(4 * int(all_turns or 0), 256), most_cells // ROWS).bit_length() - 1
    prefixes = stored(paths.mapInArrow(
        _screened(_recurring_cells(paths, width), width),
        "conv_id bigint, depth bigint, digest binary, chars bigint, ends boolean, place bigint"), "prefixes")

    shared = prefixes.where("place < 0")
    counted = shared.groupBy("digest").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.count_if("ends").alias("n_ends"))
    lone = {"n_convs": F.lit(1).cast("bigint"), "owner": F.col("conv_id"), "n_ends": F.lit(1).cast("bigint")}
    known = shared.join(counted, "digest").unionByName(prefixes.where("place = 0").withColumns(lone))

    # A node belongs to its smallest conversation, so each conversation adds up what it owns from its end on.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = (F.col("owner") == F.col("conv_id")).cast("bigint")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("bigint")
    sums = known.withColumns({
        "leaves": F.sum(own * leaf).over(upward), "saved": F.sum(own * (F.col("n_convs") - 1) * F.col("chars")).over(upward),
        "children": F.coalesce(F.lag(own).over(upward), F.lit(0)),
        "parent": F.coalesce(F.lead("owner").over(upward), F.lit(least).cast("bigint"))})
    nodes = sums.where("place < 0").groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.min(F.when(own == 1, F.col("parent"))).alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    alone = {"n_convs": one, "n_children": F.when(F.col("ends"), none).otherwise(one), "n_leaves": one, "saved_tokens": none,
             "ends_sha256": F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(""), 256)}
    heads = sums.where("place = 0").withColumn("parent_conv_id", F.col("parent")).withColumns(alone)
    tails = prefixes.where("place > 0").withColumn("parent_conv_id", F.col("conv_id")).withColumns(alone)

    root = F.lit(b"")
    ending = (shared.where("ends").select("digest", "conv_id")
              .union(paths.where("octet_length(digests) = 0").select(root.alias("digest"), "conv_id")))
    hashes = (ending.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")
              .mapInArrow(_joined_ids, "digest binary, first bigint, ids string")
              .repartition("digest").sortWithinPartitions("digest", "first").drop("first")
              .mapInArrow(_hashed_ids, "digest binary, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    below = stored(nodes.select("digest", *columns).unionByName(heads.select("digest", *columns, "ends_sha256"), True), "nodes")
    top = below.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                       F.sum("saved_tokens").alias("saved_tokens")).select(
        root.alias("digest"), F.lit(least).cast("bigint").alias("conv_id"), none.alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), F.lit(all_convs).cast("bigint").alias("n_convs"),
        "n_children", F.coalesce("n_leaves", one).alias("n_leaves"), F.coalesce("saved_tokens", none).alias("saved_tokens"))
    grouped = below.where("ends_sha256 is null").drop("ends_sha256").union(top.where(F.lit(all_convs > 0)))
    return (grouped.join(hashes, "digest", "left").select(
                *columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
            .union(below.where("ends_sha256 is not null").select(*columns, "ends_sha256"))
            .union(tails.select(*columns, "ends_sha256")))
