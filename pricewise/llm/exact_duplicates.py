"""Groups of documents with the same text, white space aside, by naming blocks and pairs of names.

A text is cut into blocks of fixed size. Blocks are gathered and sorted by content, and each
content gets an integer name. Then neighbouring names are paired, pairs are sorted and named in the
same way, and so on until one name stands for the whole text. Names come from contents and pairs
themselves, so two texts share a name exactly if they are equal. A content that occurs once
needs no name: no other text can equal its own.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.storage import stored

BLOCK_BYTES = 1 << 14

#: What :func:`document_copies` returns.
DOCUMENT_COPIES_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS text
    FROM documents),
groups AS (
    SELECT text, first(doc_id ORDER BY n_chars DESC, doc_id) AS keep_id, count(*) AS group_size
    FROM plain GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM plain JOIN groups USING (text)
"""

#: Tells the rows of different documents apart, also if they share an id.
_DOCUMENT = ["doc_id", "version"]


def _digest(block: Column, salt: int) -> dict[str, Column]:
    """A short stand-in for a block, under which its name finds the way back to its documents."""
    return {"low": F.xxhash64(F.lit(2 * salt), block), "high": F.xxhash64(F.lit(2 * salt + 1), block)}


def _blocks(docs: DataFrame) -> DataFrame:
    """One row per block of each text without white space: its place, the last one's, and the bytes."""
    text = F.coalesce(docs["text"], F.lit(""))
    plain = docs.select("doc_id", F.xxhash64("text").alias("version"), F.length(text).alias("n_chars"),
                        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("plain"))
    cut = plain.select(*_DOCUMENT, "n_chars", F.sha2("plain", 256).alias("text_sha256"),
                       F.encode("plain", "UTF-8").alias("data"))
    last = F.expr(f"cast(greatest(octet_length(data) - 1, 0) div {BLOCK_BYTES} as int)")
    return (cut.withColumn("last", last).withColumn("place", F.explode(F.sequence(F.lit(0), "last")))
            .withColumn("block", F.expr(f"substring(data, place * {BLOCK_BYTES} + 1, {BLOCK_BYTES})")).drop("data"))


def _named(rows: DataFrame, content: list[str], kept: list[str]) -> DataFrame:
    """Distinct contents in sorted order within each task's share, with an integer name and their number."""
    return stored(rows.groupBy(*content).agg(F.count("*").alias("n")).sortWithinPartitions(*content)
                  .select(*kept, "n", F.monotonically_increasing_id().alias("name")), "names")


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """Names of all blocks that occur more than once."""
    for salt in count():
        keyed = blocks.withColumns(_digest(F.col("block"), salt))
        names = _named(keyed, ["block", "low", "high"], ["low", "high"])
        if names.groupBy("low", "high").count().where("count > 1").isEmpty():
            return keyed.join(names.where("n > 1"), ["low", "high"]).select(*_DOCUMENT, "place", "last", "name")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are equal once ASCII white space is taken out.

    ``docs`` has ``doc_id`` and ``text``; null counts as empty, and empty texts equal each other.
    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of the group's row with the most
    characters in its original text, then the smallest doc_id, nulls last), ``group_size`` in rows,
    ``kept`` (whether ``doc_id`` is ``keep_id``) and ``text_sha256`` of the text without white
    space. Rows that repeat an id and its text are copies like any other and are kept or dropped
    together. Other columns are ignored; an empty table gives no rows.

    Only contents that occur more than once go on to the next step, and copies are counted before
    they are shuffled, so the steps after the first see little more than the copies.
    """
    blocks = stored(_blocks(docs), "blocks")
    named = stored(_named_blocks(blocks), "named")
    found = []
    for level in count():
        found.append(named.where("last = 0").select(*_DOCUMENT, F.lit(level).alias("level"), "name"))
        longer = named.where("last > 0")
        if longer.isEmpty():
            break
        pairs = (longer.groupBy(*_DOCUMENT, "last", F.shiftright("place", 1).alias("pair"))
                 .agg(F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.min(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
                 # A pair that lacks a name it should have belongs to a text without copies.
                 .where("left is not null and (right is not null or 2 * pair = last)")
                 .select(*_DOCUMENT, F.shiftright("last", 1).alias("last"), F.col("pair").alias("place"),
                         "left", F.coalesce("right", F.lit(-1)).alias("right")))
        names = _named(pairs, ["left", "right"], ["left", "right"]).where("n > 1").drop("n")
        named = stored(pairs.join(names, ["left", "right"]).drop("left", "right"), "named")

    identity = reduce(DataFrame.union, found).distinct().withColumnsRenamed({c: f"own_{c}" for c in _DOCUMENT})
    rows = blocks.where("place = 0").select(*_DOCUMENT, "n_chars", "text_sha256")
    placed = stored(rows.join(identity, F.col("doc_id").eqNullSafe(F.col("own_doc_id"))
                              & (F.col("version") == F.col("own_version")), "left"), "placed")
    alone = placed.where("name is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    copies = placed.where("name is not null")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = copies.groupBy("level", "name").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return copies.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256").union(alone)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of each other, and which row of each group stays."""
    return exact_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
