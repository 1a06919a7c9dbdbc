"""Comparing the members of a group with each other when a group may be of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Asking members that one task holds at once; a larger group is dealt out over more tasks.
ASKING = 1024


def dealt_out(members: DataFrame, keys: list[str], asking: str, most: int = ASKING) -> DataFrame:
    """Arrange groups so that some members meet all members of their group, in bounded tasks.

    ``keys`` name a group and the boolean column ``asking`` marks the members that look for
    partners. Every ``most`` of them make a part; a part gets them first (``answers`` is
    false) and then every member of the group. Rows come partitioned and sorted by ``part``.
    """
    sizes = members.groupBy(*keys).agg(F.count_if(asking).alias("asking_rows")).where("asking_rows > 0")
    sized = members.join(sizes.select(*keys, F.ceil(F.col("asking_rows") / most).alias("parts")), keys)
    part = F.xxhash64(*keys, F.col("slot"))
    rest = [c for c in members.columns if c not in (*keys, asking)]
    askers = sized.where(asking).withColumn("slot", F.pmod(F.xxhash64(*rest[:1]), "parts"))
    answering = sized.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return (askers.select(part.alias("part"), F.lit(False).alias("answers"), *rest)
            .union(answering.select(part.alias("part"), F.lit(True).alias("answers"), *rest))
            .repartition("part").sortWithinPartitions("part", "answers"))


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
    """Go through parts in order: ``(False, askers)`` opens a part, ``(True, some members)`` follow."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        part = batch.column("part").to_numpy()
        answers = batch.column("answers").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (answers[1:] != answers[:-1])) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            piece = batch.slice(start, stop - start)
            if not answers[start]:
                if last != part[start]:
                    held, last = [], part[start]
                held.append(piece)
                continue
            if held:
                yield False, pa.Table.from_batches(held)
                held = []
            yield True, pa.Table.from_batches([piece])
