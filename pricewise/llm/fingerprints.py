"""Similarity digests of texts from their most improbable stretches.

Every stretch of ``WINDOW`` bytes has an entropy. Over a whole corpus some entropies are
common and others rare; a stretch is the more improbable, the rarer its entropy. Stretches that
are the rarest in many of the neighbourhoods they belong to become a text's features. They are
hashed into a chain of Bloom filters, each closed after ``FEATURES``. Two digests are compared
by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricewise.llm.words import _BYTE_CODES, buffers, chunks, span_hashes

WINDOW = 16
#: Neighbourhoods, of as many stretches as a stretch has bytes, that a feature is the rarest of.
LEAST_WINS = 4
FILTER_BYTES = 256
FEATURES = 160
BITS_PER_FEATURE = 5

#: Entropies are told apart in this many steps.
STEPS = 1024
_LANES = 2048

_counts = np.arange(WINDOW + 1)
_TERMS = np.rint(_counts * np.log2(np.maximum(_counts, 1)) * (1 << 12)).astype(np.int64)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy step of the stretch that begins at each byte but the last ``WINDOW - 1``.

    Slides over many parts of the data at once: each takes a byte in and lets one go.
    """
    total = len(data) - WINDOW + 1
    if total <= 0:
        return np.zeros(0, np.int64)
    lanes = min(_LANES, total)
    steps = -(-total // lanes)
    padded = np.concatenate([data, np.zeros(steps * lanes - total, np.uint8)])
    column = np.arange(lanes, dtype=np.int32) * 256
    taken = np.lib.stride_tricks.as_strided(padded, (steps + WINDOW - 1, lanes), (1, steps)) + column
    held = np.zeros(lanes * 256, np.int8)
    spread = np.zeros(lanes, np.int32)
    out = np.empty((steps, lanes), np.int32)
    gain = np.diff(_TERMS).astype(np.int32)
    for step in range(steps + WINDOW - 1):
        comes = taken[step]
        before = held.take(comes)
        spread += gain.take(before)
        held[comes] = before + 1
        if step >= WINDOW - 1:
            out[step - WINDOW + 1] = spread
            goes = taken[step - WINDOW + 1]
            after = held.take(goes) - 1
            spread -= gain.take(after)
            held[goes] = after
    return ((_TERMS[-1] - out.T.ravel()[:total]) * (STEPS - 1)) // _TERMS[-1]


def entropy_counts(docs: DataFrame, column: str = "text") -> np.ndarray:
    """How often each entropy step occurs in all texts. ``STEPS`` numbers reach the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS, np.int64)
        for batch in chunks(batches, column):
            data, offsets = buffers(batch.column(column))
            found = entropies(data)
            whole = np.ones(len(found), bool)
            for end in offsets[1:-1].tolist():
                whole[max(0, end - WINDOW + 1): end] = False
            total += np.bincount(found[whole], minlength=STEPS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS)), pa.array(total)], ["step", "n"])

    out = np.zeros(STEPS, np.int64)
    for row in docs.select(column).mapInArrow(count, "step bigint, n bigint").groupBy("step").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def _least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """Least of each ``reach`` values in a row; ``reach`` is a power of two."""
    step = 1
    while step < reach:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def digests(texts: pa.Array, rarity: np.ndarray) -> list[bytes]:
    """Chained Bloom filters of each text; nothing for an empty one.

    Texts too short for a full neighbourhood give their rarest stretch, those shorter than a
    stretch give themselves as the one feature.
    """
    data, offsets = buffers(texts)
    rank = rarity[entropies(data)]
    ordered = rank * (len(data) + 1) + np.arange(len(rank))
    winners = _least_ahead(ordered, WINDOW) % (len(data) + 1) if len(rank) >= WINDOW else np.zeros(0, np.int64)
    needed = 2 * WINDOW - 1
    begins = np.arange(len(winners))
    text = np.searchsorted(offsets, begins, "right") - 1
    winners = winners[begins + needed <= offsets[text + 1]]
    starts = np.flatnonzero(np.bincount(winners, minlength=1) >= LEAST_WINS)
    ends = starts + WINDOW
    bounds = np.searchsorted(starts, offsets)
    few = np.flatnonzero((np.diff(bounds) == 0) & (np.diff(offsets) > 0))
    if len(few):
        low, high = offsets[few], offsets[few + 1]
        short = high - low < WINDOW
        at = np.array([a if s else a + int(rank[a: b - WINDOW + 1].argmin())
                       for a, b, s in zip(low.tolist(), high.tolist(), short.tolist(), strict=True)])
        starts, ends = np.concatenate([starts, at]), np.concatenate([ends, np.where(short, high, at + WINDOW)])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        bounds = np.searchsorted(starts, offsets)
    hashes = span_hashes(_BYTE_CODES[data], starts, ends)
    features = np.diff(bounds)
    filters = -(-features // FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    place = np.arange(len(starts)) - np.repeat(bounds[:-1], features)
    chain = np.repeat(first[:-1], features) + place // FEATURES
    bits = np.zeros(int(first[-1]) * FILTER_BYTES * 8, np.uint8)
    for i in range(BITS_PER_FEATURE):
        bits[chain * FILTER_BYTES * 8 + (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BYTES * 8 - 1)).astype(np.int64)] = 1
    packed = np.packbits(bits).tobytes()
    return [packed[a * FILTER_BYTES: b * FILTER_BYTES] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def likeness(left: bytes, right: bytes) -> float:
    """Mean over the shorter digest's filters of the best overlap beyond chance, from 0 to 1."""
    if not left or not right:
        return float(left == right)
    one, other = (np.unpackbits(np.frombuffer(x, np.uint8)).reshape(-1, FILTER_BYTES * 8).astype(np.float32)
                  for x in sorted((left, right), key=len))
    sizes = other.sum(1)
    best = []
    for start in range(0, len(one), 256):
        some = one[start: start + 256]
        own = some.sum(1)[:, None]
        chance = own * sizes / (FILTER_BYTES * 8)
        most = np.minimum(own, sizes)
        best.append(((some @ other.T - chance) / np.maximum(most - chance, 1e-9)).max(1))
    return float(np.clip(np.concatenate(best), 0, 1).mean())


@F.pandas_udf(DoubleType())
def digest_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two digests as written by :func:`add_fingerprints`; null if either is null."""
    return pd.Series([None if a is None or b is None else likeness(base64.b64decode(a), base64.b64decode(b))
                      for a, b in zip(left, right, strict=True)], dtype="float64")


def with_likeness(found: DataFrame, digest: str, other: str, near_other: str, near_next: str) -> DataFrame:
    """Add each row's likeness between two digests, and between its first and the following row's.

    Rows keep their order, and each partition counts by itself: its last row has no following one
    and gets a null, as do rows with a null digest. Digests come from :func:`add_fingerprints`.
    """
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in found.dtypes), f"`{near_other}` double, `{near_next}` double"])

    def near(left: str | None, right: str | None) -> float | None:
        return None if left is None or right is None else likeness(base64.b64decode(left), base64.b64decode(right))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            last = batch.slice(len(batch) - 1) if len(batch) else last
            yield from compared(rows, len(rows) - 1)
        if last:
            yield from compared(pa.Table.from_batches([last]), 1)

    def compared(rows: pa.Table, size: int) -> list[pa.RecordBatch]:
        own, others = rows.column(digest).to_pylist(), rows.column(other).to_pylist()
        made = [[near(own[i], others[i]) for i in range(size)],
                [near(own[i], own[i + 1]) if i + 1 < len(own) else None for i in range(size)]]
        out = rows.slice(0, max(size, 0))
        for name, values in zip((near_other, near_next), made, strict=True):
            out = out.append_column(name, pa.array(values, pa.float64()))
        return out.to_batches()

    return found.mapInArrow(run, schema)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], counts: np.ndarray) -> DataFrame:
    """Replace text columns by their digests.

    ``columns`` maps each text column to the name of its digest, a base64 string; ``counts``
    comes from :func:`entropy_counts` over the corpus. Equal texts have equal digests. A null or
    empty text has an empty digest, which is like no other but itself. Repeated rows give equal
    rows; all other columns are kept.
    """
    rarity = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    others = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks([whole], next(iter(columns))):
                made = []
                for column in columns:
                    rows = pa.RecordBatch.from_arrays([batch.column(column)], [column])
                    made.append(pa.array([base64.b64encode(x).decode() for part in chunks([rows], column)
                                          for x in digests(part.column(column), rarity)], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in others), *made], [*others, *columns.values()])

    kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, *columns).mapInArrow(run, ", ".join([*kept, *(f"`{c}` string" for c in columns.values())]))
