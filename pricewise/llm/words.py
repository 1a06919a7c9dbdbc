"""Words of whole texts as NumPy arrays, and hashes of word sequences.

Texts arrive as Arrow string arrays; every function here works on the arrays'
own buffers, so a batch costs a few passes over its bytes and no Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Hashes are polynomials over the field of this prime, so no pattern of words makes them collide.
_PRIME = (1 << 31) - 1
_BASES = (1_220_703_121, 1_803_647_933)

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODES = _rng.integers(1, _PRIME, 256, dtype=np.uint64) | _rng.integers(1, _PRIME, 256, dtype=np.uint64) << 31

_powers = [np.ones(1, np.uint32) for _ in _BASES]
_inverse_powers = [np.ones(1, np.uint32) for _ in _BASES]


def _grow_powers(length: int) -> None:
    """Tables of the bases' powers and their inverses, at least ``length`` long."""
    length = -(-length >> 16) << 16
    for i, base in enumerate(_BASES):
        for table, factor in ((_powers, base), (_inverse_powers, pow(base, -1, _PRIME))):
            while len(table[i]) < length:
                step = np.uint64(pow(factor, len(table[i]), _PRIME))
                more = table[i][: length - len(table[i])] * step % np.uint64(_PRIME)
                table[i] = np.concatenate([table[i], more.astype(np.uint32)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span; equal contents hash equally.

    Two polynomials in different bases, each of one half of the codes' lower 62 bits.
    """
    _grow_powers(len(codes) + 1)
    out = np.zeros(len(starts), np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    for i in range(len(_BASES)):
        terms = codes >> np.uint64(31 * i)
        terms &= np.uint64(_PRIME)
        terms *= _powers[i][: len(codes)]
        high = terms >> np.uint64(31)
        terms &= np.uint64(_PRIME)
        terms += high
        np.cumsum(terms, out=sums[1:])
        found = (sums[ends] - sums[starts]) % np.uint64(_PRIME)
        out |= found * _inverse_powers[i][starts] % np.uint64(_PRIME) << np.uint64(31 * i)
    return mix(out)


@dataclass
class Words:
    """Words of several texts: byte spans, and where each text's words begin."""

    data: np.ndarray      # all bytes of the texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # text i has words bounds[i] to bounds[i + 1]

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        return span_hashes(_BYTE_CODES[data], self.starts, self.ends)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    """Runs of bytes other than space, tab, line feed, VT, FF and carriage return."""
    data, offsets = buffers(texts)
    inside = np.concatenate([~_SPACE[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    cuts = offsets[1:][offsets[1:] > 0] - 1
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


#: Texts that cross a shuffle are compressed harder than Spark's shuffle files are.
_CODEC = "zstd"


def pack_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Compressed bytes and plain size of each text; null stays null."""
    codec = pa.Codec(_CODEC)
    plain = texts.cast(pa.binary()).to_pylist()
    return (pa.array([None if x is None else codec.compress(x, asbytes=True) for x in plain], pa.binary()),
            pa.array([None if x is None else len(x) for x in plain], pa.int64()))


def unpack_texts(packed: pa.Array, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Undo :func:`pack_texts`, a bounded amount at a time: batches of ``index`` and ``text``."""
    codec = pa.Codec(_CODEC)
    held, at, used = [], 0, 0
    for i, (data, size) in enumerate(zip(packed.to_pylist(), sizes.to_pylist(), strict=True)):
        held.append(b"" if data is None else codec.decompress(data, size, asbytes=True))
        used += size or 0
        if used >= CHUNK_BYTES or i == len(packed) - 1:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(at, i + 1), pa.int64()), pa.array(held, pa.binary()).cast(pa.string())],
                ["index", "text"])
            held, at, used = [], i + 1, 0
