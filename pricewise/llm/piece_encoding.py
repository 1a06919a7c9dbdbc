"""SentencePiece ids of whole texts with the source bytes behind every piece, and back to text.

A SentencePiece model first rewrites a text: at each place the longest source string that its
compiled character map knows is replaced, and spaces become a visible mark. This module
applies that map itself and records which source byte each rewritten byte came from, so that
every piece is projected onto the original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.word_codes import WordCodes, flat
from pricewise.llm.words import _BYTE_CODES, buffers, chunks, span_hashes

#: What a space becomes.
MARK = "▁"


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """Source strings and their replacements in a model's compiled character map.

    The map is a double-array trie of 32-bit units, its size before it, and after it the
    replacements, each ended by a zero byte. A unit holds a label in its low byte, a leaf flag
    in bit 8 and the distance to its children from bit 10 on, in steps of 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4: 4 + size], "<u4").tolist()
    targets = compiled[4 + size:]

    def children(node: int) -> int:
        return node ^ ((units[node] >> 10) << (8 if units[node] >> 9 & 1 else 0))

    rules, open_nodes = {}, [(b"", children(0))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        for byte in range(1, 256):
            node = base ^ byte
            if node < len(units) and units[node] & 0x800000FF == byte:
                source, below = prefix + bytes([byte]), children(node)
                if units[node] >> 8 & 1:
                    at = units[below] & 0x7FFFFFFF
                    rules[source] = targets[at: targets.index(b"\0", at)]
                open_nodes.append((source, below))
    return rules


def rewrite(text: bytes, rules: dict[bytes, bytes]) -> tuple[bytes, np.ndarray]:
    """The text after longest-prefix replacement, and for each of its bytes where its source ends."""
    longest = max(map(len, rules), default=0)
    out, ends, at = [], [], 0
    while at < len(text):
        for size in range(min(longest, len(text) - at), 0, -1):
            target = rules.get(text[at: at + size])
            if target is not None:
                break
        else:  # a whole character stays as it is
            size = 1
            while at + size < len(text) and text[at + size] & 0xC0 == 0x80:
                size += 1
            target = text[at: at + size]
        at += size
        out.append(target)
        ends += [at] * len(target)
    return b"".join(out), np.array(ends, np.int64)


class PieceModel:
    """A SentencePiece model that can say where its pieces come from."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            raw = file.read()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(raw)
        spec = proto.normalizer_spec
        if spec.remove_extra_whitespaces or not (spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError(f"{path}: only models that keep all white space and mark it are supported")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.rules = character_map(spec.precompiled_charsmap)
        pieces = [piece.piece for piece in proto.pieces]
        is_byte = [piece.type == sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE for piece in proto.pieces]
        self.piece_bytes = np.array([1 if byte else len(piece.encode()) for piece, byte in zip(pieces, is_byte)])
        # Without a piece that goes on after a mark inside it, no merge crosses the start of a word.
        self.by_word = not self.rules and not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        lone_mark = self.processor.piece_to_id(MARK)
        self.words = WordCodes(lambda words: flat([
            ids if word else [lone_mark] for word, ids in zip(words, self.processor.encode(words, num_threads=1))]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the source byte at which each piece ends, and the texts' bounds."""
        data, offsets = buffers(texts)
        if not self.by_word:
            return self._encode_whole(data.tobytes(), offsets)
        space = data == 0x20
        first = space.copy()
        first[1:] &= ~space[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        opening = np.zeros(len(data) + 1, bool)
        opening[begins] = True
        bounds = np.searchsorted(starts, offsets)
        starts = starts + ~opening[starts]  # the model itself puts one mark before what it encodes
        ids, counts = self.words.encode(data, starts, ends, span_hashes(_BYTE_CODES[data], starts, ends))
        id_bounds = np.concatenate([[0], np.cumsum(counts)])[bounds]

        # Every rewritten byte's source: three for a space, and three from nowhere at a text's start.
        made = np.where(space, 3, 1)
        source = np.repeat(np.arange(1, len(data) + 1), made)
        made_before = np.concatenate([[0], np.cumsum(made)])[offsets[:-1]]
        text = np.repeat(np.arange(len(texts)), np.diff(id_bounds))
        reach = np.cumsum(self.piece_bytes[ids])
        reach_before = np.concatenate([[0], reach])[id_bounds[:-1]]
        place = made_before[text] + reach - reach_before[text] - 3
        piece_ends = np.where(place > made_before[text], source[place - 1] if len(source) else 0, offsets[:-1][text])
        return ids, piece_ends - offsets[:-1][text], id_bounds

    def _encode_whole(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = np.array(self.processor.encode(data[start:stop].decode(), num_threads=1), np.int32)
            rewritten, source = rewrite(data[start:stop], self.rules)
            made = np.where(np.frombuffer(rewritten, np.uint8) == 0x20, 3, 1)
            source = np.concatenate([np.zeros(4, np.int64), np.repeat(source, made)])
            ids.append(found)
            ends.append(source[np.cumsum(self.piece_bytes[found])])
        return (np.concatenate(ids), np.concatenate(ends), np.cumsum([len(x) for x in ids]))


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _encoded(path: str, id_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        for batch in chunks(batches):
            ids, ends, bounds = model.encode(batch.column("text"))
            listed = ids.tolist()
            cuts = bounds.tolist()
            decoded = [model.processor.decode(listed[a:b]) if b > a else "" for a, b in zip(cuts[:-1], cuts[1:])]
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32())), pa.array(decoded, pa.string())],
                [id_column, "ids", "piece_ends", "decoded"])
    return run


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Encode each row's whole ``text`` with a SentencePiece model and decode it again.

    Returns the id column, ``ids`` (as the library gives them, without begin or end ids),
    ``piece_ends`` (the byte of the source text at which each piece ends; it begins where the
    one before ends) and ``decoded``. A null text counts as empty and has no ids. Rows are
    independent, so repeated ids are fine; other columns are ignored. ``model_path`` must be
    readable on every executor.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(
        _encoded(model_path, id_column), f"`{id_column}` {kind}, ids array<int>, piece_ends array<int>, decoded string")


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    encoded = encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
