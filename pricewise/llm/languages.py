"""Languages of documents as mixtures.

Every language has a model of byte trigrams. A document's words are taken as drawn from a
mixture of languages, whose proportions expectation-maximisation estimates from the words'
likelihoods. How many languages a document has is settled by the likelihood less a penalty
for each further one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from pricewise.llm.byte_grams import class_counts, grams
from pricewise.llm.words import chunks, find_words

GRAM = 3
BUCKETS = 1 << 16
ROUNDS = 12

#: Rounds after which the proportions are good enough to see whether a second language may pay.
FIRST_ROUNDS = 4

#: What a text without a letter, or one that nothing was learned for, is given.
UNDETERMINED = "und"

#: ASCII letters in lower case, bytes of other characters as they are, anything else a space.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[ord("a"): ord("z") + 1] = _LETTERS[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def letters(data: np.ndarray) -> np.ndarray:
    return _LETTERS[data]


def learn_languages(docs: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages found in ``label`` and the log probability of each trigram bucket (rows) in each.

    All rows with a text and a label count. Smoothing adds half a trigram to each bucket.
    """
    counts = class_counts(docs, label, GRAM, BUCKETS, letters)
    if not counts:
        return [], np.zeros((BUCKETS, 0))
    table = np.stack(list(counts.values()), 1) + 0.5
    return list(counts), np.log(table / table.sum(0))


def _mixture(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray,
             rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and its log likelihood.

    ``likelihood`` has a row for each word, scaled so that its largest entry is 1.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    document, first = np.repeat(np.arange(len(words)), words), np.cumsum(words) - words
    for _ in range(rounds):
        weight = likelihood * share.astype(np.float32)[document]
        weight /= weight.sum(1, keepdims=True) + 1e-300
        share = np.add.reduceat(weight, first) / words[:, None]
    fit = np.log((likelihood * share.astype(np.float32)[document]).sum(1) + 1e-300)
    return share, np.add.reduceat(fit, first)


def language_shares(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Each text's proportion of every language; a row of zeros for a text without words."""
    found = find_words(texts)
    shares = np.zeros((len(texts), table.shape[1]))
    words = np.diff(found.bounds)
    full = np.flatnonzero(words)
    if not len(full) or not table.shape[1]:
        return shares
    data = letters(found.data)
    bucket = grams(np.concatenate([[0x20], data]).astype(np.uint8), GRAM, BUCKETS)[:-1]  # around each byte
    bucket[data == 0x20] = BUCKETS  # a row of zeros
    known = np.concatenate([table, np.zeros((1, table.shape[1]))]).astype(np.float32)
    word = np.add.reduceat(known[bucket], found.starts, axis=0)
    likelihood = np.exp(word - word.max(1, keepdims=True))
    words = words[full]

    best, fit = _mixture(likelihood, words, np.ones((len(full), table.shape[1])), FIRST_ROUNDS)
    rank = np.argsort(np.argsort(-best, axis=1, kind="stable"), axis=1, kind="stable")
    chosen = (rank == 0).astype(float)
    single = np.add.reduceat(np.log(likelihood[np.arange(len(likelihood)), np.repeat(best.argmax(1), words)] + 1e-30),
                             np.cumsum(words) - words)
    # A second language costs the logarithm of the number of words; most texts can't earn that.
    mixed = np.flatnonzero(fit - single > np.log(words + 1) - 1)
    if len(mixed):
        rows = np.isin(np.repeat(np.arange(len(words)), words), mixed)
        chosen[mixed] = _penalised(likelihood[rows], words[mixed], rank[mixed], chosen[mixed], -single[mixed])
    shares[full] = chosen
    return shares


def _penalised(likelihood: np.ndarray, words: np.ndarray, rank: np.ndarray,
               chosen: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Add languages by rank as long as some document's fit gains more than the penalty."""
    for languages in range(2, rank.shape[1] + 1):
        share, fit = _mixture(likelihood, words, (rank < languages).astype(float))
        cost = (languages - 1) * np.log(words + 1) - fit
        better = cost < least
        if not better.any():
            break
        chosen, least = np.where(better[:, None], share, chosen), np.where(better, cost, least)
    return chosen


_PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                          StructField("languages", MapType(StringType(), DoubleType()))])


def _predictions(texts: pa.Array, languages: list[str], table: np.ndarray) -> pa.Array:
    shares = language_shares(texts, table)
    top = shares.argmax(1) if languages else np.zeros(len(texts), int)
    names, scores, mixed = [], [], []
    for text, row, i in zip(texts, shares, top.tolist(), strict=True):
        known = bool(languages) and row.any() and any(map(str.isalpha, text.as_py()))
        names.append(languages[i] if known else UNDETERMINED)
        scores.append(min(1.0, float(row[i])) if known else 0.0)
        mixed.append([(languages[j], float(row[j])) for j in np.flatnonzero(row > 0.005)] if known else [])
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
         pa.array(mixed, pa.map_(pa.string(), pa.float64()))], [field.name for field in _PREDICTION])


def language_model(labelled: DataFrame) -> Callable[[Column], Column]:
    """Learn from ``text`` and ``lang`` of ``labelled`` rows; the result predicts a text column.

    A prediction is a struct of ``lang_pred`` (the language with the largest share), ``score``
    (that share, 0 to 1) and ``languages`` (share by language). A text that is null or has no
    letter, and any text if no row is labelled, is ``und`` with score 0. Whole texts are judged
    one by one, so repeated rows and further columns make no difference.
    """
    languages, table = learn_languages(labelled)
    model = labelled.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.chunked_array([
            _predictions(batch.column("text"), languages, model.value)
            for batch in chunks([pa.RecordBatch.from_arrays([texts], ["text"])])]).combine_chunks()

    # Marked so that a filter on the prediction doesn't compute it a second time.
    return predict.asNondeterministic()


def is_held_out(column: str = "doc_id"):
    """A fixed third of all documents, by the checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    prediction = language_model(docs.where(~is_held_out()))("text")
    return (docs.select("doc_id", is_held_out().alias("held_out"), prediction.alias("found"))
            .select("doc_id", "held_out", "found.*"))
