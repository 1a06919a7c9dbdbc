"""A training corpus from raw documents: language, quality, duplicates, repeats and packing.

Each stage takes the documents that the one before it kept and returns what stays of them; the
last returns packed token sequences. :func:`run` writes every stage's result as Parquet in the
shared folder and hands the written table on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.languages import UNDETERMINED, language_model
from pricewise.llm.near_duplicates import near_duplicate_components
from pricewise.llm.quality_sampling import good_documents, importance_sample
from pricewise.llm.repeated_passages import without_repeated_passages
from pricewise.llm.sequence_packing import pack_sequences
from pricewise.llm.storage import stored


def with_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents of which one known language makes up at least half; ``lang`` becomes that one."""
    found = language_model(docs)("text")
    return (docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
            .where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= 0.5))
            .select(*(F.col("found.lang_pred" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns)))


def of_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that importance resampling draws, given the labelled good ones."""
    _, selected = importance_sample(docs, good_documents(spark.read.parquet(f"{root}/labels.parquet")))
    return docs.where(selected)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id.

    Documents that share an id but not a text are kept or dropped together.
    """
    kept = near_duplicate_components(docs).where("kept").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")))


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages of 50 words that occur more than once out of the texts; every document stays."""
    others = [c for c in docs.columns if c != "text"]
    cut = without_repeated_passages(docs.select(F.struct(*others).alias("doc_id"), "text"))
    columns = {c: F.col(f"doc_id.`{c}`") for c in others} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of all documents in training sequences of 2,048."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
