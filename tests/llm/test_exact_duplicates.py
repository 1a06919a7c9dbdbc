"""Exact duplicates against a plain grouping by text. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from pricewise.llm import exact_duplicates


def _expected(rows):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    groups = {}
    for (doc, text), key in zip(rows, plain):
        groups.setdefault(key, []).append((-len(text or ""), doc is None, doc))
    out = []
    for (doc, _), key in zip(rows, plain):
        keep = min(groups[key], key=lambda x: (x[0], x[1], x[2] or 0))[2]
        out.append((doc, keep, len(groups[key]), doc == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def _found(docs):
    return sorted((tuple(r) for r in exact_duplicates.exact_duplicate_groups(docs).collect()), key=str)


@pytest.fixture
def rows(monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BLOCK_BYTES", 8)
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab é\n", k=rng.choice([1, 5, 9, 40, 200]))) for _ in range(60)]
    texts += [" ".join(text) for text in texts[:30]] + [texts[40] + "c", "c" + texts[40], texts[41][:-9]]
    texts += ["abcdefgh" * 3, "abcdefgh" * 4, "abcdefgh" * 5, "abcdefgh" * 6, "abcdefgh" * 5, "", None, "\t \x0b", "\xa0"]
    return [*enumerate(texts), (3, texts[3]), (3, "another text under a used id"), (None, texts[50]), (None, None)]


def test_copies_match_a_plain_grouping(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, name int, block string")
    assert _found(docs.repartition(5)) == _expected(rows)
    assert _found(docs.where("false")) == []


def test_blocks_with_one_digest_keep_their_own_names(spark, rows, monkeypatch):
    proper = exact_duplicates._digest
    monkeypatch.setattr(exact_duplicates, "_digest", lambda block, salt: proper(
        block if salt else F.octet_length(block), salt))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert _found(docs) == _expected(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_copies_match_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    expected = tables.execute(exact_duplicates.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates.document_copies(spark, root).collect())) == sorted(expected)
