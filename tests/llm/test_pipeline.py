"""What the stages of the corpus pipeline keep, and what they do to it. All texts are made up for the tests."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "aa", "x", len(t or ""), True) for i, t in texts], SCHEMA)


def _words(rng, count, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(count))


def test_language_stage_drops_texts_without_a_language(spark):
    rng = random.Random(1)
    docs = _docs(spark, [*((i, _words(rng, 40)) for i in range(20)), (30, None), (31, ""), (32, "12 ?!")])
    kept = pipeline.with_known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert pipeline.with_known_language(spark, docs.where("false"), "").count() == 0


def test_duplicate_and_repeat_stages(spark):
    rng = random.Random(2)
    passage, alone = _words(rng, 60), [_words(rng, 90) for _ in range(5)]
    texts = [(5, alone[0]), (3, alone[0]), (3, alone[0]), (7, alone[0] + " more"), (8, alone[1]), (8, alone[2]), (None, alone[3]),
             (10, f"{alone[4]} {passage}"), (11, f"{passage} tail"), (12, None)]
    docs = _docs(spark, texts)
    kept = pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(3, alone[0]), (8, alone[1]), (8, alone[2]), (0, alone[3]), (10, texts[7][1]), (11, texts[8][1]), (12, "")])
    cut = pipeline.without_repeats(spark, kept, "")
    found = {(r.doc_id, r.text.strip(), r.n_chars) for r in cut.where("doc_id >= 10").collect()}
    assert cut.columns == docs.columns and cut.count() == kept.count()
    assert found == {(10, alone[4], len(alone[4]) + 1), (11, "tail", 4), (12, "", 0)}
