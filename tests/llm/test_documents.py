"""Duplicates, repeats, languages, quality and fingerprints of documents, against brute force.

All texts are made up for the tests.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricewise.llm import fingerprints, languages, near_duplicates, quality_sampling, repeated_passages, words

SPLIT = r"[\x20\x09-\x0D]+"


def _split(text):
    return [w for w in re.split(SPLIT, text or "") if w]


def _corpus(seed=1, size=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(size)]
    for text in base[:25]:  # copies with a few other words
        for _ in range(rng.randint(1, 5)):
            copy = text.split()
            for _ in range(max(1, len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            base.append("\n".join([" ".join(copy[:5]), " ".join(copy[5:])]))
    return [*base, base[0], base[0], "", None, " \t\n", "one", "ONE", "a b", "é\x0bÀ à", "x " * 300, "x " * 200, " "]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", True) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, component_id string, kept boolean")


def test_words_match_a_plain_split():
    texts = _corpus()
    found = words.find_words(pa.array(texts, pa.string()))
    assert np.diff(found.bounds).tolist() == [len(_split(t)) for t in texts]
    raw = found.data.tobytes()
    seen = {}
    for a, b, value in zip(found.starts, found.ends, found.hashes(lower=True).tolist()):
        assert seen.setdefault(raw[a:b].lower(), value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    texts = _corpus()
    sets = []
    for text in texts:
        w = _split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and component[i] != component[j] and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    rows = near_duplicates.near_duplicate_components(_frame(spark, texts), words_per_shingle=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_tables(spark):
    empty = _frame(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicate_components(empty).count() == 0
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_components(rows).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found if r.doc_id) == [(1, True), (1, True)]
    assert [r.kept for r in found if r.doc_id is None] == [None]


@pytest.mark.parametrize("width", [5, 63])
def test_repeated_passages_match_all_windows(spark, width):
    texts = _corpus(seed=2)
    texts += [f"start{i} " + texts[3] * 2 + f" end{i}" for i in range(3)]
    texts += ["la li " * 90 + "lu", "ho la li " + "la li " * 40, texts[5]]
    split = [_split(t) for t in texts]
    seen = {}
    for w in split:
        for i in range(len(w) - width + 1):
            seen[tuple(w[i:i + width])] = seen.get(tuple(w[i:i + width]), 0) + 1
    expected = {}
    for doc, w in enumerate(split):
        gone = {k for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
        expected[doc] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    rows = repeated_passages.without_repeated_passages(_frame(spark, texts), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, _split(r.kept_text)) for r in rows} == expected
    assert all(r.kept_text == (texts[r.doc_id] or "") for r in rows if not r.n_removed)


def test_equal_windows_are_filed_alike():
    rng = random.Random(5)
    passage = " ".join(rng.choices("abcd", k=60))
    texts = pa.array([" ".join(rng.choices("abcd", k=30)) + f" {passage} " + " ".join(rng.choices("abcd", k=30))
                      for _ in range(20)])
    found = words.find_words(texts)
    begin, count, key, _ = repeated_passages.filed_windows(found, 20)
    hashes = found.hashes()
    keys = {}
    for start, number, name in zip(begin.tolist(), count.tolist(), key.tolist()):
        for i in range(start, start + number):
            assert keys.setdefault(hashes[i:i + 20].tobytes(), name) == name


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["eau", "oi", "è"]}

    def text(lang, size):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(size))

    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(rng.choices(list(syllables), k=90))]
    learned = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    tests = [(text("aa", 9), "aa"), (text("cc", 60), "cc"), (None, "und"), ("", "und"), ("12 ?!", "und"),
             (text("aa", 60) + " " + text("bb", 40), "aa")]
    predict = languages.language_model(learned)
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(tests)], "id int, text string")
    found = {r.id: r.p for r in frame.select("id", predict("text").alias("p")).collect()}
    assert [found[i].lang_pred for i in range(len(tests))] == [lang for _, lang in tests]
    assert found[5].languages["aa"] == pytest.approx(0.6, abs=0.05) and set(found[5].languages) == {"aa", "bb"}
    assert found[2].score == 0 and found[0].score == 1
    nothing = languages.language_model(learned.where("false"))
    assert frame.select(nothing("text").lang_pred.alias("p")).distinct().collect()[0].p == "und"


def test_quality_sampling_prefers_good_text(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["good", "plain", "words", "here"], k=30)) if i % 3 else
             " ".join(rng.choices(["zz##", "qq!!", "%%xx"], k=30)) for i in range(90)] + ["", None]
    docs = _frame(spark, texts)
    targets = docs.where("doc_id % 3 = 1 and text <> ''").select("doc_id")
    weight, selected = quality_sampling.importance_sample(docs, targets)
    rows = docs.select("doc_id", weight.alias("w"), selected.alias("s")).collect()
    assert all(r.s == bool(r.doc_id % 3) for r in rows if r.doc_id < 90)
    assert all(r.w is None and not r.s for r in rows if r.doc_id >= 90)
    _, ten = quality_sampling.importance_sample(docs, targets, keep=10)
    assert docs.where(ten).count() == 10
    _, none = quality_sampling.importance_sample(docs.where("false"), targets)
    assert docs.where("false").where(none).count() == 0


def test_known_good_text_weighs_no_more_than_its_equal(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["good", "plain", "words", "here"], k=30)) for _ in range(40)]
    texts += [texts[0] + " xylograph" * 20, texts[0] + " quagmires" * 20]
    docs = _frame(spark, texts)
    column, _ = quality_sampling.importance_sample(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    weight = {r.doc_id: r.w for r in docs.select("doc_id", column.alias("w")).collect()}
    assert weight[40] == pytest.approx(weight[41], abs=20)


def test_fingerprints(spark):
    rng = np.random.default_rng(1)
    data = rng.integers(97, 115, 3000).astype(np.uint8)
    size = fingerprints.WINDOW
    for i, value in list(enumerate(fingerprints.entropies(data)))[::97]:
        counts = np.bincount(data[i:i + size])
        spread = fingerprints._TERMS[-1] - fingerprints._TERMS[counts[counts > 0]].sum()
        assert value == spread * (fingerprints.STEPS - 1) // fingerprints._TERMS[-1]
    texts = [rng.integers(97, 115, n).astype(np.uint8).tobytes().decode() for n in (4000, 4000, 5, 20, 100)]
    texts += [texts[0][:3000] + texts[1][:1000], texts[0], "", None]
    docs = _frame(spark, texts).select("doc_id", "text")
    found = fingerprints.add_fingerprints(docs, {"text": "digest"}, fingerprints.entropy_counts(docs))
    digest = {r.doc_id: r.digest for r in found.collect()}
    assert digest[0] == digest[6] and digest[7] == digest[8] == ""
    pairs = spark.createDataFrame([(digest[0], digest[i]) for i in (0, 5, 1, 7)] + [("", "")], "a string, b string")
    same, edited, other, empty, both_empty = (
        r[0] for r in pairs.select(fingerprints.digest_likeness("a", "b")).collect())
    assert same == pytest.approx(1) and 0.5 < edited < 0.95 and other < 0.2 and empty == 0 and both_empty == 1
