"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from pricewise.llm import hard_negatives as hn


def _all_pairs(rows, anchors):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, *_ in rows
            if None not in (i, v, label) and len(v) and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e9]
    out = set()
    for anchor, query, label in rows:
        if not anchors(anchor):
            continue
        scores = sorted((-int(v @ query), i, own == label) for i, v, own in rows if i != anchor and len(v) == len(query))
        for positive, pos_id, _ in [x for x in scores if x[2]][:5]:
            fits = [x for x in scores if not x[2] and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            out |= {(anchor, pos_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("leaf", [4, 256])
def test_negatives_match_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(hn, "LEAF", leaf)
    monkeypatch.setattr(hn, "FAN", 3)
    rng = np.random.default_rng(leaf)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.3).round(1).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3, "x") for i in range(60)]  # many equal vectors
    rows += [(400, None, 1, "x"), (410, [], 1, "x"), (420, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (430, [float("nan")] * 5, 1, "x"),
             (440, [float("inf")] * 5, 1, "x"), (450, [1e30] * 5, 1, "x"), (460, [1.0] * 5, None, "x"), (None, [1.0] * 5, 1, "x"),
             (470, [0.0] * 5, 1, "x"), (480, [-1.0] * 5, 2, "x"), (490, [1.0, 2.0], 1, "x"), (491, [1.0, 1.0], 1, "x"), (492, [1.0, 0.0], 2, "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, raw string")
    found = [tuple(r) for r in hn.hard_negatives(frame.union(frame.limit(20)), "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == _all_pairs(rows, lambda i: i % 10 == 0)
    assert hn.hard_negatives(frame.where("false"), "true").count() == 0


def test_boxes_bound_their_rows():
    rng = np.random.default_rng(3)
    tree = hn.Tree(rng.normal(size=(3000, 4)), np.arange(3000))
    query = rng.normal(size=4)
    low, high, _ = tree.bounds(0, 0, len(tree.levels[0][0]), np.maximum(query, 0), np.minimum(query, 0))
    scores = tree.points @ query
    for i, (a, b) in enumerate(zip(low, high, strict=True)):
        some = scores[i * hn.LEAF: (i + 1) * hn.LEAF]
        assert a <= some.min() + 1e-9 and some.max() <= b + 1e-9
