"""The conversation tree against a plain one in memory. All turns are made up for the tests."""

import hashlib
import random

import pytest

from pricewise.llm.conversation_tree import conversation_tree


def _plain_tree(turns, more):
    said = {conv: [] for conv in more}
    for conv, _, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            said.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in said.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children = {node: [other for other in members if other[:-1] == node and other] for node in members}
    out = []
    for node, convs in members.items():
        leaves, saved, todo = 0, 0, [node]
        while todo:
            at = todo.pop()
            todo += children[at]
            leaves += not children[at]
            saved += (len(members[at]) - 1) * len(at[-1][1]) if at else 0
        ends = ",".join(map(str, sorted(c for c in convs if len(said[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [1 << 26, 1 << 10])
def test_tree_matches_a_plain_one(spark, cells):
    rng = random.Random(cells)
    turns = [(conv, turn, rng.choice(["user", None]), rng.choice(["a", "bé", "", None]))
             for conv in range(200) for turn in range(rng.choice([1, 2, 5, 9]))]
    turns += [(conv, turn, "user", "the same") for conv in range(300, 350) for turn in range(4)]
    turns += [(400, None, "user", "first"), (400, 1, "user", "x"), (400, 1, "user", "x"), (None, 1, "user", "x"), (-5, 0, "b", "a")]
    more = [0, 777, 778, 778]
    frame = spark.createDataFrame([(*t, 1, b"x") for t in turns], "conv_id bigint, turn bigint, role string, text string, depth int, digest binary")
    listed = spark.createDataFrame([(x, 1) for x in more], "conv_id bigint, turn int")
    found = [tuple(r) for r in conversation_tree(frame, listed, most_cells=cells).collect()]
    assert sorted(found, key=str) == _plain_tree(turns, more)


def test_trees_without_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_tree(none).count() == 0
    lone = conversation_tree(none, spark.createDataFrame([(7,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in lone] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
