"""Random-forest regression for one series, grown level by level with array operations.

Semantics: each tree is grown on a bootstrap sample of the ``n`` training rows
drawn with replacement (held as per-row draw counts), splits minimise the
weighted squared error over all features, thresholds are midpoints between
neighbouring distinct values, depth is unlimited and a node stops only when
its labels are all equal or no feature separates its rows; a leaf predicts the
weighted mean of its labels, and the forest the mean over its trees.  Every
prediction therefore lies within the range of the training labels.

All trees of a forest are grown together: at each level, every open node of
every tree is a contiguous segment of one array per feature, ordered by
(node, feature value).  Split scores come from segment-wise cumulative sums,
and children are formed by a stable partition, so the work per level is a
handful of NumPy passes instead of a Python loop per node.

Splits are compared on labels rounded to a fine grid, whose sums are exact: a
node's split depends on its own rows only, not on what else is grown with it.
When the rows to predict are known, branches that none of them reaches are left
ungrown; the predictions are those of the full trees.

The random stream is derived from the seed and the series key only, so a
series' forest does not depend on how Spark partitions the work.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Neighbouring values closer than this are not separated by a split.
FEATURE_GAP = 1e-7

# Bootstrap entries (trees times rows) grown at once; so few that a level's arrays stay in the processor's cache.
BLOCK_ENTRIES = 1 << 16

# The same for forests that are refitted on ever more rows. Few of their branches are grown, so more trees fit.
REFIT_ENTRIES = 1 << 17

# Entries that one array operation handles, at least: late levels are small, so they take several features at once.
PASS_ENTRIES = 1 << 13

# Bits of the labels that splits are compared on, fewer where their sums would no longer be exact.
LABEL_BITS = 40


@dataclass
class Forest:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    n_trees: int
    #: The leaf that each asked row reaches in each tree, when the forest was grown for such rows.
    leaf: np.ndarray | None = None

    def predict(self, xq: np.ndarray) -> np.ndarray:
        """Mean over trees of the leaf value reached by each query row."""
        xq = np.asarray(xq, dtype=float)
        q = len(xq)
        if q == 0:
            return np.zeros(0)
        node = np.repeat(np.arange(self.n_trees), q)
        row = np.tile(np.arange(q), self.n_trees)
        while True:
            f = self.feature[node]
            inner = np.flatnonzero(f >= 0)
            if inner.size == 0:
                break
            nd = node[inner]
            go_left = xq[row[inner], f[inner]] <= self.threshold[nd]
            node[inner] = np.where(go_left, self.left[nd], self.right[nd])
        return self.value[node].reshape(self.n_trees, q).mean(axis=0)


def series_rng(seed: int, key: str) -> np.random.Generator:
    """Random generator seeded by the forest seed and a stable hash of the series key."""
    return np.random.default_rng([int(seed), zlib.crc32(key.encode("utf-8"))])


def _on_grid(y: np.ndarray, entries: int) -> np.ndarray:
    """Labels as whole numbers, centred and so small that the sum over a tree's ``entries`` is exact.

    Running sums over many trees may overflow, but their differences within a node are exact all the same.
    """
    low, high = y.min(), y.max()
    if low == high:
        return np.zeros(len(y), dtype=np.int64)
    bits = min(LABEL_BITS, 62 - int(entries).bit_length())
    return np.rint((y - (low + high) / 2) * (2.0 ** bits / (high - low))).astype(np.int64)


def _value_groups(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature, the rows by value and the number of each one's group; no split separates the rows of a group.

    Values closer than ``FEATURE_GAP`` to the next one share a group, but none grows wider than that.
    """
    by_value = np.argsort(x.T, axis=1, kind="stable")
    values = np.take_along_axis(x.T, by_value, axis=1)
    far = np.ones(values.shape, dtype=bool)
    far[:, 1:] = values[:, 1:] > values[:, :-1] + FEATURE_GAP
    first = np.maximum.accumulate(np.where(far, np.arange(len(x)), 0), axis=1)
    cell = np.floor((values - np.take_along_axis(values, first, axis=1)) / FEATURE_GAP)
    far[:, 1:] |= cell[:, 1:] != cell[:, :-1]
    return by_value, np.cumsum(far, axis=1)


def _samples(n: int, n_trees: int, rng: np.random.Generator, copies: np.ndarray | None) -> np.ndarray:
    """How often each tree draws each of ``n`` rows: one call a tree, whatever the block."""
    if copies is not None:
        return np.stack([rng.multinomial(copies.sum(), copies / copies.sum()) for _ in range(n_trees)])
    return np.stack([np.bincount(rng.integers(0, n, size=n), minlength=n) for _ in range(n_trees)])


def fit_forest(x: np.ndarray, y: np.ndarray, n_trees: int, rng: np.random.Generator,
               copies: np.ndarray | None = None, asked: np.ndarray | None = None) -> Forest:
    """Grow ``n_trees`` trees on bootstrap samples of (x, y), all trees level by level together.

    With ``copies``, each row stands for so many equal ones, and samples are as large as all of them.
    With ``asked``, only the branches that one of these rows reaches are grown.
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    if len(x) == 0:
        raise ValueError("cannot fit a forest on zero rows")
    counts = _samples(len(x), n_trees, rng, copies)
    grid = np.broadcast_to(_on_grid(y, counts[0].sum()), counts.shape)
    if asked is None:
        return grow(x, y, _value_groups(x), counts, grid)
    tree, row = np.repeat(np.arange(n_trees), len(asked)), np.tile(np.arange(len(asked)), n_trees)
    return grow(x, y, _value_groups(x), counts, grid, np.asarray(asked, dtype=float), tree, row)


def grow(x: np.ndarray, y: np.ndarray, groups: tuple[np.ndarray, np.ndarray], counts: np.ndarray, grid: np.ndarray,
         asked: np.ndarray | None = None, tree: np.ndarray | None = None, row: np.ndarray | None = None) -> Forest:
    """Grow one tree for each row of ``counts``, which says how often the tree's sample holds each row of (x, y).

    Splits are compared on the whole numbers ``grid``, which may differ between trees. With ``asked``, only
    the branches that ``asked[row]`` reaches in its ``tree`` are grown.
    """
    (n_trees, n), p = counts.shape, x.shape[1]
    drawn = counts > 0
    sample = np.nonzero(drawn)[1]
    weight = counts[drawn]
    m = len(sample)
    cap = 2 * m + n_trees
    feature = np.full(cap, -1, dtype=np.int64)
    threshold = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    value = np.zeros(cap)
    next_id = n_trees

    ys = y[sample]
    wy = weight * ys
    wg = weight * grid[drawn]
    # Small samples have room for draws and labels in one number, so one running sum serves both.
    draws = int(counts.sum(axis=1).max()).bit_length()
    packed = (wg << draws) + weight if 2 * draws + LABEL_BITS <= 64 else None
    # Per feature: entries ordered by (node, value), each behind the number of its value's group.
    bits = m.bit_length()
    low = (1 << bits) - 1
    entry = np.cumsum(drawn).reshape(n_trees, n) - 1
    keys = np.stack([(entry.take(by, axis=1) + (group << bits)).ravel().compress(drawn.take(by, axis=1).ravel())
                     for by, group in zip(*groups)])
    turns = (np.arange(p)[:, None] - np.arange(p)) % p
    if asked is not None:
        at, alive, asked_values = tree.copy(), np.arange(len(tree)), asked.ravel()

    # New nodes, their entries side by side in ``arranged``, and which of them are right children.
    nodes, sizes, arranged = np.arange(n_trees), drawn.sum(axis=1), keys[0] & low
    is_right = np.zeros(n_trees, dtype=bool)
    side = np.zeros(m, dtype=np.int8)
    while nodes.size:
        starts = np.cumsum(sizes) - sizes
        tot_w = np.add.reduceat(weight.take(arranged), starts)
        value[nodes] = np.add.reduceat(wy.take(arranged), starts) / tot_w
        labels = ys.take(arranged)
        is_open = np.maximum.reduceat(labels, starts) > np.minimum.reduceat(labels, starts)
        if asked is not None:
            reached = np.zeros(next_id, dtype=bool)
            reached[at[alive]] = True
            is_open &= reached[nodes]
        if not is_open.any():
            break
        tot_y = np.add.reduceat(wg.take(arranged), starts)

        # Entries of open left children come first, then those of open right ones; the rest is done.
        side[:] = 0
        side[arranged] = np.repeat(np.where(is_open, 1 + is_right, 0).astype(np.int8), sizes)
        lefts, rights = np.flatnonzero(is_open & ~is_right), np.flatnonzero(is_open & is_right)
        n_lefts = sizes[lefts].sum()
        kept = np.concatenate([lefts, rights])
        nodes, sizes, tot_w, tot_y = nodes[kept], sizes[kept], tot_w[kept], tot_y[kept]

        # The score is the fall of the squared error, but for a factor of the node.
        ends = np.cumsum(sizes)
        starts, size = ends - sizes, ends[-1]
        node_of = np.repeat(np.arange(nodes.size), sizes)
        before_w, before_y = np.cumsum(tot_w) - tot_w, np.cumsum(tot_y) - tot_y
        before = [b.take(node_of) for b in ((before_w, before_y) if packed is None else ((before_y << draws) + before_w,))]
        all_w, mean = tot_w.astype(float).take(node_of), (tot_y / tot_w).take(node_of)
        parted, scores = np.empty((p, size), dtype=np.int64), np.empty((p, size))
        step = max(1, PASS_ENTRIES // size)
        for f in range(0, p, step):
            k, score, old = parted[f:f + step], scores[f:f + step], keys[f:f + step].ravel()
            sides = side.take(old & low, mode="clip")
            k[:, :n_lefts] = old.compress(sides == 1).reshape(len(k), -1)
            k[:, n_lefts:] = old.compress(sides == 2).reshape(len(k), -1)
            o = k & low
            sums = [a.take(o, mode="clip") for a in ((weight, wg) if packed is None else (packed,))]
            for part, earlier in zip(sums, before):
                np.cumsum(part, axis=1, out=part)
                part -= earlier
            w, g = sums if packed is None else (sums[0] & ((1 << draws) - 1), sums[0] >> draws)
            lw = w.astype(float)
            np.multiply(lw, mean, out=score)
            np.subtract(g.astype(float), score, out=score)
            score *= score
            lw *= all_w - lw
            lw[:, ends - 1] = 1
            score /= lw
            flat = k.ravel()
            score.ravel()[np.flatnonzero((flat[1:] ^ flat[:-1]) <= low)] = -1.0
            score[:, ends - 1] = -1.0
        keys = parted

        # Where each feature first reaches the node's best score. Of several such features, a number that only
        # the node's rows decide chooses one.
        best = np.maximum.reduceat(scores.max(axis=0), starts)
        hits = np.flatnonzero(scores == best.take(node_of))[::-1]
        of, place = np.divmod(hits, size)
        first = np.full((p, nodes.size), -1)
        first[of, node_of[place]] = place
        best_f = np.where(first >= 0, turns[:, (tot_y + tot_w) % p], p).argmin(axis=0)
        pos = first[best_f, np.arange(nodes.size)]
        arranged = keys.ravel().take((best_f * size).take(node_of) + np.arange(size)) & low
        splits = best >= 0
        if not splits.all():
            arranged = arranged[splits[node_of]]
            nodes, sizes, starts, pos, best_f = (a[splits] for a in (nodes, sizes, starts, pos, best_f))
        below, above = (x[sample[keys[best_f, pos + i] & low], best_f] for i in (0, 1))
        mid = (below + above) / 2.0
        feature[nodes] = best_f
        threshold[nodes] = np.where(mid >= above, below, mid)
        left[nodes] = next_id + 2 * np.arange(nodes.size)
        right[nodes] = left[nodes] + 1
        if asked is not None:
            here = at[alive]
            inner = feature[here] >= 0
            alive, here = alive[inner], here[inner]
            lower = asked_values.take(row.take(alive) * p + feature.take(here)) <= threshold.take(here)
            at[alive] = right.take(here) - lower
        n_left = pos + 1 - starts
        sizes = np.column_stack([n_left, sizes - n_left]).ravel()
        nodes = next_id + np.arange(sizes.size)
        is_right = np.arange(sizes.size) % 2 == 1
        next_id += sizes.size

    used = next_id
    return Forest(feature[:used], threshold[:used], left[:used], right[:used], value[:used], n_trees,
                  None if asked is None else at)


def forest_predictions(x: np.ndarray, y: np.ndarray, xq: np.ndarray, n_trees: int,
                       rng: np.random.Generator, copies: np.ndarray | None = None) -> np.ndarray:
    """Predictions for ``xq`` of a forest grown, used and dropped in blocks of trees.

    Every tree has the same bootstrap sample and the same splits whatever the
    block size; only the order in which the trees are summed changes.
    """
    block = max(1, BLOCK_ENTRIES // max(1, len(x)))
    total = np.zeros(len(xq))
    for first in range(0, n_trees, block):
        trees = min(block, n_trees - first)
        forest = fit_forest(x, y, trees, rng, copies, xq)
        total += forest.value[forest.leaf].reshape(trees, len(xq)).mean(axis=0) * trees
    return total / n_trees


def refit_predictions(x: np.ndarray, y: np.ndarray, known: list[int], asked: list[np.ndarray], n_trees: int,
                      rng: Callable[[], np.random.Generator]) -> list[np.ndarray]:
    """Predictions of one forest for each of ``known``, fitted on so many first rows, for its rows in ``asked``.

    They are those of :func:`forest_predictions` with a new generator ``rng()`` for each forest; several
    forests grow together, in blocks.
    """
    groups, found = _value_groups(x), []
    block = max(1, REFIT_ENTRIES // (n_trees * len(x)))
    for first in range(0, len(known), block):
        part, rows = known[first:first + block], asked[first:first + block]
        counts, grid = (np.zeros((len(part) * n_trees, len(x)), dtype=np.int64) for _ in range(2))
        for i, n in enumerate(part):
            trees = slice(i * n_trees, (i + 1) * n_trees)
            counts[trees, :n] = _samples(n, n_trees, rng(), None)
            grid[trees, :n] = _on_grid(y[:n], n)
        ends = np.cumsum([len(r) for r in rows])
        tree = np.concatenate([np.repeat(np.arange(i * n_trees, (i + 1) * n_trees), len(r)) for i, r in enumerate(rows)])
        row = np.concatenate([np.tile(np.arange(e - len(r), e), n_trees) for e, r in zip(ends, rows)])
        forest = grow(x, y, groups, counts, grid, np.concatenate(rows), tree, row)
        leaves = np.split(forest.value[forest.leaf], np.cumsum([n_trees * len(r) for r in rows])[:-1])
        found += [v.reshape(n_trees, -1).mean(axis=0) for v in leaves]
    return found
