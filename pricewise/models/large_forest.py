"""Random forest over rows too many for one task.

The rows of a model are first divided into regions of the feature space of at most ``REGION_ROWS``
training rows: each step halves every region that is still larger, at the median of the feature
that tells its labels apart best. These first splits are shared by all trees. Within a region,
every tree grows on as in :mod:`pricewise.models.forest`: on a bootstrap sample of its own, with
exact splits over all features and without a depth limit.

Each tree draws its samples by its own number and its region's, so neither the order of the rows
nor the number of trees that a task fits at once changes a prediction. A model whose rows fit one
region has no shared splits.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.models.forest import forest_predictions
from pricewise.operators.dataset import LABEL
from pricewise.operators.indicators import FEATURE_COLUMNS

REGION_ROWS = 20_000

#: Trees fitted together in a region, at least. Where many regions keep all tasks busy, they are more, since
#: every group of trees gets a copy of its region's rows.
TREES = 10

#: Rows that one task sorts by region.
TASK_ROWS = 500_000


class TreeSamples:
    """Bootstrap draws of trees numbered from ``first``, each from a random stream of its own."""

    def __init__(self, seed: int, model: str, region: int, first: int):
        self._key, self._next = [seed, zlib.crc32(model.encode()), region], first

    def multinomial(self, rows: int, shares: np.ndarray) -> np.ndarray:
        """How often the next tree draws each row."""
        stream = np.random.default_rng([*self._key, self._next])
        self._next += 1
        return stream.multinomial(rows, shares)


def _candidates() -> list[tuple[int, str, str]]:
    """Every split looked at: the feature's place, and the condition of the lower half without and with the median."""
    return [(i, f"`{c}` {sign} middle[{i}]", sign) for i, c in enumerate(FEATURE_COLUMNS) for sign in ("<", "<=")]


def _into_halves(data: DataFrame, splits: DataFrame) -> DataFrame:
    """Move the rows of every split region into the region of its lower or upper half."""
    value = F.get(F.array(*FEATURE_COLUMNS), "feature")
    lower = F.when(F.col("upto"), value <= F.col("threshold")).otherwise(value < F.col("threshold"))
    child = F.when(F.col("threshold").isNull(), F.col("region")).otherwise(
        2 * F.col("region") + F.when(lower, 0).otherwise(1))
    return (data.join(F.broadcast(splits), ["model", "region"], "left").withColumn("region", child)
            .drop("feature", "upto", "threshold"))


def _all_splits(most: int):
    """Split one region of bounded size, and its halves, until none holds more than ``most`` rows."""
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(FEATURE_COLUMNS)
        features, labels = group[FEATURE_COLUMNS].to_numpy().T, group[LABEL].to_numpy()
        waiting, found = [(key[1], np.arange(len(group)))], []
        while waiting:
            region, rows = waiting.pop()
            n, y = len(rows), labels[rows]
            if n <= most:
                continue
            options = []
            for i, feature in enumerate(features):
                values = feature[rows]
                middle = np.partition(values, (n - 1) // 2)[(n - 1) // 2]
                for upto, lower in ((False, values < middle), (True, values <= middle)):
                    k = np.count_nonzero(lower)
                    if 0 < k < n:
                        part = y[lower].sum()
                        gain = part * part / k + (y.sum() - part) ** 2 / (n - k)
                        options.append((n <= 4 * k <= 3 * n, gain, i, upto, middle))
            _, _, i, upto, middle = max(options)
            lower = features[i][rows] <= middle if upto else features[i][rows] < middle
            found.append((key[0], region, i, upto, middle))
            waiting += [(2 * region, rows[lower]), (2 * region + 1, rows[~lower])]
        return pd.DataFrame(found, columns=["model", "region", "feature", "upto", "threshold"])

    return run


def with_regions(data: DataFrame, most: int = REGION_ROWS, together: int = TASK_ROWS) -> DataFrame:
    """Number the regions of each ``model`` so that none holds more than ``most`` rows with ``is_train``.

    Training rows must differ in their features. Regions of more than ``together`` rows are halved one step
    at a time, where their rows lie; every task gets the splits, one row for each such region. Smaller ones
    fit a task, which finds all their further splits at once.
    """
    data = data.withColumn("region", F.lit(1).cast("bigint"))
    region = ["model", "region"]
    while True:
        train = data.where("is_train")
        sizes = train.groupBy(*region).agg(F.count("*").alias("n")).where(F.col("n") > most).checkpoint(eager=True)
        large = sizes.where(F.col("n") > together)
        if large.isEmpty():
            break
        large = train.join(F.broadcast(large.drop("n")), region).groupBy(*region).agg(
            F.count("*").alias("n"), F.sum(LABEL).alias("total"),
            F.array(*(F.percentile_approx(c, 0.5) for c in FEATURE_COLUMNS)).alias("middle")).checkpoint(eager=True)
        parts = [F.struct(F.count_if(F.expr(below)).alias("n"), F.sum(F.when(F.expr(below), F.col(LABEL))).alias("total"),
                          F.lit(i).alias("feature"), F.lit(sign == "<=").alias("upto")) for i, below, sign in _candidates()]
        gain = ("x.total * x.total / x.n + (total - x.total) * (total - x.total) / (n - x.n)")
        splits = (train.join(F.broadcast(large), region).groupBy(*region, "n", "total", "middle").agg(F.array(*parts).alias("parts"))
                  .withColumn("best", F.expr(f"""array_max(transform(filter(parts, x -> x.n > 0 and x.n < n), x -> struct(
                      x.n * 4 >= n and x.n * 4 <= 3 * n as even, {gain} as gain, x.feature as feature, x.upto as upto)))"""))
                  .select(*region, "best.feature", "best.upto", F.expr("middle[best.feature]").alias("threshold")))
        data = _into_halves(data, splits).checkpoint(eager=True)
    if sizes.isEmpty():
        return data
    tasks = 3 * data.sparkSession.sparkContext.defaultParallelism
    splits = (train.join(F.broadcast(sizes.drop("n")), region).select(*region, *FEATURE_COLUMNS, LABEL)
              .repartition(tasks, *region).groupBy(*region)
              .applyInPandas(_all_splits(most), "model string, region bigint, feature int, upto boolean, threshold double")
              .checkpoint(eager=True))
    # Halves of a region have one binary digit more than the region itself.
    digits = F.length(F.bin("region"))
    first, last = splits.agg(F.min(digits), F.max(digits)).first()
    for _ in range(first, last + 1):
        data = _into_halves(data, splits)
    return data.checkpoint(eager=True)


def distributed_forest(rows: DataFrame, model: str, n_trees: int, seed: int, region_rows: int = REGION_ROWS,
                       trees: int = TREES) -> DataFrame:
    """Fit one forest for each value of the expression ``model``; return the test and origin rows with ``pred_rf``.

    Training rows with equal features are kept as one with their number and mean label. A model without
    training rows predicts nothing, so its rows are left out.
    """
    keyed = rows.withColumns({c: F.col(c).cast("double") for c in FEATURE_COLUMNS} | {"model": F.expr(model)})
    # Without a set number of partitions, small rows would meet in a few tasks, which then do every step alone.
    tasks = 3 * rows.sparkSession.sparkContext.defaultParallelism
    train = (keyed.where("role = 'train'").repartition(tasks, "model", *FEATURE_COLUMNS)
             .groupBy("model", *FEATURE_COLUMNS).agg(F.avg(LABEL).alias(LABEL), F.count("*").alias("copies"))
             .withColumn("is_train", F.lit(True)))
    asked = keyed.where("role = 'test' or origin").withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    places = asked.select("model", "row", *FEATURE_COLUMNS, F.lit(False).alias("is_train"))
    data = with_regions(train.unionByName(places, allowMissingColumns=True).checkpoint(eager=True), region_rows)

    # Without a set number of partitions, small regions would meet in a few tasks, and large tables in ever larger ones.
    size = data.agg(F.count_distinct(F.when(F.col("is_train"), F.struct("model", "region"))), F.count("*")).first()
    trees = max(trees, n_trees // -(-4 * tasks // max(size[0], 1)))
    tasks = max(tasks, size[1] * -(-n_trees // trees) // TASK_ROWS)

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["is_train"]].sort_values(FEATURE_COLUMNS)
        query = group[~group["is_train"]]
        x, y, copies = (known[c].to_numpy() for c in (FEATURE_COLUMNS, LABEL, "copies"))
        sums, grown = np.zeros(len(query)), min(trees, n_trees - key[2])
        if len(known) and len(query):
            sums += grown * forest_predictions(x, y, query[FEATURE_COLUMNS].to_numpy(), grown, TreeSamples(seed, *key),
                                               copies.astype(np.int64))
        return pd.DataFrame({"row": query["row"].astype("int64"), "part": sums, "fitted": len(known)})

    found = (data.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1), F.lit(trees))))
             .repartition(tasks, "model", "region", "first")
             .groupBy("model", "region", "first").applyInPandas(fit, "row bigint, part double, fitted bigint")
             .where("fitted > 0").groupBy("row").agg((F.sum("part") / n_trees).alias("pred_rf")))
    return asked.join(found, "row").drop("model", "row")
