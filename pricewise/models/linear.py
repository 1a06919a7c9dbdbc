"""Least-squares linear regression per series, fitted from aggregated moments.

:func:`fit` never moves rows to Python.  Spark aggregates, per series, the count,
the means and the population covariances of the features and the label over
the training rows (map-side partial aggregation, so a long or hot series costs
no more than its share of the scan).  One small row of moments per series then
goes to a vectorised solve:

* features are scaled to unit variance; a feature constant on the training rows
  is left out;
* the correlation matrix is eigendecomposed and eigenvalues at or below
  ``1e-12`` times the largest are treated as zero;
* the solution is unscaled and its component in the null space (in the
  original units) is removed, which gives the minimum-norm least-squares
  weights of the centred problem, as an SVD-based solver would.

The intercept is the label mean minus the weights times the feature means.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EIGEN_CUTOFF = 1e-12


def _pairs(k: int):
    return list(itertools.combinations_with_replacement(range(k), 2))


def moments(train: DataFrame, features: list[str], label: str, key: str = "name") -> DataFrame:
    """One row per series: n, feature means, label mean, covariances (upper triangle) and feature-label covariances."""
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in _pairs(len(x))]
    aggs += [F.covar_pop(c, y).alias(f"cy{i}") for i, c in enumerate(x)]
    return train.groupBy(key).agg(*aggs)


def _unpack(pdf: pd.DataFrame, k: int):
    rows = len(pdf)
    cov = np.zeros((rows, k, k))
    for i, j in _pairs(k):
        v = pdf[f"c{i}_{j}"].to_numpy(dtype=float)
        cov[:, i, j] = v
        cov[:, j, i] = v
    cxy = np.stack([pdf[f"cy{i}"].to_numpy(dtype=float) for i in range(k)], axis=1)
    mx = np.stack([pdf[f"m{i}"].to_numpy(dtype=float) for i in range(k)], axis=1)
    return cov, cxy, mx


def solve_one(cov: np.ndarray, cxy: np.ndarray, cutoff: float = EIGEN_CUTOFF):
    """Minimum-norm least-squares weights from centred moments.

    Returns ``(weights, rank, constant_features)``.
    """
    k = cov.shape[0]
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    varying = sd > 0
    weights = np.zeros(k)
    null_dirs = [np.eye(k)[j] for j in np.flatnonzero(~varying)]
    rank = 0
    if varying.any():
        s = sd[varying]
        corr = cov[np.ix_(varying, varying)] / np.outer(s, s)
        evals, evecs = np.linalg.eigh(corr)
        keep = evals > cutoff * evals.max()
        rank = int(keep.sum())
        b = cxy[varying] / s
        kept = evecs[:, keep]
        beta = kept @ ((kept.T @ b) / evals[keep])
        weights[varying] = beta / s
        for u in evecs[:, ~keep].T:
            v = np.zeros(k)
            v[varying] = u / s
            null_dirs.append(v)
    if null_dirs:
        q, _ = np.linalg.qr(np.stack(null_dirs, axis=1))
        weights = weights - q @ (q.T @ weights)
    return weights, rank, int((~varying).sum())


def predictions(x: np.ndarray, y: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Predictions for ``asked`` of the least-squares fit on one series' rows held in memory."""
    moved = x - x[0]  # a constant feature becomes exactly zero
    means = moved.mean(axis=0)
    centred, label = moved - means, y - y.mean()
    weights, _, _ = solve_one(centred.T @ centred / len(x), centred.T @ label / len(x))
    return y.mean() + (asked - x[0] - means) @ weights


def _solve_batches(k: int, key: str):
    def run(batches):
        for pdf in batches:
            cov, cxy, mx = _unpack(pdf, k)
            out_w, out_b, out_rank, out_const = [], [], [], []
            for r in range(len(pdf)):
                w, rank, const = solve_one(cov[r], cxy[r])
                out_w.append(w.tolist())
                out_b.append(float(pdf["my"].iat[r] - w @ mx[r]))
                out_rank.append(rank)
                out_const.append(const)
            yield pd.DataFrame({
                key: pdf[key], "train_rows": pdf["n"].astype("int64"), "intercept": out_b,
                "coefficients": out_w, "rank": out_rank, "constant_features": out_const,
            })
    return run


FIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("train_rows", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("rank", T.IntegerType()), T.StructField("constant_features", T.IntegerType()),
])


def fit(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per-series fit: name, train_rows, intercept, coefficients, rank, constant_features."""
    m = moments(train, features, label)
    return m.mapInPandas(_solve_batches(len(features), "name"), FIT_SCHEMA)


def predict(coefficients: str, intercept: str, features: list[str]) -> Column:
    """Intercept plus the dot product of the weight array with the feature columns."""
    total = F.col(intercept)
    for i, f in enumerate(features):
        total = total + F.col(coefficients)[i] * F.col(f).cast("double")
    return total
