"""Bounded labelled samples and calibrated scores for text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One fifth of the rows is never learned from.
FOLDS = 5


def fold(id_col: str) -> Column:
    """0 for held-out rows, 1 to 4 for the others; a null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS, F.lit(0))


def sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``rows`` documents of each class, with how many labelled rows
    each class has.

    Returned columns: ``text``, ``label`` and ``part`` (0 to fit on, 1 to
    calibrate on). The rows with the smallest hashes of their id are taken,
    none of them held out, so the choice is the same each time. At most
    ``2 * rows`` ids are broadcast.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where(fold("doc_id") > 0)
    counts = {int(r["label"]): r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)).alias("part")
    ids = chosen[0].unionAll(chosen[1]).select("doc_id", "label", part)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label", "part"), counts


def fit_logistic(x: np.ndarray, label: np.ndarray, counts: dict[int, int]) -> tuple[np.ndarray, float]:
    """Slopes and intercept turning ``x`` into the probability of label 1, with
    each class weighted as often as it occurs among all labelled rows. ``x``
    has one number or one row of numbers for each label. With one class only,
    the slopes are zero."""
    x = x[:, None] if x.ndim == 1 else x
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if not len(x) or label.min() == label.max():
        return np.zeros(x.shape[1]), float(np.log((n1 + 1) / (n0 + 1)))
    weight = np.where(label == 1, n1 / (label == 1).sum(), n0 / (label == 0).sum())
    weight /= weight.mean()
    scale = x.std(0)
    scale[scale == 0] = 1.0
    z = np.column_stack([(x - x.mean(0)) / scale, np.ones(len(x))])
    beta = np.zeros(z.shape[1])
    ridge = np.diag([0.01] * x.shape[1] + [1e-6])
    for _ in range(50):  # Newton steps, halved while they don't improve
        loss = lambda b: (weight * np.logaddexp(0, np.where(label == 1, -1, 1) * (z @ b))).sum() + b @ ridge @ b / 2
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -35, 35)))
        gradient = z.T @ (weight * (p - label)) + ridge @ beta
        step = np.linalg.solve((z * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ z + ridge, gradient)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    slopes = beta[:-1] / scale
    return slopes, float(beta[-1] - slopes @ x.mean(0))


def probability(x: np.ndarray, slopes: np.ndarray, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((x[:, None] if x.ndim == 1 else x) @ slopes + intercept, -35, 35)))
