"""Procrustes alignment of coordinates with known features.

Rotation, reflection and scale are found from means and covariances, which one
aggregate over all rows delivers; only 3 x 3 numbers reach the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "axis int, feature string, corr_mds double, corr_aligned double, cov_aligned double, disparity double"


def align(rows: DataFrame, axes: list[str], features: list[str]) -> DataFrame:
    """How each feature goes with each axis, as delivered and after the best alignment.

    Features are standardised, a constant one to 0.  ``disparity`` is the share
    of their variance that the aligned axes leave unexplained.  Values that are
    not defined are null.
    """
    columns = [*axes, *features]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    found = rows.agg(
        *[F.covar_pop(a, b).alias(f"{a}-{b}") for a, b in pairs],
        *[(F.max(c) > F.min(c)).alias(f"varies-{c}") for c in columns],
    ).first()
    cov = {pair: found[f"{a}-{b}"] or 0.0 for pair in pairs for a, b in [pair]}
    varies = {c: bool(found[f"varies-{c}"]) for c in columns}
    sd = {c: math.sqrt(cov[c, c]) if varies[c] else 0.0 for c in columns}

    def matrix(left: list[str], right: list[str]) -> np.ndarray:
        return np.array([[cov.get((a, b), cov.get((b, a))) if varies[a] and varies[b] else 0.0 for b in right] for a in left])

    scale = np.array([1 / sd[f] if varies[f] else 0.0 for f in features])
    spread, shared = matrix(axes, axes), matrix(axes, features) * scale
    u, strength, v = np.linalg.svd(shared)
    turn, total = u @ v, np.trace(spread)
    stretch = strength.sum() / total if total > 0 else 0.0
    aligned = stretch * turn.T @ shared
    deviation = stretch * np.sqrt(np.maximum(np.diag(turn.T @ spread @ turn), 0.0))
    known = sum(varies[f] for f in features)
    disparity = float(min(max(1 - stretch * strength.sum() / known, 0.0), 1.0)) if known else None
    result = []
    for i, axis in enumerate(axes):
        for j, feature in enumerate(features):
            ours = float(shared[i, j] / sd[axis]) if varies[axis] and varies[feature] else None
            theirs = float(aligned[i, j] / deviation[i]) if deviation[i] > 0 and varies[feature] else None
            result.append((i + 1, feature, ours, theirs, float(aligned[i, j]), disparity))
    return rows.sparkSession.createDataFrame(result, SCHEMA)
