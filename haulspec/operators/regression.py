"""Challenge-factor regression: features, z-scores, least squares, scores.

The challenge factor weights a truck's operating features by how strongly
they explain fuel use.  The fit needs only the Gram sums of the design
(``sum z_a z_b``, ``sum z_a y`` ...): they come from one distributed
aggregate with partial (map-side) combination, and the tiny (p+1) x (p+1)
system is solved on the driver.  Scoring is then a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.functions.scaling import fleet_scalar, min_max_scaled
from haulspec.operators.spectra import GRADIENT_GRID, WEIGHT_GRID

STANDIN_FEATURES = ["w1", "w2", "w3", "g1", "g2", "g3"]
MDS_FEATURES = ["w_mds1", "w_mds2", "w_mds3", "g_mds1", "g_mds2", "g_mds3"]


def _dot(probs: Column, values: list[float]) -> Column:
    """sum_k probs[k] * values[k] as an unrolled expression."""
    expr = probs[0] * F.lit(values[0])
    for k in range(1, len(values)):
        expr = expr + probs[k] * F.lit(values[k])
    return expr


def _moments(probs: Column, centres: list[float], threshold: float, prefix: str):
    """Mean, standard deviation and upper-tail share of a grid distribution."""
    mean = _dot(probs, centres)
    spread = probs[0] * F.pow(F.lit(centres[0]) - F.col(f"{prefix}1"), 2)
    for k in range(1, len(centres)):
        spread = spread + probs[k] * F.pow(F.lit(centres[k]) - F.col(f"{prefix}1"), 2)
    tail = [1.0 if c >= threshold else 0.0 for c in centres]
    return mean, F.sqrt(spread), _dot(probs, tail)


def standin_features(weight_vectors: DataFrame, gradient_vectors: DataFrame) -> DataFrame:
    """Six distribution moments per truck that stand in for the two 3-D embeddings.

    w1, w2: mean and standard deviation of payload mass in tonnes; w3: share
    of distance at 30 t or more.  g1, g2: mean and standard deviation of the
    uphill gradient in percent; g3: share of distance at 3 percent or more.
    """
    wc = [c / 1000.0 for c in WEIGHT_GRID.centres()]
    gc = GRADIENT_GRID.centres()
    w_mean, w_sd, w_tail = _moments(F.col("wp"), wc, 30.5, "w")
    g_mean, g_sd, g_tail = _moments(F.col("gp"), gc, 3.5, "g")
    w = weight_vectors.select("vin", F.col("probs").alias("wp"))
    g = gradient_vectors.select("vin", F.col("probs").alias("gp"))
    return (
        w.join(g, "vin")
        .withColumn("w1", w_mean)
        .withColumn("g1", g_mean)
        .select("vin", "w1", w_sd.alias("w2"), w_tail.alias("w3"),
                "g1", g_sd.alias("g2"), g_tail.alias("g3"))
    )


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """Add ``prefix + col`` z-scores using the population standard deviation (0 if constant)."""
    s = fleet_scalar(df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    ))
    out = df
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(s[f"s_{c}"] > 0, (F.col(c) - s[f"m_{c}"]) / s[f"s_{c}"]).otherwise(F.lit(0.0)),
        )
    return out


@dataclass
class LinearFit:
    terms: list[str]
    intercept: float
    coef: list[float]
    n: int

    def fitted(self, with_intercept: bool = True) -> Column:
        expr = F.lit(self.intercept if with_intercept else 0.0)
        for t, c in zip(self.terms, self.coef):
            expr = expr + F.lit(c) * F.col(t)
        return expr

    def as_rows(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.terms, self.coef))


def ols(df: DataFrame, terms: list[str], label: str) -> LinearFit:
    """Least squares of ``label`` on an intercept plus ``terms`` from Gram sums."""
    cols = ["_one"] + terms
    src = df.select(F.lit(1.0).alias("_one"), *terms, label)
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in range(len(cols)):
        aggs.append(F.sum(F.col(cols[a]) * F.col(label)).alias(f"xy{a}"))
        for b in range(a, len(cols)):
            aggs.append(F.sum(F.col(cols[a]) * F.col(cols[b])).alias(f"xx{a}_{b}"))
    row = src.agg(*aggs).first()
    p = len(cols)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for a in range(p):
        xty[a] = row[f"xy{a}"] or 0.0
        for b in range(a, p):
            xtx[a, b] = xtx[b, a] = row[f"xx{a}_{b}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if row["n"] else np.zeros(p)
    return LinearFit(terms, float(beta[0]), [float(v) for v in beta[1:]], int(row["n"]))


def score(df: DataFrame, fit: LinearFit) -> DataFrame:
    """Add ``cf_raw`` (weights times features, no intercept) and the min-max ``cf``."""
    raw = df.withColumn("cf_raw", fit.fitted(with_intercept=False))
    s = fleet_scalar(raw.agg(F.min("cf_raw").alias("lo"), F.max("cf_raw").alias("hi")))
    return raw.withColumn("cf", min_max_scaled(F.col("cf_raw"), s["lo"], s["hi"]))


def goodness(df: DataFrame, fit: LinearFit, label: str) -> DataFrame:
    """One row: n, R squared and RMSE of the fit over ``df``."""
    resid = df.select(F.col(label).alias("y"), (F.col(label) - fit.fitted()).alias("r"))
    stats = resid.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("r") * F.col("r")).alias("sse"),
        F.var_pop("y").alias("vy"),
    )
    return stats.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("vy") > 0, F.lit(1.0) - F.col("sse") / (F.col("vy") * F.col("n")))
        .alias("r2"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )


def right_closed_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bins over [lo, hi], right-closed, lowest value in bin 0."""
    return F.when(
        hi > lo,
        F.greatest(F.ceil((value - lo) / (hi - lo) * F.lit(bins)) - 1, F.lit(0)),
    ).otherwise(F.lit(0)).cast("int")


def cf_interval(cf: Column, bins: int = 20) -> Column:
    """Interval k of width 1/bins holding cf in (k/bins, (k+1)/bins]; 0 holds cf = 0."""
    return F.greatest(F.ceil(cf * F.lit(bins)) - 1, F.lit(0)).cast("int")


def cf_left_bin(cf: Column, bins: int = 20) -> Column:
    """Bin k holding cf in [k/bins, (k+1)/bins); the last bin is closed on both sides."""
    return F.least(F.floor(cf * F.lit(bins)), F.lit(bins - 1)).cast("int")
