"""Metric multidimensional scaling of trucks by the Wasserstein-1 distances of their spectra.

The embedding places every truck in ``k`` dimensions so that Euclidean
distances approximate the W1 distances.  It runs in two steps, the same for
every fleet size:

1. **Start.**  A bounded sample of landmark trucks (the ``n_landmarks``
   smallest ``xxhash64(vin)``) is scaled on its own, from several starts.
   Every truck of the fleet is then placed by its distances to the landmarks.
2. **Refinement.**  Guttman transforms move every truck by its distances to a
   fresh sample of ``n_partners`` trucks, which move along.  In a fleet no
   larger than the sample these are the exact transforms over all pairs.

So the work of a step grows with the number of trucks, not of pairs, and
nothing is shuffled.  The stress over the sampled pairs decides when to stop.
The exact totals over all pairs, which tell the quality of an embedding, are
summed up only when they are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulspec.operators import distance as dist
from haulspec.sources.sinks import write_table

# Sums over pairs of a distance d and its embedded distance e; each pair counts once.
SUMS = ["pairs", "sum_d", "sum_e", "sum_dd", "sum_ee", "sum_de", "sum_residual"]


@dataclass
class Embedding:
    points: DataFrame  # vin, cdf, mds1..mdsk, stored
    axes: list[str]
    width: float
    block_rows: int
    trucks: int
    iterations: int
    stress_estimate: float  # normalised, from the pairs of the last sample

    @property
    def coords(self) -> DataFrame:
        """``(vin, mds1..mdsk)``"""
        return self.points.select("vin", *self.axes)

    @cached_property
    def totals(self) -> dict[str, float | None]:
        """SUMS, min_w1 and max_w1 over all pairs, computed block by block when first read."""
        blocks = dist.block_count(self.trucks, self.block_rows, self.points.sparkSession.sparkContext.defaultParallelism)
        found = pair_totals(self.points, self.width, blocks, self.axes).agg(
            *[F.sum(c).alias(c) for c in SUMS], F.min("min_w1").alias("min_w1"), F.max("max_w1").alias("max_w1")
        ).first().asDict()
        return found if found["pairs"] else found | {"min_w1": None, "max_w1": None}

    @property
    def pairs(self) -> int:
        return round(self.totals["pairs"] or 0)

    @property
    def stress_norm(self) -> float:
        """Root of the squared residuals as a share of the squared distances; 0 without distances."""
        return _normalised(self.totals["sum_residual"], self.totals["sum_dd"])


def _normalised(residual: float | None, distances: float | None) -> float:
    return float(np.sqrt(residual / distances)) if distances else 0.0


def classical_mds(d: np.ndarray, k: int) -> np.ndarray:
    """Torgerson scaling of a dense distance matrix; missing dimensions are 0."""
    n = d.shape[0]
    out = np.zeros((n, k))
    if n < 2:
        return out
    j = np.eye(n) - np.full((n, n), 1.0 / n)
    b = -0.5 * j @ (d * d) @ j
    vals, vecs = np.linalg.eigh(b)
    order = np.argsort(vals)[::-1][:k]
    for c, idx in enumerate(order):
        if vals[idx] > 0:
            out[:, c] = vecs[:, idx] * np.sqrt(vals[idx])
    return out


def euclidean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of ``a`` and ``b``."""
    total = np.zeros((len(a), len(b)))
    for c in range(a.shape[1]):
        total += np.subtract.outer(a[:, c], b[:, c]) ** 2
    return np.sqrt(total)


def ratios(d: np.ndarray, e: np.ndarray) -> np.ndarray:
    """``d / e``, and 0 where the points coincide."""
    return np.divide(d, e, out=np.zeros_like(d), where=e > 0)


def smacof_dense(d: np.ndarray, x: np.ndarray, max_iter: int, eps: float) -> np.ndarray:
    """Guttman transforms of a few points, given all their distances."""
    previous = np.inf
    for _ in range(max_iter):
        e = euclidean(x, x)
        stress = ((e - d) ** 2).sum()
        if previous - stress <= eps * stress:
            break
        previous = stress
        r = ratios(d, e)
        x = (x * r.sum(1)[:, None] - r @ x) / len(d)
    return x


@dataclass
class Landmarks:
    """Scaled trucks that place others by their distances."""

    cdf: np.ndarray
    coords: np.ndarray
    width: float

    @classmethod
    def fit(cls, cdf: np.ndarray, width: float, k: int, random_starts: int = 3) -> Landmarks:
        """Try the classical solution and random starts for some transforms, then finish the best."""
        d = dist.cdf_distances(cdf, cdf, width)
        random = np.random.default_rng(42)
        starts = [classical_mds(d, k), *(random.standard_normal((len(d), k)) * d.mean() for _ in range(random_starts))]
        tried = [smacof_dense(d, x, 60, 1e-3) for x in starts]
        best = min(tried, key=lambda x: ((euclidean(x, x) - d) ** 2).sum())
        return cls(cdf, smacof_dense(d, best, 1000, 1e-4), width)

    def place(self, cdf: np.ndarray, steps: int = 60) -> np.ndarray:
        """Coordinates of other trucks: a linear guess, then transforms against the fixed landmarks."""
        weights = np.linalg.lstsq(np.c_[self.cdf, np.ones(len(self.cdf))], self.coords, rcond=1e-6)[0]
        x = np.c_[cdf, np.ones(len(cdf))] @ weights
        d = dist.cdf_distances(cdf, self.cdf, self.width)
        for _ in range(steps):
            r = ratios(d, euclidean(x, self.coords))
            x = self.coords.mean(0) + (x * r.sum(1)[:, None] - r @ self.coords) / len(self.coords)
        return x


def place_all(cdf: DataFrame, landmarks: Landmarks, axes: list[str]) -> DataFrame:
    """``(vin, cdf, mds1..mdsk)`` of every truck from the landmarks."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000].reset_index(drop=True)
                x = landmarks.place(np.stack(part["cdf"]))
                yield part.assign(**{axis: x[:, c] for c, axis in enumerate(axes)})

    schema = "vin string, cdf array<double>, " + ", ".join(f"{a} double" for a in axes)
    return cdf.select("vin", "cdf").mapInPandas(place, schema)


def place_beside(cdf: DataFrame, points: DataFrame, width: float, axes: list[str], n_partners: int = 500) -> DataFrame:
    """``(vin, mds1..mdsk, residual, squares)`` of further trucks in a finished embedding, whose ``points`` stay.

    Trucks are placed by a sample of the points.  ``residual`` and ``squares``
    are each truck's sums over another sample, which tell how well it fits in.
    """
    samples = [points.orderBy(F.xxhash64("vin", F.lit(seed)), "vin").limit(n_partners).collect() for seed in (-1, -2)]
    (cdf_by, x_by), (cdf_of, x_of) = (
        (np.array([p["cdf"] for p in sample]), np.array([[p[a] for a in axes] for p in sample])) for sample in samples
    )
    landmarks = Landmarks(cdf_by, x_by, width)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000].reset_index(drop=True)
                own = np.stack(part["cdf"])
                x, d = landmarks.place(own), dist.cdf_distances(own, cdf_of, width)
                yield part[["vin"]].assign(
                    **{axis: x[:, c] for c, axis in enumerate(axes)},
                    residual=((euclidean(x, x_of) - d) ** 2).sum(1), squares=(d * d).sum(1),
                )

    schema = "vin string, " + ", ".join(f"{c} double" for c in [*axes, "residual", "squares"])
    return cdf.select("vin", "cdf").mapInPandas(place, schema)


def pair_totals(points: DataFrame, width: float, blocks: int, axes: list[str]) -> DataFrame:
    """The SUMS and the range of the distances of each pair of blocks of trucks."""

    def add_up(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        d = dist.cdf_distances(np.stack(a["cdf"]), np.stack(b["cdf"]), width)
        e = euclidean(a[axes].to_numpy(), b[axes].to_numpy())
        once = a["vin"].to_numpy()[:, None] < b["vin"].to_numpy()[None, :] if key[0] == key[1] else np.ones(d.shape, bool)
        d, e = d[once], e[once]
        return pd.DataFrame([{
            "pairs": len(d), "sum_d": d.sum(), "sum_e": e.sum(), "sum_dd": d @ d, "sum_ee": e @ e, "sum_de": d @ e,
            "sum_residual": ((e - d) ** 2).sum(), "min_w1": d.min(initial=np.inf), "max_w1": d.max(initial=-np.inf),
        }])

    schema = ", ".join(f"{c} double" for c in [*SUMS, "min_w1", "max_w1"])
    return dist.over_block_pairs(points.select("vin", "cdf", *axes), blocks, add_up, schema)


def transform(points: DataFrame, partners: list, width: float, axes: list[str], times: int) -> DataFrame:
    """The points after some Guttman transforms against ``partners``, rows of ``points`` that move along.

    ``residual`` and ``squares`` are each truck's sums over its partners before
    the first transform.
    """
    cdf = np.array([p["cdf"] for p in partners])
    start = np.array([[p[a] for a in axes] for p in partners])

    def moved(x: np.ndarray, d: np.ndarray, others: np.ndarray) -> np.ndarray:
        r = ratios(d, euclidean(x, others))
        return (x * r.sum(1)[:, None] - r @ others) / len(others)

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = None
        for batch in batches:
            if path is None:  # where the partners are before each transform
                among, path = dist.cdf_distances(cdf, cdf, width), [start]
                for _ in range(times - 1):
                    path.append(moved(path[-1], among, path[-1]))
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000].reset_index(drop=True)
                x, d = part[axes].to_numpy(), dist.cdf_distances(np.stack(part["cdf"]), cdf, width)
                residual = ((euclidean(x, start) - d) ** 2).sum(1)
                for others in path:
                    x = moved(x, d, others)
                yield part.assign(**{a: x[:, c] for c, a in enumerate(axes)}, residual=residual, squares=(d * d).sum(1))

    schema = "vin string, cdf array<double>, " + ", ".join(f"{c} double" for c in [*axes, "residual", "squares"])
    return points.select("vin", "cdf", *axes).mapInPandas(move, schema)


def embed(
    cdf: DataFrame,
    width: float,
    run_dir: str,
    n_components: int = 3,
    max_iter: int = 300,
    eps: float = 1e-3,
    n_landmarks: int = 100,
    n_partners: int = 500,
    block_rows: int = 2000,
    times: int = 10,
) -> Embedding:
    """Embed the trucks of the stored table ``cdf`` ``(vin, cdf)``, one row each, on a grid of ``width``.

    Stops when the transforms lower the squared stress by less than ``eps``
    each (relative) or after ``max_iter`` of them; ``times`` of them share one
    sample of partners.  No trucks give no rows; a single one lies at the origin.
    """
    axes = [f"mds{c + 1}" for c in range(n_components)]
    sample = cdf.orderBy(F.xxhash64("vin"), "vin").limit(n_landmarks).select("cdf").collect()
    landmarks = Landmarks.fit(np.atleast_2d([r["cdf"] for r in sample]), width, n_components)
    # A stored table may be one file, which a single task would read; its points stay spread from here on.
    spread = cdf.repartition(cdf.sparkSession.sparkContext.defaultParallelism, "vin")
    points = write_table(place_all(spread, landmarks, axes), f"{run_dir}/0")
    previous, done = None, 0
    for step in count(1):
        partners = points.orderBy(F.xxhash64("vin", F.lit(step)), "vin").limit(n_partners).collect()
        now = min(times, max_iter - done)
        moved = write_table(transform(points, partners, width, axes, max(now, 1)), f"{run_dir}/{step}")
        sums = moved.agg(F.count(F.lit(1)).alias("trucks"), F.sum("residual").alias("residual"), F.sum("squares").alias("squares")).first()
        stress = (sums["residual"] or 0.0) / (sums["squares"] or 1.0)
        if not now or stress == 0 or (previous is not None and previous - stress <= eps * times * previous):
            break
        previous, points, done = stress, moved, done + now
    return Embedding(points, axes, width, block_rows, sums["trucks"], done, float(np.sqrt(stress)))
