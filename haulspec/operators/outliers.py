"""Trucks whose payload spectrum can't be right.

A faulty mass sensor leaves distributions that no real duty has: stuck in one
bin, shifted by several tonnes, comb-shaped or noisy.  Rare duty alone is no
fault, since trucks of the same rare duty resemble each other.  So a truck is
judged by the trucks nearest to it: its *strangeness* is the share of its
distance that lies in other bins than theirs on average.  It is faulty if the
strangeness exceeds what is usual in the fleet, measured by the median and the
median deviation, which a few faulty trucks don't move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nearest trucks that a truck is compared with.
NEIGHBOURS = 5
#: Deviations above the median, each scaled to a standard deviation of normal values.
TOLERANCE = 6.0
#: Share of the distance in other bins that is never taken for a fault.
HARMLESS = 0.25
#: Share of the distance outside the plausible masses that makes a spectrum faulty.
MOST_OFF_GRID = 0.5


def distinct_distributions(vectors: DataFrame) -> DataFrame:
    """One truck for each distribution of ``(vin, probs)``.

    Copies of a spectrum are no evidence for each other, so they are judged as one.
    """
    return vectors.groupBy("probs").agg(F.min("vin").alias("vin")).select("vin", "probs")


def strangeness(vectors: DataFrame, neighbours: DataFrame, size: int, k: int = NEIGHBOURS) -> DataFrame:
    """``(vin, strangeness, nearest_w1)`` of trucks with ``k`` neighbours (vin, neighbour, w1).

    ``vectors`` holds ``(vin, probs)`` over ``size`` bins.
    """
    others = vectors.select(F.col("vin").alias("neighbour"), F.col("probs").alias("theirs"))
    mean = F.array(*[F.avg(F.col("theirs")[i]) for i in range(size)])
    around = neighbours.join(others, "neighbour").groupBy("vin").agg(
        mean.alias("usual"), F.min("w1").alias("nearest_w1"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") == k)
    moved = F.aggregate(F.zip_with("probs", "usual", lambda p, q: F.abs(p - q)), F.lit(0.0), lambda total, x: total + x)
    return vectors.join(around, "vin").select("vin", (moved / 2).alias("strangeness"), "nearest_w1")


def usual_limit(scores: DataFrame, tolerance: float = TOLERANCE, harmless: float = HARMLESS) -> Column:
    """The largest strangeness that is usual among ``scores``, as a scalar."""
    middle = scores.agg(F.percentile_approx("strangeness", 0.5)).scalar()
    deviation = scores.select(F.abs(F.col("strangeness") - middle).alias("off")).agg(F.percentile_approx("off", 0.5)).scalar()
    return F.greatest(middle + tolerance * 1.4826 * deviation, F.lit(harmless))


def judge(trucks: DataFrame, scores: DataFrame, limit: Column) -> DataFrame:
    """Each truck with the ``reason`` why its spectrum is faulty, null if it isn't.

    ``trucks``: ``(vin, probs, total_km, on_grid_km)``; ``scores``: one row
    ``(probs, strangeness, nearest_w1)`` for each distribution.
    """
    off_grid = F.greatest(1 - F.col("on_grid_km") / F.col("total_km"), F.lit(0.0))
    reason = (
        F.when(~(F.col("total_km") > 0), "no distance")
        .when(off_grid > MOST_OFF_GRID, "implausible masses")
        .when(F.col("strangeness") > limit, "unlike the nearest trucks")
    )
    return trucks.join(scores, "probs", "left").select(
        "vin", reason.alias("reason"), "total_km",
        F.when(F.col("total_km") > 0, off_grid).alias("off_grid_share"), "strangeness", "nearest_w1",
    )
