"""Segments of points around median centres, by the sum of absolute differences.

A step takes the median of every coordinate in each segment, which is the best
centre for this distance, and then moves each point to its nearest centre.
Both lower the total distance, so the result is never worse than the start.
Only centres and sums by segment reach the Spark driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table


def _distance(centre: list[float]) -> Column:
    apart = F.zip_with("at", F.array(*map(F.lit, centre)), lambda a, b: F.abs(a - b))
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x)


def segment_points(
    points: DataFrame, size: int, path: str, tolerance: float = 2e-3, max_steps: int = 100
) -> tuple[DataFrame, list[list[float]]]:
    """``points`` with ``segment``, ``distance`` and ``next_distance``, and the centres in order of ``segment``.

    ``points`` is a stored table with coordinates ``at``, an array of ``size``
    numbers, and a first ``segment``.  Ends when better centres would lower no
    segment's total distance by more than ``tolerance``.  A segment that loses
    all its points is given up; ``next_distance`` is null if one is left.
    """
    kept = [c for c in points.columns if c != "segment"]
    medians = F.array(*[F.percentile_approx(F.col("at")[i], 0.5, 2000) for i in range(size)])
    state = points.withColumns({"distance": F.lit(None).cast("double"), "next_distance": F.lit(None).cast("double")})
    centres: list[list[float]] = []
    for step in count():
        found = sorted(state.groupBy("segment").agg(medians.alias("centre")).collect(), key=lambda r: r["segment"])
        if not found:
            return state, []
        own = F.array_position(F.array(*[F.lit(r["segment"]) for r in found]), F.col("segment")).cast("int")
        ahead = write_table(
            state.select(*kept, own.alias("was"), F.col("distance").alias("before"),
                         F.array(*[_distance(r["centre"]) for r in found]).alias("all"))
            .select(*kept, "was", "before", F.element_at("all", F.col("was")).alias("recentred"),
                    (F.array_position("all", F.array_min("all")) - 1).cast("int").alias("segment"),
                    F.array_min("all").alias("distance"), F.get(F.array_sort("all"), F.lit(1)).alias("next_distance")),
            f"{path}/{step}",
        )
        sums = ahead.groupBy("was").agg(F.sum("before").alias("before"), F.sum("recentred").alias("recentred")).collect()
        if step == max_steps or (step and len(found) == len(centres) and all(
                r["before"] <= (1 + tolerance) * r["recentred"] + 1e-12 for r in sums)):
            return state, centres
        state, centres = ahead.select(*kept, "segment", "distance", "next_distance"), [r["centre"] for r in found]
