"""Typical duties of the fleet, to plan powertrains per duty instead of per truck."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.functions.quantiles import exact_quantiles
from haulspec.operators import spectra as sp
from haulspec.operators.segments import segment_points
from haulspec.plans.cf import PERCENTS, classes, embedding_standin, features_long
from haulspec.plans.spectra import kept_spectrum, store_cdf
from haulspec.sources.sinks import new_run_dir, write_table

#: What a distance between two distributions is divided by: the length of the grid.
SCALES = {"weight": 38000.0, "gradient": 10.0}


def _scaled(factor: float) -> Column:
    return F.transform("cdf", lambda level: level * factor)


def duty_segments(cdfs: dict[str, DataFrame], first: DataFrame, run: str) -> DataFrame:
    """``(vin, segment, distance, next_distance)``; segments are numbered by rising mean ``w1``.

    ``first`` has ``(vin, w1, class)`` of every truck, the classes to start from.
    The centres' distributions are stored as ``centres`` below ``run``.
    """
    scaled = [cdf.select("vin", _scaled(sp.GRIDS[s].step / SCALES[s]).alias(s)) for s, cdf in cdfs.items()]
    points = scaled[0].join(scaled[1], "vin").join(first, "vin").select(
        "vin", "w1", F.concat(*cdfs).alias("at"), F.col("class").cast("int").alias("segment")
    )
    size = sum(sp.GRIDS[s].size for s in cdfs)
    found, centres = segment_points(write_table(points, f"{run}/points"), size, f"{run}/steps")
    order = [r["segment"] for r in found.groupBy("segment").agg(F.avg("w1").alias("w1")).orderBy("w1", "segment").collect()]

    rows = []
    for number, segment in enumerate(order, 1):
        rest = centres[segment]
        for s in cdfs:
            grid = sp.GRIDS[s]
            levels, rest = [0.0, *(c * SCALES[s] / grid.step for c in rest[:grid.size])], rest[grid.size:]
            rows += [(number, s, x, b - a) for x, a, b in zip(grid.centres(), levels, levels[1:])]
    write_table(found.sparkSession.createDataFrame(
        rows, "segment int, spectrum string, bin_center double, probability double"), f"{run}/centres")
    number = F.array_position(F.array(*map(F.lit, order)).cast("array<int>"), F.col("segment")).cast("int")
    return found.select("vin", number.alias("segment"), "distance", "next_distance")


def duty_segments_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort the fleet into at most five typical duties by payload and road gradient."""
    run = out_dir or new_run_dir(spark, "duty_segments")
    cdfs = {s: store_cdf(kept_spectrum(spark, data_dir, s), s, f"{run}/cdf/{s}") for s in SCALES}
    standin = write_table(embedding_standin(spark, data_dir), f"{run}/standin")
    payload = features_long(standin).where("feature = 'w1'")
    first = classes(payload, exact_quantiles(payload, "feature", "value", PERCENTS))
    return write_table(duty_segments(cdfs, standin.select("vin", "w1").join(first, "vin"), run), f"{run}/segments")
