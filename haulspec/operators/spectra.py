"""One-dimensional spectra: cleaning, fixed grids, probabilities and CDFs.

A 1-D spectrum arrives as long rows ``(vin, sales_group, x1_interval, count)``,
one per non-empty bin, where ``count`` is the distance driven in the bin.
The challenge factor compares trucks on a fixed grid of bin centres, so each
truck's spectrum becomes a fixed-length probability vector.

The dense vector is built by a single ``groupBy(vin)`` whose aggregate holds
one running sum per grid bin (a fixed-size buffer, combined map-side), so a
truck with many rows never gathers them into one task and no vin x grid join
is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.functions.intervals import interval_hi, interval_lo


@dataclass(frozen=True)
class Grid:
    """Equally spaced bin centres ``first + step * k`` for ``k = 0..size-1``."""

    name: str
    first: float
    step: float
    size: int

    def centre(self, k: Column) -> Column:
        return F.lit(self.first) + F.lit(self.step) * k

    def index(self, centre: Column) -> Column:
        """Grid index of a bin centre, null when the centre is not on the grid."""
        pos = (centre - F.lit(self.first)) / F.lit(self.step)
        k = F.round(pos).cast("int")
        return F.when((pos == F.round(pos)) & (k >= 0) & (k < self.size), k)

    def centres(self) -> list[float]:
        return [self.first + self.step * k for k in range(self.size)]


# Payload-mass grid: 1000 kg bins centred at 12500 .. 49500 kg (38 bins).
WEIGHT_GRID = Grid("weight", 12500.0, 1000.0, 38)
# Road-gradient grid: 1 percent bins centred at 0.5 .. 9.5 percent (10 bins).
GRADIENT_GRID = Grid("gradient", 0.5, 1.0, 10)

GRIDS = {"weight": WEIGHT_GRID, "gradient": GRADIENT_GRID}


def exclude_outliers(spectra: DataFrame, outliers: DataFrame) -> DataFrame:
    """Drop every row of a truck on the outlier list (a listed vin counts once)."""
    return spectra.join(outliers.select("vin"), "vin", "left_anti")


def parsed_rows(spectra: DataFrame) -> DataFrame:
    """Distinct rows with a parseable label: adds ``lo``, ``centre``, ``km``.

    Exact repeated rows count once, a null count counts as 0 km and rows
    whose label cannot be parsed are left out.
    """
    label = F.col("x1_interval")
    bounds = F.struct(interval_lo(label).alias("lo"), interval_hi(label).alias("hi"))
    return (
        # As a generator's output the bounds are values to all later steps, which would
        # otherwise parse the label anew each time they use them.
        spectra.distinct().select("*", F.inline(F.array(bounds)))
        .withColumn("centre", (F.col("lo") + F.col("hi")) / F.lit(2.0)).drop("hi")
        .withColumn("km", F.coalesce(F.col("count"), F.lit(0.0)))
        .where(F.col("centre").isNotNull())
    )


def grid_mass(parsed: DataFrame, grid: Grid) -> DataFrame:
    """Per vin (all its sales groups pooled): ``mass`` array over the grid and ``total_km``.

    Bins off the grid are discarded before the total is taken.
    """
    k = grid.index(F.col("centre"))
    on_grid = parsed.select("vin", k.alias("k"), "km").where(F.col("k").isNotNull())
    sums = [
        F.sum(F.when(F.col("k") == i, F.col("km")).otherwise(F.lit(0.0))).alias(f"m{i}")
        for i in range(grid.size)
    ]
    per_vin = on_grid.groupBy("vin").agg(*sums)
    mass = F.array(*[F.col(f"m{i}") for i in range(grid.size)])
    return per_vin.select(
        "vin",
        mass.alias("mass"),
        F.aggregate(mass, F.lit(0.0), lambda acc, x: acc + x).alias("total_km"),
    )


def probability_vectors(parsed: DataFrame, grid: Grid) -> DataFrame:
    """``(vin, probs array<double>, total_km)`` for trucks with on-grid distance."""
    mass = grid_mass(parsed, grid).where(F.col("total_km") > 0)
    return mass.select(
        "vin",
        F.transform("mass", lambda x: x / F.col("total_km")).alias("probs"),
        "total_km",
    )


def probabilities_long(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Long form ``(vin, bin_center, p)``, zeros included."""
    return vectors.select("vin", F.posexplode("probs").alias("k", "p")).select(
        "vin", grid.centre(F.col("k")).alias("bin_center"), "p"
    )


def cumulative(arr: Column) -> Column:
    """Running sum of an array, summed left to right for every prefix."""
    return F.transform(
        arr,
        lambda x, i: F.aggregate(
            F.slice(arr, 1, i + 1), F.lit(0.0), lambda acc, y: acc + y
        ),
    )


def cdf_vectors(vectors: DataFrame) -> DataFrame:
    """``(vin, cdf array<double>)`` from probability vectors."""
    return vectors.select("vin", cumulative(F.col("probs")).alias("cdf"))


def cdf_long(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Long CDF rows ``(vin, bin_center, cdf, width)``; the last width is 1."""
    return cdf_vectors(vectors).select(
        "vin", F.posexplode("cdf").alias("k", "cdf")
    ).select(
        "vin",
        grid.centre(F.col("k")).alias("bin_center"),
        "cdf",
        F.when(F.col("k") < grid.size - 1, F.lit(grid.step))
        .otherwise(F.lit(1.0))
        .alias("width"),
    )


def vin_groups(spectra: DataFrame) -> DataFrame:
    """Distinct ``(vin, sales_group)`` pairs of a spectra table."""
    return spectra.select("vin", "sales_group").distinct()
