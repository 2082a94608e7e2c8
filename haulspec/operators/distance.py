"""All-pairs Wasserstein-1 distances between truck distributions.

For two distributions on the same equally spaced grid, W1 is the L1 distance
of their CDFs times the bin width.  The all-pairs table is an n(n-1)/2-row
theta join; it is planned as an equi-join on block pairs:

* the trucks are cut into B blocks of consecutive vins;
* a truck of block ``b`` is replicated once as the left side of each block
  pair ``(b, c)`` with ``c >= b`` and once as the right side of each pair
  ``(c, b)`` with ``c <= b``;
* the two sides are equi-joined on the block pair, which yields each
  unordered pair of trucks exactly once (inside a diagonal block the pair is
  kept when ``vin_a < vin_b``).

Each side is replicated B times, the join output is exactly the pair table,
and the work spreads over B(B+1)/2 similar block pairs with no Cartesian
product.  The distance itself is one unrolled arithmetic expression over flat
CDF columns, compiled by whole-stage codegen.

The join hands on one ``vin_a`` after another, each with the same run of
``vin_b``, so a stored pair takes little more than the 8 bytes of its distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

#: Distances that are added up together, few enough to stay in a core's cache.
CACHED_VALUES = 16384


def block_count(n_items: int, block_rows: int, parallelism: int) -> int:
    """Blocks so that a block holds at most ``block_rows`` trucks and all cores get work."""
    by_size = math.ceil(max(n_items, 1) / block_rows)
    by_cores = math.ceil((math.sqrt(8 * parallelism + 1) - 1) / 2)
    return max(1, by_size, min(by_cores, max(n_items, 1)))


def pair_tasks(parallelism: int, blocks: int) -> int:
    """Tasks for all pairs of blocks: the work grows with the pairs, not with the few bytes that are shuffled."""
    return max(parallelism, blocks * (blocks + 1) // 8)


def vin_bounds(trucks: DataFrame, blocks: int) -> list[str]:
    """First vins of all blocks but the first, from a sample of 100 trucks a block."""
    sample = sorted(r["vin"] for r in trucks.select("vin").orderBy(F.xxhash64("vin"), "vin").limit(100 * blocks).collect())
    return sorted({sample[len(sample) * i // blocks] for i in range(1, blocks)}) if sample else []


def wasserstein_pairs(
    cdf: DataFrame, size: int, width: float, blocks: int
) -> DataFrame:
    """``(vin_a, vin_b, w1)`` for every unordered pair of distinct vins.

    ``cdf`` holds ``(vin, cdf array<double>)`` on a grid of ``size`` bins of
    equal ``width``.
    """
    bounds = vin_bounds(cdf, blocks)
    block = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda first: first <= F.col("vin"))) if bounds else F.lit(0)
    tasks = pair_tasks(cdf.sparkSession.sparkContext.defaultParallelism, blocks)
    # Columns that can't be null keep the compiled distance short enough for the JVM's compiler.
    flat = cdf.select(
        "vin", block.alias("blk"),
        *[F.coalesce(F.col("cdf")[i], F.lit(float("nan"))).alias(f"c{i}") for i in range(size)],
    )
    left = flat.select(
        F.col("blk").alias("lo_blk"),
        F.explode(F.sequence(F.col("blk"), F.lit(len(bounds)))).alias("hi_blk"),
        F.col("vin").alias("a_vin"),
        *[F.col(f"c{i}").alias(f"a{i}") for i in range(size)],
    ).repartition(tasks, "lo_blk", "hi_blk")
    right = flat.select(
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("lo_blk"),
        F.col("blk").alias("hi_blk"),
        F.col("vin").alias("b_vin"),
        *[F.col(f"c{i}").alias(f"b{i}") for i in range(size)],
    ).repartition(tasks, "lo_blk", "hi_blk")
    # A merge join keeps the pairs of one ``vin_a`` together, which a broadcast of the left side does not.
    joined = left.join(right.hint("merge"), ["lo_blk", "hi_blk"]).where(
        (F.col("lo_blk") != F.col("hi_blk")) | (F.col("a_vin") < F.col("b_vin"))
    )
    l1 = F.abs(F.col("a0") - F.col("b0"))
    for i in range(1, size):
        l1 = l1 + F.abs(F.col(f"a{i}") - F.col(f"b{i}"))
    return joined.select(
        F.col("a_vin").alias("vin_a"), F.col("b_vin").alias("vin_b"), (l1 * F.lit(width)).alias("w1"),
    )


def distance_summary(pairs: DataFrame, trucks: DataFrame) -> DataFrame:
    """One row: trucks, pairs, min/max/mean W1 and the number of zero distances."""
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("w1").alias("min_w1"),
        F.max("w1").alias("max_w1"),
        F.avg("w1").alias("mean_w1"),
        F.sum(F.when(F.col("w1") == 0, 1).otherwise(0)).cast("bigint").alias("zero_pairs"),
    )
    n = trucks.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        n.alias("trucks"), "pairs", "min_w1", "max_w1", "mean_w1",
        F.coalesce("zero_pairs", F.lit(0)).cast("bigint").alias("zero_pairs"),
    )


def cdf_distances(a: np.ndarray, b: np.ndarray, width: float) -> np.ndarray:
    """W1 between each row of ``a`` and each of ``b``, added up bin by bin as in ``wasserstein_pairs``."""
    total = np.zeros((len(a), len(b)))
    columns = np.ascontiguousarray(b.T)
    rows = max(1, CACHED_VALUES // max(len(b), 1))
    gap = np.empty((rows, len(b)))
    for start in range(0, len(a), rows):
        part = total[start:start + rows]
        one = gap[:len(part)]
        for own, other in zip(a[start:start + rows].T, columns):
            np.subtract(own[:, None], other, out=one)
            part += np.abs(one, out=one)
    total *= width
    return total


def over_block_pairs(points: DataFrame, blocks: int, visit: Callable, schema: str) -> DataFrame:
    """Rows that ``visit((lo, hi), rows_lo, rows_hi)`` makes of every pair of blocks of trucks.

    For work over all pairs that returns few rows: a task holds two blocks at
    a time and no pair leaves it.  With ``lo == hi`` both sides are the same
    block, so it holds each pair twice and each truck with itself.
    """
    spark = points.sparkSession
    block = F.pmod(F.xxhash64("vin"), F.lit(blocks)).cast("int")
    tasks = pair_tasks(spark.sparkContext.defaultParallelism, blocks)
    placed = points.withColumn("_blk", block)
    lo = placed.withColumn("_hi", F.explode(F.sequence("_blk", F.lit(blocks - 1)))).withColumnRenamed("_blk", "_lo")
    hi = placed.withColumn("_lo", F.explode(F.sequence(F.lit(0), "_blk"))).withColumnRenamed("_blk", "_hi")
    sides = [side.repartition(tasks, "_lo", "_hi").groupBy("_lo", "_hi") for side in (lo, hi)]

    def filled(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if a.empty or b.empty else visit(key, a, b)

    return sides[0].cogroup(sides[1]).applyInPandas(filled, schema)


def nearest_neighbours(cdf: DataFrame, width: float, blocks: int, k: int, path: str) -> DataFrame:
    """For each vin of ``(vin, cdf)`` its ``k`` closest other vins, ties to the smaller neighbour.

    The means of two distributions never lie farther apart than their W1
    distance.  Trucks are therefore dealt into blocks by their mean, stored at
    ``path``.  The ``k`` closest trucks of its own block tell a truck how far it
    has to look; it then visits only blocks whose means lie that near.
    """
    mean = -F.aggregate("cdf", F.lit(0.0), lambda total, c: total + c) * width
    placed = write_table(
        cdf.select("vin", "cdf", mean.alias("mean")).repartitionByRange(blocks, "mean", "vin")
        .withColumn("block", F.spark_partition_id()),
        path,
    )
    # Two numbers for each block, in the order of the means.
    bounds = placed.groupBy("block").agg(F.min("mean").alias("lo"), F.max("mean").alias("hi")).orderBy("block").toPandas()
    numbers, lows, highs = (bounds[c].to_numpy() for c in ("block", "lo", "hi"))

    def closest(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("vin")
        names, rows, found = others["vin"].to_numpy(), np.stack(others["cdf"]), []
        for start in range(0, len(asking), 1000):
            part = asking.iloc[start:start + 1000]
            vins = part["vin"].to_numpy()
            d = cdf_distances(np.stack(part["cdf"]), rows, width)
            d[vins[:, None] == names[None, :]] = np.inf
            # The neighbours are in order of their vins, which a stable sort keeps for equal distances.
            order = np.argsort(d, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({
                "vin": np.repeat(vins, order.shape[1]), "neighbour": names[order].ravel(),
                "w1": np.take_along_axis(d, order, 1).ravel(),
            }))
        found = pd.concat(found)
        return found[np.isfinite(found["w1"])]

    def look_around(block: pd.DataFrame) -> pd.DataFrame:
        near = closest(block, block).groupby("vin")["w1"].agg(["size", "max"])
        radius = near["max"].where(near["size"] == k).reindex(block["vin"]).fillna(np.inf).to_numpy()
        radius = radius * (1 + 1e-9) + 1e-9 * width  # for rounding
        first = np.searchsorted(highs, block["mean"] - radius, "left")
        last = np.searchsorted(lows, block["mean"] + radius, "right") - 1
        return block[["vin", "cdf"]].assign(first=numbers[first], last=numbers[last])

    asking = placed.groupBy("block").applyInPandas(look_around, "vin string, cdf array<double>, first int, last int")
    visits = asking.select("vin", "cdf", F.explode(F.sequence("first", "last")).alias("block"))

    def visit(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if visitors.empty or block.empty else closest(visitors, block)

    found = visits.groupBy("block").cogroup(placed.groupBy("block")).applyInPandas(
        visit, "vin string, neighbour string, w1 double"
    )
    w = Window.partitionBy("vin").orderBy("w1", "neighbour")
    return (
        found.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("vin", "rank", "neighbour", "w1")
    )
