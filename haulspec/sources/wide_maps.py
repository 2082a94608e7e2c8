"""Engine maps as wide tables: a row for each engine speed, a column for each torque bin.

This is the form in which maps are exchanged.  A torque column is named by its
edges, such as ``250_300``; other columns are ignored.  A map's name may hold
any characters, so its table lies in a folder named by a digest, and the table
``names`` tells which folder holds which map.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TORQUE_COLUMN = re.compile(r"(-?\d+)_(-?\d+)")
NAMES = "engine_map string, folder string"


def write_wide_maps(grid: DataFrame, folder: str, width: int = 50) -> None:
    """Store each map of ``(engine_map, rpm_bin, torque_bin, sfc)`` as a wide table below ``folder``.

    The number of maps and of their bins is that of a catalogue of engines.
    """
    bins = grid.groupBy("engine_map").agg(F.array_sort(F.collect_set("torque_bin")).alias("bins")).collect()
    names = []
    for engine_map, torque_bins in bins:
        names.append((engine_map, hashlib.sha256(engine_map.encode()).hexdigest()[:24]))
        rows = grid.where(F.col("engine_map") == engine_map).groupBy("rpm_bin").pivot("torque_bin", torque_bins).agg(F.first("sfc"))
        rows.select("rpm_bin", *[F.col(f"`{b}`").alias(f"{b}_{b + width}") for b in torque_bins]).write.parquet(
            f"{folder}/{names[-1][1]}"
        )
    grid.sparkSession.createDataFrame(names, NAMES).coalesce(1).write.parquet(f"{folder}/names")


def long_map(wide: DataFrame) -> DataFrame:
    """``(rpm_bin, torque_bin, sfc)`` of a wide map with any torque columns, cells without a value included."""
    columns = [(c, int(found[1])) for c in wide.columns if (found := TORQUE_COLUMN.fullmatch(c))]
    cells = [F.struct(F.lit(low).alias("torque_bin"), F.col(f"`{c}`").cast("double").alias("sfc")) for c, low in columns]
    if not cells:
        return wide.select("rpm_bin", F.lit(0).alias("torque_bin"), F.lit(0.0).alias("sfc")).limit(0)
    return wide.select("rpm_bin", F.inline(F.array(*cells)))


def read_wide_maps(spark: SparkSession, folder: str) -> DataFrame:
    """All maps stored below ``folder`` as long rows ``(engine_map, rpm_bin, torque_bin, sfc)``."""
    found = spark.createDataFrame([], "engine_map string, rpm_bin int, torque_bin int, sfc double")
    for engine_map, name in spark.read.schema(NAMES).parquet(f"{folder}/names").collect():
        rows = long_map(spark.read.parquet(f"{folder}/{name}"))
        found = found.unionByName(rows.withColumn("engine_map", F.lit(engine_map)))
    return found
