"""Engine fuel maps: gridding, gap filling, power levels, sweet spots, penalties.

A fuel map arrives as scattered measurements of specific fuel consumption
(g/kWh) over engine speed and torque.  It becomes a complete 50 rpm x 50 Nm
grid per map; empty cells are filled along each grid line by windows that
look up the previous and next measured cell (``last``/``first`` with
``ignorenulls``), so every map and every line is filled in parallel and no
window spans more than one grid line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 50

# Operating window of the engine map as joined to truck spectra.
MAP_RPM_MIN, MAP_RPM_MAX, MAP_TORQUE_MIN = 850, 2000, 250


def _edge_count(max_value: Column) -> Column:
    """Cells 0..k-1 with edges 0, 50, ... up to the first multiple of 50 >= max."""
    return F.ceil(max_value / F.lit(float(CELL))).cast("int")


def _cells(count: Column) -> Column:
    """Cell positions 0..count-1 (none when count is 0)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def grid_means(points: DataFrame) -> DataFrame:
    """``(engine_map, rpm_bin, torque_bin, sfc)`` for every cell, empty cells null.

    Exact repeated points count once.  Cells are left-closed, so a point on
    or beyond the last edge (for example at 2000 rpm when 2000 is the largest
    speed) falls outside the grid.
    """
    pts = points.distinct().select(
        F.col("engine_map_name").alias("engine_map"), "engine_speed", "torque", "spec_fuel_cons"
    )
    limits = pts.groupBy("engine_map").agg(
        _edge_count(F.max("engine_speed")).alias("n_rpm"),
        _edge_count(F.max("torque")).alias("n_torque"),
    )
    cells = limits.select(
        "engine_map", "n_torque",
        F.explode(_cells(F.col("n_rpm"))).alias("ri"),
    ).select("engine_map", "ri", F.explode(_cells(F.col("n_torque"))).alias("ti")).select(
        "engine_map",
        (F.col("ri") * CELL).alias("rpm_bin"),
        (F.col("ti") * CELL).alias("torque_bin"),
    )
    binned = pts.where(F.col("spec_fuel_cons").isNotNull()).select(
        "engine_map",
        (F.floor(F.col("engine_speed") / CELL) * CELL).cast("int").alias("rpm_bin"),
        (F.floor(F.col("torque") / CELL) * CELL).cast("int").alias("torque_bin"),
        "spec_fuel_cons",
    )
    means = binned.groupBy("engine_map", "rpm_bin", "torque_bin").agg(
        F.avg("spec_fuel_cons").alias("sfc")
    )
    return cells.join(means, ["engine_map", "rpm_bin", "torque_bin"], "left")


def fill_line(df: DataFrame, line: list[str], pos: str, value: str) -> DataFrame:
    """Fill nulls of ``value`` along ``pos`` within each ``line``.

    Interior gaps are linear in position, trailing gaps repeat the last
    value, leading gaps stay null.
    """
    order = Window.partitionBy(*line).orderBy(pos)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))
    prev = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    tmp = df.withColumn("_prev", prev).withColumn("_next", nxt)
    slope = (F.col("_next.v") - F.col("_prev.v")) / (F.col("_next.p") - F.col("_prev.p"))
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
              slope * (F.col(pos) - F.col("_prev.p")) + F.col("_prev.v"))
        .when(F.col("_prev").isNotNull(), F.col("_prev.v"))
    )
    return tmp.withColumn(value, filled).drop("_prev", "_next")


def gridded_map(points: DataFrame) -> DataFrame:
    """Complete SFC grid: cell means, filled along rpm, then along torque."""
    grid = grid_means(points)
    by_rpm = fill_line(grid, ["engine_map", "torque_bin"], "rpm_bin", "sfc")
    return fill_line(by_rpm, ["engine_map", "rpm_bin"], "torque_bin", "sfc").select(
        "engine_map", "rpm_bin", "torque_bin", "sfc"
    )


def in_map_window(rpm: Column, torque: Column) -> Column:
    return rpm.between(MAP_RPM_MIN, MAP_RPM_MAX) & (torque >= MAP_TORQUE_MIN)


def trimmed_map(grid: DataFrame) -> DataFrame:
    """Cells inside the operating window with a fuel value."""
    return grid.where(
        in_map_window(F.col("rpm_bin"), F.col("torque_bin")) & F.col("sfc").isNotNull()
    )


def power_levels(cells: DataFrame, step_kw: int = 10) -> DataFrame:
    """Mechanical power at the cell centre and its constant-power level."""
    power = (
        (F.col("rpm_bin") + F.lit(CELL / 2)) * (F.col("torque_bin") + F.lit(CELL / 2))
        * F.lit(2 * math.pi) / F.lit(60000.0)
    )
    return cells.withColumn("power_kw", power).withColumn(
        "power_level", (F.floor(F.col("power_kw") / step_kw) * step_kw).cast("int")
    )


def sweet_spots(levels: DataFrame) -> DataFrame:
    """Cell of lowest SFC per map and power level; ties to smaller rpm, then torque."""
    best = F.min_by(
        F.struct("rpm_bin", "torque_bin", "sfc"), F.struct("sfc", "rpm_bin", "torque_bin")
    )
    return levels.groupBy("engine_map", "power_level").agg(
        best.alias("b"), F.count(F.lit(1)).alias("cells")
    ).select(
        "engine_map", "power_level",
        F.col("b.rpm_bin").alias("rpm_bin"), F.col("b.torque_bin").alias("torque_bin"),
        F.col("b.sfc").alias("sfc"), "cells",
    )


def penalty_map(levels: DataFrame) -> DataFrame:
    """Relative SFC penalty against the level's sweet spot, min-max scaled per map."""
    sweet = levels.groupBy("engine_map", "power_level").agg(F.min("sfc").alias("sweet_sfc"))
    pen = levels.join(sweet, ["engine_map", "power_level"]).withColumn(
        "penalty", (F.col("sfc") - F.col("sweet_sfc")) / F.col("sweet_sfc")
    )
    rng = pen.groupBy("engine_map").agg(F.min("penalty").alias("_lo"), F.max("penalty").alias("_hi"))
    return pen.join(rng, "engine_map").select(
        "engine_map", "rpm_bin", "torque_bin", "power_level", "sfc", "penalty",
        F.when(F.col("_hi") > F.col("_lo"),
               (F.col("penalty") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .otherwise(F.lit(0.0)).alias("norm_penalty"),
    )


def catalog(points: DataFrame) -> DataFrame:
    """Points, distinct points, null values and measured ranges per map."""
    counts = points.groupBy("engine_map_name").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("spec_fuel_cons").isNull(), 1)).alias("null_sfc"),
        F.min("engine_speed").alias("min_speed"), F.max("engine_speed").alias("max_speed"),
        F.min("torque").alias("min_torque"), F.max("torque").alias("max_torque"),
        F.min("spec_fuel_cons").alias("min_sfc"), F.max("spec_fuel_cons").alias("max_sfc"),
    )
    distinct = points.distinct().groupBy("engine_map_name").agg(
        F.count(F.lit(1)).alias("distinct_points")
    )
    return counts.join(distinct, "engine_map_name").select(
        "engine_map_name", "points", "distinct_points", "null_sfc",
        "min_speed", "max_speed", "min_torque", "max_torque", "min_sfc", "max_sfc",
    )
