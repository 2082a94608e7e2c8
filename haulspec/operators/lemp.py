"""Engine-spectra preparation and the local engine-map penalty (LEMP).

``kpi_ready`` turns cleaned engine spectra into per-truck mileage fractions
on a dense speed x torque grid and attaches the routed engine map's fuel
consumption.  The cells of one truck and speed become a map by torque (at most
47 entries) that the full torque axis is looked up in once, so densifying needs
neither a vins x grid join nor a window over the truck.

Fuel maps are broadcast after they are cut to the two routed maps and the
operating window, which bounds them at 2 x 23 x 47 cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulspec.functions.scaling import fleet_scalar, min_max_scaled
from haulspec.operators.fuelmap import in_map_window

# Operating window of the engine spectra (inclusive): rpm and torque cell edges.
RPM_MIN, RPM_MAX = 850, 1950
TORQUE_MIN, TORQUE_MAX = 250, 2550
TORQUE_STEP = 50
MILEAGE = 2  # ls_config_id of distance spectra; 1 is operating time

# Engine map per sales group: these groups run the high-power map, all others the TCO map.
HP_GROUPS = [3, 4, 9, 11]
HP_MAP = "DX13_HP_R2"
TCO_MAP = "DX13_TCO_R2"


def route_map(sales_group: Column) -> Column:
    return F.when(sales_group.isin(*HP_GROUPS), F.lit(HP_MAP)).otherwise(F.lit(TCO_MAP))


def in_window(x1: Column, x2: Column) -> Column:
    return x1.between(RPM_MIN, RPM_MAX) & x2.between(TORQUE_MIN, TORQUE_MAX)


def window_mileage(cleaned: DataFrame) -> DataFrame:
    """Mileage rows inside the operating window."""
    return cleaned.where(
        (F.col("ls_config_id") == MILEAGE) & in_window(F.col("x1_quantized"), F.col("x2_quantized"))
    )


def dense_mileage(cleaned: DataFrame) -> DataFrame:
    """``(vin, sales_group, total_km, x1_quantized, x2_quantized, count)`` on the full torque axis.

    Exact repeated rows count once, a null count is 0, rows of one cell are
    summed.  Every speed cell a truck used gets the full torque axis
    250..T (T the largest torque left in the fleet), zero-filled.
    """
    rows = window_mileage(cleaned)
    top = rows.agg(F.max("x2_quantized")).scalar()
    speeds = (
        rows.distinct()
        .groupBy("vin", "sales_group", "x1_quantized", "x2_quantized")
        .agg(F.sum(F.coalesce("count", F.lit(0.0))).alias("km"))
        .groupBy("vin", "sales_group", "x1_quantized")
        .agg(F.map_from_entries(F.collect_list(F.struct("x2_quantized", "km"))).alias("by_torque"),
             F.sum("km").alias("speed_km"))
    )
    trucks = speeds.groupBy("vin", "sales_group").agg(
        F.sum("speed_km").alias("total_km"),
        F.collect_list(F.struct("x1_quantized", "by_torque")).alias("speeds"),
    ).select("vin", "sales_group", "total_km", top.alias("top"), F.explode("speeds").alias("speed"))
    axis = F.sequence(F.lit(TORQUE_MIN), F.col("top"), F.lit(TORQUE_STEP))
    cells = F.transform(axis, lambda torque: F.struct(
        torque.alias("x2_quantized"),
        F.coalesce(F.element_at("speed.by_torque", torque), F.lit(0.0)).alias("count"),
    ))
    return trucks.select(
        "vin", "sales_group", "total_km", F.col("speed.x1_quantized").alias("x1_quantized"), F.inline(cells)
    )


def routed_cells(fuel_map: DataFrame, value: str) -> DataFrame:
    """``value`` of the fuel-map cells that trucks can meet, few enough to broadcast."""
    rpm, torque = F.col("rpm_bin"), F.col("torque_bin")
    return F.broadcast(
        fuel_map.where(F.col("engine_map").isin(HP_MAP, TCO_MAP) & in_map_window(rpm, torque) & in_window(rpm, torque))
        .select("engine_map", rpm.alias("x1_quantized"), torque.alias("x2_quantized"), value)
    )


def kpi_ready(cleaned: DataFrame, grid: DataFrame) -> DataFrame:
    """``(vin, sales_group, engine_map, x1_quantized, x2_quantized, count, fraction_mileage, sfc)``.

    The rows of ``dense_mileage`` as shares of the truck's total, with the fuel
    consumption of the gridded fuel map ``grid``.
    """
    dense = dense_mileage(cleaned).withColumn("engine_map", route_map(F.col("sales_group"))).withColumn(
        "fraction_mileage", F.when(F.col("total_km") > 0, F.col("count") / F.col("total_km")).otherwise(F.lit(0.0))
    )
    return dense.join(
        routed_cells(grid, "sfc"), ["engine_map", "x1_quantized", "x2_quantized"], "left"
    ).select(
        "vin", "sales_group", "engine_map", "x1_quantized", "x2_quantized",
        "count", "fraction_mileage", "sfc",
    )


def fraction_check(ready: DataFrame, tol: float = 1e-8) -> DataFrame:
    """Per truck: cells, km, sum of fractions and whether it is 1 within ``tol``."""
    return ready.groupBy("vin").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("count").alias("total_km"),
        F.sum("fraction_mileage").alias("fraction_sum"),
    ).withColumn("ok", F.abs(F.col("fraction_sum") - 1.0) <= tol)


def penalised(ready: DataFrame, penalty: DataFrame) -> DataFrame:
    """KPI rows with the cell's normalised penalty (null when none)."""
    return ready.join(
        routed_cells(penalty, "norm_penalty"), ["engine_map", "x1_quantized", "x2_quantized"], "left"
    )


def lemp_raw(ready: DataFrame, penalty: DataFrame) -> DataFrame:
    """Per truck with mileage: penalty-weighted mileage share and uncovered share."""
    weighted = F.col("fraction_mileage") * F.col("norm_penalty")
    return penalised(ready, penalty).groupBy("vin", "sales_group", "engine_map").agg(
        F.coalesce(F.sum(weighted), F.lit(0.0)).alias("lemp_raw"),
        F.sum(F.when(F.col("norm_penalty").isNull(), F.col("fraction_mileage")).otherwise(F.lit(0.0)))
        .alias("uncovered"),
        F.sum("count").alias("_km"),
    ).where(F.col("_km") > 0).drop("_km")


def lemp(raw: DataFrame) -> DataFrame:
    """Add the fleet min-max ``lemp`` to stored raw scores.

    The range and the scores must come from the same stored values: sums that
    are computed twice may differ by rounding and leave [0, 1].
    """
    s = fleet_scalar(raw.agg(F.min("lemp_raw").alias("lo"), F.max("lemp_raw").alias("hi")))
    return raw.withColumn("lemp", min_max_scaled(F.col("lemp_raw"), s["lo"], s["hi"]))


def top_cells(ready: DataFrame, penalty: DataFrame, k: int = 3) -> DataFrame:
    """Per truck the ``k`` cells adding most to its penalty (contribution above 0)."""
    contrib = penalised(ready, penalty).select(
        "vin", "x1_quantized", "x2_quantized",
        (F.col("fraction_mileage") * F.col("norm_penalty")).alias("contribution"),
    ).where(F.col("contribution") > 0)
    w = Window.partitionBy("vin").orderBy(
        F.col("contribution").desc(), "x1_quantized", "x2_quantized"
    )
    return contrib.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "vin", "rank", "x1_quantized", "x2_quantized", "contribution"
    )
