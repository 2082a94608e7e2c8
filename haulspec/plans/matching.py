"""Which engine would burn least fuel for the work that each truck really does.

Engine maps are compared on the cells that all of them cover, so every map is
charged with the same hours at the same power.  Gearing nearer the sweet spots
would keep a cell's power level but reach the best consumption of that level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulspec.operators import fuelmap as fm
from haulspec.operators import lemp as lp
from haulspec.plans.engine import fuel_map_long
from haulspec.plans.metadata import cleaned_engine_spectra
from haulspec.sources.sinks import new_run_dir, write_table

OPERATING_TIME = 1  # ls_config_id of spectra in hours


def common_cells(trimmed: DataFrame) -> DataFrame:
    """``(x1_quantized, x2_quantized, power_kw, maps)`` of the cells that every engine map holds.

    ``maps`` lists each ``engine_map`` with its ``sfc`` there and the lowest,
    ``sweet_sfc``, of the cell's power level.
    """
    levels = fm.power_levels(trimmed)
    sweet = fm.sweet_spots(levels).select("engine_map", "power_level", F.col("sfc").alias("sweet_sfc"))
    maps = trimmed.agg(F.count_distinct("engine_map")).scalar()
    return levels.join(sweet, ["engine_map", "power_level"]).groupBy(
        F.col("rpm_bin").alias("x1_quantized"), F.col("torque_bin").alias("x2_quantized")
    ).agg(
        F.first("power_kw").alias("power_kw"), F.collect_list(F.struct("engine_map", "sfc", "sweet_sfc")).alias("maps")
    ).where(F.size("maps") == maps)


def match_engines(cleaned: DataFrame, cells: DataFrame) -> DataFrame:
    """Work, fuel and rank of every engine map for every truck with hours on the common ``cells``.

    Exact repeated rows of the spectra count once and a null count is 0.
    """
    hours = cleaned.where(F.col("ls_config_id") == OPERATING_TIME).distinct().groupBy(
        "vin", "sales_group", "x1_quantized", "x2_quantized"
    ).agg(F.sum("count").alias("hours")).where("hours > 0")
    work = F.col("hours") * F.col("power_kw")
    burnt = hours.join(cells, ["x1_quantized", "x2_quantized"]).select(
        "vin", "sales_group", work.alias("work"), F.inline("maps")
    ).groupBy("vin", "sales_group", "engine_map").agg(
        F.sum("work").alias("work"), (F.sum(F.col("work") * F.col("sfc")) / 1000).alias("fuel_kg"),
        (F.sum(F.col("work") * F.col("sweet_sfc")) / 1000).alias("sweet_fuel_kg"),
    )
    truck = Window.partitionBy("vin", "sales_group")
    return burnt.select(
        "vin", "sales_group", "engine_map", (lp.route_map(F.col("sales_group")) == F.col("engine_map")).alias("own_map"),
        F.max("work").over(truck).alias("work_kwh"),  # sums in another order may differ in the last digit
        "fuel_kg", "sweet_fuel_kg", F.row_number().over(truck.orderBy("fuel_kg", "engine_map")).alias("rank"),
    )


def engine_matching_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fuel that each truck's own work would take with every engine, and at the sweet spots of each."""
    run = out_dir or new_run_dir(spark, "engine_matching")
    trimmed = write_table(fuel_map_long(spark, data_dir), f"{run}/fuel_map")
    cells = write_table(common_cells(trimmed), f"{run}/common_cells")  # stored, so that Spark knows its size
    return write_table(match_engines(cleaned_engine_spectra(spark, data_dir), cells), f"{run}/matches")
