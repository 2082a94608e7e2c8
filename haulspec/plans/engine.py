"""Engine-map and engine-spectra queries: fuel-map grid, KPI-ready spectra, LEMP.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_job`` functions also store their tables in the shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.functions.scaling import fleet_scalar
from haulspec.operators import fuelmap as fm
from haulspec.operators import lemp as lp
from haulspec.operators import regression as rg
from haulspec.plans.cf import FUEL, challenge_factor
from haulspec.plans.metadata import cleaned_engine_spectra
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table
from haulspec.sources.wide_maps import read_wide_maps, write_wide_maps

log = logging.getLogger("haulspec")

HEATMAP_VIN = "QX9TR029900000001"


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fuel_map_points")


def fuel_map_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available engine maps with measured ranges and data quality."""
    return fm.catalog(_points(spark, data_dir))


def fuel_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.gridded_map(_points(spark, data_dir))


def fuel_map_gridding_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Complete 50 rpm x 50 Nm SFC grid per engine map, stored by map with the rpm key."""
    run = out_dir or new_run_dir(spark, "fuel_map_grid")
    return write_table(fuel_map_grid(spark, data_dir), run, partition_by=["engine_map"]).select(
        "engine_map", "rpm_bin", "torque_bin", "sfc"
    )


def wide_fuel_map_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every gridded engine map as a wide table and read the long rows back from these."""
    run = out_dir or new_run_dir(spark, "wide_fuel_maps")
    grid = write_table(fuel_map_grid(spark, data_dir), f"{run}/grid")
    write_wide_maps(grid, f"{run}/maps")
    return read_wide_maps(spark, f"{run}/maps")


def fuel_map_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gridded map cells inside the operating window with a fuel value."""
    return fm.trimmed_map(fuel_map_grid(spark, data_dir))


def engine_power_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power at each trimmed map cell and its 10 kW level."""
    return fm.power_levels(fuel_map_long(spark, data_dir)).select(
        "engine_map", "rpm_bin", "torque_bin", "power_kw", "power_level"
    )


def engine_map_sweet_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most fuel-efficient cell of each power level of each map."""
    return fm.sweet_spots(fm.power_levels(fuel_map_long(spark, data_dir)))


def penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.penalty_map(fm.power_levels(fuel_map_long(spark, data_dir)))


def engine_penalty_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relative penalty of every map cell against its level's sweet spot, in [0, 1] per map.

    Stored as ``penalty``, one folder for each engine map.
    """
    run = out_dir or new_run_dir(spark, "engine_penalty_map")
    found = penalty(spark, data_dir)
    return write_table(found, f"{run}/penalty", ["engine_map"]).select(*found.columns)


def kpi_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp.kpi_ready(cleaned_engine_spectra(spark, data_dir), fuel_map_grid(spark, data_dir))


def kpi_ready_spectra_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Dense per-truck mileage fractions with SFC, stored; fraction check and counts logged."""
    run = out_dir or new_run_dir(spark, "kpi_ready_spectra")
    table = write_table(kpi_ready(spark, data_dir), f"{run}/kpi_ready_spectra")
    check = lp.fraction_check(table)
    failed = check.where(~F.col("ok")).count()
    log.info("trucks whose fractions do not sum to 1: %d", failed)
    per_group = table.groupBy("sales_group").agg(F.count_distinct("vin").alias("trucks"))
    log.info("trucks per sales group: %s",
             {r["sales_group"]: r["trucks"] for r in per_group.collect()})
    return table


def mileage_fraction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, whether its mileage fractions add up to one."""
    return lp.fraction_check(kpi_ready(spark, data_dir))


def vin_heatmap(spark: SparkSession, data_dir: str, vin: str = HEATMAP_VIN) -> DataFrame:
    """Mean km per (torque, speed) cell of one truck's raw mileage spectrum, zero-filled."""
    rows = read_table(spark, data_dir, "engine_spectra").where(
        (F.col("vin") == vin) & (F.col("ls_config_id") == lp.MILEAGE) & F.col("count").isNotNull()
    ).distinct()
    means = rows.groupBy("x2_quantized", "x1_quantized").agg(F.avg("count").alias("km"))
    axes = rows.agg(
        F.collect_set("x1_quantized").alias("x1s"), F.collect_set("x2_quantized").alias("x2s")
    )
    cells = axes.select(F.explode("x2s").alias("x2_quantized"), "x1s").select(
        "x2_quantized", F.explode("x1s").alias("x1_quantized")
    )
    return cells.join(means, ["x2_quantized", "x1_quantized"], "left").select(
        "x2_quantized", "x1_quantized", F.coalesce("km", F.lit(0.0)).alias("km")
    )


def group_mileage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mileage share per engine cell for each sales group."""
    return mean_shares(lp.dense_mileage(cleaned_engine_spectra(spark, data_dir)))


def mean_shares(dense: DataFrame) -> DataFrame:
    """Per sales group and engine cell the trucks and their mean share of mileage, from dense mileage rows."""
    driven = dense.where(F.col("total_km") > 0)
    group_trucks = driven.groupBy("sales_group").agg(F.count_distinct("vin").alias("_n"))
    # A truck has one row per cell, so its vins need not be gathered to count them.
    return driven.groupBy("sales_group", "x1_quantized", "x2_quantized").agg(
        F.count("vin").alias("trucks"),
        F.sum(F.col("count") / F.col("total_km")).alias("_s"),
    ).join(group_trucks, "sales_group").select(
        "sales_group", "x1_quantized", "x2_quantized", "trucks",
        (F.col("_s") / F.col("_n")).alias("mean_fraction"),
    )


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine map per sales group and the mileage without fuel-map coverage."""
    return kpi_ready(spark, data_dir).groupBy("sales_group", "engine_map").agg(
        F.count_distinct("vin").alias("trucks"),
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.when(F.col("sfc").isNull(), F.col("count")).otherwise(F.lit(0.0))).alias("uncovered_km"),
        F.sum("count").alias("total_km"),
    )


def operating_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and trucks through the engine-spectra stages per sales group."""
    cleaned = cleaned_engine_spectra(spark, data_dir)
    stages = cleaned.groupBy("sales_group").agg(
        F.count(F.when(F.col("ls_config_id") == lp.MILEAGE, 1)).alias("mileage_rows"),
        F.count(F.when((F.col("ls_config_id") == lp.MILEAGE)
                       & lp.in_window(F.col("x1_quantized"), F.col("x2_quantized")), 1)
                ).alias("window_rows"),
    )
    dense = kpi_ready(spark, data_dir).groupBy("sales_group").agg(
        F.count(F.lit(1)).alias("dense_rows"), F.count_distinct("vin").alias("trucks")
    )
    return stages.join(dense, "sales_group", "left").select(
        "sales_group", "mileage_rows", "window_rows",
        F.coalesce("dense_rows", F.lit(0)).cast("bigint").alias("dense_rows"),
        F.coalesce("trucks", F.lit(0)).cast("bigint").alias("trucks"),
    )


def engine_spectra_time_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, operating hours and km and the share of each inside the window."""
    rows = cleaned_engine_spectra(spark, data_dir).distinct().withColumn(
        "v", F.coalesce("count", F.lit(0.0))
    )
    inside = lp.in_window(F.col("x1_quantized"), F.col("x2_quantized"))
    hours = F.col("ls_config_id") == 1
    km = F.col("ls_config_id") == lp.MILEAGE

    def total(cond):
        return F.sum(F.when(cond, F.col("v")).otherwise(F.lit(0.0)))

    agg = rows.groupBy("vin").agg(
        total(hours).alias("hours"), total(km).alias("km"),
        total(hours & inside).alias("_wh"), total(km & inside).alias("_wk"),
    )
    return agg.select(
        "vin", "hours", "km",
        F.when(F.col("hours") != 0, F.col("_wh") / F.col("hours")).alias("window_hours_share"),
        F.when(F.col("km") != 0, F.col("_wk") / F.col("km")).alias("window_km_share"),
    )


def lemp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = lp.lemp_raw(kpi_ready(spark, data_dir), penalty(spark, data_dir))
    return lp.lemp(write_table(raw, new_run_dir(spark, "lemp_raw")))


def lemp_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """LEMP per truck, stored with the penalty map; range validated."""
    run = out_dir or new_run_dir(spark, "lemp")
    pen = write_table(penalty(spark, data_dir), f"{run}/penalty_map", partition_by=["engine_map"])
    ready = write_table(kpi_ready(spark, data_dir), f"{run}/kpi_ready_spectra")
    scores = write_table(lp.lemp(write_table(lp.lemp_raw(ready, pen), f"{run}/lemp_raw")), f"{run}/lemp")
    bad = scores.where(~F.col("lemp").between(0.0, 1.0)).count()
    if bad:
        raise ValueError(f"{bad} trucks have LEMP outside [0, 1]")
    return scores


def lemp_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cells adding most to each truck's engine-map penalty."""
    return lp.top_cells(kpi_ready(spark, data_dir), penalty(spark, data_dir))


def lemp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """LEMP coverage, range and spread per sales group."""
    return lemp_scores(spark, data_dir).groupBy("sales_group").agg(
        F.count_distinct("vin").alias("trucks"),
        F.min("lemp").alias("min_lemp"), F.max("lemp").alias("max_lemp"),
        F.avg("lemp").alias("mean_lemp"), F.avg("uncovered").alias("mean_uncovered"),
        F.count(F.when(~F.col("lemp").between(0.0, 1.0), 1)).alias("out_of_range"),
    )


def cohort_compare(cf: DataFrame, scores: DataFrame, info: DataFrame) -> DataFrame:
    """Mean LEMP and fuel per (cf interval, group), the best group and the gap to it."""
    rows = cf.select("vin", "sales_group", rg.cf_interval(F.col("cf")).alias("k")).join(
        scores.select("vin", "lemp"), "vin"
    ).join(info.select("vin", FUEL), "vin", "left")
    per = rows.groupBy("k", "sales_group").agg(
        F.count_distinct("vin").alias("trucks"), F.avg("lemp").alias("mean_lemp"),
        F.avg(FUEL).alias("mean_fuel"),
    )
    best = per.groupBy("k").agg(
        F.min_by("sales_group", F.struct("mean_lemp", "sales_group")).alias("best_group"),
        F.min("mean_lemp").alias("_best"),
    )
    return per.join(best, "k").select(
        (F.col("k") / F.lit(20.0)).alias("interval_lo"), "sales_group", "trucks",
        "mean_lemp", "mean_fuel", "best_group",
        (F.col("mean_lemp") - F.col("_best")).alias("gap"),
    )


def cf_cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powertrain groups compared within challenge-factor intervals."""
    return cohort_compare(
        challenge_factor(spark, data_dir), lemp_scores(spark, data_dir),
        read_table(spark, data_dir, "vehicle_info"),
    )


def _relation(df: DataFrame, x: str, y: str) -> list:
    return [
        F.count(F.lit(1)).alias("trucks"),
        F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0),
               F.corr(x, y)).alias("corr"),
        F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0), F.regr_slope(y, x)).alias("slope"),
        F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0), F.regr_intercept(y, x)).alias("intercept"),
    ]


def lemp_fuel_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and line of fuel use on LEMP per sales group and fleet-wide."""
    info = read_table(spark, data_dir, "vehicle_info").where(F.col(FUEL).isNotNull())
    rows = lemp_scores(spark, data_dir).select("vin", "lemp").join(
        info.select("vin", "sales_group", FUEL), "vin"
    )
    per_group = rows.groupBy("sales_group").agg(*_relation(rows, "lemp", FUEL))
    fleet = rows.agg(*_relation(rows, "lemp", FUEL)).select(
        F.lit(None).cast("int").alias("sales_group"), "*"
    )
    return per_group.unionByName(fleet)


def cf_lemp_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks, mean cf and mean LEMP per cf bin, with the fleet cf-LEMP correlation."""
    cf = challenge_factor(spark, data_dir)
    s = fleet_scalar(cf.agg(F.min("cf").alias("lo"), F.max("cf").alias("hi")))
    binned = cf.select(
        "vin", "cf", rg.right_closed_bin(F.col("cf"), s["lo"], s["hi"], 5).alias("bin")
    ).join(lemp_scores(spark, data_dir).select("vin", "lemp"), "vin")
    corr = binned.agg(
        F.when((F.count(F.lit(1)) >= 2) & (F.var_pop("cf") > 0) & (F.var_pop("lemp") > 0),
               F.corr("cf", "lemp"))
    ).scalar()
    return binned.groupBy("bin").agg(
        F.count_distinct("vin").alias("trucks"), F.avg("cf").alias("mean_cf"),
        F.avg("lemp").alias("mean_lemp"),
    ).withColumn("corr", corr)
