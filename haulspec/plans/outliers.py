"""Finds the trucks that the outlier list of the spectra should hold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import distance as dist
from haulspec.operators import outliers as out
from haulspec.operators import spectra as sp
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

log = logging.getLogger("haulspec")


def detect_outliers(spectra: DataFrame, run: str, block_rows: int = 2000) -> DataFrame:
    """Judge every truck of payload spectra; stores all scores as ``scores`` and returns them."""
    grid = sp.WEIGHT_GRID
    parsed = sp.parsed_rows(spectra)
    driven = parsed.groupBy("vin").agg(F.sum("km").alias("total_km"))
    on_grid = sp.grid_mass(parsed, grid).withColumnRenamed("total_km", "on_grid_km")
    trucks = spectra.select("vin").distinct().join(driven, "vin", "left").join(on_grid, "vin", "left").select(
        "vin", F.coalesce("total_km", F.lit(0.0)).alias("total_km"), F.coalesce("on_grid_km", F.lit(0.0)).alias("on_grid_km"),
        F.when(F.col("on_grid_km") > 0, F.transform("mass", lambda km: km / F.col("on_grid_km"))).alias("probs"),
    )
    trucks = write_table(trucks, f"{run}/distributions")
    kinds = write_table(out.distinct_distributions(trucks.where("probs IS NOT NULL")), f"{run}/distinct")
    blocks = dist.block_count(kinds.count(), block_rows, spectra.sparkSession.sparkContext.defaultParallelism)
    near = dist.nearest_neighbours(sp.cdf_vectors(kinds), grid.step, blocks, out.NEIGHBOURS, f"{run}/by_mean")
    scores = write_table(
        out.strangeness(kinds, near, grid.size).join(kinds, "vin").drop("vin"), f"{run}/strangeness"
    )
    return write_table(out.judge(trucks, scores, out.usual_limit(scores)), f"{run}/scores")


def spectra_outlier_detection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trucks with a faulty payload spectrum and why: the outlier list that later jobs exclude.

    The scores of all trucks are stored beside the list.
    """
    run = out_dir or new_run_dir(spark, "spectra_outliers")
    scores = detect_outliers(read_table(spark, data_dir, "weight_spectra"), run)
    faulty = write_table(scores.where("reason IS NOT NULL"), f"{run}/outliers")
    log.info("faulty payload spectra: %s", {r["reason"]: r["count"] for r in faulty.groupBy("reason").count().collect()})
    return faulty
