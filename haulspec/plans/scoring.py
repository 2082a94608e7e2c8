"""Challenge factors for new trucks from a stored model, without a change to existing scores.

The model is made from trucks with measured fuel use alone: an embedding of
each 1-D spectrum, and the regression with its scaling.  New trucks are placed
in the finished embeddings and scored with the stored numbers, so their arrival
moves no other truck.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import mds
from haulspec.operators import regression as rg
from haulspec.operators import spectra as sp
from haulspec.plans.cf import FUEL
from haulspec.plans.embedding import COORDS
from haulspec.plans.spectra import SPECTRUM_TABLES, kept_spectrum, store_cdf
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

log = logging.getLogger("haulspec")

FEATURES = [f"{spectrum}_{axis}" for spectrum in SPECTRUM_TABLES for axis in COORDS]


def _beside(coords: dict[str, DataFrame]) -> DataFrame:
    """``(vin, weight_mds1.., gradient_mds1..)`` of trucks in both embeddings."""
    weight, gradient = (
        table.select("vin", *[F.col(axis).alias(f"{spectrum}_{axis}") for axis in COORDS]) for spectrum, table in coords.items()
    )
    return weight.join(gradient, "vin")


def _z_scores(means: list[float], deviations: list[float]) -> list[Column]:
    return [(F.col(f) - m) / d if d > 0 else F.lit(0.0) for f, m, d in zip(FEATURES, means, deviations)]


def _raw_score(model: Row) -> Column:
    z = _z_scores(model["means"], model["deviations"])
    return sum((F.lit(c) * value for c, value in zip(model["coefficients"], z)), F.lit(0.0))


def store_model(cdfs: dict[str, DataFrame], fuel: DataFrame, path: str) -> None:
    """Fit the model to the trucks of ``fuel`` ``(vin, fuel)`` and store it below ``path``.

    ``<spectrum>`` holds each embedding with its distributions, ``regression``
    one row with the means, deviations, coefficients and range of the scores.
    """
    coords = {}
    for spectrum, cdf in cdfs.items():
        known = write_table(cdf.join(fuel, "vin", "left_semi"), f"{path}/steps/{spectrum}/cdf")
        found = mds.embed(known, sp.GRIDS[spectrum].step, f"{path}/steps/{spectrum}/mds")
        coords[spectrum] = write_table(found.points.select("vin", "cdf", *COORDS), f"{path}/{spectrum}")
    rows = write_table(_beside(coords).join(fuel, "vin"), f"{path}/steps/rows")
    stats = rows.agg(F.array(*map(F.avg, FEATURES)).alias("means"), F.array(*map(F.stddev_pop, FEATURES)).alias("deviations")).first()
    z = [value.alias(f"z_{f}") for f, value in zip(FEATURES, _z_scores(*stats))]
    fit = rg.ols(rows.select(FUEL, *z), [f"z_{f}" for f in FEATURES], FUEL)
    model = Row(**stats.asDict(), coefficients=fit.coef)
    lowest, highest = rows.select(_raw_score(model).alias("raw")).agg(F.min("raw"), F.max("raw")).first()
    write_table(rows.sparkSession.createDataFrame(
        [(*model, lowest, highest)],
        "means array<double>, deviations array<double>, coefficients array<double>, lowest double, highest double",
    ), f"{path}/regression")


def score_trucks(cdfs: dict[str, DataFrame], model_path: str, run: str) -> DataFrame:
    """Coordinates and challenge factor of the model's own trucks and of all others in ``cdfs``.

    Others count as new.  The normalised stress of their places is logged and
    stored as ``stress`` below ``run``.
    """
    spark = next(iter(cdfs.values())).sparkSession
    old, new, stress = {}, {}, []
    for spectrum, cdf in cdfs.items():
        old[spectrum] = spark.read.parquet(f"{model_path}/{spectrum}")
        placed = mds.place_beside(cdf.join(old[spectrum], "vin", "left_anti"), old[spectrum], sp.GRIDS[spectrum].step, COORDS)
        new[spectrum] = write_table(placed, f"{run}/new/{spectrum}")
        stress.append(new[spectrum].agg(
            F.lit(spectrum).alias("spectrum"), F.count(F.lit(1)).alias("trucks"),
            F.when(F.sum("squares") > 0, F.sqrt(F.sum("residual") / F.sum("squares"))).alias("stress"),
        ))
    report = write_table(stress[0].unionByName(stress[1]), f"{run}/stress")
    log.info("places of new trucks: %s", [r.asDict() for r in report.collect()])
    model = spark.read.parquet(f"{model_path}/regression").first()
    span = model["highest"] - model["lowest"]
    cf = (_raw_score(model) - model["lowest"]) / span if span > 0 else F.lit(0.0)
    trucks = _beside(old).withColumn("is_new", F.lit(False)).unionByName(_beside(new).withColumn("is_new", F.lit(True)))
    return trucks.select("vin", "is_new", *FEATURES, F.greatest(F.least(cf, F.lit(1.0)), F.lit(0.0)).alias("cf"))


def new_truck_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Challenge factor of every truck, those without measured fuel use scored by the model of the others.

    Trucks need both 1-D spectra.  Without any measured fuel use there is no
    model and no row.  Several fuel values of one truck are averaged.
    """
    run = out_dir or new_run_dir(spark, "new_truck_scoring")
    all_cdfs = {s: store_cdf(kept_spectrum(spark, data_dir, s), s, f"{run}/cdf/{s}") for s in SPECTRUM_TABLES}
    both = all_cdfs["weight"].select("vin").join(all_cdfs["gradient"].select("vin"), "vin")
    cdfs = {s: cdf.join(both, "vin", "left_semi") for s, cdf in all_cdfs.items()}
    info = read_table(spark, data_dir, "vehicle_info").where(F.col(FUEL).isNotNull())
    fuel = write_table(info.groupBy("vin").agg(F.avg(FUEL).alias(FUEL)).join(both, "vin", "left_semi"), f"{run}/fuel")
    if fuel.isEmpty():
        doubles = ", ".join(f"{c} double" for c in [*FEATURES, "cf"])
        return spark.createDataFrame([], f"vin string, is_new boolean, {doubles}")
    store_model(cdfs, fuel, f"{run}/model")
    return write_table(score_trucks(cdfs, f"{run}/model", run), f"{run}/scores")
