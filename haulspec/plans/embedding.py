"""Embedding jobs: W1 distances to 3-D coordinates, and the challenge factor on them.

``embedding_job`` is the batch job behind the weight and gradient embeddings:
strict reads, outlier exclusion, the embedding and its stored table.
``challenge_factor_job`` regresses fuel use on both embeddings.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import mds
from haulspec.operators import regression as rg
from haulspec.operators import spectra as sp
from haulspec.operators.alignment import align
from haulspec.plans.cf import FUEL, embedding_standin, extend_info, hist_group
from haulspec.plans.spectra import SPECTRUM_TABLES, store_cdf
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

log = logging.getLogger("haulspec")

COORDS = ["mds1", "mds2", "mds3"]


@dataclass
class EmbeddingRun:
    table: DataFrame  # vin, sales_group, mds1..3
    embedding: mds.Embedding


def embed_spectra(kept: DataFrame, groups: DataFrame, spectrum: str, run: str,
                  **mds_options) -> EmbeddingRun:
    """Embed the trucks of kept spectrum rows and store the table; ``groups`` gives each vin's sales groups."""
    cdf = store_cdf(kept, spectrum, f"{run}/cdf")
    emb = mds.embed(cdf, sp.GRIDS[spectrum].step, f"{run}/mds", **mds_options)
    log.info("%s embedding: normalised stress about %.5f after %d transforms",
             spectrum, emb.stress_estimate, emb.iterations)
    table = write_table(
        emb.coords.join(groups, "vin").select("vin", "sales_group", *COORDS),
        f"{run}/embedding",
    )
    return EmbeddingRun(table, emb)


def embedding_job(
    spark: SparkSession, data_dir: str, spectrum: str, out_dir: str | None = None,
    **mds_options,
) -> EmbeddingRun:
    """Embed every kept truck of one 1-D spectrum in 3-D and store the table."""
    run = out_dir or new_run_dir(spark, f"{spectrum}_embedding")
    raw = read_table(spark, data_dir, SPECTRUM_TABLES[spectrum])
    kept = sp.exclude_outliers(raw, read_table(spark, data_dir, "spectra_outliers"))
    return embed_spectra(kept, sp.vin_groups(raw), spectrum, run, **mds_options)


def weight_embedding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-D coordinates per truck whose distances approximate payload-mass W1."""
    return embedding_job(spark, data_dir, "weight").table


def gradient_embedding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-D coordinates per truck whose distances approximate road-gradient W1."""
    return embedding_job(spark, data_dir, "gradient").table


def embedding_quality(spark: SparkSession, spectrum: str, embedding: mds.Embedding) -> DataFrame:
    """One row: stress, Shepard line and full-matrix correlation of embedded (e) vs. given (d) distances."""
    types = ", ".join(f"{c} double" for c in embedding.totals)
    sums = spark.createDataFrame([tuple(embedding.totals.values())], types)
    n, d, e = F.col("pairs"), F.col("sum_d"), F.col("sum_e")

    def moments(count: Column, times: int) -> tuple[Column, Column, Column]:
        """Scaled covariance and variances when each pair counts ``times`` times among ``count`` points."""
        return tuple(count * times * F.col(f"sum_{xy}") - times**2 * x * y
                     for xy, x, y in (("de", d, e), ("dd", d, d), ("ee", e, e)))

    cov, var_d, var_e = moments(n, 1)
    cov_full, var_d_full, var_e_full = moments(2 * n + embedding.trucks, 2)
    slope = F.when(var_d > 0, cov / var_d)
    return sums.select(
        F.lit(spectrum).alias("spectrum"),
        F.coalesce(n, F.lit(0.0)).cast("bigint").alias("pairs"),
        F.coalesce("sum_residual", F.lit(0.0)).alias("stress_raw"),
        F.when(F.col("sum_dd") > 0, F.sqrt(F.col("sum_residual") / F.col("sum_dd"))).alias("stress_norm"),
        slope.alias("slope"), ((e - slope * d) / n).alias("intercept"),
        F.when((var_d > 0) & (var_e > 0), cov * cov / (var_d * var_e)).alias("r2"),
        F.when((var_d_full > 0) & (var_e_full > 0), cov_full / F.sqrt(var_d_full * var_e_full)).alias("corr_full"),
        "min_w1", "max_w1",
    )


def mds_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each 3-D embedding reproduces its W1 distances."""
    frames = [
        embedding_quality(spark, s, embedding_job(spark, data_dir, s).embedding).drop("min_w1", "max_w1")
        for s in ("weight", "gradient")
    ]
    return frames[0].unionByName(frames[1])


def alignment_check(coords: DataFrame, standin: DataFrame, spectrum: str) -> DataFrame:
    """How the axes of one embedding go with the moments of its distributions."""
    features = [f for f in rg.STANDIN_FEATURES if f.startswith(spectrum[0])]
    rows = coords.select("vin", *COORDS).join(standin.select("vin", *features), "vin")
    return align(rows, COORDS, features).select(F.lit(spectrum).alias("spectrum"), "*")


def embedding_alignment_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which aspects of duty each axis of both embeddings carries, before and after a Procrustes alignment."""
    run = out_dir or new_run_dir(spark, "embedding_alignment")
    standin = write_table(embedding_standin(spark, data_dir), f"{run}/standin")
    frames = [
        alignment_check(embedding_job(spark, data_dir, s, out_dir=f"{run}/{s}").embedding.coords, standin, s)
        for s in SPECTRUM_TABLES
    ]
    return frames[0].unionByName(frames[1])


def cf_from_coordinates(weight: DataFrame, gradient: DataFrame, info: DataFrame, run: str) -> DataFrame:
    """Challenge factor per truck in both embeddings and in the fleet table with fuel use.

    The embeddings have one row ``(vin, mds1..mds3)`` per truck, new or stored.

    Stores the scores, the fleet table extended with both embeddings and cf,
    and the cf histogram per sales group; logs the coefficients and R squared.
    """
    features = weight.select(
        "vin", *[F.col(c).alias(f"w_{c}") for c in COORDS]
    ).join(
        gradient.select("vin", *[F.col(c).alias(f"g_{c}") for c in COORDS]), "vin"
    )
    rows = features.join(info.where(F.col(FUEL).isNotNull()), "vin")
    z = rg.standardize(rows, rg.MDS_FEATURES)
    zcols = [f"z_{c}" for c in rg.MDS_FEATURES]
    fit = rg.ols(z, zcols, FUEL)
    goodness = rg.goodness(z, fit, FUEL).first()
    log.info("challenge factor fit: %s, r2=%s", fit.as_rows(), goodness["r2"])
    scored = write_table(
        rg.score(z, fit).select("vin", "sales_group", "cf"), f"{run}/challenge_factor"
    )
    write_table(
        extend_info(info, features, scored).select(
            "vin", "sales_group", FUEL, *rg.MDS_FEATURES, "cf"),
        f"{run}/vehicle_info_extended",
    )
    write_table(hist_group(scored), f"{run}/cf_hist_group")
    return scored.withColumn("fit_r2", F.lit(goodness["r2"]).cast("double"))


def challenge_factor_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Challenge factor per truck from the two MDS embeddings regressed on fuel use."""
    run = out_dir or new_run_dir(spark, "challenge_factor")
    info = read_table(spark, data_dir, "vehicle_info")
    w = embedding_job(spark, data_dir, "weight", out_dir=f"{run}/weight")
    g = embedding_job(spark, data_dir, "gradient", out_dir=f"{run}/gradient")
    return cf_from_coordinates(w.embedding.coords, g.embedding.coords, info, run)
