"""Challenge-factor queries on the stand-in embedding, and their reports.

The stand-in embedding (six moments of each truck's payload-mass and
gradient distributions) has exact values, so every step after the embedding
(z-scores, least squares, min-max, histograms, classes) can be checked.  The
same operators run on the MDS embeddings in :mod:`haulspec.plans.embedding`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulspec.functions.quantiles import approx_quantiles, class_of, exact_quantiles
from haulspec.functions.scaling import fleet_scalar
from haulspec.operators import regression as rg
from haulspec.operators import spectra as sp
from haulspec.plans.spectra import kept_spectrum, probability_vectors
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

FUEL = "fuel_cons_l_per_100km"
Z = [f"z_{c}" for c in rg.STANDIN_FEATURES]
PERCENTS = [20, 40, 60, 80]


def embedding_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six distribution moments per truck kept in both 1-D spectra."""
    return rg.standin_features(
        probability_vectors(spark, data_dir, "weight"),
        probability_vectors(spark, data_dir, "gradient"),
    )


def cf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression rows: stand-in features of trucks with measured fuel use."""
    info = read_table(spark, data_dir, "vehicle_info").where(F.col(FUEL).isNotNull())
    return embedding_standin(spark, data_dir).join(info, "vin").select(
        "vin", "sales_group", *rg.STANDIN_FEATURES, FUEL
    )


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per truck: stored once so the fleet statistics, the fit and the
    # scoring read this small table instead of re-deriving the spectra.
    rows = write_table(cf_features(spark, data_dir), new_run_dir(spark, "cf_features"))
    return rg.standardize(rows, rg.STANDIN_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the six features over the regression rows."""
    return _standardized(spark, data_dir).select("vin", *Z)


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, rg.LinearFit]:
    z = _standardized(spark, data_dir)
    return z, rg.ols(z, Z, FUEL)


def ols_fuel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weight of each standardised feature in the fuel regression."""
    _, fit = _fit(spark, data_dir)
    return spark.createDataFrame(fit.as_rows(), "term string, coef double")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    z, fit = _fit(spark, data_dir)
    return rg.score(z, fit)


def cf_raw_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights times standardised features per truck, without the intercept."""
    return _scored(spark, data_dir).select("vin", "cf_raw")


def challenge_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score min-max scaled over the fleet into [0, 1]."""
    return _scored(spark, data_dir).select("vin", "sales_group", "cf")


def bin_counts(cf: DataFrame, bins: int = 5) -> DataFrame:
    """Trucks per equal-width bin over the observed cf range, empty bins included."""
    s = fleet_scalar(cf.agg(F.min("cf").alias("lo"), F.max("cf").alias("hi")))
    binned = cf.select("vin", rg.right_closed_bin(F.col("cf"), s["lo"], s["hi"], bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count_distinct("vin").alias("trucks"))
    all_bins = cf.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", F.coalesce("trucks", F.lit(0)).cast("bigint").alias("trucks")
    )


def cf_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks in five equal-width challenge-factor bins."""
    return bin_counts(challenge_factor(spark, data_dir))


def fit_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, RMSE and size of the fuel regression."""
    z, fit = _fit(spark, data_dir)
    return rg.goodness(z, fit, FUEL)


def predicted_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fuel use and residual per truck."""
    z, fit = _fit(spark, data_dir)
    return z.select(
        "vin", F.col(FUEL).alias("fuel"), fit.fitted().alias("predicted")
    ).withColumn("residual", F.col("fuel") - F.col("predicted"))


def extend_info(info: DataFrame, features: DataFrame, cf: DataFrame) -> DataFrame:
    """Fleet table left-joined to embedding features and the challenge factor."""
    return info.join(features, "vin", "left").join(cf.select("vin", "cf"), "vin", "left")


def extend_vehicle_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet table with the stand-in features and cf, stored for later stages."""
    info = read_table(spark, data_dir, "vehicle_info")
    out = extend_info(
        info, embedding_standin(spark, data_dir), challenge_factor(spark, data_dir)
    ).select("vin", "sales_group", FUEL, *rg.STANDIN_FEATURES, "cf")
    return write_table(out, new_run_dir(spark, "extended_vehicle_info"))


def hist_group(cf: DataFrame, bins: int = 20) -> DataFrame:
    """Distinct trucks per right-closed cf interval within each group, empty ones kept."""
    keyed = cf.select("vin", "sales_group", rg.cf_interval(F.col("cf"), bins).alias("k"))
    groups = keyed.groupBy("sales_group").agg(F.count_distinct("vin").alias("group_trucks"))
    grid = groups.select(
        "sales_group", "group_trucks", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("k")
    )
    counts = keyed.groupBy("sales_group", "k").agg(F.count_distinct("vin").alias("trucks"))
    return grid.join(counts, ["sales_group", "k"], "left").select(
        "sales_group",
        (F.col("k") / F.lit(float(bins))).alias("interval_lo"),
        ((F.col("k") + 1) / F.lit(float(bins))).alias("interval_hi"),
        F.coalesce("trucks", F.lit(0)).cast("bigint").alias("trucks"),
        F.col("group_trucks").cast("bigint"),
    )


def cf_hist_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks per 0.05-wide challenge-factor interval per sales group."""
    return hist_group(challenge_factor(spark, data_dir))


def hist_relative(cf: DataFrame, bins: int = 20) -> DataFrame:
    """Left-closed cf histogram per group divided by the group's largest bin."""
    keyed = cf.select("vin", "sales_group", rg.cf_left_bin(F.col("cf"), bins).alias("k"))
    counts = keyed.groupBy("sales_group", "k").agg(F.count_distinct("vin").alias("trucks"))
    grid = keyed.select("sales_group").distinct().select(
        "sales_group", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("k")
    )
    full = grid.join(counts, ["sales_group", "k"], "left").withColumn(
        "trucks", F.coalesce("trucks", F.lit(0)).cast("bigint")
    )
    peak = F.max("trucks").over(Window.partitionBy("sales_group"))
    return full.select(
        "sales_group", "k",
        ((F.col("k") + F.lit(0.5)) / F.lit(float(bins))).alias("bin_center"),
        "trucks",
        F.when(peak > 0, F.col("trucks") / peak).otherwise(F.lit(0.0)).alias("rel"),
    )


def cf_hist_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenge-factor histogram per group relative to its largest bin."""
    return hist_relative(challenge_factor(spark, data_dir)).drop("k")


def gaussian_smooth(hist: DataFrame, bins: int = 20, sigma: float = 1.2,
                    radius: int = 5) -> DataFrame:
    """Gaussian kernel over bin index with reflected edges (edge value repeated)."""
    raw = {j: math.exp(-(j * j) / (2.0 * sigma * sigma)) for j in range(-radius, radius + 1)}
    total = sum(raw.values())
    kernel = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(w / total).alias("w"))
                       for j, w in raw.items()])
    src = F.col("k") + F.col("o.j")
    reflected = (
        F.when(src < 0, -src - 1).when(src > bins - 1, 2 * bins - 1 - src).otherwise(src)
    )
    taps = hist.select("sales_group", "k", "bin_center", F.explode(kernel).alias("o")).select(
        "sales_group", "k", "bin_center", reflected.alias("src"), F.col("o.w").alias("w")
    )
    values = hist.select("sales_group", F.col("k").alias("src"), "rel")
    return (
        taps.join(values, ["sales_group", "src"])
        .groupBy("sales_group", "bin_center")
        .agg(F.sum(F.col("w") * F.col("rel")).alias("smoothed"))
    )


def smooth_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-smoothed relative challenge-factor histogram per group."""
    return gaussian_smooth(hist_relative(challenge_factor(spark, data_dir)))


def features_long(standin: DataFrame) -> DataFrame:
    """``(vin, feature, value)`` for the six stand-in features."""
    pairs = ", ".join(f"'{c}', {c}" for c in rg.STANDIN_FEATURES)
    return standin.selectExpr("vin", f"stack(6, {pairs}) AS (feature, value)")


def classes(long: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(vin, feature, class)`` from the class bounds of each feature, a handful of rows."""
    return long.join(F.broadcast(bounds), "feature").select(
        "vin", "feature",
        class_of(F.col("value"), [F.col(f"q{p}") for p in PERCENTS]).alias("class"),
    )


def quantile_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class 1..5 per truck and feature from approximate quintile bounds."""
    long = features_long(embedding_standin(spark, data_dir))
    return classes(long, approx_quantiles(long, "feature", "value", PERCENTS))


def exact_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored once: the exact bounds read the features several times.
    stored = write_table(embedding_standin(spark, data_dir), new_run_dir(spark, "embedding_standin"))
    long = features_long(stored)
    return classes(long, exact_quantiles(long, "feature", "value", PERCENTS))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks per exact quintile class of each stand-in feature."""
    return exact_classes(spark, data_dir).groupBy("feature", "class").agg(
        F.count_distinct("vin").alias("trucks")
    )


def bin_fractions(spectrum: DataFrame) -> DataFrame:
    """Per truck and bin lower bound, the share of the truck's distance over all bins."""
    per_bin = sp.parsed_rows(spectrum).groupBy("vin", F.col("lo").alias("bin_lo")).agg(
        F.sum("km").alias("km")
    )
    total = F.sum("km").over(Window.partitionBy("vin"))
    return per_bin.withColumn("total", total).where(F.col("total") > 0).select(
        "vin", "bin_lo", (F.col("km") / F.col("total")).alias("fraction")
    )


def mean_fractions(classes: DataFrame, spectrum: DataFrame) -> DataFrame:
    """Per feature, class and bin: mean share over the trucks that have the bin, and their number."""
    return classes.join(bin_fractions(spectrum), "vin").groupBy("feature", "class", "bin_lo").agg(
        F.avg("fraction").alias("mean_fraction"), F.count_distinct("vin").alias("trucks")
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalised spectrum of the trucks of each exact quintile class."""
    found = write_table(exact_classes(spark, data_dir), new_run_dir(spark, "exact_classes"))
    frames = [
        mean_fractions(found.where(F.col("feature").isin(features)), kept_spectrum(spark, data_dir, s))
        for s, features in (("weight", ["w1", "w2", "w3"]), ("gradient", ["g1", "g2", "g3"]))
    ]
    return frames[0].unionByName(frames[1])
