"""Comparisons of trucks with equal duty, and what the embeddings say about duty.

The challenge factor splits the fleet into intervals of similar duty.  Within
one interval, differences in engine-map penalty and fuel use go with the
powertrain and the way of driving, no longer with the load or the road.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulspec.operators import regression as rg
from haulspec.operators import spectra as sp
from haulspec.plans import cf as cfp
from haulspec.plans.embedding import COORDS, challenge_factor_job, embedding_job
from haulspec.plans.engine import lemp_job, lemp_scores, penalty
from haulspec.plans.fleet import fleet_kpi_job
from haulspec.plans.spectra import SPECTRUM_TABLES, kept_spectrum, probability_vectors
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

INTERVALS = 20


def interval_lo() -> Column:
    """Lower bound of the challenge-factor interval of column ``cf``."""
    return rg.cf_interval(F.col("cf"), INTERVALS) / F.lit(float(INTERVALS))


def embedding_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean spectrum of the trucks in each fifth of every embedding coordinate."""
    run = out_dir or new_run_dir(spark, "embedding_profile")
    frames = []
    for s in SPECTRUM_TABLES:
        coords = embedding_job(spark, data_dir, s, out_dir=f"{run}/{s}").embedding.coords
        axes = ", ".join(f"{i}, {c}" for i, c in enumerate(COORDS, start=1))
        long = coords.selectExpr("vin", f"stack({len(COORDS)}, {axes}) AS (feature, value)")
        bounds = cfp.approx_quantiles(long, "feature", "value", cfp.PERCENTS)
        classes = write_table(cfp.classes(long, bounds), f"{run}/{s}_classes")
        sizes = classes.groupBy("feature", "class").agg(F.count(F.lit(1)).alias("class_trucks"))
        frames.append(
            cfp.mean_fractions(classes, kept_spectrum(spark, data_dir, s)).join(sizes, ["feature", "class"]).select(
                F.lit(s).alias("spectrum"), F.col("feature").alias("dimension"), "class", "bin_lo",
                "class_trucks", "trucks", "mean_fraction",
            )
        )
    return write_table(frames[0].unionByName(frames[1]), f"{run}/profile")


def compare_groups(trucks: DataFrame) -> DataFrame:
    """Mean penalty and fuel per interval and sales group, and those of the interval's best group.

    ``trucks`` has one row ``(vin, sales_group, interval_lo, lemp, fuel)`` each.
    The best group has the lowest mean penalty, ties to the smaller number.
    """
    means = trucks.groupBy("interval_lo", "sales_group").agg(
        F.count(F.lit(1)).alias("trucks"), F.avg("lemp").alias("group_lemp"), F.avg("fuel").alias("group_fuel")
    )
    best = F.min_by(F.struct("sales_group", "group_lemp", "group_fuel"), F.struct("group_lemp", "sales_group")).over(
        Window.partitionBy("interval_lo")
    )
    return means.withColumn("best", best).select(
        "interval_lo", "sales_group", "trucks", "group_lemp", "group_fuel",
        F.col("best.sales_group").alias("best_group"), F.col("best.group_lemp").alias("best_lemp"),
        F.col("best.group_fuel").alias("best_fuel"),
    )


def benchmark(trucks: DataFrame, groups: DataFrame) -> DataFrame:
    """Each truck against the best group of its interval; ``groups`` from ``compare_groups``."""
    return trucks.join(groups, ["interval_lo", "sales_group"]).select(
        "vin", "sales_group", "cf", "lemp", "fuel", "interval_lo", "group_lemp", "best_group",
        (F.col("group_lemp") - F.col("best_lemp")).alias("lemp_gap"),
        (F.col("fuel") - F.col("best_fuel")).alias("fuel_gap"),
    )


def truck_benchmark_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every truck against trucks of equal challenge in other powertrain groups.

    Uses the challenge factor of the embeddings and stores its histograms and
    the comparison of the groups beside the result.
    """
    run = out_dir or new_run_dir(spark, "truck_benchmark")
    cf = challenge_factor_job(spark, data_dir, out_dir=f"{run}/challenge_factor")
    scores = lemp_job(spark, data_dir, out_dir=f"{run}/lemp")
    write_table(cfp.bin_counts(cf), f"{run}/cf_bins")
    relative = write_table(cfp.hist_relative(cf), f"{run}/cf_hist_relative")
    write_table(cfp.gaussian_smooth(relative), f"{run}/cf_hist_smoothed")
    info = read_table(spark, data_dir, "vehicle_info").select("vin", F.col(cfp.FUEL).alias("fuel"))
    trucks = write_table(
        cf.join(scores.select("vin", "lemp"), "vin").join(info, "vin")
        .select("vin", "sales_group", "cf", "lemp", "fuel", interval_lo().alias("interval_lo")),
        f"{run}/trucks",
    )
    groups = write_table(compare_groups(trucks), f"{run}/groups")
    return write_table(benchmark(trucks, groups), f"{run}/benchmark")


def interval_profiles(trucks: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Mean distribution per interval and group, and over the whole interval.

    ``trucks``: ``(vin, sales_group, interval_lo)``; ``probabilities``: ``(vin, bin_center, p)``.
    """
    sums = trucks.join(probabilities, "vin").groupBy("interval_lo", "sales_group", "bin_center").agg(
        F.count(F.lit(1)).alias("trucks"), F.sum("p").alias("total")
    )
    interval = Window.partitionBy("interval_lo", "bin_center")
    return sums.select(
        "interval_lo", "sales_group", "bin_center", "trucks",
        (F.col("total") / F.col("trucks")).alias("mean_p"),
        (F.sum("total").over(interval) / F.sum("trucks").over(interval)).alias("interval_mean_p"),
    )


def cf_interval_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payload-mass and gradient distribution per challenge interval and sales group."""
    trucks = write_table(
        cfp.challenge_factor(spark, data_dir).select("vin", "sales_group", interval_lo().alias("interval_lo")),
        new_run_dir(spark, "cf_intervals"),
    )
    frames = [
        interval_profiles(trucks, sp.probabilities_long(probability_vectors(spark, data_dir, s), sp.GRIDS[s]))
        .withColumn("spectrum", F.lit(s))
        for s in SPECTRUM_TABLES
    ]
    return frames[0].unionByName(frames[1])


def fuel_saving(trucks: DataFrame) -> DataFrame:
    """What each group of an interval would save with the extra fuel of the best group.

    ``trucks``: ``(vin, sales_group, interval_lo, lemp, fuel, extra)``, where
    ``extra`` is the fuel burnt above the sweet spots as a share of theirs.
    """
    means = trucks.groupBy("interval_lo", "sales_group").agg(
        F.count(F.lit(1)).alias("trucks"), F.avg("lemp").alias("mean_lemp"), F.avg("fuel").alias("mean_fuel"),
        F.avg("extra").alias("mean_extra"),
    )
    interval = Window.partitionBy("interval_lo")
    best = F.min_by("sales_group", F.struct("mean_extra", "sales_group")).over(interval)
    gap = F.col("mean_extra") - F.min("mean_extra").over(interval)
    return means.withColumn("best_group", best).withColumn("extra_gap", gap).withColumn(
        "saving_l_per_100km", F.col("mean_fuel") * F.col("extra_gap") / (1 + F.col("mean_extra"))
    )


def lemp_gap_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel each powertrain group could save by driving as near its sweet spots as the best group."""
    largest = penalty(spark, data_dir).groupBy("engine_map").agg(F.max("penalty").alias("largest"))
    scores = lemp_scores(spark, data_dir).join(largest, "engine_map", "left").select(
        "vin", "lemp", (F.col("lemp_raw") * F.coalesce("largest", F.lit(0.0))).alias("extra")
    )
    info = read_table(spark, data_dir, "vehicle_info").select("vin", F.col(cfp.FUEL).alias("fuel"))
    cf = cfp.challenge_factor(spark, data_dir).withColumn("interval_lo", interval_lo())
    return fuel_saving(cf.join(scores, "vin").join(info, "vin"))


def summarise_kpis(trucks: DataFrame) -> DataFrame:
    """Mean, spread and correlation of ``cf`` and ``lemp`` per sales group, over trucks that have both."""
    varies = (F.min("cf") < F.max("cf")) & (F.min("lemp") < F.max("lemp"))
    return trucks.where(F.col("cf").isNotNull() & F.col("lemp").isNotNull()).groupBy("sales_group").agg(
        F.count(F.lit(1)).alias("trucks"),
        F.avg("cf").alias("mean_cf"), F.stddev_pop("cf").alias("sd_cf"),
        F.avg("lemp").alias("mean_lemp"), F.stddev_pop("lemp").alias("sd_lemp"),
        F.when(varies, F.corr("cf", "lemp")).alias("corr"),
    )


def fleet_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both KPIs of the whole chain from telemetry, summed up per sales group."""
    return summarise_kpis(fleet_kpi_job(spark, data_dir))
