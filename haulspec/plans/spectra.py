"""Queries over the 1-D spectra: labels, probabilities, CDFs and distances.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
fleet tables as ``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.functions.intervals import (
    interval_centre,
    interval_hi,
    interval_lo,
    interval_lo_int,
)
from haulspec.functions.scaling import fleet_scalar
from haulspec.operators import distance as dist
from haulspec.operators import spectra as sp
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

SPECTRUM_TABLES = {"weight": "weight_spectra", "gradient": "gradient_spectra"}


def kept_spectrum(spark: SparkSession, data_dir: str, spectrum: str) -> DataFrame:
    """Raw rows of one 1-D spectrum with the outlier trucks removed."""
    raw = read_table(spark, data_dir, SPECTRUM_TABLES[spectrum])
    return sp.exclude_outliers(raw, read_table(spark, data_dir, "spectra_outliers"))


def probability_vectors(spark: SparkSession, data_dir: str, spectrum: str) -> DataFrame:
    parsed = sp.parsed_rows(kept_spectrum(spark, data_dir, spectrum))
    return sp.probability_vectors(parsed, sp.GRIDS[spectrum])


def interval_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bin label of both 1-D spectra, parsed into numbers."""
    labels = (
        read_table(spark, data_dir, "weight_spectra").select("x1_interval")
        .unionByName(read_table(spark, data_dir, "gradient_spectra").select("x1_interval"))
        .distinct()
    )
    label = F.col("x1_interval")
    return labels.select(
        "x1_interval",
        interval_lo(label).alias("lo"),
        interval_hi(label).alias("hi"),
        interval_centre(label).alias("centre"),
        interval_lo_int(label).alias("lo_int"),
    )


def spectra_outlier_exclusion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of both 1-D spectra whose truck is not on the outlier list.

    The distinct trucks before and after are stored as ``trucks``.
    """
    run = out_dir or new_run_dir(spark, "spectra_outlier_exclusion")
    write_table(outlier_exclusion_report(spark, data_dir), f"{run}/trucks")
    frames = [
        kept_spectrum(spark, data_dir, s).select(
            F.lit(s).alias("spectrum"), "vin", "sales_group", "x1_interval", "count"
        )
        for s in ("weight", "gradient")
    ]
    return frames[0].unionByName(frames[1])


def outlier_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trucks per 1-D spectrum before and after outlier exclusion."""
    outliers = read_table(spark, data_dir, "spectra_outliers")
    rows = []
    for s, table in SPECTRUM_TABLES.items():
        raw = read_table(spark, data_dir, table)
        rows.append(
            raw.select("vin").distinct()
            .join(outliers.select("vin", F.lit(True).alias("out")).distinct(), "vin", "left")
            .agg(
                F.count(F.lit(1)).alias("trucks_before"),
                F.count(F.when(F.col("out").isNull(), 1)).alias("trucks_after"),
            )
            .select(F.lit(s).alias("spectrum"), "trucks_before", "trucks_after")
        )
    return rows[0].unionByName(rows[1])


def weight_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, share of distance in each of the 38 payload-mass bins."""
    return sp.probabilities_long(
        probability_vectors(spark, data_dir, "weight"), sp.WEIGHT_GRID
    )


def gradient_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, share of distance in each of the 10 uphill gradient bins."""
    return sp.probabilities_long(
        probability_vectors(spark, data_dir, "gradient"), sp.GRADIENT_GRID
    )


def weight_probability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fixed-length payload-mass probability vector per truck."""
    return probability_vectors(spark, data_dir, "weight")


def spectrum_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and grid centre the cumulative share, for both 1-D spectra."""
    frames = [
        sp.cdf_long(probability_vectors(spark, data_dir, s), sp.GRIDS[s]).select(
            F.lit(s).alias("spectrum"), "vin", "bin_center", "cdf", "width"
        )
        for s in ("weight", "gradient")
    ]
    return frames[0].unionByName(frames[1])


def store_cdf(kept: DataFrame, spectrum: str, path: str) -> DataFrame:
    """Store ``(vin, cdf)`` of kept spectrum rows, which work over all pairs reads again and again."""
    vectors = sp.probability_vectors(sp.parsed_rows(kept), sp.GRIDS[spectrum])
    return write_table(sp.cdf_vectors(vectors), path)


def wasserstein_pairs(cdf: DataFrame, spectrum: str, block_rows: int = 2000) -> DataFrame:
    """W1 distance of every pair of trucks of a stored CDF table."""
    grid = sp.GRIDS[spectrum]
    blocks = dist.block_count(cdf.count(), block_rows, cdf.sparkSession.sparkContext.defaultParallelism)
    return dist.wasserstein_pairs(cdf, grid.size, grid.step, blocks)


def build_pairs(spark: SparkSession, data_dir: str, spectrum: str,
                out_dir: str | None = None, block_rows: int = 2000) -> DataFrame:
    """Compute and store the W1 pair table of one spectrum; return the stored table."""
    run = out_dir or new_run_dir(spark, f"{spectrum}_wasserstein_pairs")
    cdf = store_cdf(kept_spectrum(spark, data_dir, spectrum), spectrum, f"{run}/cdf")
    return write_table(wasserstein_pairs(cdf, spectrum, block_rows), f"{run}/pairs", compression="zstd")


def weight_wasserstein_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """W1 distance (kg) between the payload-mass distributions of every truck pair."""
    return build_pairs(spark, data_dir, "weight")


def gradient_wasserstein_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """W1 distance (percent) between the gradient distributions of every truck pair."""
    return build_pairs(spark, data_dir, "gradient")


def distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, range and zero distances of both pair tables, which are summed up without being stored."""
    run = new_run_dir(spark, "distance_audit")
    frames = []
    for s in ("weight", "gradient"):
        cdf = store_cdf(kept_spectrum(spark, data_dir, s), s, f"{run}/{s}")
        frames.append(
            dist.distance_summary(wasserstein_pairs(cdf, s), cdf).select(F.lit(s).alias("spectrum"), "*")
        )
    return frames[0].unionByName(frames[1])


def similar_trucks_topk(spark: SparkSession, data_dir: str, k: int = 5, block_rows: int = 2000) -> DataFrame:
    """The five trucks closest to each truck in payload-mass distribution."""
    run = new_run_dir(spark, "similar_trucks")
    cdf = store_cdf(kept_spectrum(spark, data_dir, "weight"), "weight", f"{run}/cdf")
    blocks = dist.block_count(cdf.count(), block_rows, spark.sparkContext.defaultParallelism)
    return dist.nearest_neighbours(cdf, sp.WEIGHT_GRID.step, blocks, k, f"{run}/by_mean")


def spectra_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, trucks, groups and dirty rows of the raw 1-D spectra tables."""
    outliers = read_table(spark, data_dir, "spectra_outliers").select("vin").distinct()
    frames = []
    for s, table in SPECTRUM_TABLES.items():
        raw = read_table(spark, data_dir, table)
        rows = raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(interval_centre(F.col("x1_interval")).isNull(), 1)).alias("bad_labels"),
            F.count(F.when(F.col("count").isNull(), 1)).alias("null_counts"),
        )
        distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
        per_vin = (
            raw.groupBy("vin")
            .agg(F.count_distinct("sales_group").alias("groups"))
            .join(outliers.withColumn("out", F.lit(True)), "vin", "left")
            .agg(
                F.count(F.lit(1)).alias("trucks"),
                F.count(F.when(F.col("out").isNull(), 1)).alias("trucks_after"),
                F.count(F.when(F.col("groups") >= 2, 1)).alias("multi_group_trucks"),
            )
        )
        frames.append(
            rows.select(
                F.lit(s).alias("spectrum"),
                "rows",
                (F.col("rows") - distinct_rows).alias("duplicate_rows"),
                fleet_scalar(per_vin).alias("v"), "bad_labels", "null_counts",
            ).select("spectrum", "rows", "duplicate_rows", "v.trucks", "v.trucks_after",
                     "v.multi_group_trucks", "bad_labels", "null_counts")
        )
    return frames[0].unionByName(frames[1])


def grid_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and spectrum, the share of distance that falls off the fixed grid."""
    frames = []
    for s in ("weight", "gradient"):
        grid = sp.GRIDS[s]
        parsed = sp.parsed_rows(kept_spectrum(spark, data_dir, s))
        on_grid = grid.index(F.col("centre")).isNotNull()
        frames.append(
            parsed.groupBy("vin")
            .agg(
                F.sum("km").alias("total_km"),
                F.sum(F.when(on_grid, F.col("km")).otherwise(F.lit(0.0))).alias("on_grid_km"),
            )
            .select(
                F.lit(s).alias("spectrum"), "vin", "total_km", "on_grid_km",
                F.when(F.col("total_km") != 0,
                       F.lit(1.0) - F.col("on_grid_km") / F.col("total_km")).alias("dropped_share"),
            )
        )
    return frames[0].unionByName(frames[1])


def embedded_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedded trucks per spectrum and sales group (a truck in two groups counts in both)."""
    frames = []
    for s, table in SPECTRUM_TABLES.items():
        kept = probability_vectors(spark, data_dir, s).select("vin")
        groups = sp.vin_groups(read_table(spark, data_dir, table))
        frames.append(
            kept.join(groups, "vin")
            .groupBy("sales_group")
            .agg(F.count_distinct("vin").alias("trucks"))
            .select(F.lit(s).alias("spectrum"), "sales_group", "trucks")
        )
    return frames[0].unionByName(frames[1]).orderBy("spectrum", F.col("trucks").desc(), "sales_group")
