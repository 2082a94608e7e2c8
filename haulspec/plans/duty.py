"""How a truck's duty changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import spectra as sp
from haulspec.operators import telemetry as tm
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

BINS = {"weight": tm.WEIGHT_BIN_KG, "gradient": tm.GRADIENT_BIN_PCT}


def monthly_distributions(samples: DataFrame) -> DataFrame:
    """``(spectrum, vin, month, mass, km)`` per truck and month, and with ``month`` null over its whole time.

    The samples of a truck are first summed up by month and bin.  Both kinds of
    rows are then made in one pass over these sums.
    """
    month = F.trunc(tm.utc_day(F.col("ts")), "month")
    spectrum, lo = F.col("spectrum"), F.col("x1_lo")
    bin_number = F.coalesce(*[
        F.when(spectrum == name, sp.GRIDS[name].index(lo + width / 2)) for name, width in BINS.items()
    ])
    sums = tm.spectrum_contributions(samples.withColumn("month", month), ["month"]).where(spectrum.isin(*BINS)).groupBy(
        "spectrum", "vin", "month", bin_number.alias("k")
    ).agg(F.sum("value").alias("km")).where("k IS NOT NULL")
    size = max(grid.size for grid in sp.GRIDS.values())
    per_bin = [F.sum(F.when(F.col("k") == i, F.col("km")).otherwise(F.lit(0.0))).alias(f"m{i}") for i in range(size)]
    keys = ["spectrum", "vin", "month"]
    return sums.groupingSets([keys, keys[:2]], *keys).agg(*per_bin).select(
        *keys, F.array(*[f"m{i}" for i in range(size)]).alias("mass")
    ).withColumn("km", F.aggregate("mass", F.lit(0.0), lambda total, x: total + x)).where("km > 0")


def duty_shift(samples: DataFrame, run: str) -> DataFrame:
    """Distance of each month's distribution from the truck's own over its whole time."""
    found = monthly_distributions(samples).select(
        "spectrum", "vin", "month", "km", sp.cumulative(F.transform("mass", lambda x: x / F.col("km"))).alias("cdf")
    )
    found = write_table(found, f"{run}/distributions")
    whole = found.where("month IS NULL").select("spectrum", "vin", F.col("cdf").alias("whole"))
    apart = F.aggregate(F.zip_with("cdf", "whole", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, x: total + x)
    width = F.when(F.col("spectrum") == "weight", sp.WEIGHT_GRID.step).otherwise(sp.GRADIENT_GRID.step)
    return found.where("month IS NOT NULL").join(whole, ["spectrum", "vin"]).select(
        "spectrum", "vin", "month", "km", (apart * width).alias("w1")
    )


def duty_shift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each month's payload and gradient distribution lies from the truck's overall one."""
    run = out_dir or new_run_dir(spark, "duty_shift")
    samples = read_table(spark, data_dir, "telemetry").distinct()
    return write_table(duty_shift(samples, run), f"{run}/months")
