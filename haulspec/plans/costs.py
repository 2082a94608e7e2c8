"""Cost of ownership per customer, set against how and where the trucks are driven.

Statements are counted once however often they were sent; a missing number
counts as 0 and refunds are negative.  A truck that changed its customer counts
for each of them with the distance it drove there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.functions.scaling import fleet_scalar
from haulspec.operators import regression as rg
from haulspec.plans.cf import challenge_factor
from haulspec.plans.engine import lemp_job
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

KINDS = ["fuel", "toll", "maintenance", "driver", "capital"]


def units(statements: DataFrame) -> DataFrame:
    """``(vin, customer_id, km, <kind>_eur ...)`` of every truck and customer with distance."""
    sums = [F.sum(F.coalesce(f"{kind}_eur", F.lit(0.0))).alias(f"{kind}_eur") for kind in KINDS]
    return statements.distinct().groupBy("vin", "customer_id").agg(
        F.sum(F.coalesce("distance_km", F.lit(0.0))).alias("km"), *sums
    ).where("km > 0")


def cost_of_penalty(driven: DataFrame, lemp: DataFrame, run: str) -> DataFrame:
    """Per customer, the part of the cost that goes with the engine-map penalty.

    Over all units, cost per km is fitted by a line over ``lemp``, each unit
    weighted by its distance.
    """
    cost = sum((F.col(f"{kind}_eur") for kind in KINDS[1:]), F.col(f"{KINDS[0]}_eur"))
    rows = write_table(driven.join(lemp.select("vin", "lemp"), "vin").select(
        "vin", "customer_id", "km", cost.alias("cost_eur"), "lemp"
    ), f"{run}/units")
    mean = rows.agg(F.sum(F.col("km") * F.col("lemp")) / F.sum("km")).scalar()
    off = F.col("lemp") - mean
    line = fleet_scalar(rows.select("km", "cost_eur", "lemp", off.alias("off")).agg(
        F.sum(F.col("off") * F.col("cost_eur")).alias("xy"), F.sum(F.col("km") * F.col("off") * F.col("off")).alias("xx"),
        (F.max("lemp") > F.min("lemp")).alias("varies"),
    ))
    slope = F.when(line["varies"], line["xy"] / line["xx"])
    return rows.groupBy("customer_id").agg(
        F.count_distinct("vin").alias("trucks"), F.sum("km").alias("km"), F.sum("cost_eur").alias("cost_eur"),
        F.sum(F.col("km") * F.col("lemp")).alias("weighted"),
    ).select(
        "customer_id", "trucks", "km", "cost_eur", (F.col("cost_eur") / F.col("km")).alias("cost_per_km"),
        (F.col("weighted") / F.col("km")).alias("mean_lemp"), slope.alias("eur_per_km_per_lemp"),
        (slope * F.col("weighted")).alias("penalty_cost_eur"),
    )


def lemp_tco_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much of each customer's cost of ownership goes with driving off the engine's sweet spots."""
    run = out_dir or new_run_dir(spark, "lemp_tco")
    lemp = lemp_job(spark, data_dir, out_dir=f"{run}/lemp")
    found = cost_of_penalty(units(read_table(spark, data_dir, "truck_costs")), lemp, run)
    return write_table(found, f"{run}/customers")


def cost_benchmark(driven: DataFrame, cf: DataFrame, run: str) -> DataFrame:
    """Per customer and kind, the cost and what the fleet pays for the same distance at equal challenge."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_eur").alias("eur")) for k in KINDS])
    rows = write_table(
        driven.join(cf.select("vin", rg.cf_interval(F.col("cf")).alias("interval")), "vin")
        .select("vin", "customer_id", "km", "interval", F.explode(kinds).alias("cost"))
        .select("vin", "customer_id", "km", "interval", "cost.*"),
        f"{run}/units",
    )
    rates = rows.groupBy("interval", "kind").agg((F.sum("eur") / F.sum("km")).alias("rate"))
    return rows.join(rates, ["interval", "kind"]).groupBy("customer_id", "kind").agg(
        F.count_distinct("vin").alias("trucks"), F.sum("km").alias("km"), F.sum("eur").alias("cost_eur"),
        F.sum(F.col("km") * F.col("rate")).alias("expected_eur"),
    ).withColumn("excess_eur", F.col("cost_eur") - F.col("expected_eur"))


def customer_cost_benchmark_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each customer pays per kind of cost, against trucks of equal challenge in the fleet."""
    run = out_dir or new_run_dir(spark, "customer_costs")
    driven = units(read_table(spark, data_dir, "truck_costs"))
    return write_table(cost_benchmark(driven, challenge_factor(spark, data_dir), run), f"{run}/customers")
