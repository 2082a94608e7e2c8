"""What each part of a powertrain adds to the engine-map penalty at equal challenge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators.effects import additive_effects
from haulspec.plans.cf import challenge_factor
from haulspec.plans.engine import lemp_job
from haulspec.plans.metadata import enriched
from haulspec.sources.sinks import new_run_dir, write_table

COMPONENTS = ["engine_description", "transmission_description", "rear_axle_ratio_description"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def component_effects(trucks: DataFrame, run: str) -> DataFrame:
    """Effect of every component value on ``lemp``, given ``(vin, cf, lemp, <components>)``.

    Values are compared in lower case without white space at either end.
    """
    tidy = [F.lower(F.btrim(F.col(c), F.lit(WHITE_SPACE))).alias(c) for c in COMPONENTS]
    rows = write_table(trucks.select("vin", "cf", "lemp", *tidy), f"{run}/trucks")
    effects = additive_effects(rows, COMPONENTS, "cf", "lemp", run)
    long = rows.select("vin", "lemp", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in COMPONENTS
    ])).alias("part")).select("vin", "lemp", "part.*")
    seen = long.groupBy("category", "value").agg(F.count_distinct("vin").alias("trucks"), F.avg("lemp").alias("mean_lemp"))
    same = (F.col("s.category") == F.col("e.category")) & F.col("s.value").eqNullSafe(F.col("e.value"))
    return seen.alias("s").join(effects.alias("e"), same).select(
        F.col("s.category").alias("component"), "s.value", "trucks", "mean_lemp", "effect"
    )


def powertrain_effects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each engine, transmission and axle ratio adds to the penalty, below 0 for less."""
    run = out_dir or new_run_dir(spark, "powertrain_effects")
    cf = challenge_factor(spark, data_dir).select("vin", "cf")
    lemp = lemp_job(spark, data_dir, out_dir=f"{run}/lemp").select("vin", "lemp")
    trucks = enriched(spark, data_dir).join(cf, "vin").join(lemp, "vin")
    return write_table(component_effects(trucks, run), f"{run}/effects")
