"""Splits each truck's fuel use into payload, road gradient, engine use, powertrain and the rest.

One least-squares fit over the fleet explains fuel use by z-scores of duty and
engine use and by a level for each sales group.  Only sums by sales group reach
the Spark driver; their number is that of the groups, not of the trucks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import regression as rg
from haulspec.plans.cf import FUEL, cf_features
from haulspec.plans.engine import lemp_job
from haulspec.sources.sinks import new_run_dir, write_table

PARTS = {"payload": ["w1", "w2", "w3"], "gradient": ["g1", "g2", "g3"], "engine_use": ["lemp"]}
FEATURES = [f for features in PARTS.values() for f in features]
#: Directions whose share of the largest variance is below this carry rounding errors only.
PRECISION = 1e-11


def _fit(z: DataFrame, mean_fuel: float) -> tuple[dict[str, float], list[tuple[int | None, float]]]:
    """Coefficient of each feature and level of each sales group, the smallest of all that fit equally well."""
    zs = [F.col(f"z_{f}") for f in FEATURES]
    y = F.col(FUEL) - F.lit(mean_fuel)
    p = len(zs)
    sums = z.groupBy("sales_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.array(*map(F.sum, zs)).alias("z"),
        F.array(*[F.sum(a * b) for a in zs for b in zs]).alias("zz"), F.array(*[F.sum(a * y) for a in zs]).alias("zy"),
    ).collect()
    n = np.array([r.n for r in sums], float)
    across = np.array([r.z for r in sums]).T  # features by groups
    gram = np.block([
        [np.sum([r.zz for r in sums], axis=0).reshape(p, p), across],
        [across.T, np.diag(n) - np.outer(n, n) / n.sum()],  # the intercept takes up the mean level
    ])
    right = np.concatenate([np.sum([r.zy for r in sums], axis=0), [r.y for r in sums]])
    found = (np.linalg.pinv(gram, rcond=PRECISION, hermitian=True) @ right).tolist()
    levels = found[p:]
    middle = float(n @ levels / n.sum())
    return dict(zip(FEATURES, found)), [(r.sales_group, level - middle) for r, level in zip(sums, levels)]


def attribute_fuel(trucks: DataFrame) -> DataFrame:
    """Parts of the fuel use of every row ``(vin, sales_group, w1..w3, g1..g3, lemp, fuel)`` of a stored table.

    The parts are litres per 100 km above or below the mean, and each adds up
    to 0 over the fleet.  A null sales group is a group of its own.
    """
    mean_fuel = trucks.agg(F.avg(FUEL)).first()[0]
    z = rg.standardize(trucks, FEATURES)
    coefficients, levels = ({f: 0.0 for f in FEATURES}, []) if mean_fuel is None else _fit(z, mean_fuel)
    groups = trucks.sparkSession.createDataFrame(levels, "of int, powertrain double")
    parts = [
        sum((F.lit(coefficients[f]) * F.col(f"z_{f}") for f in features), F.lit(0.0)).alias(part)
        for part, features in PARTS.items()
    ]
    found = z.join(F.broadcast(groups), F.col("sales_group").eqNullSafe(F.col("of"))).select(
        "vin", "sales_group", F.col(FUEL).alias("fuel"), F.lit(mean_fuel).cast("double").alias("mean_fuel"), *parts, "powertrain"
    )
    explained = sum((F.col(part) for part in (*PARTS, "powertrain")), F.col("mean_fuel"))
    return found.withColumn("residual", F.col("fuel") - explained)


def fuel_attribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why each truck uses more or less fuel than the fleet: its loads, roads, driving or powertrain."""
    run = out_dir or new_run_dir(spark, "fuel_attribution")
    lemp = lemp_job(spark, data_dir, out_dir=f"{run}/lemp").select("vin", "lemp")
    trucks = write_table(cf_features(spark, data_dir).join(lemp, "vin"), f"{run}/trucks")
    return write_table(attribute_fuel(trucks), f"{run}/parts")
