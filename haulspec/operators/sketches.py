"""Daily summaries of telemetry that answer questions about any span of days.

A summary holds exact sample counts and two sketches of bounded size: one for
distinct trucks, one for the quantiles of the payload mass.  Sketches of
several days merge into the sketch of all their rows, so old telemetry is never
read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.operators.telemetry import utc_day

#: 2^13 registers: about 1.1 percent standard error of the number of trucks.
TRUCK_BITS = 13
#: About 0.35 percent of the rows as rank error of a quantile.
QUANTILE_SIZE = 800


def daily_summaries(samples: DataFrame, groups: DataFrame) -> DataFrame:
    """``(day, sales_group, samples, trucks, weights)`` of distinct telemetry rows.

    ``groups``: ``(vin, sales_group)``, one row per truck; other trucks have no group.
    """
    weight = F.when(F.col("weight_kg") > 0, F.col("weight_kg"))
    return samples.select("vin", utc_day(F.col("ts")).alias("day"), weight.alias("weight")).join(
        groups, "vin", "left"
    ).groupBy("day", "sales_group").agg(
        F.count("weight").alias("samples"), F.hll_sketch_agg("vin", TRUCK_BITS).alias("trucks"),
        F.kll_sketch_agg_double("weight", QUANTILE_SIZE).alias("weights"),
    )


def span_report(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """Trucks and payload quantiles of the last ``spans`` days of every day, from daily summaries."""
    days = summaries.select(F.col("day").alias("last_day")).distinct()
    covers = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    reached = summaries.select("*", covers).withColumn(
        "last_day", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1)))
    )
    merged = reached.join(days, "last_day", "left_semi").groupBy("last_day", "span_days", "sales_group").agg(
        F.sum("samples").alias("samples"), F.hll_union_agg("trucks").alias("trucks"),
        F.kll_merge_agg_double(F.when(F.col("samples") > 0, F.col("weights")), QUANTILE_SIZE).alias("weights"),
    )

    def quantile(share: float) -> Column:
        return F.when(F.col("samples") > 0, F.kll_sketch_get_quantile_double("weights", F.lit(share)))

    return merged.select(
        "last_day", "span_days", "sales_group", "samples", F.hll_sketch_estimate("trucks").cast("double").alias("trucks_est"),
        quantile(0.5).alias("weight_p50"), quantile(0.95).alias("weight_p95"),
    )
