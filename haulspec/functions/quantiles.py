"""Per-group quantiles: sketch-based and exact, both without gathering a group.

``approx_quantiles`` is Spark's ``percentile_approx`` (a bounded-memory
quantile summary, rank error at most n / accuracy).

``exact_quantiles`` returns, per group and percentage p, the smallest value v
with at least ceil(p * n / 100) values <= v.  It never sorts a whole group:
the summary brackets the answer between two approximate quantiles whose
ranks straddle the target rank, the values below the bracket are only
counted, and the few distinct values inside the bracket (about
4 n / accuracy of them) are counted per value and walked in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame, group: str, value: str, percents: list[int], accuracy: int = 10000
) -> DataFrame:
    """``(group, q<pct> ...)`` from ``percentile_approx``."""
    probs = [p / 100.0 for p in percents]
    return df.groupBy(group).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    ).select(group, *[F.col("_q")[i].alias(f"q{p}") for i, p in enumerate(percents)])


def exact_quantiles(
    df: DataFrame, group: str, value: str, percents: list[int], accuracy: int = 10000
) -> DataFrame:
    """``(group, q<pct> ...)`` with exact lower quantiles (see module docstring)."""
    margin = 3.0 / accuracy
    lows = [max(p / 100.0 - margin, 0.0) for p in percents]
    highs = [min(p / 100.0 + margin, 1.0) for p in percents]
    vals = df.select(group, value).where(F.col(value).isNotNull())
    summary = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lows, accuracy).alias("_lo"),
        F.percentile_approx(value, highs, accuracy).alias("_hi"),
    )
    targets = summary.select(
        group,
        F.posexplode(F.arrays_zip(F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("pi", "b"),
        "_n",
    ).select(
        group,
        "pi",
        F.element_at(F.array(*[F.lit(p) for p in percents]), F.col("pi") + 1).alias("pct"),
        F.col("b.lo").alias("lo"),
        F.col("b.hi").alias("hi"),
        "_n",
    ).withColumn(
        "k", F.expr("CAST((pct * _n + 99) DIV 100 AS BIGINT)")
    )
    joined = vals.join(F.broadcast(targets), group)
    below = joined.where(F.col(value) < F.col("lo")).groupBy(group, "pi").agg(
        F.count(F.lit(1)).alias("below")
    )
    inside = (
        joined.where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
        .groupBy(group, "pi", value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy(group, "pi").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0
    )
    walked = (
        inside.join(below, [group, "pi"], "left")
        .join(targets.select(group, "pi", "k", "hi"), [group, "pi"])
        .withColumn("cum", F.coalesce("below", F.lit(0)) + F.sum("cnt").over(w))
        .where(F.col("cum") >= F.col("k"))
        .groupBy(group, "pi")
        .agg(F.min(value).alias("q"))
    )
    found = targets.select(group, "pi").join(walked, [group, "pi"], "left").select(
        group, "pi", "q"
    )
    return found.groupBy(group).pivot("pi", list(range(len(percents)))).agg(
        F.first("q")
    ).select(group, *[F.col(str(i)).alias(f"q{p}") for i, p in enumerate(percents)])


def class_of(value: Column, bounds: list[Column]) -> Column:
    """1 when value <= bounds[0], 2 when <= bounds[1], ..., len(bounds)+1 otherwise."""
    expr = F.lit(len(bounds) + 1)
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(value <= bounds[i], F.lit(i + 1)).otherwise(expr)
    return expr.cast("int")
