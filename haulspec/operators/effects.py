"""Additive effects of categories, fitted without a dense design matrix.

The response is explained by an intercept, a slope on one covariate and one
effect for each category value of a row.  Several solutions fit equally well,
for instance when two values always occur together; the one with the smallest
sum of squared effects is returned.

Rows are summed up by combination of values once.  From then on only counts of
pairs of values are needed.  Intercept and slope are projected out, and
conjugate gradients that start from zero effects lead to the smallest
solution.  Each step is a join of the pair counts with the current direction;
only sums over all values reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

#: The search ends when the residual has fallen to this share of the first one.
PRECISION = 1e-12


def _sums(rows: DataFrame, **columns: Column) -> dict[str, float]:
    found = rows.agg(*[F.sum(value).alias(name) for name, value in columns.items()]).first()
    return {name: found[name] or 0.0 for name in columns}


def _value(category: str) -> Column:
    """A category and its value, null included, as one key."""
    return F.struct(F.lit(category).alias("category"), F.col(category).isNull().alias("missing"),
                    F.coalesce(category, F.lit("")).alias("value"))


def additive_effects(rows: DataFrame, categories: list[str], covariate: str, response: str, run: str) -> DataFrame:
    """``(category, value, effect)`` for every value in the string columns ``categories``.

    ``covariate`` and ``response`` must not be null.  Null is a value of its own.
    """
    x, y = F.col(covariate), F.col(response)
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), (F.max(x) > F.min(x)).alias("varies")).first()
    n, mean_x, mean_y = found["n"], found["x"] or 0.0, found["y"] or 0.0
    combined = write_table(
        rows.groupBy(*categories).agg(
            F.count(F.lit(1)).alias("n"), F.sum(x - mean_x).alias("sum_x"), F.sum(y - mean_y).alias("sum_y")
        ),
        f"{run}/combinations",
    )
    spread = _sums(rows, xx=(x - mean_x) * (x - mean_x), xy=(x - mean_x) * (y - mean_y))
    slope = spread["xy"] / spread["xx"] if found["varies"] else 0.0

    values = F.array(*[_value(c) for c in categories])
    pairs = write_table(
        combined.select("n", F.explode(values).alias("a"), values.alias("others")).select("n", "a", F.explode("others").alias("b"))
        .groupBy("a", "b").agg(F.sum("n").alias("n")),
        f"{run}/pairs",
    )
    # What is left of the response, summed by value, is the first residual and direction.
    left = F.col("sum_y") - slope * F.col("sum_x")
    state = combined.select("n", "sum_x", left.alias("r"), F.explode(values).alias("a")).groupBy("a").agg(
        F.sum("n").alias("n"), F.sum("sum_x").alias("sum_x"), F.sum("r").alias("r")
    ).select("a", "n", "sum_x", F.lit(0.0).alias("effect"), "r", F.col("r").alias("p"))
    state = write_table(state, f"{run}/start")
    n_a, x_a, r, p, q = (F.col(c) for c in ("n", "sum_x", "r", "p", "q"))
    start = _sums(state, rr=r * r, n_p=n_a * p, x_p=x_a * p, values=F.lit(1.0))
    first = left_over = start["rr"]
    n_p, x_p = start["n_p"], start["x_p"]
    for step in range(2 * round(start["values"])):
        if left_over <= PRECISION**2 * first:
            break
        product = pairs.join(state.select(F.col("a").alias("b"), "p"), "b").groupBy("a").agg(F.sum(F.col("n") * p).alias("q"))
        level, tilt = n_p / n, x_p / spread["xx"] if found["varies"] else 0.0
        ahead = write_table(state.join(product, "a").withColumn("q", q - n_a * level - x_a * tilt), f"{run}/step-{step}")
        s = _sums(ahead, pq=p * q, rr=r * r, rq=r * q, qq=q * q, n_r=n_a * r, n_q=n_a * q, x_r=x_a * r, x_q=x_a * q)
        if s["pq"] <= 0:
            break
        length = s["rr"] / s["pq"]
        left_over = max(s["rr"] - 2 * length * s["rq"] + length**2 * s["qq"], 0.0)
        turn = left_over / s["rr"]
        n_p, x_p = (s[f"{c}_r"] - length * s[f"{c}_q"] + turn * old for c, old in (("n", n_p), ("x", x_p)))
        state = ahead.select(
            "a", "n", "sum_x", (F.col("effect") + length * p).alias("effect"), (r - length * q).alias("r"),
            (r - length * q + turn * p).alias("p"),
        )
    return state.select(
        F.col("a.category").alias("category"), F.when(~F.col("a.missing"), F.col("a.value")).alias("value"), "effect"
    )
