"""Fleet-wide scaling helpers built from one-row aggregates.

A fleet statistic (min, max, mean, standard deviation) is a one-row
aggregate used as a scalar subquery: Spark computes it once (partial
aggregates on every task, one tiny final merge) and substitutes the value
into the row-wise expression, so the large side is neither shuffled nor
joined and no global window forces the data into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fleet_scalar(one_row: DataFrame) -> Column:
    """The single row of a one-row aggregate as a struct-valued scalar subquery."""
    return one_row.select(F.struct(*one_row.columns)).scalar()


def min_max_scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo), and 0 when the range is empty."""
    return F.when(hi > lo, (value - lo) / (hi - lo)).otherwise(F.lit(0.0))
