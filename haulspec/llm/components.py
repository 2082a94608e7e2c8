"""Connected components of an edge table, by repeated contraction.

In each round every node follows its best neighbour, nodes that follow the
same one merge, and edges inside a merged node disappear.  Rounds alternate
between the smallest id, which collapses stars at once, and the smallest hash,
which halves long chains, so the number of rounds grows with the logarithm of
the largest component.  Each round is stored in the shared folder: nothing but
the question whether edges are left reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table


def connected_components(edges: DataFrame, run_dir: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b), both bigint.

    The component is the smallest node id in it.  Repeated edges, edges in both
    directions and loops change nothing; nodes that only have loops are left out.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    edges = write_table(tidy(edges), f"{run_dir}/edges")
    merged = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    for step in count():
        if edges.isEmpty():
            break

        def rank(node: Column) -> Column:
            order = F.xxhash64(F.lit(step), node) if step % 2 else node
            return F.struct(order.alias("order"), node.alias("id"))

        best = (
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(rank(F.col("b"))).alias("best"))
        )
        follows = write_table(
            best.select(
                F.col("a").alias("node"), F.least("best", rank(F.col("a")))["id"].alias("to")
            ),
            f"{run_dir}/follows-{step}",
        )
        if step == 0:
            merged = follows.select("node", F.col("to").alias("label"))
        else:
            nxt = follows.select(F.col("node").alias("label"), "to")
            merged = merged.join(nxt, "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            )
        merged = write_table(merged, f"{run_dir}/merged-{step}")
        of_a = follows.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        of_b = follows.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = write_table(
            tidy(edges.join(of_a, "a").join(of_b, "b").select(
                F.col("to_a").alias("a"), F.col("to_b").alias("b")
            )),
            f"{run_dir}/edges-{step}",
        )
    smallest = merged.groupBy("label").agg(F.min("node").alias("component"))
    return merged.join(smallest, "label").select("node", "component")
