"""Exact search for the largest inner products.

Vectors are dealt into blocks by descending length.  A query first meets the
longest vectors of all, which tells it a score that its answers must reach.
It then visits only blocks that are long enough to reach it: by the
Cauchy-Schwarz inequality no product exceeds the product of both lengths.

Within a block the vectors follow each other by length, too.  Rotated to the
axes of a singular value decomposition, a vector has most of its length in its
first components, so their partial product plus the product of the remaining
lengths is a close bound.  Only vectors whose bound reaches the query's score
are multiplied in full, and the score rises with every better answer.

A task holds one block and reads the queries as a stream.

Components are whole numbers, so scores are exact.  Vectors that are null or
hold a null take no part, nor do those whose number of components is not the
most common one or whose length is 2^31 or more, as their products may not fit
64 bits.  Zero vectors take part.  Rows that repeat a vec_id are vectors of
their own, except that a query never finds its own vec_id, and of several
queries with one vec_id the smallest vector is asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulspec.llm.vectors import sample_vectors
from haulspec.sources.sinks import write_table

#: The longest vectors, which every query meets first.
HEAD_ROWS = 1024
SAMPLE_ROWS = 4096
LEAST_ROWS, MOST_ROWS = 4096, 65536
#: Queries that visit one block in the same task, and at a time.
QUERIES_PER_TASK, QUERIES_AT_ONCE = 1 << 20, 1024
ROWS_AT_ONCE = 1024
#: Share of the components in a partial product.
LEADING = 0.25
LONGEST = 2.0**31


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of whole-number vectors that are at most ``bound``."""
    exact = np.float64 if bound < 2**53 else np.int64
    return (a.astype(exact) @ b.T.astype(exact)).astype(np.int64)


class Block:
    """Vectors by descending length, with what is needed to bound their products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths, self.axes = ids[order], vectors[order], lengths[order], axes
        self.first, self.rest = self.rotated(self.vectors)

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading components on the rotated axes, and the length of all others."""
        turned = vectors.astype(float) @ self.axes
        leading = max(1, round(LEADING * turned.shape[1]))
        return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)

    def search(self, asked: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
        """Up to ``k`` products of each query that reach its ``floor``."""
        first, rest = self.rotated(queries)
        lengths = np.linalg.norm(queries.astype(float), axis=1)
        floor = floor.astype(float)
        best = pd.DataFrame({"query": np.array([], int), "vec_id": np.array([], int), "score": np.array([], int)})
        for at in range(0, len(self.ids), ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            slack = 1e-9 * lengths * self.lengths[at] + 1e-6  # for rounding in the bounds
            alive = np.flatnonzero(lengths * self.lengths[at] + slack >= floor)
            if not len(alive):
                break
            bound = first[alive] @ self.first[part].T + np.outer(rest[alive], self.rest[part]) + slack[alive, None]
            reach = (bound >= floor[alive, None]) & (asked[alive, None] != self.ids[None, part])
            rows, columns = np.flatnonzero(reach.any(axis=1)), np.flatnonzero(reach.any(axis=0))
            if not len(rows):
                continue
            reach = reach[np.ix_(rows, columns)]
            scores = _products(queries[alive[rows]], self.vectors[part][columns], lengths.max() * self.lengths[at])
            if len(columns) > k:  # the k-th best of this part is a floor as well
                kth = np.partition(np.where(reach, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
                reach &= scores >= kth[:, None]
            reach &= scores >= floor[alive[rows], None]
            q, c = np.nonzero(reach)
            found = pd.DataFrame({"query": alive[rows][q], "vec_id": self.ids[part][columns[c]], "score": scores[q, c]})
            best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
            best = best.groupby("query").head(k)
            full = best.groupby("query")["score"].agg(["size", "min"])
            full = full[full["size"] == k]
            floor[full.index] = np.maximum(floor[full.index], full["min"])
        return best


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<bigint>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()))
        .withColumn("length", length).where(F.col("length") < LONGEST)
    )


def _with_floor(queries: DataFrame, head: Block, k: int) -> DataFrame:
    """Queries with the score of their k-th best answer among the longest vectors."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES_AT_ONCE):
                part = batch.iloc[at : at + QUERIES_AT_ONCE].reset_index(drop=True)
                nothing = np.full(len(part), -np.inf)
                found = head.search(part["vec_id"].to_numpy(), np.stack(part["embedding"]), nothing, k)
                scores = found.groupby("query")["score"].agg(["size", "min"])
                scores = scores[scores["size"] == k]["min"]
                yield part.assign(floor=scores.reindex(range(len(part))).fillna(-np.inf).to_numpy(float))

    return queries.mapInPandas(look, "vec_id bigint, embedding array<bigint>, length double, floor double")


def _visit(rows: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    """Answers of sorted cells, each the vectors of a block followed by its queries."""

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, block = None, [], None
        for batch in batches:
            for (key, asks), part in batch.groupby(["cell", "asks"], sort=False):
                if key != cell:
                    cell, held, block = key, [], None
                if not asks:
                    held.append((part["vec_id"].to_numpy(), np.stack(part["embedding"])))
                    continue
                if block is None and held:
                    block = Block(*map(np.concatenate, zip(*held)), axes)
                    held = []
                for at in range(0, len(part) if block else 0, QUERIES_AT_ONCE):
                    some = part.iloc[at : at + QUERIES_AT_ONCE]
                    asked = some["vec_id"].to_numpy()
                    found = block.search(asked, np.stack(some["embedding"]), some["floor"].to_numpy(), k)
                    yield found.assign(query_id=asked[found["query"]])[["query_id", "vec_id", "score"]]

    return rows.mapInPandas(answer, "query_id bigint, vec_id bigint, score bigint")


def largest_products(vectors: DataFrame, queries: DataFrame, run_dir: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of every query.

    Both tables have vec_id and embedding, whole numbers.  Equal scores go to
    the smaller vec_id; if there are fewer than ``k`` candidates, all are returned.
    """
    spark = vectors.sparkSession
    rows = _whole_vectors(vectors)
    sample = sample_vectors(rows, SAMPLE_ROWS)
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    axes = np.linalg.svd(sample.T @ sample)[0]
    rows = rows.where(F.size("embedding") == sample.shape[1])
    asked = _whole_vectors(queries).where(F.size("embedding") == sample.shape[1]).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.min_by("length", "embedding").alias("length")
    )
    total = rows.count()
    blocks = max(-(-total // MOST_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // LEAST_ROWS)))
    by_length = [F.col("length").desc(), F.col("vec_id")]
    dealt = write_table(
        rows.repartitionByRange(blocks, *by_length).withColumn("block", F.spark_partition_id()), f"{run_dir}/blocks"
    )
    longest = dealt.orderBy(*by_length).limit(HEAD_ROWS).select("vec_id", "embedding").collect()
    head = Block(np.array([r["vec_id"] for r in longest]), np.array([r["embedding"] for r in longest]), axes)
    known = write_table(_with_floor(asked, head, k), f"{run_dir}/queries")
    slices = -(-max(known.count(), 1) // QUERIES_PER_TASK)

    # One number for each block, so this stays small.
    reach = dealt.groupBy("block").agg(F.max("length").alias("reach"))
    visits = known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(reach, "block").where(
        F.col("length") * F.col("reach") * (1 + 1e-9) + 1e-6 >= F.col("floor")
    )
    cell = F.col("block").cast("bigint") * slices
    sought = visits.select(
        (cell + F.pmod(F.xxhash64("vec_id"), F.lit(slices))).alias("cell"), F.lit(True).alias("asks"), "vec_id", "embedding", "floor"
    )
    held = dealt.select(
        F.explode(F.sequence(cell, cell + slices - 1)).alias("cell"), F.lit(False).alias("asks"), "vec_id", "embedding",
        F.lit(None).cast("double").alias("floor"),
    )
    cells = held.unionByName(sought).repartition(blocks * slices, "cell").sortWithinPartitions("cell", "asks")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return _visit(cells, axes, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
