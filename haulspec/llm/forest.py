"""Nearest neighbours with a forest of sorted hash strings.

Each tree hashes a vector to a string of 64 bits, one for the side of each of
its random planes, and keeps the strings in a sorted array.  A query descends
every tree to its longest matching prefix.  All trees then ascend together,
shortening the prefix bit by bit, until the vectors that still match make up
``share`` of the index.  These candidates are compared by their true distance.

The table is dealt into blocks of rows and blocks of queries.  A task holds the
forest of one block of rows and answers one block of queries; the nearest of
all tasks are merged.  No task grows with the table, and no query or vector is
left out.

Vectors that are null, zero or hold null or non-finite components take no part.
Rows that repeat a vec_id count once for each row; a query never finds its own
vec_id.  Vectors whose length is not the most common one take no part either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulspec.llm.vectors import sample_vectors, usable_vectors

BITS = 64
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024
SAMPLE_ROWS = 4096


@dataclass(frozen=True)
class Forest:
    """Random planes through the centre of the data, 64 for each tree."""

    centre: np.ndarray
    planes: np.ndarray  # trees x components x bits

    @staticmethod
    def plant(sample: np.ndarray, trees: int, seed: int = 7) -> Forest:
        planes = np.random.default_rng(seed).standard_normal((trees, sample.shape[1], BITS))
        return Forest(sample.mean(axis=0), planes)

    def strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Hash strings of a tree as integers whose first bit is the highest."""
        sides = (vectors - self.centre) @ self.planes[tree] > 0
        return np.packbits(sides, axis=1).view(">u8").ravel().astype(np.uint64)

    def candidates(self, rows: np.ndarray, queries: np.ndarray, share: float, least: int) -> np.ndarray:
        """For each query a mask of the rows that its prefixes match."""
        trees = len(self.planes)
        orders, starts, ends = [], [], []
        for tree in range(trees):
            strings = self.strings(rows, tree)
            order = np.argsort(strings, kind="stable")
            sought, array = self.strings(queries, tree), strings[order]
            # For every prefix length, from the whole string up to none, the matching stretch.
            lengths = np.arange(BITS + 1, dtype=np.uint64)[::-1, None]
            rest = np.where(lengths == 0, ~np.uint64(0), (np.uint64(1) << (np.uint64(BITS) - np.maximum(lengths, 1))) - np.uint64(1))
            orders.append(order)
            starts.append(np.searchsorted(array, sought & ~rest, "left"))
            ends.append(np.searchsorted(array, sought | rest, "right"))
        matching = np.array(ends) - np.array(starts)  # trees x prefix lengths x queries
        enough = (matching.mean(axis=0) >= share * len(rows)) & (matching.max(axis=0) >= min(least, len(rows)))
        level = enough.argmax(axis=0)
        found = np.zeros((len(queries), len(rows)), bool)
        for order, start, end in zip(orders, starts, ends):
            for q, at in enumerate(level):
                found[q, order[start[at, q] : end[at, q]]] = True
        return found


def _answer(forest: Forest, rows: pd.DataFrame, queries: pd.DataFrame, k: int, share: float) -> pd.DataFrame:
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"])
    asked, points = queries["query_id"].to_numpy(), np.stack(queries["point"])
    found = forest.candidates(vectors, points, share, k + 1)
    out = []
    for q, mask in enumerate(found):
        near = np.flatnonzero(mask & (ids != asked[q]))
        distance = np.sqrt(((vectors[near] - points[q]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        out.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[near[best]], "score": distance[best]}))
    return pd.concat(out, ignore_index=True)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 24, share: float = 0.04
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every row of ``queries``.

    Both tables have vec_id and embedding.  The score is the Euclidean distance
    in double precision; equal ones go to the smaller vec_id.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    sample = sample_vectors(rows, SAMPLE_ROWS)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = Forest.plant(sample, trees)
    rows, asked = (t.where(F.size("embedding") == sample.shape[1]) for t in (rows, asked))
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def blocks(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block_of(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    dealt = rows.withColumn("row_block", block_of(row_blocks)).withColumn("query_block", blocks(query_blocks))
    wanted = (
        asked.withColumn("query_block", block_of(query_blocks)).withColumn("row_block", blocks(row_blocks))
        .select("row_block", "query_block", F.col("vec_id").alias("query_id"), F.col("embedding").alias("point"))
    )

    def answer(part: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if part.empty or questions.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _answer(forest, part, questions, k, share)

    found = dealt.groupBy("row_block", "query_block").cogroup(
        wanted.groupBy("row_block", "query_block")
    ).applyInPandas(answer, schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
