"""Near-duplicate embeddings by iterative quantisation.

A learned rotation turns each vector into a balanced binary code: rotating and
rounding to signs alternate until the codes fit the data.  Every code is cut
into short strings, each the key of one table, and vectors that share a key
are looked at together.  Rotations are added until nearly all pairs that lie
just at the threshold would meet in one of the tables; this is measured on
sampled vectors and neighbours made for them.  Closer pairs meet almost surely.

Two vectors are compared in a table if they share its key and their codes
differ in few bits; then their original vectors decide.  A pair counts in the
first table that compares it.  Buckets are thinned to codes that have a near
partner, and large ones are cut into slices whose pairs go to different tasks.
Equal vectors are compared once and counted as often as they occur.

Vectors that are null, zero or hold null or non-finite components link with
nothing, nor do those whose length is not the most common one.  Rows that
repeat a vec_id count as vectors of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.llm.components import connected_components
from haulspec.llm.grouped import map_whole_groups, merge_groups, runs
from haulspec.llm.vectors import is_usable, sample_vectors, usable_vectors
from haulspec.sources.sinks import write_table

BITS, KEY_BITS = 64, 16
KEYS = BITS // KEY_BITS
#: Share of the pairs just at the threshold that must meet, and rotations tried for it.
RECALL, MOST_ROTATIONS = 0.96, 64
#: Share of those pairs whose codes are near enough to be compared.
NEAR = 0.99
SAMPLE_ROWS = 8192
ROUNDS = 30
SLICE_ROWS = 2048
SLICE_BITS = 19


@dataclass(frozen=True)
class Codes:
    """Centre of the unit vectors and one projection to 64 signs for each rotation."""

    centre: np.ndarray
    projections: np.ndarray  # rotations x components x bits
    #: Codes of one rotation that differ in more bits are not compared.
    near_bits: int

    @staticmethod
    def learn(sample: np.ndarray, threshold: float, seed: int = 3) -> Codes:
        random = np.random.default_rng(seed)
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centre = unit.mean(axis=0)
        _, _, axes = np.linalg.svd((unit - centre).T @ (unit - centre))
        axes = axes[:BITS].T
        # A neighbour of each vector whose cosine is the threshold.
        aside = random.standard_normal(unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        beside = threshold * unit + np.sqrt(1 - threshold**2) * aside
        found, met, near_bits = [], np.zeros(len(unit), bool), BITS
        while len(found) < MOST_ROTATIONS and met.mean() < RECALL:
            spread = axes
            if axes.shape[1] < BITS:  # short vectors get more bits than they have components
                spread = axes @ random.standard_normal((axes.shape[1], BITS))
            values = (unit - centre) @ spread
            rotation = np.linalg.qr(random.standard_normal((BITS, BITS)))[0]
            for _ in range(ROUNDS):
                left, _, right = np.linalg.svd(values.T @ np.where(values @ rotation > 0, 1.0, -1.0))
                rotation = left @ right
            one = Codes(centre, np.array([spread @ rotation]), BITS)
            ours, theirs = one.of(unit), one.of(beside)
            apart = np.bitwise_count((ours ^ theirs).view(np.uint64)).ravel()
            if not found:
                near_bits = int(np.quantile(apart, NEAR))
            same_key = (ours.view(np.uint16) == theirs.view(np.uint16)).any(axis=1)
            met |= same_key & (apart <= near_bits)
            found.append(one.projections[0])
        return Codes(centre, np.array(found), near_bits)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of the vectors, one row each and one column for each rotation."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - self.centre
        return np.stack(
            [np.packbits(unit @ p > 0, axis=1).view("<i8").ravel() for p in self.projections], axis=1
        )


def _encode(vectors: DataFrame, codes: Codes) -> DataFrame:
    def add(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(codes=list(codes.of(np.stack(batch["embedding"]))))

    return vectors.mapInPandas(add, "first_id bigint, copies bigint, embedding array<double>, codes array<bigint>")


def _key(rotation: Column, code: Column, part: int) -> Column:
    """Table number and bits of one string of a code, as one bigint."""
    bits = F.shiftrightunsigned(code, KEY_BITS * part).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    return (rotation * KEYS + part) * (1 << KEY_BITS) + bits


def _near_members(coded: DataFrame, near_bits: int, run_dir: str) -> DataFrame:
    """``(cell, side, class_id)``: which vectors to compare, dealt into pairs of bucket slices."""
    each = coded.select("class_id", F.posexplode("codes").alias("rotation", "code"))
    postings = each.select(
        F.explode(F.array(*[_key(F.col("rotation"), F.col("code"), i) for i in range(KEYS)])).alias("posting"),
        "class_id", "code",
    )
    sizes = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SLICE_ROWS)
    sizes = write_table(sizes, f"{run_dir}/large")

    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        codes, kept = rows["code"].to_numpy().view(np.uint64), np.zeros(len(rows), bool)
        for start, end in zip(*runs(rows["posting"].to_numpy())):
            part = codes[start:end]
            kept[start:end] = (np.bitwise_count(part[:, None] ^ part[None, :]) <= near_bits).sum(axis=1) > 1
        return rows.loc[kept, ["posting", "class_id"]]

    small = map_whole_groups(
        postings.join(sizes, "posting", "left_anti"), "posting", thin, "posting bigint, class_id bigint"
    ).select("posting", "class_id", F.lit(0).cast("bigint").alias("slice"), F.lit(1).cast("bigint").alias("slices"))
    slices = F.ceil(F.col("size") / SLICE_ROWS)
    large = postings.join(sizes, "posting").select(
        "posting", "class_id", F.pmod(F.xxhash64("class_id"), slices).alias("slice"), slices.alias("slices")
    )
    with_slice = small.unionByName(large).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # 24 bits of key and twice 19 bits of slice number make up a cell.
    return with_slice.select(
        (F.col("posting") * (1 << 2 * SLICE_BITS) + F.least("slice", "other") * (1 << SLICE_BITS)
         + F.greatest("slice", "other")).alias("cell"),
        (F.col("slice") > F.col("other")).cast("int").alias("side"), "class_id",
    )


def _first_table(a: np.ndarray, b: np.ndarray, near_bits: int) -> np.ndarray:
    """The first table that compares the vectors of each pair, from their codes."""
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= near_bits
    return ((a.view(np.uint16) == b.view(np.uint16)) & np.repeat(near, KEYS, axis=1)).argmax(axis=1)


def _links(cells: DataFrame, threshold: float, near_bits: int) -> DataFrame:
    """``(a, b, links)``: for row a its linked vectors, counted; b, if any, a partner in the spanning forest."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        cell, ids = rows["cell"].to_numpy(), rows["class_id"].to_numpy()
        out = []
        for start, end in zip(*runs(cell)):
            part = slice(start, end)
            unit = np.stack(rows["embedding"].iloc[part])
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            codes, copies = np.stack(rows["codes"].iloc[part]), rows["copies"].to_numpy()[part]
            table = int(cell[start] >> 2 * SLICE_BITS >> KEY_BITS)
            first, last = cell[start] >> SLICE_BITS & (1 << SLICE_BITS) - 1, cell[start] & (1 << SLICE_BITS) - 1
            side, code = rows["side"].to_numpy()[part], codes[:, table // KEYS].astype(np.int64).view(np.uint64)
            group = np.arange(end - start)
            for i in range(end - start):
                linked = (unit @ unit[i] >= threshold) & (np.bitwise_count(code ^ code[i]) <= near_bits)
                linked[i] = False
                if first != last:
                    linked &= side != side[i]
                partners = np.flatnonzero(linked)
                if not len(partners):
                    continue
                fresh = _first_table(codes[partners], codes[i : i + 1], near_bits) == table
                if fresh.any():
                    out.append((ids[start + i], ids[start + i], copies[partners[fresh]].sum()))
                out += [(ids[start + i], ids[start + j], 0) for j in merge_groups(group, i, linked)]
        return pd.DataFrame(np.array(out, np.int64).reshape(-1, 3), columns=["a", "b", "links"])

    return map_whole_groups(cells, "cell", compare, "a bigint, b bigint, links bigint")


def near_duplicates(vectors: DataFrame, run_dir: str, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component_id`` is the smallest vec_id reachable by links.
    """
    usable = usable_vectors(vectors)

    def alone(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))

    sample = sample_vectors(usable, SAMPLE_ROWS)
    if not len(sample):
        return alone(vectors)
    comparable = is_usable(F.col("embedding").cast("array<double>")) & (F.size("embedding") == sample.shape[1])
    usable = usable.where(F.size("embedding") == sample.shape[1])
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    codes = Codes.learn(sample, threshold)
    coded = write_table(
        _encode(classes.select("first_id", "copies", "embedding"), codes).withColumn("class_id", F.monotonically_increasing_id()),
        f"{run_dir}/codes",
    )
    cells = _near_members(coded, codes.near_bits, run_dir).join(coded, "class_id")
    links = write_table(_links(cells, threshold, codes.near_bits), f"{run_dir}/links")
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "class_id")
    components = connected_components(links.select("a", "b"), f"{run_dir}/components").withColumnRenamed("node", "class_id")
    placed = coded.join(components, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = placed.join(counts, "class_id", "left").join(smallest, "component").select(
        F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    compared = usable.join(found, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id")
    return compared.unionByName(alone(vectors.where(~comparable)))
