"""Trie of the beginnings that conversations share, built by halving their depth.

A node is a distinct sequence of opening turns.  The turns of a conversation
are cut at half depth again and again, as in a van Emde Boas layout:

* **Names.**  Going up, the halves of every block of turns get a name for
  their content, two blocks at a time.  Going down, a block's upper half keeps
  the name of what lies before it, and its lower half adds the name of the
  upper one.  In the end every turn knows the name of all turns before it.
* **Totals.**  Where a block is cut, each lower tree hangs on a path of the
  upper trie.  Its totals are grafted onto the nodes of that path: first those
  of pairs of depths, then of fours, and so on.

All blocks of one size are worked on together, so the number of steps grows
with the logarithm of the longest conversation, and no conversation and no
shared beginning is ever gathered in one task.

Defined results: turns are taken in order of ``turn``, nulls first, equal ones
in order of a digest of role and text; a null role or text counts as empty;
rows without a conv_id are left out.  A conversation without turns ends at the
root.  Without conversations there are no nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.llm.ordered import numbered, short_digest
from haulspec.sources.sinks import write_table

#: Name of the empty beginning, as long as every other name.
ROOT = b"root".ljust(16)
TOTALS = ["n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class Trie:
    #: One row per distinct beginning: node (its name), conv_id (the smallest member), depth,
    #: parent_conv_id, n_convs, n_children, and the totals of its subtree: n_leaves, saved_tokens.
    nodes: DataFrame
    #: (node, conv_id): the node where each conversation ends.
    ends: DataFrame


def _turns(turns: DataFrame, conversations: DataFrame, run_dir: str) -> DataFrame:
    """``(conv_id, depth, turn_name, chars, length)``: every turn, and the root as depth 0."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    light = said.select(
        "conv_id", "turn", F.char_length("text").cast("bigint").alias("chars"),
        short_digest(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").alias("turn_name"),
    )
    placed = numbered(light, "conv_id", ["turn", "turn_name"], f"{run_dir}/turns").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "turn_name", "chars", F.col("size").alias("length")
    )
    lengths = placed.where("depth = 1").select("conv_id", "length")
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("turn_name"), F.lit(0).cast("bigint").alias("chars"),
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
    )
    return write_table(placed.unionByName(roots), f"{run_dir}/depths")


def _half(index: Column | str) -> Column:
    return F.shiftright(index, 1)


def _cut(blocks: DataFrame, width: int) -> DataFrame:
    """Join blocks of ``width`` turns two by two: the name of the upper half, and of both if complete.

    A conversation that ends within its first block has nothing left to cut.
    """
    odd = F.col("block") % 2 == 1
    halves = blocks.where(F.col("length") >= width).groupBy("conv_id", "length", _half("block").alias("block")).agg(
        F.max(F.when(~odd, F.col("name"))).alias("upper"), F.max(F.when(odd, F.col("name"))).alias("lower"),
        F.max(odd).alias("both"),
    )
    return halves.withColumn("name", F.when(F.col("lower").isNotNull(), short_digest("upper", "lower"))).drop("lower")


def _name_beginnings(turns: DataFrame, levels: int, run_dir: str) -> DataFrame:
    """``turns`` with ``node``, the name of all turns up to and including each."""
    cuts = []
    blocks = turns.select("conv_id", "length", F.col("depth").alias("block"), F.col("turn_name").alias("name"))
    for level in range(levels):
        blocks = write_table(_cut(blocks, 1 << level), f"{run_dir}/cuts-{level}")
        cuts.append(blocks)
    before = None  # (conv_id, block, before) of all blocks but the first ones, which follow nothing
    for cut in reversed(cuts):
        known = cut if before is None else cut.join(before, ["conv_id", "block"], "left")
        above = F.lit(ROOT) if before is None else F.coalesce("before", F.lit(ROOT))
        halves = F.array(
            F.struct((2 * F.col("block")).alias("block"), above.alias("before")),
            F.struct((2 * F.col("block") + 1).alias("block"), short_digest(above, "upper").alias("before")),
        )
        before = known.select(
            "conv_id", F.explode(F.when(F.col("both"), halves).otherwise(F.slice(halves, 1, 1))).alias("half")
        ).select("conv_id", "half.*").where("block > 0")
    if before is None:
        return turns.withColumn("node", F.col("turn_name"))
    named = turns.join(before.withColumnRenamed("block", "depth"), ["conv_id", "depth"], "left")
    return named.withColumn("node", F.when(F.col("depth") == 0, F.lit(ROOT)).otherwise(short_digest("before", "turn_name"))).drop("before")


def _graft(nodes: DataFrame, paths: DataFrame, levels: int, run_dir: str) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` summed over the subtree of every node."""
    parts = [nodes.select("node", "depth", *TOTALS)]

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in TOTALS])

    owners = nodes.select("node", F.col("conv_id").alias("owner"))
    for level in range(levels):
        half = 1 << level
        # A tree hangs where the lower half of a block begins; all within that half is already grafted onto its root.
        hanging = summed(reduce(DataFrame.unionByName, parts).where(F.col("depth") % (2 * half) == half)).join(owners, "node")
        hanging = hanging.select(
            F.col("owner").alias("conv_id"), F.shiftright("depth", level + 1).alias("block"), *TOTALS
        )
        upper = paths.where((F.col("depth") % (2 * half) < half) & (F.col("length") >= half)).select(
            "conv_id", F.shiftright("depth", level + 1).alias("block"), "node", "depth"
        )
        grafts = summed(upper.join(hanging, ["conv_id", "block"]))
        parts.append(write_table(grafts, f"{run_dir}/grafts-{level}"))
    return summed(reduce(DataFrame.unionByName, parts)).drop("depth")


def prefix_trie(turns: DataFrame, conversations: DataFrame, run_dir: str) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text) of all ``conversations`` (conv_id).

    ``saved_tokens`` adds up, over a node's subtree, the characters of the last
    turn of each node for every member but one: what is saved by storing or
    computing each beginning once.
    """
    placed = _turns(turns, conversations, run_dir)
    longest = placed.agg(F.max("depth")).first()[0] or 0
    levels = longest.bit_length()
    paths = write_table(_name_beginnings(placed, levels, run_dir).select("conv_id", "depth", "node", "chars", "length"),
                        f"{run_dir}/paths")
    found = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars"),
    )
    found = write_table(found, f"{run_dir}/found")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = found.join(above, ["conv_id", "depth"], "left")
    children = linked.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = linked.join(parents, "parent", "left").join(
        children.withColumnRenamed("parent", "node"), "node", "left"
    ).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    nodes = write_table(nodes, f"{run_dir}/nodes")
    totals = _graft(nodes, paths, levels, run_dir)
    return Trie(nodes.drop(*TOTALS).join(totals, "node"), paths.where("depth = length").select("node", "conv_id"))
