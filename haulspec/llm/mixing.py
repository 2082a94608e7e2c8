"""Mixing sources to target word counts by entropy balancing.

Every document starts at one copy.  Among all rates between zero and
``max_copies`` that give each source its target, the ones closest to the start
in relative entropy tilt exponentially with the document's length:
``rate = m e^z / (m - 1 + e^z)`` with ``z = tilt * length ** length_tilt``.
The tilts solve a convex dual, one unknown per source, by Newton steps that
each sum over all documents of all sources at once, grouped by length.

Rates become whole copies in three passes.  Texts that are long against a
bucket of documents go first: along each source, longest first, their copies
follow the running sum of their rates.  The other documents of the source then
get new rates for the words that are left to take, so a very long text moves
all of them a little.  They are dealt into small buckets, taken longest first,
and each rounding error is carried to the next, shorter document.  What the
buckets have left over is carried into one last bucket per source.

Defined results: null and wordless texts have size 0 and take no words; a null
source is a source of its own, ordered last; rows that repeat a doc_id are
mixed one by one, and expanding a table gives all of them the most copies that
any of them got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
#: How strongly length steers a document's rate: 0 gives one rate per source, 1 the plain dual.
LENGTH_TILT = 0.25
#: Documents rounded together.
BUCKET_DOCS = 256
#: A text is long if it has more than this part of the words of an average bucket.
LONG_PART = 1 / 16
MAX_STEPS = 50
TOLERANCE = 1e-4


def word_count(text: Column) -> Column:
    """Words of a text; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def weighted_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """``(source, docs, source_size, target)`` from ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share ``share`` times all words.  A target stops at ``MAX_COPIES`` times
    its source; what is left over is shared again by weight.  The windows here
    run over one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1)
    most = F.col("source_size") * float(MAX_COPIES)
    by_room = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # With the sources that fill up first taken out one by one, the largest level is the right one.
    before = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", (total - before) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "docs", "source_size",
            F.least(most, F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _rate(z: Column) -> Column:
    # Written with e^-z so that a large tilt gives the full number of copies.
    return F.lit(float(MAX_COPIES)) / (1 + (MAX_COPIES - 1) * F.exp(-z))


def _solve_tilts(sizes: DataFrame, targets: DataFrame, run_dir: str) -> DataFrame:
    """``(source, tilt, scale)``: Newton steps on the dual until every target is met."""
    lengths = write_table(
        sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")),
        f"{run_dir}/lengths",
    )
    state = write_table(
        targets.select(
            "source", "target", (F.col("source_size") / F.col("docs")).alias("scale"),
            F.when(F.col("target") >= F.col("source_size") * float(MAX_COPIES), float("inf"))
            .when(F.col("target") <= 0, float("-inf")).otherwise(0.0).alias("tilt"),
        ),
        f"{run_dir}/tilts-0",
    )
    for step in range(1, MAX_STEPS + 1):
        open_ones = state.where("tilt < double('inf') AND target > 0")
        pull = (F.col("size") / F.col("scale")) ** LENGTH_TILT
        rate = _rate(F.col("tilt") * pull)
        words = F.col("n") * F.col("size")
        slope = words * pull * rate * (1 - rate / MAX_COPIES)
        sums = (
            lengths.join(open_ones, lengths["source"].eqNullSafe(open_ones["source"]))
            .groupBy(open_ones["source"])
            .agg(F.sum(words * rate).alias("reached"), F.sum(slope).alias("slope"))
        )
        state = write_table(
            state.join(sums.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
            .select(
                "source", "target", "scale",
                F.coalesce(F.col("tilt") + (F.col("target") - F.col("reached")) / F.col("slope"), "tilt").alias("tilt"),
                F.coalesce(F.abs(F.col("reached") / F.col("target") - 1), F.lit(0.0)).alias("gap"),
            ),
            f"{run_dir}/tilts-{step}",
        )
        if (state.agg(F.max("gap")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.select("source", "tilt", "scale")


def _rated(sizes: DataFrame, targets: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, source, size, docs, rate)``: the rates at which each source meets its target."""
    tilts = _solve_tilts(sizes, targets, run_dir).select(F.col("source").alias("s"), "tilt", "scale")
    plan = targets.join(tilts, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("of_source"), "docs", "tilt", "scale"
    )
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        _rate(F.col("tilt") * (F.col("size") / F.col("scale")) ** LENGTH_TILT)
    )
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "docs", rate.alias("rate")
    )


def _round_long(rated: DataFrame) -> DataFrame:
    """``(doc_id, source, size, copies)``: copies that follow the running sum of the rates."""
    order = Window.partitionBy("source").orderBy(F.desc("size"), F.xxhash64("doc_id"), "doc_id")
    before = F.coalesce(F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    upto = F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copies = F.floor(upto + 0.5) - F.floor(before + 0.5)
    return rated.select("doc_id", "source", "size", copies.cast("int").alias("copies"))


def _diffuse(bucket: str, carry: str) -> Column:
    """Copies of each document of a bucket, in the bucket's order, and the words left over."""
    # A document of size 0 takes no words whatever its copies are; it keeps one.
    return F.expr(f"""
        aggregate(
            {bucket},
            named_struct('carry', {carry}, 'copies', array(cast(null AS int))),
            (done, doc) -> named_struct(
                'carry', done.carry + doc.rate * doc.size
                    - doc.size * least({MAX_COPIES}, greatest(0, round(doc.rate + coalesce(done.carry / nullif(doc.size, 0), 0D)))),
                'copies', concat(done.copies, array(if(
                    doc.size = 0, 1,
                    cast(least({MAX_COPIES}, greatest(0, round(doc.rate + coalesce(done.carry / nullif(doc.size, 0), 0D)))) AS int)
                )))
            ),
            done -> named_struct('carry', done.carry, 'copies', slice(done.copies, 2, size(done.copies) - 1))
        )
    """)


def _round_in_buckets(rated: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, source, size, copies)``: copies by error diffusion, the last bucket after all others."""
    buckets = F.ceil(F.col("docs") / BUCKET_DOCS)
    grouped = rated.select(
        "source", F.pmod(F.xxhash64("doc_id"), buckets).alias("bucket"),
        F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id").alias("hash"), "doc_id",
                 "size", "rate").alias("doc"),
    ).groupBy("source", "bucket").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    grouped = write_table(grouped, f"{run_dir}/buckets")
    first = write_table(
        grouped.where("bucket > 0").select("source", "docs", _diffuse("docs", "0D").alias("done")), f"{run_dir}/rounded"
    )
    left = first.groupBy(F.col("source").alias("s")).agg(F.sum("done.carry").alias("left"))
    last = grouped.where("bucket = 0").join(left, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "docs", F.coalesce("left", F.lit(0.0)).alias("left")
    ).select("source", "docs", _diffuse("docs", "left").alias("done"))
    return first.unionByName(last).select(
        "source", F.explode(F.arrays_zip("docs", F.col("done.copies").alias("copies"))).alias("one")
    ).select("one.docs.doc_id", "source", "one.docs.size", "one.copies")


def mix(
    docs: DataFrame, run_dir: str, weights: list[float], share: float = 1.5
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` per row of ``docs``.

    ``docs`` has doc_id, text and source.  ``taken`` is the number of words the
    mix takes from the document, its copies counted.
    """
    sizes = write_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), f"{run_dir}/sizes"
    )
    targets = write_table(weighted_targets(sizes, weights, share), f"{run_dir}/targets")
    goals = targets.select(F.col("source").alias("s"), "source_size", "target", (
        F.col("source_size") / F.ceil(F.col("docs") / BUCKET_DOCS) * LONG_PART
    ).alias("longest"))

    def with_goals(rows: DataFrame) -> DataFrame:
        return rows.join(goals, F.col("source").eqNullSafe(F.col("s")))

    rated = with_goals(_rated(sizes, targets, f"{run_dir}/all"))
    long = write_table(_round_long(rated.where("size > longest")), f"{run_dir}/long")
    taken = long.groupBy(F.col("source").alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), F.sum(F.col("copies") * F.col("size")).alias("taken")
    )
    still = write_table(
        targets.join(taken, F.col("source").eqNullSafe(F.col("s")), "left").na.fill(0, ["n", "words", "taken"]).select(
            "source", (F.col("docs") - F.col("n")).alias("docs"),
            (F.col("source_size") - F.col("words")).alias("source_size"),
            (F.col("target") - F.col("taken")).alias("target"),
        ).where("docs > 0"),
        f"{run_dir}/still",
    )
    others = with_goals(sizes).where("size <= longest").select(*sizes.columns)
    rounded = _round_in_buckets(_rated(others, still, f"{run_dir}/others"), run_dir)
    return with_goals(long.unionByName(rounded)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def expand(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` (doc_id, copies) takes it."""
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    times = copies.select("doc_id", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("one"))
    return docs.join(times, docs["doc_id"].eqNullSafe(times["doc_id"])).select(*[docs[c] for c in docs.columns])
