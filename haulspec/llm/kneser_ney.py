"""Text quality by perplexity under an interpolated modified Kneser-Ney model.

The model is trained on all trusted text and predicts each word from the one
before it, so it tells words that don't exist as well as words in a wrong
order, in any script.  Words are lower-cased runs of letters and digits; signs
and the characters of scripts without white space stand alone; numbers of equal
length are one word.

The word pairs of a corpus grow with it, so no task holds them all.  Texts are
encoded once, in blocks.  Each block lists its distinct words and pairs, sorted
into shards by hash; one task per shard looks them up in its part of the model.
A frequent word costs each block one entry, so it makes no shard large.

A document's perplexity is compared with the quantiles of the trusted texts of
its language, taken from a fifth of them that the model hasn't seen.  Text that
is much harder to predict is noise, text that is much easier repeats itself;
neither is kept.

Defined results: null texts and texts without a word or sign have a null
perplexity and are not kept; a language without trusted text uses the quantiles
of all trusted texts; without any trusted text there is no model and every
document with text is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

#: Characters of text that are encoded together.
BLOCK_CHARS = 8 << 20
#: Thai to Burmese, Khmer, kana and Chinese characters: scripts without white space between words.
ALONE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{ALONE}]+|[^\s]")
#: Discounts of counts of 1, 2 and more where there are too few counts to estimate them.
DISCOUNTS = (0.5, 1.0, 1.5)
#: Tells the key of a word's count from its other keys.
COUNT = 0x1E3779B97F4A7C15
#: The quantiles of trusted perplexities between which a document is kept.
LOWEST, HIGHEST = 0.002, 0.995
#: Room beyond the quantiles, as a factor, for languages with few trusted texts.
SLACK = 1.2


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(("0" * len(word) if word.isdigit() else word).encode("utf-8", "replace"))


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(stored: bytes | pa.Scalar, kind: type) -> np.ndarray:
    stored = stored.as_py() if isinstance(stored, pa.Scalar) else stored
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(stored), kind)


def _short(keys: np.ndarray) -> np.ndarray:
    """The upper 40 bits of keys, enough to tell those of one shard apart."""
    return keys.view(np.uint64) >> np.uint64(24)


def _pack_sorted(short: np.ndarray) -> bytes:
    """Sorted short keys as their differences, byte by byte, since the upper bytes are mostly 0."""
    return _pack(np.diff(short, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :5].T)


def _unpack_sorted(stored: bytes) -> np.ndarray:
    planes = _unpack(stored, np.uint8).reshape(5, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :5] = planes.T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """``(block, doc_ids, langs, words, tokens, lengths)``: the texts of ``docs`` as numbers of words.

    ``words`` holds the hash of each word of the block; word 0 stands before every text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, langs, parts, chars, numbers = [], [], [], 0, _Numbers({"": 0})

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(_hash, numbers), np.uint64, len(numbers)).view(np.int64)
            lists = [pa.ListArray.from_arrays([0, len(parts)], pa.concat_arrays(x)) for x in (ids, langs)]
            packed = _pack(hashes), _pack(np.concatenate(parts)), _pack(np.array([len(p) for p in parts], np.int64))
            return pa.RecordBatch.from_arrays(
                [*lists, *[pa.array([x], pa.binary()) for x in packed]],
                ["doc_ids", "langs", "words", "tokens", "lengths"],
            )

        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                parts.append(np.fromiter(map(numbers.__getitem__, WORD.findall(text.lower())), np.uint32))
                ids.append(batch.column(0).slice(i, 1))
                langs.append(batch.column(1).slice(i, 1))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield block()
                    ids, langs, parts, chars, numbers = [], [], [], 0, _Numbers({"": 0})
        if parts:
            yield block()

    kinds = [docs.schema[name].dataType.simpleString() for name in ("doc_id", "lang")]
    return docs.select("doc_id", "lang", "text").mapInArrow(
        encode, f"doc_ids array<{kinds[0]}>, langs array<{kinds[1]}>, words binary, tokens binary, lengths binary"
    ).select(F.monotonically_increasing_id().alias("block"), "*")


def _pairs(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word before each word, and the word."""
    before = np.zeros(len(tokens), np.int64)
    before[1:] = tokens[:-1]
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    before[starts] = 0
    return before, tokens.astype(np.int64)


def _distinct(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs as two word numbers, and which of them ends at each word."""
    before, word = _pairs(tokens, lengths)
    codes, which = np.unique(before * len(words) + word, return_inverse=True)
    return *np.divmod(codes, len(words)), which


def _keys(words: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys in the model: of each word as the next one, of its weight and count as the one before, and of the pairs."""
    return np.concatenate([words, ~words, words ^ COUNT, words[before] ^ (words[word].view(np.uint64) >> np.uint64(1)).view(np.int64)])


def _count_pairs(words: pa.Array, tokens: pa.Array, lengths: pa.Array, places: pa.Array) -> pa.Array:
    """Distinct word pairs of the texts at some places of a block, with their counts."""
    found = []
    for w, t, n, p in zip(words, tokens, lengths, places):
        w, t, n = _unpack(w, np.int64), _unpack(t, np.uint32), _unpack(n, np.int64)
        chosen = np.isin(np.arange(len(n)), p.as_py())
        before, word, which = _distinct(w, t[np.repeat(chosen, n)], n[chosen])
        found.append(pa.StructArray.from_arrays(
            [pa.array(w[before]), pa.array(w[word]), pa.array(np.bincount(which, minlength=len(word)).astype(np.int64))],
            ["before", "word", "n"],
        ))
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.concat_arrays(found))


def count_pairs(blocks: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """``(before, word, n)``: how often one word follows another in the documents ``ids``.

    Their places in the blocks are stored at ``path``, so that Spark knows how
    small they are beside the blocks.
    """
    places = blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(ids, "doc_id").groupBy(
        "block").agg(F.collect_list("place").alias("places"))
    places = write_table(places, path)
    count = F.arrow_udf(_count_pairs, "array<struct<before:bigint,word:bigint,n:bigint>>")
    found = blocks.join(places, "block").select(F.explode(count("words", "tokens", "lengths", "places")).alias("p"))
    return found.groupBy("p.before", "p.word").agg(F.sum("p.n").alias("n"))


def _discount(counts: DataFrame, n: str) -> Column:
    """What is taken off each count, from how many counts are 1, 2, 3 and 4."""
    once, twice, thrice, four = counts.agg(*[F.count_if(F.col(n) == i) for i in (1, 2, 3, 4)]).first()
    found = DISCOUNTS
    if once and twice and thrice:
        share = once / (once + 2 * twice)
        exact = 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice
        found = tuple(d if 0 < d < i else other for i, d, other in zip((1, 2, 3), exact, DISCOUNTS))
    return F.when(F.col(n) == 1, found[0]).when(F.col(n) == 2, found[1]).otherwise(found[2])


def train(pairs: DataFrame, run_dir: str) -> tuple[DataFrame, float]:
    """``(key, value)`` of the model, and the probability of a word it doesn't know.

    A pair has its discounted count, a word its probability after an unknown
    one, and a word before others the weight of that probability and its count.
    """
    taken = _discount(pairs, "n")
    contexts = pairs.groupBy(F.col("before").alias("of")).agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
    contexts = write_table(contexts, f"{run_dir}/contexts")
    words = write_table(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n")), f"{run_dir}/words")
    less = _discount(words, "n")
    total, rest, known = words.agg(F.sum("n"), F.sum(less), F.count(F.lit(1))).first()
    unknown = rest / total / (known + 1)
    model = pairs.select(
        F.expr("before ^ shiftrightunsigned(word, 1)").alias("key"), (F.col("n") - taken).alias("value")
    ).unionByName(
        words.select(F.col("word").alias("key"), ((F.col("n") - less) / total + unknown).alias("value"))
    ).unionByName(
        contexts.select(F.expr("~of").alias("key"), (F.col("taken") / F.col("total")).alias("value"))
    ).unionByName(contexts.select(F.expr(f"of ^ {COUNT}").alias("key"), F.col("total").cast("double").alias("value")))
    return model, unknown


def perplexities(blocks: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """``(doc_id, lang, perplexity)`` for every document of ``blocks``."""
    shards = blocks.count() // 2 + 1

    def in_shards(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard = keys % shards
        order = np.lexsort((_short(keys), shard))
        return order, np.searchsorted(shard[order], np.arange(shards + 1))

    @F.arrow_udf("array<binary>")
    def ask(words: pa.Array, tokens: pa.Array, lengths: pa.Array) -> pa.Array:
        found = []
        for w, t, n in zip(words, tokens, lengths):
            w = _unpack(w, np.int64)
            keys = _keys(w, *_distinct(w, _unpack(t, np.uint32), _unpack(n, np.int64))[:2])
            order, cuts = in_shards(keys)
            found.append([_pack_sorted(_short(keys[order[a:b]])) if b > a else None for a, b in zip(cuts, cuts[1:])])
        return pa.array(found, pa.list_(pa.binary()))

    def answer(asked, part):  # pandas frames of one shard
        keys = _short(part["key"].to_numpy(np.int64))
        order = np.argsort(keys)
        keys, values = keys[order], part["value"].to_numpy(np.float32)[order]

        def look_up(stored: bytes) -> bytes:
            wanted = _unpack_sorted(stored)
            if not len(keys):
                return _pack(np.full(len(wanted), -1, np.float32))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return _pack(np.where(keys[at] == wanted, values[at], np.float32(-1)))

        return asked[["block", "shard"]].assign(found=[look_up(x) for x in asked["keys"]])

    @F.arrow_udf("array<double>")
    def score(words: pa.Array, tokens: pa.Array, lengths: pa.Array, answers: pa.Array) -> pa.Array:
        found = []
        for w, t, n, parts in zip(words, tokens, lengths, answers):
            w, n = _unpack(w, np.int64), _unpack(n, np.int64)
            before, word, which = _distinct(w, _unpack(t, np.uint32), n)
            order, _ = in_shards(_keys(w, before, word))
            values = np.empty(len(order))
            values[order] = np.concatenate([_unpack(p["found"], np.float32) for p in parts.as_py()])
            alone, weight, count, pair = np.split(values, len(w) * np.arange(1, 4))
            alone, weight = np.where(alone < 0, unknown, alone), np.where(weight < 0, 1.0, weight)
            logs = np.log(np.maximum(pair, 0) / np.abs(count[before]) + weight[before] * alone[word])
            sums = np.bincount(np.repeat(np.arange(len(n)), n), logs[which], minlength=len(n))
            found.append([float(np.exp(-s / k)) if k else None for s, k in zip(sums, n)])
        return pa.array(found, pa.list_(pa.float64()))

    texts = "words", "tokens", "lengths"
    asked = blocks.select("block", F.posexplode(ask(*texts)).alias("shard", "keys")).where("keys IS NOT NULL")
    answers = asked.groupBy("shard").cogroup(
        model.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("shard")
    ).applyInPandas(answer, "block bigint, shard int, found binary")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "found"))).alias("answers"))
    scored = blocks.join(answers, "block").select("doc_ids", "langs", score(*texts, "answers").alias("perplexities"))
    return scored.select(F.explode(F.arrays_zip("doc_ids", "langs", "perplexities")).alias("one")).select(
        F.col("one.doc_ids").alias("doc_id"), F.col("one.langs").alias("lang"), F.col("one.perplexities").alias("perplexity")
    )


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, lang, perplexity, lowest, highest, kept)`` for every row of ``docs``.

    ``docs`` has doc_id, text and lang; ``trusted_ids`` has the doc_id of the
    documents to learn from.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0

    blocks = write_table(encode_blocks(docs), f"{run_dir}/blocks")
    pairs = write_table(count_pairs(blocks, trusted_ids.where(~held_back), f"{run_dir}/places"), f"{run_dir}/pairs")
    if pairs.isEmpty():  # too few trusted texts to hold any back
        held_back = F.lit(True)
        pairs = write_table(count_pairs(blocks, trusted_ids, f"{run_dir}/all-places"), f"{run_dir}/all-pairs")
    if pairs.isEmpty():
        return docs.select(
            "doc_id", "lang", *[F.lit(None).cast("double").alias(c) for c in ("perplexity", "lowest", "highest")],
            (F.length("text") > 0).alias("kept"),
        ).na.fill(False, ["kept"])
    found = write_table(perplexities(blocks, *train(pairs, run_dir)), f"{run_dir}/perplexities")
    of_trusted = found.join(trusted_ids, "doc_id", "left_semi").where("perplexity IS NOT NULL")
    bounds = F.percentile_approx("perplexity", [LOWEST, HIGHEST], 10_000).alias("bounds")
    by_lang = of_trusted.where(held_back).groupBy(F.col("lang").alias("of")).agg(bounds)
    overall = of_trusted.agg(bounds).first()["bounds"]
    quantiles = F.coalesce("bounds", F.array(*map(F.lit, overall)))
    limits = quantiles[0] / SLACK, quantiles[1] * SLACK
    return found.join(by_lang, F.col("lang") == F.col("of"), "left").select(
        "doc_id", "lang", "perplexity", limits[0].alias("lowest"), limits[1].alias("highest"),
        F.coalesce(F.col("perplexity").between(limits[0], limits[1]), F.lit(False)).alias("kept"),
    )
