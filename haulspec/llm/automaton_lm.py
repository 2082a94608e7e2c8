"""Language-model scores of whole texts from a weighted backoff automaton.

The model is a smoothed bigram model.  Each known word is a state.  A state has
an arc for every word seen after it, with the smoothed log-probability of the
pair, and a failure arc to the root, whose arcs are single words.  One pass over
a text carries the state and adds up the weights of the arcs taken.

The n-grams of a corpus grow with it, so no task holds them all.  Documents are
dealt into blocks.  Each block lists its distinct words and pairs with their
counts in its training texts, sorted into shards by hash; one task per shard
adds up the counts of all blocks and answers each block in the order of its
list.  A block then builds the part of the automaton that its texts can reach.
A frequent word costs each block one entry, so it makes no shard large.

Text is lower-cased from A to Z and cut at the white space of ASCII.  Every
text ends with an end token; null texts hold only that.  Words without training
count have the smoothed probability of an unseen word.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

#: Text that one task scores with its own part of the automaton.
BLOCK_BYTES = 8 << 20
#: Counts that the single-word estimate of a pair weighs as much as.
BACKOFF_WEIGHT = 800.0
END = b""
SMOOTHING = 0.5
#: Bytes of a stored key: words need exact counts, pairs of a shard need fewer bits to differ.
WORD_BYTES, PAIR_BYTES = 8, 5


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """The tokens of some texts, and their distinct words and pairs in shard order."""

    def __init__(self, texts: Iterable[bytes | None], shards: int):
        numbers = _Numbers({END: 0})
        parts = [
            np.fromiter(map(numbers.__getitem__, (text or b"").lower().split()), np.int64) for text in texts
        ]
        self.lengths = np.array([len(p) + 1 for p in parts])
        ends = np.cumsum(self.lengths)
        self.tokens = np.zeros(ends[-1], np.int64)
        inside = np.ones(len(self.tokens), bool)
        inside[ends - 1] = False
        self.tokens[inside] = np.concatenate(parts)
        self.pairs_at = np.flatnonzero(inside)  # where a pair starts, since no text starts with an end
        self.words = len(numbers)

        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, self.words)
        shard = (hashes >> np.uint64(40)) % np.uint64(shards)
        self.word_order = np.lexsort((hashes, shard))
        self.word_keys, self.word_shards = hashes[self.word_order], shard[self.word_order]

        codes = self.tokens[self.pairs_at] * self.words + self.tokens[self.pairs_at + 1]
        self.codes, self.pair_of = np.unique(codes, return_inverse=True)
        key = hashes[self.codes // self.words] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.codes % self.words]
        key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(32)
        shard = (key >> np.uint64(40)) % np.uint64(shards)
        key &= np.uint64((1 << 8 * PAIR_BYTES) - 1)
        self.pair_order = np.lexsort((key, shard))
        self.pair_keys, self.pair_shards = key[self.pair_order], shard[self.pair_order]

    def requests(self, train: np.ndarray, shards: int) -> pd.DataFrame:
        """For each shard the keys of words and pairs, and their counts in the ``train`` texts."""
        used = np.repeat(train, self.lengths)
        words = np.bincount(self.tokens[used], minlength=self.words)[self.word_order]
        pairs = np.bincount(self.pair_of[used[self.pairs_at]], minlength=len(self.codes))[self.pair_order]
        every = np.arange(shards + 1)
        at_word, at_pair = np.searchsorted(self.word_shards, every), np.searchsorted(self.pair_shards, every)
        rows = [
            (s, _keys(self.word_keys[a:b], WORD_BYTES), _numbers(words[a:b]),
             _keys(self.pair_keys[c:d], PAIR_BYTES), _numbers(pairs[c:d]))
            for s, a, b, c, d in zip(every[:-1], at_word, at_word[1:], at_pair, at_pair[1:])
            if b > a or d > c
        ]
        return pd.DataFrame(rows, columns=["shard", "words", "word_counts", "pairs", "pair_counts"])


def _keys(keys: np.ndarray, width: int) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _read_keys(stored: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(stored) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(stored, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _numbers(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<i8").tobytes())


def _read_numbers(stored: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(stored), "<i8")


def _add_up(keys: pd.Series, counts: pd.Series, width: int) -> tuple[list[bytes], np.ndarray]:
    """Total count of each key over all lists: one answer for each list, and the distinct totals."""
    lists = [_read_keys(k, width) for k in keys]
    _, place = np.unique(np.concatenate(lists), return_inverse=True)
    totals = np.bincount(place, np.concatenate([_read_numbers(c) for c in counts])).astype(np.int64)
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    return [_numbers(totals[p]) for p in np.split(place, cuts)], totals


def _score(block: Block, word_counts: np.ndarray, pair_counts: np.ndarray, tokens: int, distinct: int) -> pd.DataFrame:
    """Walk the automaton of a block through each of its texts.

    The state after a word is that word, so the arcs of all steps are looked up
    together and then added up from left to right, text by text.
    """
    count = np.empty(block.words, np.int64)
    count[block.word_order] = word_counts
    seen = np.empty(len(block.codes), np.int64)
    seen[block.pair_order] = pair_counts
    single = (count + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))
    root = np.log10(single)
    failure = np.log10(BACKOFF_WEIGHT / (count + BACKOFF_WEIGHT))  # 0 for a word without count
    state, word = np.divmod(block.codes, block.words)
    arcs = np.where(
        seen > 0,
        np.log10((seen + BACKOFF_WEIGHT * single[word]) / (count[state] + BACKOFF_WEIGHT)),
        failure[state] + root[word],
    )
    base = root[block.tokens]
    steps = base.copy()  # texts start at the root
    steps[block.pairs_at + 1] = arcs[block.pair_of]
    starts = np.cumsum(block.lengths) - block.lengths
    return pd.DataFrame({
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat((count[block.tokens] > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(base, starts),
        "score": np.add.reduceat(steps, starts),
    })


def score_documents(docs: DataFrame, held_out: Column, run_dir: str) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    Learns from the rows of ``docs`` (doc_id, text) that are not ``held_out``
    and scores all.  ``base_score`` uses single words only; both scores are
    log10 probabilities.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = shards = int(size // BLOCK_BYTES) + 1
    dealt = docs.select(
        "doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        found = Block(rows["text"], shards).requests(~rows["held_out"].to_numpy(bool), shards)
        return found.assign(block=rows["block"].iat[0])

    requests = dealt.groupBy("block").applyInPandas(
        ask, "block bigint, shard bigint, words binary, word_counts binary, pairs binary, pair_counts binary"
    )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        words, totals = _add_up(rows["words"], rows["word_counts"], WORD_BYTES)
        pairs, _ = _add_up(rows["pairs"], rows["pair_counts"], PAIR_BYTES)
        out = pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "word_counts": words, "pair_counts": pairs})
        first = np.arange(len(out)) == 0  # the shard's totals stand in one row
        return out.assign(tokens=first * totals.sum(), distinct=first * (totals > 0).sum())

    answers = write_table(
        requests.groupBy("shard").applyInPandas(
            answer, "block bigint, shard bigint, word_counts binary, pair_counts binary, tokens bigint, distinct bigint"
        ),
        f"{run_dir}/counts",
    )
    tokens, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())

    def score(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("shard")
        word_counts, pair_counts = (
            np.concatenate([_read_numbers(c) for c in counts[name]]) for name in ("word_counts", "pair_counts")
        )
        found = _score(Block(rows["text"], shards), word_counts, pair_counts, tokens, distinct)
        return found.assign(doc_id=rows["doc_id"], held_out=rows["held_out"], train_tokens=tokens)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double",
    )
