"""Byte-pair encoding of whole texts, with a lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words with equal endings share states, and every
arc carries how many words sort before the path it continues, so walking a
word adds up to its number, which points at its token ids.  The transducer and
the merge rules form one file that Spark hands to every executor, where the
Python workers map the same pages of memory.  Words outside the lexicon are
merged by the rules, so the ids never depend on what the lexicon holds.

Ids travel as binary, four bytes each, little-endian.  Null texts encode and
decode like empty ones.  Every row is encoded, repeated ones and those without
an id too; an empty table gives no rows.  Decoding joins the bytes of the tokens and replaces
what is not valid UTF-8.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

#: How byte-level tokenizers cut a text before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same cuts for texts without characters beyond Latin, spelled out for the faster matcher.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PIECE = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
#: The pieces that the lexicon may hold, as a Java pattern.
WORD = r" ?\p{L}+"
#: A word is frequent if it makes up at least this share of all words, so there are at most
#: 1 / FREQUENT of them; with the longest word this bounds the lexicon.
FREQUENT = 1 / 200_000
WORD_CHARS = 32
#: Encoded pieces that a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Bytes from which a piece is merged with a heap.
LONG_PIECE = 256
NO_MERGE = 1 << 63


def byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def build_automaton(words: list[bytes]) -> dict[str, list[int]]:
    """Minimal acyclic automaton of sorted, distinct words.

    ``first``, ``final``: for each state its first arc and whether a word ends;
    ``label``, ``target``, ``before``: for each arc its byte, its state, and
    the words of its source state that sort before those it leads to.  The last
    state is the start.
    """
    out: dict[str, list[int]] = {k: [] for k in ("first", "final", "label", "target", "before")}
    words_below: list[int] = []
    known: dict[tuple, int] = {}

    def state(final: bool, arcs: list[tuple[int, int]]) -> int:
        shape = (final, *arcs)
        if shape not in known:
            known[shape] = len(words_below)
            out["first"].append(len(out["label"]))
            out["final"].append(int(final))
            total = int(final)
            for label, target in arcs:
                out["label"].append(label)
                out["target"].append(target)
                out["before"].append(total)
                total += words_below[target]
            words_below.append(total)
        return known[shape]

    # The states along the last word stay open, since the next word may branch off them.
    finals, arcs, last = [False], [[]], b""

    def close(depth: int) -> None:
        while len(arcs) - 1 > depth:
            number = state(finals.pop(), arcs.pop())
            arcs[-1].append((last[len(arcs) - 1], number))

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for _ in word[shared:]:
            finals.append(False)
            arcs.append([])
        finals[-1] = True
        last = word
    close(0)
    known.clear()  # the start is its own state, and the last one
    state(finals[0], arcs[0])
    out["first"].append(len(out["label"]))
    return out


class Rules:
    """Merge rules and token bytes of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        alphabet = byte_alphabet()
        self.tokens = [b""] * (max([*vocabulary.values(), *(t["id"] for t in stored["added_tokens"])]) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(alphabet[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        for content, number in self.special.items():
            self.tokens[number] = content.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]


class Encoder(dict):
    """Token ids of pieces, as bytes; looks a new piece up in the lexicon or merges it."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], tokens: list[bytes], special: dict[str, int]):
        # A pair of ids leads to its rank and, in the low bits, the id that replaces it.
        self.rank = {a << 32 | b: rank << 32 | new for rank, (a, b, new) in enumerate(merges)}
        self.tokens = tokens
        self.of_byte = {t[0]: n for n, t in reversed(list(enumerate(tokens))) if len(t) == 1}
        self.special = {text: np.array([n], "<u4").tobytes() for text, n in special.items()}
        self.split_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.lexicon: dict[str, memoryview] | None = None

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair with the lowest rank, leftmost first, until none is left."""
        ids = [self.of_byte[b] for b in piece]
        if len(ids) > LONG_PIECE:
            return self.merge_long(ids)
        find = self.rank.get
        pairs = [find(a << 32 | b, NO_MERGE) for a, b in pairwise(ids)]
        while pairs and (best := min(pairs)) != NO_MERGE:
            i = pairs.index(best)
            ids[i : i + 2] = [best & (1 << 32) - 1]
            del pairs[i]
            if i:
                pairs[i - 1] = find(ids[i - 1] << 32 | ids[i], NO_MERGE)
            if i < len(pairs):
                pairs[i] = find(ids[i] << 32 | ids[i + 1], NO_MERGE)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same for long pieces, with a heap of pairs over a linked list of ids."""
        find, end = self.rank.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [pair << 32 | i for i, (a, b) in enumerate(pairwise(ids)) if (pair := find(a << 32 | b))]
        heapify(heap)
        while heap:
            pair, i = divmod(heappop(heap), 1 << 32)
            gone = after[i]
            if gone == end or ids[i] < 0 or find(ids[i] << 32 | ids[gone]) != pair:
                continue  # one of the two has been joined with another since
            ids[i], ids[gone], after[i] = pair & (1 << 32) - 1, -1, after[gone]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (new := find(ids[left] << 32 | ids[after[left]])):
                    heappush(heap, new << 32 | left)
        return [n for n in ids if n >= 0]

    def find(self, word: bytes) -> bytes | None:
        """Ids of a lexicon word, from one walk through the automaton."""
        lex = self.lexicon
        if lex is None:
            return None
        first, label, target, before = lex["first"], lex["label"], lex["target"], lex["before"]
        at, number = len(first) - 2, 0
        for byte in word:
            end = first[at + 1]
            arc = bisect_left(label, byte, first[at], end)
            if arc == end or label[arc] != byte:
                return None
            number += before[arc]
            at = target[arc]
        if not lex["final"][at]:
            return None
        return lex["ids"][lex["ids_at"][number] : lex["ids_at"][number + 1]].tobytes()

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = self.find(raw)
        if ids is None:
            merged = self.merge(raw)
            ids = pack(f"<{len(merged)}I", *merged)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= WORD_CHARS:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        pieces = (PIECE if BEYOND_LATIN.search(text) else LATIN_PIECE).findall
        out, at = [], 0
        for match in self.split_special.finditer(text):
            out += map(self.__getitem__, pieces(text[at : match.start()]))
            out.append(self.special[match[0]])
            at = match.end()
        out += map(self.__getitem__, pieces(text[at:]))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


def frequent_words(texts: DataFrame, run_dir: str) -> list[str]:
    """The frequent words of a text column, counted over all rows."""
    column = texts.columns[0]
    counts = write_table(
        texts.select(F.explode(F.regexp_extract_all(column, F.lit(WORD), F.lit(0))).alias("word"))
        .where(F.length("word") <= WORD_CHARS)
        .groupBy("word")
        .count(),
        f"{run_dir}/words",
    )
    least = (counts.agg(F.sum("count")).first()[0] or 0) * FREQUENT
    return sorted(r["word"] for r in counts.where(F.col("count") >= least).select("word").collect())


class Tokenizer:
    """Encodes and decodes text columns with the rules of a tokenizer file."""

    def __init__(self, spark: SparkSession, path: str, lexicon: list[str]):
        rules = Rules(path)
        encoder = Encoder(rules.merges, rules.tokens, rules.special)
        words = sorted({w.encode() for w in lexicon})
        ids = [encoder.merge(w) for w in words]
        lengths = np.cumsum([0, *map(len, rules.tokens)])
        sections = build_automaton(words) | {
            "ids": [i for word in ids for i in word],
            "ids_at": np.cumsum([0, *map(len, ids)]).tolist(),
            "merges": [n for merge in rules.merges for n in merge],
            "tokens_at": lengths.tolist(),
        }
        self.special = rules.special
        self.layout, at = {}, 0
        for name, values in sections.items():
            self.layout[name] = (at, at + len(values))
            at += len(values)
        self.layout["tokens"] = (4 * at, 4 * at + int(lengths[-1]))
        self.file = f"bpe-{uuid.uuid4().hex}"
        # Spark copies this file to the executors, so only the driver needs to see the folder.
        local = os.path.join(tempfile.mkdtemp(prefix="haulspec-bpe-"), self.file)
        with open(local, "wb") as file:
            for values in sections.values():
                file.write(np.array(values, "<i4").tobytes())
            file.write(b"".join(rules.tokens))
        spark.sparkContext.addFile(local)

    def encoder(self) -> Encoder:
        """The worker's encoder over the mapped file, kept for later batches and tasks."""
        if self.file not in _ENCODERS:
            with open(SparkFiles.get(self.file), "rb") as file:
                mapped = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
            start, end = self.layout["tokens"]
            numbers = mapped[:start].cast("i")
            part = {k: numbers[a:b] for k, (a, b) in self.layout.items() if k != "tokens"}
            text = mapped[start:end]
            tokens = [bytes(text[a:b]) for a, b in pairwise(part["tokens_at"])]
            merges = np.array(part["merges"], np.int64).reshape(-1, 3).tolist()
            encoder = Encoder(merges, tokens, self.special)
            encoder.lexicon = part
            _ENCODERS.clear()
            _ENCODERS[self.file] = encoder
        return _ENCODERS[self.file]

    def encode(self, text: Column) -> Column:
        """Token ids of a text column as binary, four little-endian bytes each."""

        @F.arrow_udf("binary")
        def ids_of(texts: pa.Array) -> pa.Array:
            encode = self.encoder().encode
            return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

        return ids_of(text)

    def decode(self, ids: Column) -> Column:
        """Text of a binary column of token ids."""

        @F.arrow_udf("string")
        def text_of(rows: pa.Array) -> pa.Array:
            decode = self.encoder().decode
            return pa.array([decode(r.as_py() or b"") for r in rows], pa.string())

        return text_of(ids)

    def there_and_back(self, text: Column) -> Column:
        """Struct of the ``ids`` of a text column and the text ``decoded`` from them."""

        @F.arrow_udf("struct<ids:binary,decoded:string>")
        def both(texts: pa.Array) -> pa.Array:
            encoder = self.encoder()
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            decoded = map(encoder.decode, ids)
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"]
            )

        return both(text)


_ENCODERS: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, run_dir: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs`` (doc_id, text)."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file, frequent_words(docs.select("text"), run_dir))
    return docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))


def round_trip(docs: DataFrame, tokenizer_file: str, run_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs`` (doc_id, text)."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file, frequent_words(docs.select("text"), run_dir))
    found = docs.select("doc_id", tokenizer.there_and_back(F.col("text")).alias("found"))
    return found.select("doc_id", "found.ids", "found.decoded")
