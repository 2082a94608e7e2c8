"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at
most three of their eight bytes, so they share at least five bytes at the same
positions.  An index from (positions, bytes) to fingerprints finds such pairs:
every choice of five positions holds one of the fourteen sets of four positions
whose numbers XOR to zero, so a posting for each of those sets loses no pair.
Within a posting list the shared positional bytes of each pair are tallied,
pairs below the guaranteed minimum fall out, and the bits of the rest are
compared.

Only distinct fingerprints are indexed, and a posting list reports the edges of
a spanning forest, not all pairs, so copies cost one row each.

Defined results: null and wordless texts have fingerprint zero and link like
any other; repeated doc_id values are separate documents that share an id;
documents without a partner are their own component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.llm.components import connected_components
from haulspec.llm.grouped import map_whole_groups, merge_groups, runs
from haulspec.sources.sinks import write_table

SEED = 42
BYTES = 8
MAX_BITS = 3
#: Sets of four byte positions; any five of the eight positions include one of them.
POSITION_SETS = [c for c in combinations(range(BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: Shingles whose bits are added up at a time, so that long texts need little memory.
SHINGLES_AT_ONCE = 1 << 16
#: Pairs of a posting list compared at a time.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], SEED)
             for a, b in zip(starts[part].tolist(), ends[part].tolist())),
            np.dtype("<u8"),
        )
        ones += np.unpackbits(
            hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little"
        ).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column as a bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text.cast("binary"))


def _postings(prints: DataFrame) -> DataFrame:
    """``(posting, fingerprint)``: fourteen rows for every distinct fingerprint."""

    def byte(position: int) -> Column:
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))

    keys = []
    for number, positions in enumerate(POSITION_SETS):
        key = F.lit(number).cast("bigint")
        for position in positions:
            key = key * 256 + byte(position)
        keys.append(key)
    return prints.select(F.explode(F.array(*keys)).alias("posting"), "fingerprint")


def _spanning_edges(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect what the links within one posting list connect."""
    minimum = BYTES - max_bits
    group = np.arange(len(prints))
    edges = []
    rows_at_once = max(1, PAIRS_AT_ONCE // len(prints))
    for at in range(0, len(prints), rows_at_once):
        differ = prints[at : at + rows_at_once, None] ^ prints[None, :]
        shared = (differ[..., None].view(np.uint8) == 0).sum(axis=-1)
        near = (shared >= minimum) & (np.bitwise_count(differ) <= max_bits)
        for i, partners in enumerate(near, at):
            edges += [(i, j) for j in merge_groups(group, i, partners)]
    return edges


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds pairs of up to {MAX_BITS} differing bits")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        found = [
            (values[start + i], values[start + j])
            for start, end in zip(*runs(rows["posting"].to_numpy()))
            for i, j in _spanning_edges(values[start:end].view(np.uint64), max_bits)
        ]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return map_whole_groups(_postings(prints), "posting", compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, run_dir: str, shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.
    """
    prints = write_table(
        docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")),
        f"{run_dir}/fingerprints",
    )
    edges = link_fingerprints(prints.select("fingerprint").distinct(), max_bits)
    components = connected_components(edges, f"{run_dir}/components").withColumnRenamed(
        "node", "fingerprint"
    )
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = first.join(components, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_representatives(
    docs: DataFrame, run_dir: str, shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component, all columns unchanged."""
    found = near_duplicates(docs, run_dir, shingle, max_bits)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
