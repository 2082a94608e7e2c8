"""Repairs the turns of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns may be kept, given
another role, deleted or inserted; blank turns and repetitions must go, and an
unfinished turn that stays costs extra.  The audit of a conversation is the
letters of its cheapest edits in order (K, R, D, I), the smallest in ASCII
order if several cost the same.

Every turn is one symbol for its role and its fault.  The state of a repair is
who spoke last, so a turn is a 4 x 4 matrix of costs, and a run of equal turns
is a power of that matrix in min-plus algebra.  Powers of two are cached.
Costs are carried backwards over the runs; then the edits are unrolled
forwards by halving each power again.

A task that repairs a conversation holds one letter for each of its turns, as
the audit does.  Texts are not gathered: they are fetched by turn at the end.

Defined results: turns are taken in order of ``turn``, nulls first, and equal
ones in order of a digest of role and text.  A null role or text counts as
empty.  Rows without a conv_id are left out.  A repeated row is a repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.llm.ordered import numbered, short_digest
from haulspec.sources.sinks import write_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Initials of the roles that a repair tells apart; any other role is the fourth.
ROLES = "sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Who may follow whom.
LEGAL = {(0, 1), (1, 2), (2, 1)}
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

#: States: nothing yet, after the system, after the user, after the assistant.
STATES = range(4)
#: The role that must speak next in each state, and the state it leads to.
EXPECTED, NEXT = (1, 1, 2, 1), (2, 2, 3, 2)
FAR = 1 << 40
#: Symbols whose runs are joined into one string at a time.
PART = 1 << 16


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of every edit that uses up a turn, in ASCII order."""
    fault, role = divmod(symbol, 4)
    yield "D", DELETE, state
    if fault < DUPLICATE:
        if role == EXPECTED[state]:
            yield "K", fault * UNFINISHED, NEXT[state]
        elif state == 0 and role == 0:
            yield "K", fault * UNFINISHED, 1
        yield "R", RENAME + fault * UNFINISHED, NEXT[state]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), FAR)


def _apply(a: np.ndarray, costs: np.ndarray) -> np.ndarray:
    return np.minimum((a + costs).min(axis=1), FAR)


def _insertions() -> np.ndarray:
    """Cost of going from one state to another by inserted turns alone."""
    found = np.full((4, 4), FAR)
    for state in STATES:
        at, cost = state, 0
        while found[state, at] == FAR:
            found[state, at] = cost
            at, cost = NEXT[at], cost + INSERT
    return found


INSERTIONS = _insertions()
#: Cost of ending in each state: a conversation is empty or ends with the assistant.
ENDING = _apply(INSERTIONS, np.array([0, FAR, FAR, 0]))


@cache
def _power(symbol: int, doublings: int) -> np.ndarray:
    """Transition of ``2 ** doublings`` equal turns, each after any insertions."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return _product(half, half)
    step = np.full((4, 4), FAR)
    for state in STATES:
        for _, cost, after in _edits(symbol, state):
            step[state, after] = min(step[state, after], cost)
    return _product(INSERTIONS, step)


def _unroll(symbol: int, doublings: int, rest: np.ndarray, state: int, audit: bytearray) -> int:
    """Append the edits of ``2 ** doublings`` turns, given the costs after them; returns the state reached."""
    if doublings:
        state = _unroll(symbol, doublings - 1, _apply(_power(symbol, doublings - 1), rest), state, audit)
        return _unroll(symbol, doublings - 1, rest, state, audit)
    costs = _apply(_power(symbol, 0), rest)
    while True:
        options = [(letter, after) for letter, cost, after in _edits(symbol, state) if cost + rest[after] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            options.append(("I", NEXT[state]))
        letter, state = min(options)
        audit += letter.encode()
        if letter != "I":
            return state


@lru_cache(maxsize=4096)
def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and audit of a conversation written as one hexadecimal digit for each turn."""
    steps, rest = [], ENDING
    for symbol, run in reversed([(int(digit, 16), sum(1 for _ in run)) for digit, run in groupby(symbols)]):
        for doublings in range(run.bit_length()):
            if run >> doublings & 1:
                steps.append((symbol, doublings, rest))
                rest = _apply(_power(symbol, doublings), rest)
    audit, state = bytearray(), 0
    for step in reversed(steps):
        state = _unroll(*step, state, audit)
    while ENDING[state]:
        audit += b"I"
        state = NEXT[state]
    return int(rest[0]), audit.decode()


def _audit(symbols: str) -> tuple:
    counts = [sum(symbols.count(f"{4 * fault + role:x}") for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = [int(digit, 16) % 4 for digit in symbols]
    illegal = sum(pair not in LEGAL for pair in zip(roles, roles[1:]))
    return (*counts, illegal, *cheapest_edits(symbols))


def _audits(symbols: Column) -> Column:
    """Faults, cost and audit of conversations written as symbols."""

    @F.pandas_udf("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    def of(texts: pd.Series) -> pd.DataFrame:
        columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pd.DataFrame([_audit(text) for text in texts], columns=columns)

    return of(symbols)


def _joined(order: str, text: str) -> Column:
    """The texts of a group in order, as one string."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")


@dataclass(frozen=True)
class Repair:
    #: One row per conversation: conv_id, faults by kind, illegal neighbours, cost, audit.
    audits: DataFrame
    #: The repaired turns: conv_id, step (from 0), role, text.
    turns: DataFrame


def _content(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    size = F.octet_length("role").cast("string")
    return rows.withColumn("digest", short_digest(size, F.lit(":"), "role", "text"))


def _symbols(content: DataFrame, run_dir: str) -> DataFrame:
    """``(conv_id, turn, digest, symbol, place)`` of every turn."""
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(3))
    role = F.when(F.col("role") == "", 3).otherwise(role)
    distinct = write_table(
        content.select("conv_id", "turn", "digest", role.alias("speaker"), fault.alias("fault"))
        .groupBy("conv_id", "turn", "digest", "speaker", "fault").agg(F.count(F.lit(1)).alias("copies")),
        f"{run_dir}/distinct",
    )
    first = distinct.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = distinct.join(first.where("n > 1").drop("n"), ["conv_id", "digest"], "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    seen = (F.col("copy") > 1) | (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")))
    found = F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    rows = again.select("conv_id", "turn", "digest", "copy", F.lower(F.hex(4 * found + F.col("speaker"))).alias("symbol"))
    return numbered(rows, "conv_id", ["turn", "digest", "copy"], f"{run_dir}/turns")


def _steps(audits: DataFrame) -> DataFrame:
    """``(conv_id, step, place, role)`` of every repaired turn; no place if inserted, no role if kept."""

    def unroll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv_id, symbols, audit in zip(batch["conv_id"], batch["symbols"], batch["audit"]):
                edits = np.frombuffer(audit.encode(), np.uint8)
                place = np.cumsum(edits != ord("I")) - 1
                stays = np.flatnonzero(edits != ord("D"))
                if len(stays):
                    opened = edits[stays[0]] == ord("K") and int(symbols[place[stays[0]]], 16) % 4 == 0
                    step = np.arange(len(stays))
                    found.append((np.full(len(stays), conv_id), step, np.where(edits[stays] == ord("I"), -1, place[stays]),
                                  np.where(edits[stays] == ord("K"), 0, 1 + (step - opened) % 2)))
            if found:
                yield pd.DataFrame(dict(zip(("conv_id", "step", "place", "new"), map(np.concatenate, zip(*found)))))

    steps = audits.select("conv_id", "symbols", "audit").mapInPandas(unroll, "conv_id bigint, step bigint, place bigint, new int")
    return steps.withColumn("role", F.when(F.col("new") == 1, "user").when(F.col("new") == 2, "assistant"))


def repair(turns: DataFrame, run_dir: str) -> Repair:
    """Audit and repair every conversation of ``turns`` (conv_id, turn, role, text)."""
    content = _content(turns)
    placed = write_table(_symbols(content, run_dir), f"{run_dir}/placed")
    parts = placed.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part")).agg(_joined("place", "symbol").alias("symbols"))
    written = parts.groupBy("conv_id").agg(_joined("part", "symbols").alias("symbols"))
    audits = write_table(
        written.withColumn("found", _audits(F.col("symbols"))).select("conv_id", "symbols", "found.*"), f"{run_dir}/audits"
    )
    steps = _steps(audits)
    inserted = steps.where("place < 0").select("conv_id", "step", "role", F.lit("").alias("text"))
    # A turn that stays is the only one of its kind, so each fetches one text.
    texts = content.dropDuplicates(["conv_id", "turn", "digest"]).withColumnRenamed("role", "given")
    kept = steps.where("place >= 0").join(placed.drop("symbol", "size", "copy"), ["conv_id", "place"]).alias("s").join(
        texts.alias("t"), (F.col("s.conv_id") == F.col("t.conv_id")) & (F.col("s.digest") == F.col("t.digest"))
        & F.col("s.turn").eqNullSafe(F.col("t.turn")),
    ).select("s.conv_id", "s.step", F.coalesce("s.role", "t.given").alias("role"), "t.text")
    return Repair(audits.drop("symbols"), kept.unionByName(inserted))
