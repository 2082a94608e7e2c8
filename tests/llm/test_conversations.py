"""Turn repair and the prefix trie against plain searches; all chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulspec.llm.ordered import joined_sha256, numbered
from haulspec.llm.prefix_trie import prefix_trie
from haulspec.llm.turn_repair import cheapest_edits, repair
from haulspec.sources.sinks import new_run_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(symbols):
    """``(cost, audit)`` of every way to repair a few turns."""
    expected, after = "uuau", (2, 2, 3, 2)  # by state: nothing yet, after system, user, assistant

    def go(at, state, cost, audit, inserted):
        if at == len(symbols) and state in (0, 3):
            yield cost, audit
        if inserted < 3:
            yield from go(at, after[state], cost + 2, audit + "I", inserted + 1)
        if at < len(symbols):
            fault, role = divmod(int(symbols[at], 16), 4)
            yield from go(at + 1, state, cost + 3, audit + "D", 0)
            if fault < 2:
                if "sua-"[role] == expected[state]:
                    yield from go(at + 1, after[state], cost + fault, audit + "K", 0)
                if state == 0 and role == 0:
                    yield from go(at + 1, 1, cost + fault, audit + "K", 0)
                yield from go(at + 1, after[state], cost + 2 + fault, audit + "R", 0)

    return go(0, 0, 0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    chance = random.Random(3)
    for kinds in (3, 8, 16):
        for length in range(5):
            for _ in range(12):
                symbols = "".join(f"{chance.randrange(kinds):x}" for _ in range(length))
                assert cheapest_edits(symbols) == min(every_repair(symbols))


def test_long_runs():
    assert cheapest_edits("12" * 3000) == (0, "K" * 6000)
    cost, audit = cheapest_edits("1" * 5001)  # one user turn after the other
    assert cost == 2 * 2500 + 2 and len(audit) - audit.count("I") == 5001


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, None, "system", "Be brief."), (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 2, "assistant", "It stops"),
        (3, 0, "user", " \t"), (3, 1, None, None),
        (4, 0, "assistant", "Yes."), (4, 3, "tool", "No."),
        (5, 0, "user", "Again."), (5, 1, "assistant", "Fine."), (5, 2, "user", "Again."),
        (None, 0, "user", "Nobody said this."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS symbol", "1 AS place")
    found = repair(turns, new_run_dir(spark, "t"))
    audits = {r.conv_id: tuple(r)[1:] for r in found.audits.collect()}
    assert audits == {  # blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, "KK"),
        2: (0, 1, 1, 1, 4, "KKDK"),
        3: (2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 1, 4, "RR"),
        5: (0, 1, 0, 0, 3, "KKD"),
    }
    repaired = defaultdict(list)
    for r in found.turns.orderBy("conv_id", "step").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired[2] == [("system", "Be brief."), ("user", "One?"), ("assistant", "It stops")]
    assert repaired[4] == [("user", "Yes."), ("assistant", "No.")]
    assert 3 not in repaired
    empty = repair(turns.limit(0), new_run_dir(spark, "t"))
    assert empty.audits.count() == empty.turns.count() == 0


def test_numbering_and_joined_digests_across_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 3 * F.col("id") % 7 % 2).alias("key"), (-F.col("id")).alias("n"))
    placed = numbered(rows, "key", ["n"], f"{new_run_dir(spark, 't')}/rows").collect()
    by_key = defaultdict(list)
    for r in placed:
        by_key[r.key].append(r)
    for members in by_key.values():
        members.sort(key=lambda r: r.n)
        assert [r.place for r in members] == list(range(len(members)))
        assert {r.size for r in members} == {len(members)}
    digests = {r.key: r.sha256 for r in joined_sha256(rows, "key", ["n"], F.col("n").cast("string"), ",").collect()}
    assert digests == {
        key: hashlib.sha256(",".join(str(r.n) for r in members).encode()).hexdigest() for key, members in by_key.items()
    }


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    nodes = {}
    for start in sorted(members, key=len, reverse=True):
        below = [t for t in members if len(t) == len(start) + 1 and t[:-1] == start]
        saved = (len(members[start]) - 1) * (len(start[-1][1]) if start else 0)
        name = (min(members[start]), len(start))
        nodes[name] = (
            min(members[start[:-1]]) if start else None, len(members[start]), len(below),
            sum(nodes[min(members[t]), len(t)][3] for t in below) or 1,
            saved + sum(nodes[min(members[t]), len(t)][4] for t in below),
        )
    return nodes


@pytest.mark.parametrize("longest", [1, 4, 21])
def test_trie_equals_plain_search(spark, longest):
    chance = random.Random(longest)
    conversations = {}
    for conv_id in range(60):
        source = conversations.get(chance.randrange(60), ())
        start = source[: chance.randrange(longest + 1)]
        rest = [(chance.choice(["user", "assistant"]), chance.choice(["", "a", "bé", "𝄞cd"])) for _ in range(longest - len(start))]
        conversations[conv_id] = start + tuple(rest[: chance.randrange(longest + 1)])
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "x")], SCHEMA).selectExpr("*", "'x' AS node", "0 AS depth")
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    trie = prefix_trie(turns, everyone, new_run_dir(spark, "t"))
    found = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
        for r in trie.nodes.collect()
    }
    assert found == plain_trie(conversations)
    ends = {r.conv_id: r.depth for r in trie.ends.join(trie.nodes.select("node", "depth"), "node").collect()}
    assert ends == {c: len(turns) for c, turns in conversations.items()}


def test_trie_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(4,), (7,)], "conv_id long")
    root = prefix_trie(nothing, two, new_run_dir(spark, "t")).nodes.drop("node").collect()
    assert [tuple(r) for r in root] == [(4, 0, None, 2, 0, 1, 0)]
    assert prefix_trie(nothing, two.limit(0), new_run_dir(spark, "t")).nodes.count() == 0
