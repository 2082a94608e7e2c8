import random

import numpy as np
import xxhash

from haulspec.llm.components import connected_components
from haulspec.llm.simhash import fingerprint, keep_representatives, link_fingerprints, near_duplicates
from haulspec.sources.sinks import new_run_dir


def components_by_search(nodes, linked):
    """Smallest reachable node for every node, by plain search."""
    found = {}
    for start in sorted(nodes):
        if start not in found:
            queue = [start]
            while queue:
                node = queue.pop()
                if node not in found:
                    found[node] = start
                    queue += [m for m in nodes if m not in found and linked(node, m)]
    return found


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (300, 200), (200, 100), (7, 7), (500, 500)]
    df = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in connected_components(df, new_run_dir(spark, "t")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 200: 100, 300: 100}
    assert connected_components(df.limit(0), new_run_dir(spark, "t")).count() == 0


def test_fingerprint_by_definition():
    text = "A b  c\td A B c é\x85x " * 3
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) == expected
    assert fingerprint(b"Two words", 3) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


def test_index_loses_no_link(spark):
    random.seed(5)
    prints = {0}
    for _ in range(60):
        base = random.getrandbits(64)
        prints.add(base)
        for _ in range(5):  # chains of fingerprints 1 to 5 bits apart
            base ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 5)))
            prints.add(base)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    edges = link_fingerprints(df)
    found = {r.node: r.component for r in connected_components(edges, new_run_dir(spark, "t")).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    expected = components_by_search(signed, near)
    assert {p: found.get(p, p) for p in signed} == expected


def test_documents(spark):
    # Texts made up for the test: exact copies, near copies, null, empty and wordless ones.
    random.seed(1)
    words = [f"w{random.randrange(900)}" for _ in range(3000)]
    near = words[:]
    near[1500] = "changed"
    rows = [(9, " ".join(words)), (4, "  ".join(words).upper()), (6, " ".join(near)), (5, None), (3, ""),
            (8, " \t"), (2, "short text"), (2, "short text"), (1, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS fingerprint", "2 AS component"
    )
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs, new_run_dir(spark, "t")).collect())
    assert found == [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (5, 3), (6, 4), (8, 3), (9, 4)]
    kept = keep_representatives(docs, new_run_dir(spark, "t"))
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect()}) == [1, 2, 3, 4]
    assert near_duplicates(docs.limit(0), new_run_dir(spark, "t")).count() == 0
