import pytest

from haulspec.llm.mixing import expand, mix
from haulspec.sources.sinks import new_run_dir

SCHEMA = "doc_id long, text string, source string"


def targets_by_resharing(sizes, weights, share):
    """Share by weight and share again what is above twice a source, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, free = {}, set(order)
    while True:
        left = share * sum(sizes.values()) - sum(capped.values())
        found = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 2 * sizes[s] for s in free if found[s] > 2 * sizes[s]}
        if not over:
            return {**found, **capped}
        capped |= over
        free -= set(over)


def test_targets_and_taken_words(spark):
    counts = {"b": 900, "a": 60, "ä": 200, None: 120, "c": 5}
    rows, sizes, i = [], {}, 0
    for source, n in counts.items():
        for k in range(n):
            words = 1 + (k * 37) % 90 if k else 3000
            rows.append((i, "word " * words, source))
            sizes[source] = sizes.get(source, 0) + words
            i += 1
    rows += [(i, None, "a"), (i + 1, "", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS size", "'y' AS copies")
    found = mix(docs, new_run_dir(spark, "t"), [5, 2, 1]).collect()
    assert len(found) == len(rows) == len({r.doc_id for r in found})
    expected = targets_by_resharing(sizes, [5, 2, 1], 1.5)
    source_of = {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(counts, 0)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    for source in counts:
        assert taken[source] == pytest.approx(expected[source], rel=0.01, abs=50)
    again = mix(docs.repartition(7), new_run_dir(spark, "t"), [5, 2, 1]).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


@pytest.mark.parametrize("share", [0.9, 1.1])
def test_a_very_long_text_moves_its_whole_source_a_little(spark, share):
    docs = spark.range(4001).selectExpr(
        "id AS doc_id", "repeat('word ', if(id = 0, 1000000, 300 + cast(id % 200 AS int))) AS text", "'a' AS source")
    found = mix(docs, new_run_dir(spark, "t"), [1], share).collect()
    assert len(found) == 4001
    assert sum(r.taken for r in found) == pytest.approx(found[0].target, rel=0.001)
    others = sum(r.size for r in found if r.doc_id)
    assert {r.copies for r in found if r.doc_id} == ({0, 1} if share < 1 else {1, 2})
    assert sum(r.taken for r in found if r.doc_id) / others == pytest.approx(share + (share - 1) * 1e6 / others, abs=0.01)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], SCHEMA)
    found = mix(docs, new_run_dir(spark, "t"), [5, 2, 1]).collect()
    assert sorted((r.doc_id, r.size, r.taken, r.target) for r in found) == [(1, 0, 0, 0.0), (2, 0, 0, 0.0)]
    assert mix(docs.limit(0), new_run_dir(spark, "t"), [1]).count() == 0


def test_expand_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", None), (3, None, "s"), (None, "d", "s")], SCHEMA)
    copies = spark.createDataFrame([(1, 2), (2, 0), (3, 1), (None, 2)], "doc_id long, copies int")
    found = expand(docs, copies)
    assert found.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 0, 1, 1, 3]
