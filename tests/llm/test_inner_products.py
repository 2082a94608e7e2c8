import numpy as np
import pytest

from haulspec.llm import inner_products
from haulspec.llm.inner_products import largest_products
from haulspec.sources.sinks import new_run_dir

SCHEMA = "vec_id long, embedding array<long>"


def answers(ids, vectors, asked, k):
    found = set()
    for query in asked:
        scores = vectors.astype(object) @ vectors[list(ids).index(query)].astype(object)
        order = sorted((-score, i) for i, score in zip(ids, scores) if i != query)[:k]
        found |= {(int(query), rank, int(i), int(-score)) for rank, (score, i) in enumerate(order, 1)}
    return found


@pytest.mark.parametrize("scale", [1, 10_000_000])
def test_equals_all_products(spark, monkeypatch, scale):
    """Unequal lengths, equal vectors and ties, over several blocks; large scores exceed what a double holds."""
    for name, rows in {"HEAD_ROWS": 16, "LEAST_ROWS": 100, "MOST_ROWS": 300, "ROWS_AT_ONCE": 32}.items():
        monkeypatch.setattr(inner_products, name, rows)
    random = np.random.default_rng(2)
    vectors = random.integers(-9, 10, (1200, 12)) * random.integers(1, 6, (1200, 1)) * scale + (scale > 1)
    vectors[100:400] = vectors[100]
    vectors[7] = 0
    ids = random.permutation(len(vectors))
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score", "1 AS length")
    found = largest_products(table, table.where("vec_id % 20 = 0"), new_run_dir(spark, "t"))
    assert set(map(tuple, found.collect())) == answers(ids, vectors, sorted(ids[ids % 20 == 0]), 5)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3, -1]), (2, [0, 0]), (2, [0, 0]), (3, None), (4, [1, None]), (5, []), (6, [1]),
            (7, [1 << 40, 0]), (None, [1, 1])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = largest_products(table, table, new_run_dir(spark, "t")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, 1, 1), (0, 2, 2, 0), (0, 3, 2, 0), (1, 1, 0, 1), (1, 2, 2, 0), (1, 3, 2, 0), (2, 1, 0, 0), (2, 2, 1, 0),
    ]
    assert largest_products(table.limit(0), table, new_run_dir(spark, "t")).count() == 0
