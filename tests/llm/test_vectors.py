import numpy as np
import pytest

from haulspec.llm import quantised
from haulspec.llm.forest import nearest
from haulspec.llm.quantised import near_duplicates
from haulspec.sources.sinks import new_run_dir

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] + [1.0] * 15),
       (9005, [float("inf")] + [1.0] * 15), (9006, [])]


@pytest.fixture(scope="module")
def points():
    """Random directions, and groups of near copies around some of them."""
    random = np.random.default_rng(1)
    base = random.standard_normal((900, 16))
    copies = [base[i % 30] + random.standard_normal(16) * 0.12 for i in range(400)]
    return np.concatenate([base, copies, base[:5], np.repeat(base[7:8], 50, axis=0)]).astype(np.float32)


def test_nearest_neighbours(spark, points):
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows + ODD, SCHEMA).selectExpr("*", "'x' AS score", "1 AS rank")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 10 = 0 OR vec_id > 9000")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    exact = points.astype(float)
    hits = 0
    assert set(found) == set(range(0, len(points), 10))
    for q, answers in found.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != q][:10]
        answers.sort()
        assert [a[0] for a in answers] == list(range(1, 11))
        assert [a[1:] for a in answers] == sorted(a[1:] for a in answers)
        assert all(s == pytest.approx(distance[i], abs=1e-12) for _, s, i in answers)
        hits += len({i for _, _, i in answers} & set(order))
    assert hits / (10 * len(found)) >= 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], SCHEMA)
    found = nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, round(r.score, 6)) for r in found] == [(1, 2, 0.0), (2, 1, 1.414214)]
    none = spark.createDataFrame(ODD, SCHEMA)
    assert nearest(none, none).count() == 0
    alone = near_duplicates(none, new_run_dir(spark, "t")).collect()
    assert sorted(map(tuple, alone)) == [(i, 0, i) for i, _ in ODD]


def test_near_duplicates(spark, points):
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows + ODD, SCHEMA).selectExpr("*", "'x' AS codes", "1 AS links")
    found = {r.vec_id: r for r in near_duplicates(vectors, new_run_dir(spark, "t")).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in ODD)
    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    for i, j in np.argwhere(linked[:5]):  # a link found in one direction joins the groups
        if linked[i].sum() == found[i].n_links:
            assert found[i].component_id == found[j].component_id <= min(i, j)


@pytest.mark.parametrize("common", [0.0, 0.5])
def test_pairs_just_above_the_threshold(spark, common, monkeypatch):
    """Isolated pairs at a cosine of 0.905; ``common`` is the share of the squared length that all vectors have in common."""
    monkeypatch.setattr(quantised, "SLICE_ROWS", 40)  # so that some buckets are cut
    random = np.random.default_rng(5)
    own = random.standard_normal((800, 64))
    own[:, 0] = 0
    own *= np.sqrt(1 - common) / np.linalg.norm(own, axis=1, keepdims=True)
    own[:, 0] = np.sqrt(common)
    aside = random.standard_normal(own.shape)
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([own, 0.905 * own + np.sqrt(1 - 0.905**2) * aside])
    linked = vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2) >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() == 1600
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicates(table, new_run_dir(spark, "t")).collect()
    joined = {r.vec_id for r in found if r.vec_id >= 800 and r.component_id == r.vec_id - 800}
    assert len(joined) >= 0.9 * 800
    assert {r.vec_id for r in found if r.n_links == 1} == joined | {i - 800 for i in joined}
    assert all(r.n_links <= 1 for r in found)


def test_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (2, [1.0, 0.01])]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), new_run_dir(spark, "t")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (1, 0, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1)]
