import itertools
import tempfile

import numpy as np
import pytest

from haulspec.operators import mds
from haulspec.plans import embedding
from haulspec.sources.sinks import write_table


def _cdf_table(spark, cdf):
    rows = [(f"t{i:03d}", [float(x) for x in c]) for i, c in enumerate(cdf)]
    return spark.createDataFrame(rows, "vin string, cdf array<double>")


def _random_cdfs(n, bins, seed):
    return np.cumsum(np.random.RandomState(seed).dirichlet(np.ones(bins), size=n), axis=1)


@pytest.mark.parametrize(("landmarks", "block_rows"), [(12, 10), (400, 2000)])
def test_totals_and_stress_match_all_pairs(spark, landmarks, block_rows):
    cdf = _random_cdfs(45, 5, 3)
    cdf[8] = cdf[2]
    emb = mds.embed(_cdf_table(spark, cdf), 2.0, tempfile.mkdtemp(prefix="mds-"),
                    n_landmarks=landmarks, block_rows=block_rows)
    x = np.array([r[1:] for r in emb.coords.orderBy("vin").collect()])
    d, e = np.array([(2.0 * np.abs(cdf[i] - cdf[j]).sum(), np.linalg.norm(x[i] - x[j]))
                     for i, j in itertools.combinations(range(45), 2)]).T
    assert (emb.trucks, emb.pairs) == (45, 990)
    expected = {"sum_d": d.sum(), "sum_e": e.sum(), "sum_dd": d @ d, "sum_ee": e @ e, "sum_de": d @ e,
                "sum_residual": ((e - d) ** 2).sum(), "min_w1": d.min(), "max_w1": d.max()}
    assert {k: emb.totals[k] for k in expected} == pytest.approx(expected)
    quality = embedding.embedding_quality(spark, "weight", emb).first()
    slope, intercept = np.polyfit(d, e, 1)
    assert quality["stress_norm"] == pytest.approx(np.sqrt(((e - d) ** 2).sum() / (d @ d)))
    assert (quality["slope"], quality["intercept"]) == pytest.approx((slope, intercept))
    assert quality["r2"] == pytest.approx(np.corrcoef(d, e)[0, 1] ** 2)
    full = np.corrcoef(np.r_[d, d, np.zeros(45)], np.r_[e, e, np.zeros(45)])[0, 1]
    assert quality["corr_full"] == pytest.approx(full)


def test_refinement_lowers_the_stress_of_few_landmarks(spark):
    table = _cdf_table(spark, _random_cdfs(60, 8, 5))
    start, refined = (mds.embed(table, 1.0, tempfile.mkdtemp(prefix="mds-"), n_landmarks=6, max_iter=m, eps=1e-3)
                      for m in (0, 25))
    assert start.iterations == 0
    assert refined.stress_norm < 0.9 * start.stress_norm


def test_all_cores_share_the_trucks_of_one_file(spark):
    run = tempfile.mkdtemp(prefix="mds-")
    table = write_table(_cdf_table(spark, _random_cdfs(60, 8, 5)).coalesce(1), f"{run}/cdf")
    points = mds.embed(table, 1.0, f"{run}/mds").points
    assert len(points.inputFiles()) == points.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_smacof_dense_never_raises_stress():
    rng = np.random.RandomState(1)
    d = np.abs(rng.normal(size=(15, 15)))
    d = d + d.T
    np.fill_diagonal(d, 0.0)
    iu = np.triu_indices(15, 1)
    x = rng.normal(size=(15, 3))
    last = None
    for _ in range(20):
        x = mds.smacof_dense(d, x, 1, 0.0)
        e = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
        s = ((e[iu] - d[iu]) ** 2).sum()
        assert last is None or s <= last + 1e-9
        last = s


def test_few_landmarks_and_partners_keep_the_distances(spark, sf1):
    """The stress over all pairs stays low when a step sees only a quarter of the fleet."""
    options = {"n_landmarks": 40, "n_partners": 150}
    for spectrum in ("weight", "gradient"):
        found = embedding.embedding_job(spark, sf1, spectrum, **options).embedding
        assert found.trucks > 500
        assert found.stress_norm <= 0.05
        assert found.stress_estimate == pytest.approx(found.stress_norm, rel=0.05)


@pytest.mark.parametrize("trucks", [0, 1, 2])
def test_few_trucks(spark, trucks):
    table = _cdf_table(spark, [[0.0, 1.0, 1.0], [0.0, 0.0, 1.0]][:trucks])
    emb = mds.embed(table, 5.0, tempfile.mkdtemp(prefix="mds-"))
    x = [np.array(r[1:]) for r in emb.coords.collect()]
    assert len(x) == trucks and all(np.isfinite(p).all() for p in x)
    assert emb.pairs == trucks // 2
    assert embedding.embedding_quality(spark, "weight", emb).first()["pairs"] == trucks // 2
    if trucks == 2:
        assert np.linalg.norm(x[0] - x[1]) == pytest.approx(5.0, rel=1e-6)


@pytest.mark.parametrize("spectrum", ["weight", "gradient"])
def test_fleet_embedding_keeps_the_distances(spark, sf01, spectrum):
    run = embedding.embedding_job(spark, sf01, spectrum)
    assert run.embedding.stress_norm <= 0.05
    assert run.table.count() == run.table.select("vin", "sales_group").distinct().count()
