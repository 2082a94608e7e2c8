import itertools
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulspec.functions.intervals import (
    format_interval,
    interval_centre,
    interval_hi,
    interval_lo,
    interval_lo_int,
)
from haulspec.operators import distance as dist
from haulspec.operators import spectra as sp
from haulspec.plans import spectra
from haulspec.sources.sinks import new_run_dir
from haulspec.sources.tables import SchemaMismatch, check_schema

SPEC = "vin string, sales_group int, x1_interval string, count double"


def test_interval_parsing(spark):
    labels = ["[12000,13000)", "[-3,-2)", "[0.5,1.5)", "bad", "", "n/a", "[nan,nan)",
              "12000-13000", "[12000, 13000)", "(1,2]", " [ 4 , 5 ) ", None]
    df = spark.createDataFrame([(s,) for s in labels], "x string")
    x = F.col("x")
    rows = df.select("x", interval_lo(x).alias("lo"), interval_hi(x).alias("hi"),
                     interval_centre(x).alias("c"), interval_lo_int(x).alias("li")).collect()
    got = {r["x"]: (r["lo"], r["hi"], r["c"], r["li"]) for r in rows}
    assert got["[12000,13000)"] == (12000.0, 13000.0, 12500.0, 12000)
    assert got["[-3,-2)"] == (-3.0, -2.0, -2.5, None)
    assert got["[0.5,1.5)"] == (0.5, 1.5, 1.0, None)
    for bad in ["bad", "", "n/a", "[nan,nan)", "12000-13000", None]:
        assert got[bad] == (None, None, None, None)
    assert got["[12000, 13000)"] == (12000.0, 13000.0, 12500.0, 12000)
    assert got["(1,2]"][2] == 1.5
    assert got[" [ 4 , 5 ) "][:3] == (4.0, 5.0, 4.5) and got[" [ 4 , 5 ) "][3] is None


def test_format_interval(spark):
    df = spark.createDataFrame([(12000.0, 13000.0), (-3.0, -2.0), (0.5, 1.5)], "a double, b double")
    got = [r[0] for r in df.select(format_interval(F.col("a"), F.col("b"))).collect()]
    assert got == ["[12000,13000)", "[-3,-2)", "[0.5,1.5)"]


def test_schema_check_rejects_mismatch(spark):
    good = spark.createDataFrame([("v", 1, "[0,1)", 1.0)], SPEC)
    assert check_schema(good, "weight_spectra").columns == ["vin", "sales_group", "x1_interval", "count"]
    bad = spark.createDataFrame([("v", "1", "[0,1)", 1.0)], "vin string, sales_group string, x1_interval string, count double")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, "weight_spectra")
    with pytest.raises(SchemaMismatch):
        check_schema(good.drop("count"), "weight_spectra")


def test_probability_vectors_rules(spark):
    rows = [
        ("a", 1, "[12000,13000)", 10.0),
        ("a", 1, "[12000,13000)", 10.0),      # exact copy: counts once
        ("a", 2, "[13000,14000)", 30.0),      # second sales group: pooled
        ("a", 1, "[11000,12000)", 99.0),      # off the grid: discarded
        ("a", 1, "n/a", 5.0),                 # unparseable: dropped
        ("a", 1, "[14000,15000)", None),      # null count: 0
        ("b", 3, "[49000,50000)", 0.0),       # all-zero truck: dropped
        ("c", 3, "[49000, 50000)", 4.0),
    ]
    spectra = spark.createDataFrame(rows, SPEC)
    vec = {r["vin"]: r for r in sp.probability_vectors(sp.parsed_rows(spectra), sp.WEIGHT_GRID).collect()}
    assert set(vec) == {"a", "c"}
    assert vec["a"]["total_km"] == 40.0
    assert vec["a"]["probs"][:3] == [0.25, 0.75, 0.0]
    assert len(vec["a"]["probs"]) == 38 and abs(sum(vec["a"]["probs"]) - 1) < 1e-12
    assert vec["c"]["probs"][37] == 1.0


def test_gradient_grid_drops_downhill(spark):
    rows = [("a", 1, "[-3,-2)", 50.0), ("a", 1, "[0,1)", 1.0), ("a", 1, "[9,10)", 3.0),
            ("a", 1, "[10,11)", 7.0)]
    vec = sp.probability_vectors(
        sp.parsed_rows(spark.createDataFrame(rows, SPEC)), sp.GRADIENT_GRID).first()
    assert vec["total_km"] == 4.0
    assert vec["probs"][0] == 0.25 and vec["probs"][9] == 0.75


def _random_cdfs(n, k, seed):
    rng = np.random.RandomState(seed)
    p = rng.dirichlet(np.ones(k) * 0.7, size=n)
    p[3] = p[1]  # two equal distributions: distance 0
    return p, np.cumsum(p, axis=1)


@pytest.mark.parametrize("blocks", [1, 2, 5])
def test_wasserstein_pairs_match_brute_force(spark, blocks):
    n, k = 23, 10
    p, cdf = _random_cdfs(n, k, 7)
    vins = [f"v{i:03d}" for i in range(n)]
    df = spark.createDataFrame([(v, [float(x) for x in c]) for v, c in zip(vins, cdf)],
                               "vin string, cdf array<double>")
    got = {(r["vin_a"], r["vin_b"]): r["w1"]
           for r in dist.wasserstein_pairs(df, k, 2.0, blocks).collect()}
    assert len(got) == n * (n - 1) // 2
    for i, j in itertools.combinations(range(n), 2):
        expected = np.abs(cdf[i] - cdf[j]).sum() * 2.0
        assert got[(vins[i], vins[j])] == pytest.approx(expected, rel=1e-12, abs=1e-12)
    assert got[(vins[1], vins[3])] == 0.0
    for i, j, m in itertools.combinations(range(n), 3):
        a, b, c = vins[i], vins[j], vins[m]
        assert got[(a, c)] <= got[(a, b)] + got[(b, c)] + 1e-12


def test_pairs_of_one_truck_follow_one_another(spark):
    """Stored names then take hardly any room beside the distances."""
    _, cdf = _random_cdfs(60, 4, 5)
    df = spark.createDataFrame([(f"v{i:03d}", [float(x) for x in c]) for i, c in enumerate(cdf)],
                               "vin string, cdf array<double>")
    firsts = [r["vin_a"] for r in dist.wasserstein_pairs(df, 4, 1.0, 3).collect()]
    assert len(firsts) == 60 * 59 // 2
    assert len(list(itertools.groupby(firsts))) <= 60 * 3


def test_labels_are_parsed_once(spark, sf001):
    vectors = spectra.probability_vectors(spark, sf001, "weight")
    plan = vectors._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2  # for the lower and the upper bound


def test_stored_pairs_are_packed_closely(spark, sf001):
    """Snappy, the usual codec, finds nothing to save in the distances."""
    for pairs in (spectra.weight_wasserstein_pairs(spark, sf001), spectra.gradient_wasserstein_pairs(spark, sf001)):
        assert all(f.endswith(".zstd.parquet") for f in pairs.inputFiles())


def test_pair_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame([("a", [0.5, 1.0]), ("b", [1.0, 1.0])], "vin string, cdf array<double>")
    plan = dist.wasserstein_pairs(df, 2, 1.0, 3)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("blocks", [1, 2, 5])
def test_nearest_neighbours_brute_force(spark, blocks):
    n, k = 12, 6
    _, cdf = _random_cdfs(n, k, 3)
    cdf[7] = cdf[9] = cdf[3]  # equally far from all others
    vins = [f"t{i:02d}" for i in range(n)]
    df = spark.createDataFrame([(v, [float(x) for x in c]) for v, c in zip(vins, cdf)],
                               "vin string, cdf array<double>")
    got = {(r["vin"], r["rank"]): (r["neighbour"], r["w1"])
           for r in dist.nearest_neighbours(df, 1.0, blocks, 5, new_run_dir(spark, "t")).collect()}
    assert len(got) == n * 5
    for i in range(n):
        d = sorted((sum(abs(x - y) for x, y in zip(cdf[i], cdf[j])), vins[j]) for j in range(n) if j != i)
        for rank, (w, v) in enumerate(d[:5], start=1):
            assert got[(vins[i], rank)][0] == v
            assert got[(vins[i], rank)][1] == pytest.approx(w, rel=1e-12, abs=1e-15)


def test_cdf_long(spark):
    df = spark.createDataFrame([("a", [0.25, 0.75] + [0.0] * 8, 4.0)],
                               "vin string, probs array<double>, total_km double")
    rows = sp.cdf_long(df, sp.GRADIENT_GRID).orderBy("bin_center").collect()
    assert [r["cdf"] for r in rows][:3] == [0.25, 1.0, 1.0]
    assert [r["width"] for r in rows][-2:] == [1.0, 1.0]
    assert rows[-1]["cdf"] == 1.0


def test_distances_take_little_room_beside_the_result():
    """Whole matrices in between would not fit a core's cache, which makes them slow."""
    _, cdf = _random_cdfs(600, 38, 5)
    tracemalloc.start()
    found = dist.cdf_distances(cdf, cdf[:500], 2.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * found.nbytes
    assert found == pytest.approx(2.0 * np.abs(cdf[:, None] - cdf[None, :500]).sum(2))
