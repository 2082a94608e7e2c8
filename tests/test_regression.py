import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulspec.functions.quantiles import approx_quantiles, class_of, exact_quantiles
from haulspec.operators import regression as rg
from haulspec.plans.cf import bin_counts, gaussian_smooth, hist_group, hist_relative

FEATS = ["f1", "f2", "f3"]


def _frame(spark, x, y):
    rows = [(f"v{i:03d}", *map(float, x[i]), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "vin string, f1 double, f2 double, f3 double, y double")


def test_standardize_ols_score_match_numpy(spark):
    rng = np.random.RandomState(0)
    x = rng.normal(size=(50, 3)) * [1.0, 10.0, 0.1] + [5, -2, 0]
    y = 3 + x @ [0.5, -0.1, 4.0] + rng.normal(scale=0.1, size=50)
    df = _frame(spark, x, y)
    z = rg.standardize(df, FEATS)
    zc = [f"z_{c}" for c in FEATS]
    zn = (x - x.mean(0)) / x.std(0)
    got = np.array([[r[c] for c in zc] for r in z.orderBy("vin").collect()])
    assert np.allclose(got, zn, atol=1e-12)
    fit = rg.ols(z, zc, "y")
    design = np.column_stack([np.ones(50), zn])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(beta[0], rel=1e-10)
    assert np.allclose(fit.coef, beta[1:], rtol=1e-9)
    assert fit.intercept == pytest.approx(y.mean(), rel=1e-12)
    scored = rg.score(z, fit).orderBy("vin").collect()
    raw = zn @ beta[1:]
    cf = (raw - raw.min()) / (raw.max() - raw.min())
    assert np.allclose([r["cf"] for r in scored], cf, atol=1e-9)
    g = rg.goodness(z, fit, "y").first()
    resid = y - design @ beta
    assert g["r2"] == pytest.approx(1 - (resid**2).sum() / ((y - y.mean())**2).sum(), rel=1e-9)
    assert g["n"] == 50


def test_cf_invariant_under_rotation_and_scaling(spark):
    rng = np.random.RandomState(2)
    x = rng.normal(size=(30, 3))
    y = x @ [1.0, 2.0, -1.0] + rng.normal(scale=0.5, size=30)
    q, _ = np.linalg.qr(rng.normal(size=(3, 3)))
    base, turned = _frame(spark, x, y), _frame(spark, (x @ q) * 7.0 + 3.0, y)
    zc = [f"z_{c}" for c in FEATS]

    def cf(df):
        z = rg.standardize(df, FEATS)
        return [r["cf"] for r in rg.score(z, rg.ols(z, zc, "y")).orderBy("vin").collect()]

    assert np.allclose(cf(base), cf(turned), atol=1e-9)


def test_constant_feature_gives_zero_z(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "vin string, f double")
    assert [r["z_f"] for r in rg.standardize(df, ["f"]).collect()] == [0.0, 0.0]


def test_bin_edges(spark):
    vals = [0.0, 0.2, 0.2000001, 0.4, 0.6, 0.8, 1.0]
    df = spark.createDataFrame([(f"v{i}", 1, v) for i, v in enumerate(vals)],
                               "vin string, sales_group int, cf double")
    got = df.select(rg.right_closed_bin(F.col("cf"), F.lit(0.0), F.lit(1.0), 5)).collect()
    assert [r[0] for r in got] == [0, 0, 1, 1, 2, 3, 4]
    counts = {r["bin"]: r["trucks"] for r in bin_counts(df).collect()}
    assert counts == {0: 2, 1: 2, 2: 1, 3: 1, 4: 1}
    edges = spark.createDataFrame([(0.05,), (0.10,), (0.0,), (1.0,)], "cf double")
    right = [r[0] for r in edges.select(rg.cf_interval(F.col("cf"))).collect()]
    left = [r[0] for r in edges.select(rg.cf_left_bin(F.col("cf"))).collect()]
    assert right == [0, 1, 0, 19] and left == [1, 2, 0, 19]


def test_histograms_keep_empty_bins(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.0), ("b", 1, 0.05), ("c", 1, 1.0), ("d", 2, 0.5), ("e", 2, 0.51)],
        "vin string, sales_group int, cf double")
    g = hist_group(df).collect()
    assert len(g) == 40
    by = {(r["sales_group"], round(r["interval_lo"], 2)): r["trucks"] for r in g}
    assert by[(1, 0.0)] == 2 and by[(1, 0.95)] == 1 and by[(2, 0.5)] == 1 and by[(2, 0.45)] == 1
    rel = hist_relative(df).collect()
    assert max(r["rel"] for r in rel if r["sales_group"] == 2) == 1.0
    assert {(r["sales_group"], r["k"]) for r in rel if r["trucks"]} == {(1, 0), (1, 1), (1, 19), (2, 10)}


def test_gaussian_smoothing_matches_numpy(spark):
    h = np.random.RandomState(3).rand(20)
    df = spark.createDataFrame([(1, k, (k + 0.5) / 20, float(h[k])) for k in range(20)],
                               "sales_group int, k int, bin_center double, rel double")
    got = {round(r["bin_center"], 4): r["smoothed"] for r in gaussian_smooth(df).collect()}
    w = np.array([math.exp(-j * j / (2 * 1.44)) for j in range(-5, 6)])
    w /= w.sum()
    padded = np.concatenate([h[4::-1], h, h[:14:-1]])
    expected = np.convolve(padded, w[::-1], mode="valid")
    for k in range(20):
        assert got[round((k + 0.5) / 20, 4)] == pytest.approx(expected[k], rel=1e-12)
    const = spark.createDataFrame([(1, k, (k + 0.5) / 20, 0.3) for k in range(20)],
                                  "sales_group int, k int, bin_center double, rel double")
    assert all(abs(r["smoothed"] - 0.3) < 1e-12 for r in gaussian_smooth(const).collect())


def test_exact_quantiles_with_ties_and_nulls(spark):
    rng = np.random.RandomState(4)
    vals = {"a": rng.normal(size=537), "b": np.round(rng.rand(300) * 5), "c": np.array([2.0])}
    rows = [(g, float(v)) for g, arr in vals.items() for v in arr] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", [20, 40, 60, 80], accuracy=100).collect()}
    for g, arr in vals.items():
        s = np.sort(arr)
        for p in [20, 40, 60, 80]:
            k = -(-p * len(s) // 100)
            assert got[g][f"q{p}"] == s[k - 1]
    approx = {r["g"]: r for r in approx_quantiles(df, "g", "v", [20, 80]).collect()}
    n = len(vals["a"])
    rank = np.searchsorted(np.sort(vals["a"]), approx["a"]["q20"], side="right")
    assert abs(rank - 0.2 * n) <= 0.001 * n + 1


def test_class_ladder(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 7)], "v double")
    bounds = [F.lit(1.0), F.lit(2.0), F.lit(3.0), F.lit(4.5)]
    assert [r[0] for r in df.select(class_of(F.col("v"), bounds)).collect()] == [1, 2, 3, 4, 5, 5]
