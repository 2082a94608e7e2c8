import pytest
from pyspark.sql import functions as F

from haulspec.plans import benchmark as bm
from haulspec.plans.cf import bin_fractions
from haulspec.plans.engine import cohort_compare
from haulspec.plans.spectra import kept_spectrum

TRUCKS = "vin string, sales_group int, interval_lo double, cf double, lemp double, fuel double, extra double"


@pytest.fixture(scope="module")
def trucks(spark):
    return spark.createDataFrame([
        ("a", 1, 0.05, 0.08, 0.2, 30.0, 0.10), ("b", 1, 0.05, 0.10, 0.4, 34.0, 0.30),
        ("c", 2, 0.05, 0.07, 0.1, 28.0, 0.05), ("d", 3, 0.05, 0.09, 0.1, 27.0, 0.05),
        ("e", 1, 0.90, 0.95, 0.9, 40.0, 0.50),
    ], TRUCKS)


def test_trucks_against_the_best_group(trucks):
    got = {r["vin"]: r for r in bm.benchmark(trucks, bm.compare_groups(trucks)).collect()}
    assert {v: r["best_group"] for v, r in got.items()} == {"a": 2, "b": 2, "c": 2, "d": 2, "e": 1}
    assert got["b"]["group_lemp"] == pytest.approx(0.3)
    assert got["b"]["lemp_gap"] == pytest.approx(0.2) and got["b"]["fuel_gap"] == pytest.approx(6.0)
    assert got["c"]["lemp_gap"] == 0 and got["e"]["lemp_gap"] == 0 and got["e"]["fuel_gap"] == 0


def test_cohorts_of_equal_challenge(spark, trucks):
    info = trucks.select("vin", F.col("fuel").alias("fuel_cons_l_per_100km"))
    got = {(r["interval_lo"], r["sales_group"]): r
           for r in cohort_compare(trucks.select("vin", "sales_group", "cf"), trucks, info).collect()}
    assert set(got) == {(0.05, 1), (0.05, 2), (0.05, 3), (0.9, 1)}
    first = got[(0.05, 1)]
    assert (first["trucks"], first["best_group"]) == (2, 2)
    assert (first["mean_lemp"], first["mean_fuel"], first["gap"]) == pytest.approx((0.3, 32.0, 0.2))


def test_fuel_saving_against_the_best_group(trucks):
    got = {(r["interval_lo"], r["sales_group"]): r for r in bm.fuel_saving(trucks).collect()}
    assert got[(0.05, 1)]["saving_l_per_100km"] == pytest.approx(32.0 * 0.15 / 1.2)
    assert got[(0.05, 2)]["saving_l_per_100km"] == 0 and got[(0.05, 3)]["best_group"] == 2


def test_interval_profiles_weigh_trucks_equally(spark, trucks):
    shares = {"a": 0.0, "b": 0.5, "c": 1.0, "d": 0.1, "e": 0.7}
    rows = [(v, b, x) for v, p in shares.items() for b, x in ((1.0, p), (2.0, 1 - p))]
    table = spark.createDataFrame(rows, "vin string, bin_center double, p double")
    got = {(r["interval_lo"], r["sales_group"], r["bin_center"]): r
           for r in bm.interval_profiles(trucks, table).collect()}
    assert got[(0.05, 1, 1.0)]["mean_p"] == pytest.approx(0.25)
    assert [got[(0.05, g, 1.0)]["interval_mean_p"] for g in (1, 2, 3)] == pytest.approx([0.4] * 3)
    assert got[(0.9, 1, 2.0)]["interval_mean_p"] == pytest.approx(0.3)


def test_kpi_summary_needs_both_kpis(spark):
    table = spark.createDataFrame(
        [("a", 1, 0.0, 0.2), ("b", 1, 1.0, 0.4), ("c", 1, None, 0.9), ("d", 2, 0.5, 0.5), ("e", 3, 0.5, None)],
        "vin string, sales_group int, cf double, lemp double")
    got = {r["sales_group"]: r for r in bm.summarise_kpis(table).collect()}
    assert set(got) == {1, 2} and got[2]["corr"] is None
    assert (got[1]["trucks"], got[1]["mean_cf"], got[1]["sd_cf"]) == (2, 0.5, 0.5)
    assert got[1]["corr"] == pytest.approx(1.0)


def test_embedding_profile_covers_every_truck_and_bin(spark, sf001):
    profile = bm.embedding_profile_job(spark, sf001).where("spectrum = 'weight'")
    fractions = bin_fractions(kept_spectrum(spark, sf001, "weight"))
    expected = {r["bin_lo"]: (r["n"], r["s"]) for r in fractions.groupBy("bin_lo").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fraction").alias("s")).collect()}
    for dimension in (1, 2, 3):
        got = profile.where(F.col("dimension") == dimension).groupBy("bin_lo").agg(
            F.sum("trucks").alias("n"), F.sum(F.col("trucks") * F.col("mean_fraction")).alias("s")).collect()
        assert {r["bin_lo"]: (r["n"], pytest.approx(r["s"])) for r in got} == expected
