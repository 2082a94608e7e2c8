from datetime import date

import numpy as np
import pytest

from haulspec.plans import costs
from haulspec.sources.sinks import new_run_dir
from haulspec.sources.tables import SCHEMAS

JAN, FEB = date(2026, 1, 1), date(2026, 2, 1)


@pytest.fixture(scope="module")
def driven(spark):
    rows = [
        ("a", 1, JAN, 100.0, 50.0, 0.0, 10.0, 0.0, 0.0), ("a", 1, JAN, 100.0, 50.0, 0.0, 10.0, 0.0, 0.0),  # sent twice
        ("a", 1, FEB, 100.0, 60.0, None, -30.0, 0.0, 0.0), ("a", 2, FEB, 50.0, 20.0, 5.0, 0.0, 5.0, 0.0),
        ("b", 2, JAN, 300.0, 90.0, 30.0, 0.0, 30.0, 30.0), ("c", 2, JAN, 150.0, 100.0, 0.0, 0.0, 0.0, 20.0),
        ("d", 3, JAN, 0.0, 9.0, 9.0, 9.0, 9.0, 9.0), ("e", 4, JAN, 10.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    return costs.units(spark.createDataFrame(rows, SCHEMAS["truck_costs"]))


def test_cost_of_penalty(spark, driven):
    lemp = {"a": 0.1, "b": 0.4, "c": 0.9}
    table = spark.createDataFrame(list(lemp.items()), "vin string, lemp double")
    found = {r.customer_id: r for r in costs.cost_of_penalty(driven, table, new_run_dir(spark, "t")).collect()}
    units = np.array([(200, 90, 0.1), (50, 30, 0.1), (300, 180, 0.4), (150, 120, 0.9)])  # km, cost, lemp
    km, cost, x = units.T
    slope, level = np.polyfit(x, cost / km, 1, w=np.sqrt(km))
    assert set(found) == {1, 2}
    assert found[2].trucks == 3 and found[2].km == 500 and found[2].cost_eur == pytest.approx(330)
    assert found[1].cost_per_km == pytest.approx(0.45) and found[1].mean_lemp == pytest.approx(0.1)
    assert found[1].eur_per_km_per_lemp == pytest.approx(slope)
    assert found[2].penalty_cost_eur == pytest.approx(slope * (5 + 120 + 135))
    assert sum(r.cost_eur for r in found.values()) == pytest.approx(
        level * km.sum() + sum(r.penalty_cost_eur for r in found.values()))
    same = costs.cost_of_penalty(driven, table.selectExpr("vin", "0.3D AS lemp"), new_run_dir(spark, "t")).collect()
    assert {(r.eur_per_km_per_lemp, r.penalty_cost_eur) for r in same} == {(None, None)}


def test_benchmark_at_equal_challenge(spark, driven):
    cf = spark.createDataFrame([("a", 0.11), ("b", 0.12), ("c", 0.9)], "vin string, cf double")
    found = {(r.customer_id, r.kind): r for r in costs.cost_benchmark(driven, cf, new_run_dir(spark, "t")).collect()}
    assert len(found) == 10
    rate = (110 + 20 + 90) / 550  # fuel of trucks a and b, which share an interval
    assert found[1, "fuel"].expected_eur == pytest.approx(200 * rate)
    assert found[2, "fuel"].expected_eur == pytest.approx(350 * rate + 100)
    assert found[1, "maintenance"].cost_eur == -20
    for kind in costs.KINDS:
        assert found[1, kind].excess_eur + found[2, kind].excess_eur == pytest.approx(0, abs=1e-9)
