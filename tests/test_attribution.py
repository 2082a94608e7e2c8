import numpy as np
import pytest

from haulspec.plans import attribution as at
from haulspec.plans.cf import FUEL
from haulspec.sources.sinks import new_run_dir, write_table

PARTS = [*at.PARTS, "powertrain", "residual"]


def stored(spark, rows):
    features = ", ".join(f"{f} double" for f in at.FEATURES)
    return write_table(spark.createDataFrame(rows, f"vin string, sales_group int, {features}, {FUEL} double"), new_run_dir(spark, "t"))


def test_parts_equal_the_smallest_dense_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 7)) * [3, 1, 0.1, 1, 1, 0.1, 0.2] + 5
    x[:, 2] = 7.0  # a constant feature
    x[:, 4] = 2 * x[:, 3]  # two features that always go together
    groups = rng.integers(0, 4, 60)
    fuel = 30 + x[:, 0] + 0.5 * groups + rng.normal(size=60)
    rows = [(f"t{i}", None if g == 3 else int(g), *map(float, v), float(y)) for i, (g, v, y) in enumerate(zip(groups, x, fuel))]
    found = at.attribute_fuel(stored(spark, rows)).toPandas().set_index("vin").loc[[r[0] for r in rows]]

    deviation = x.std(axis=0)
    z = np.where(deviation > 1e-9, (x - x.mean(axis=0)) / np.maximum(deviation, 1e-9), 0)
    design = np.hstack([z, np.eye(4)[groups]])
    design -= design.mean(axis=0)
    best = np.linalg.lstsq(design, fuel - fuel.mean(), rcond=1e-9)[0]
    for part, columns in {"payload": [0, 1, 2], "gradient": [3, 4, 5], "engine_use": [6], "powertrain": [7, 8, 9, 10]}.items():
        assert found[part].to_numpy() == pytest.approx(design[:, columns] @ best[columns], abs=1e-7), part
    assert (found["mean_fuel"] + found[PARTS].sum(axis=1)).to_numpy() == pytest.approx(fuel)
    assert found[PARTS].sum().to_numpy() == pytest.approx(np.zeros(5), abs=1e-8)


def test_one_truck_and_none(spark):
    row = at.attribute_fuel(stored(spark, [("a", 1, *[2.0] * 7, 31.0)])).first()
    assert row.mean_fuel == 31 and [row[p] for p in PARTS] == [0] * 5
    assert at.attribute_fuel(stored(spark, [])).count() == 0


def test_job_on_the_fleet(spark, sf001):
    rows = at.fuel_attribution_job(spark, sf001).toPandas()
    assert len(rows) and rows["vin"].is_unique
    assert rows[PARTS].sum().abs().max() < 1e-6 * len(rows)
