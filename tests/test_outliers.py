"""Planted faults are found and healthy trucks are kept, those of rare duty included."""

import numpy as np
import pytest

from haulspec.operators import spectra as sp
from haulspec.plans.outliers import detect_outliers
from haulspec.sources.sinks import new_run_dir

BINS = np.arange(sp.WEIGHT_GRID.size)


def hump(centre, width):
    return np.exp(-0.5 * ((BINS - centre) / width) ** 2)


@pytest.fixture(scope="module")
def judged(spark):
    """A made-up fleet: ordinary duties, one rare duty of eight trucks, and broken sensors."""
    random = np.random.default_rng(4)
    shapes = {}
    for i in range(300):
        empty, full, share = random.uniform(3, 7), random.uniform(14, 28), random.uniform(0.2, 0.8)
        shapes[f"usual{i}"] = share * hump(empty, 2) + (1 - share) * hump(full, 4)
    for i in range(8):
        shapes[f"rare{i}"] = hump(35, 1.5) + 0.2 * hump(5, 1)
    healthy = list(shapes)
    for i in range(5):
        shapes[f"stuck{i}"] = (BINS == 6 * i + 4).astype(float)
        shapes[f"comb{i}"] = shapes[f"usual{i}"] * (BINS % 2)
        shapes[f"shifted{i}"] = np.roll(shapes[f"usual{i}"], 16)
        shapes[f"copied{i}"] = (BINS % 9 == 0).astype(float)  # one faulty spectrum, filed for five trucks
    rows = []
    for vin, shape in shapes.items():
        noise = 1 if vin.startswith(("copied", "stuck")) else random.uniform(0.9, 1.1, len(BINS))
        km = shape / shape.sum() * noise * (20000 if vin.startswith("copied") else random.uniform(5000, 50000))
        rows += [(vin, 1, f"[{12000 + 1000 * k},{13000 + 1000 * k})", float(x)) for k, x in zip(BINS.tolist(), km) if x > 0]
    rows += [("light", 1, "[3000,4000)", 900.0), ("light", 1, "[15000,16000)", 100.0), ("still", 1, "[15000,16000)", 0.0),
             ("unread", 1, "n/a", 5.0), ("unread", 1, "[15000,16000)", None)]
    table = spark.createDataFrame(rows, "vin string, sales_group int, x1_interval string, count double")
    found = {r.vin: r.reason for r in detect_outliers(table, new_run_dir(spark, "t"), block_rows=60).collect()}
    return found, healthy


def test_planted_faults_are_found(judged):
    found, healthy = judged
    faulty = [vin for vin in found if vin.startswith(("stuck", "comb", "shifted", "copied"))]
    assert sum(found[vin] == "unlike the nearest trucks" for vin in faulty) >= 0.95 * len(faulty)
    assert found["light"] == "implausible masses"
    assert found["still"] == found["unread"] == "no distance"


def test_healthy_trucks_are_kept(judged):
    found, healthy = judged
    assert all(found[vin] is None for vin in healthy if vin.startswith("rare"))
    assert sum(found[vin] is None for vin in healthy) >= 0.98 * len(healthy)


def test_too_few_trucks_to_compare(spark):
    table = spark.createDataFrame([("a", 1, "[15000,16000)", 5.0), ("b", 1, "[40000,41000)", 5.0)],
                                  "vin string, sales_group int, x1_interval string, count double")
    assert [r.reason for r in detect_outliers(table, new_run_dir(spark, "t")).collect()] == [None, None]
    assert detect_outliers(table.limit(0), new_run_dir(spark, "t")).count() == 0
