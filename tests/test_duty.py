from datetime import date, datetime, timezone

import numpy as np
import pytest

from haulspec.operators.alignment import align
from haulspec.plans.duty import duty_shift
from haulspec.sources.sinks import new_run_dir
from haulspec.sources.tables import SCHEMAS


def sample(vin, month, weight, grade, km):
    at = datetime(2026, month, 3, tzinfo=timezone.utc)
    return vin, at, at, weight, grade, 1000.0, 500.0, km


def test_monthly_shift(spark):
    rows = [
        sample("one", 2, 15200.0, 1.5, 30.0), sample("one", 2, 30000.0, 0.5, 10.0),
        sample("two", 1, 15200.0, 1.5, 30.0), sample("two", 3, 18900.0, 1.2, 10.0),
        sample("two", 3, 5000.0, -2.0, 99.0), sample("two", 4, 0.0, None, 50.0),  # off both grids, no valid measure
    ]
    table = spark.createDataFrame(rows, SCHEMAS["telemetry"])
    found = {(r.spectrum, r.vin, r.month): (r.km, r.w1) for r in duty_shift(table, new_run_dir(spark, "t")).collect()}
    assert found == {
        ("weight", "one", date(2026, 2, 1)): (40.0, 0.0), ("gradient", "one", date(2026, 2, 1)): (40.0, 0.0),
        # A quarter of the distance was driven 3 t heavier than the rest.
        ("weight", "two", date(2026, 1, 1)): (30.0, pytest.approx(750.0)),
        ("weight", "two", date(2026, 3, 1)): (10.0, pytest.approx(2250.0)),
        ("gradient", "two", date(2026, 1, 1)): (30.0, 0.0), ("gradient", "two", date(2026, 3, 1)): (10.0, 0.0),
    }


AXES, FEATURES = ["x1", "x2", "x3"], ["f1", "f2", "f3"]
SCHEMA = ", ".join(f"{c} double" for c in AXES + FEATURES)


def test_rotated_and_scaled_copy_is_aligned(spark):
    random = np.random.default_rng(1)
    features = random.standard_normal((80, 3)) * [1, 5, 0.2]
    standard = (features - features.mean(0)) / features.std(0)
    turn = np.linalg.qr(random.standard_normal((3, 3)))[0]
    rows = np.c_[standard @ turn * 700 + 40, features].tolist()
    found = align(spark.createDataFrame(rows, SCHEMA), AXES, FEATURES).collect()
    assert len(found) == 9 and found[0].disparity == pytest.approx(0, abs=1e-9)
    assert all(r.corr_aligned == pytest.approx(1) for r in found if r.feature == f"f{r.axis}")


def test_alignment_is_the_best_one(spark):
    random = np.random.default_rng(2)
    features = random.standard_normal((60, 3)) @ random.standard_normal((3, 3))
    features[:, 2] = 4.0  # constant
    x = np.c_[features[:, :2], random.standard_normal(60)] + random.standard_normal((60, 3))
    found = {(r.axis, r.feature): r for r in align(spark.createDataFrame(np.c_[x, features].tolist(), SCHEMA), AXES, FEATURES).collect()}
    x = x - x.mean(0)
    y = np.c_[(features[:, :2] - features[:, :2].mean(0)) / features[:, :2].std(0), np.zeros(60)]
    u, s, v = np.linalg.svd(x.T @ y)
    z = s.sum() / (x**2).sum() * x @ u @ v
    assert found[1, "f1"].disparity == pytest.approx(((y - z) ** 2).sum() / (y**2).sum())
    assert found[1, "f2"].cov_aligned == pytest.approx(found[2, "f1"].cov_aligned) == pytest.approx((z[:, 0] * y[:, 1]).mean())
    assert found[2, "f1"].corr_aligned == pytest.approx(np.corrcoef(z[:, 1], y[:, 0])[0, 1])
    assert found[2, "f1"].corr_mds == pytest.approx(np.corrcoef(x[:, 1], y[:, 0])[0, 1])
    assert found[1, "f3"].corr_mds is None and found[1, "f3"].corr_aligned is None
    nothing = align(spark.createDataFrame([], SCHEMA), AXES, FEATURES).collect()
    assert {(r.corr_mds, r.disparity) for r in nothing} == {(None, None)}
