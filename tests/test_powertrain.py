import numpy as np
import pytest

from haulspec.plans.powertrain import COMPONENTS, component_effects
from haulspec.sources.sinks import new_run_dir

SCHEMA = "vin string, cf double, lemp double, " + ", ".join(f"{c} string" for c in COMPONENTS)


def dense_effects(rows):
    """Smallest effects of the same model from a dense design matrix."""
    keys = sorted({(c, r[3 + i]) for r in rows for i, c in enumerate(COMPONENTS)}, key=str)
    design = np.array([[float(r[3 + COMPONENTS.index(c)] == v) for c, v in keys] for r in rows])
    free = np.c_[np.ones(len(rows)), [r[1] for r in rows]]
    rest = np.eye(len(rows)) - free @ np.linalg.pinv(free)
    return dict(zip(keys, np.linalg.pinv(rest @ design, rcond=1e-10) @ rest @ np.array([r[2] for r in rows])))


@pytest.mark.parametrize("same_cf", [False, True])
def test_effects_equal_a_dense_fit(spark, same_cf):
    random = np.random.default_rng(6)
    rows = []
    for i in range(150):
        engine = f"e{random.integers(4)}"
        axle = "3.1" if engine == "e0" else random.choice(["2.5", "2.8"])  # e0 and 3.1 only occur together
        gear = None if i % 11 == 0 else f"g{random.integers(3)}"
        cf = 0.4 if same_cf else random.random()
        rows.append((f"t{i % 140}", float(cf), float(0.2 * cf + 0.1 * (engine == "e2") + 0.05 * random.random()),
                     engine, gear, str(axle)))
    written = [(*r[:3], f" {r[3].upper()}\t", *r[4:]) if i % 2 else r for i, r in enumerate(rows)]
    found = component_effects(spark.createDataFrame(written, SCHEMA), new_run_dir(spark, "t")).collect()
    effects = {(r.component, r.value): r.effect for r in found}
    assert effects == pytest.approx(dense_effects(rows), abs=1e-8)
    for c in COMPONENTS:
        assert sum(e for (component, _), e in effects.items() if component == c) == pytest.approx(0, abs=1e-9)
    for r in found:
        mine = [t for t in rows if t[3 + COMPONENTS.index(r.component)] == r.value]
        assert r.trucks == len({t[0] for t in mine})
        assert r.mean_lemp == pytest.approx(np.mean([t[2] for t in mine]))


def test_no_trucks(spark):
    assert component_effects(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "t")).count() == 0
