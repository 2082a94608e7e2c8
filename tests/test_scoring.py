import numpy as np
import pytest

from haulspec.operators import spectra as sp
from haulspec.plans import scoring
from haulspec.plans.cf import FUEL
from haulspec.sources.sinks import new_run_dir, write_table


def distributions(spark, spectrum, places):
    """Each truck drives with two neighbouring loads or grades only, so its place on the grid tells all."""
    size = sp.GRIDS[spectrum].size
    rows = []
    for vin, place in places.items():
        low, share = int(place), place % 1
        rows.append((vin, [0.0 if i < low else 1 - share if i == low else 1.0 for i in range(size)]))
    return write_table(spark.createDataFrame(rows, "vin string, cdf array<double>"), new_run_dir(spark, "t"))


def test_new_trucks_lie_between_known_ones_and_move_none(spark):
    rng = np.random.default_rng(3)
    old = {f"old{i}": (rng.uniform(5, 25), rng.uniform(1, 7)) for i in range(80)}
    new = {"middle": (15.0, 4.0), "same": old["old7"], "heavier": (34.0, 8.0)}
    fuel = write_table(spark.createDataFrame([(v, 20 + w) for v, (w, _) in old.items()], f"vin string, {FUEL} double"), new_run_dir(spark, "t"))

    def scored(trucks):
        run = new_run_dir(spark, "t")
        cdfs = {s: distributions(spark, s, {v: p[i] for v, p in trucks.items()}) for i, s in enumerate(("weight", "gradient"))}
        scoring.store_model(cdfs, fuel, f"{run}/model")
        found = {r.vin: r for r in scoring.score_trucks(cdfs, f"{run}/model", run).collect()}
        return found, {r.spectrum: r for r in spark.read.parquet(f"{run}/stress").collect()}

    found, stress = scored(old | new)
    assert {v for v, r in found.items() if r.is_new} == set(new)
    assert all(r.trucks == 3 and r.stress < 0.05 for r in stress.values())
    weights = [w for w, _ in old.values()]
    assert found["middle"].cf == pytest.approx((15 - min(weights)) / (max(weights) - min(weights)), abs=0.05)
    assert found["same"].cf == pytest.approx(found["old7"].cf, abs=0.02)
    assert found["heavier"].cf == 1
    alone, stress = scored(old)
    assert len(alone) == 80 and stress["weight"].stress is None
    assert all(tuple(r)[2:] == pytest.approx(tuple(found[v])[2:], rel=1e-6, abs=1e-6) for v, r in alone.items())


def test_job_on_the_fleet(spark, sf001):
    run = new_run_dir(spark, "t")
    rows = scoring.new_truck_scoring_job(spark, sf001, out_dir=run).toPandas()
    assert len(rows) and rows["vin"].is_unique and rows["cf"].between(0, 1).all()
    known = rows.loc[~rows["is_new"], "cf"]
    assert known.min() == pytest.approx(0) and known.max() == pytest.approx(1)
    assert all(r.stress is None or r.stress < 0.1 for r in spark.read.parquet(f"{run}/stress").collect())
