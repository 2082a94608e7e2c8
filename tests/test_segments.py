import numpy as np
import pytest

from haulspec.operators.segments import segment_points
from haulspec.plans import segments
from haulspec.sources.sinks import new_run_dir, write_table


def stored(spark, rows):
    return write_table(spark.createDataFrame(rows, "vin string, at array<double>, segment int"), new_run_dir(spark, "t"))


def test_finds_planted_segments_from_a_poor_start(spark):
    rng = np.random.default_rng(1)
    middle = {0: (0, 0), 1: (10, 0), 2: (0, 10)}
    rows = [(f"{i % 3}-{i}", (rng.normal(size=2) * 0.5 + middle[i % 3]).tolist(), int(rng.integers(1, 4))) for i in range(90)]
    rows[0] = (rows[0][0], rows[0][1], 1)
    found, centres = segment_points(stored(spark, rows), 2, new_run_dir(spark, "t"))
    found = found.toPandas()
    assert len(found) == 90 and (found["distance"] <= found["next_distance"]).all()
    for segment, part in found.groupby("segment"):
        at = np.stack(part["at"])
        assert part["distance"].to_numpy() == pytest.approx(np.abs(at - centres[segment]).sum(1))
        assert part["distance"].sum() <= 1.01 * np.abs(at - np.median(at, axis=0)).sum()
    start = sum(np.abs(at - np.median(at, axis=0)).sum() for s in (1, 2, 3) for at in [np.array([r[1] for r in rows if r[2] == s])])
    assert found["distance"].sum() <= start


def test_equal_points_and_none(spark):
    found, centres = segment_points(stored(spark, [("a", [1.0], 1), ("b", [1.0], 2)]), 1, new_run_dir(spark, "t"))
    assert {(r.segment, r.distance, r.next_distance) for r in found.collect()} == {(0, 0.0, None)} and centres == [[1.0]]
    assert segment_points(stored(spark, []), 1, new_run_dir(spark, "t"))[0].count() == 0


def test_job_on_the_fleet(spark, sf001):
    run = new_run_dir(spark, "t")
    found = segments.duty_segments_job(spark, sf001, out_dir=run).toPandas()
    assert len(found) and found["vin"].is_unique and set(found["segment"]) == set(range(1, found["segment"].max() + 1))
    assert found["segment"].max() <= 5
    centres = spark.read.parquet(f"{run}/centres").toPandas()
    assert centres["probability"].min() > -1e-9
    assert centres.groupby(["segment", "spectrum"])["probability"].sum().to_numpy() == pytest.approx(1)
