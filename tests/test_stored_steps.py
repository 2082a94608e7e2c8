"""Tables that queries store beside or as their result, read back from where they were written."""

import pytest
from pyspark.sql import functions as F

from haulspec.plans import engine, metadata, spectra, telemetry
from haulspec.sources.tables import read_table


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "run")


def rows(df):
    return sorted(map(str, df.collect()))


def test_validation_stores_samples_once(spark, sf001, out):
    found = telemetry.telemetry_validation(spark, sf001, out)
    samples = spark.read.parquet(f"{out}/samples")
    raw = read_table(spark, sf001, "telemetry")
    assert samples.count() == raw.distinct().count()
    assert samples.where("valid = (reason IS NOT NULL)").count() == 0
    assert samples.where("valid AND (weight_kg = 0 OR distance_km < 0 OR torque_nm IS NULL)").count() == 0
    total = found.agg(*[F.sum(c) for c in ("rows_total", "rows_duplicate", "rows_quarantined", "rows_valid")]).first()
    assert total[0] == raw.count() == sum(total[1:])
    assert total[2] == spark.read.parquet(f"{out}/samples/valid=false").count() > 0


def test_outlier_exclusion_stores_trucks_before_and_after(spark, sf001, out):
    kept = spectra.spectra_outlier_exclusion(spark, sf001, out)
    for r in spark.read.parquet(f"{out}/trucks").collect():
        raw = read_table(spark, sf001, f"{r.spectrum}_spectra")
        assert r.trucks_before == raw.select("vin").distinct().count()
        assert r.trucks_after == kept.where(F.col("spectrum") == r.spectrum).select("vin").distinct().count()


def test_mapping_and_penalty_map_are_stored(spark, sf001, out):
    mapping = metadata.sales_group_mapping(spark, sf001, out)
    assert rows(spark.read.parquet(f"{out}/mapping")) == rows(mapping)
    penalty = engine.engine_penalty_map(spark, sf001, out)
    one = penalty.first()["engine_map"]
    stored = spark.read.parquet(f"{out}/penalty/engine_map={one}")
    assert stored.count() == penalty.where(F.col("engine_map") == one).count() > 0


def test_active_trucks_are_close_to_exact(spark, sf001):
    found = {(r.day, r.sales_group): r.trucks_est for r in telemetry.telemetry_active_trucks_approx(spark, sf001).collect()}
    groups = {r.vin: r.sales_group for r in read_table(spark, sf001, "vehicle_info").collect()}
    exact = {}
    for r in read_table(spark, sf001, "telemetry").select("vin", F.to_date("ts").alias("day")).distinct().collect():
        exact.setdefault((r.day, groups.get(r.vin)), set()).add(r.vin)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= max(1, 0.1 * len(v)) for k, v in exact.items())
