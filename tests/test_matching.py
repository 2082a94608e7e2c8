import pytest

from haulspec.plans import matching
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import SCHEMAS

TCO, HP = "DX13_TCO_R2", "DX13_HP_R2"


def spectra(spark, rows):
    cells = [(vin, group, kind, "s", "t", rpm, torque, "", "", None, None, n) for vin, group, kind, rpm, torque, n in rows]
    return spark.createDataFrame(cells, SCHEMAS["engine_spectra"])


def test_engines_are_compared_on_equal_work(spark):
    # Powers of the cells at 1000 rpm: 1000 Nm 110.05 kW, 1050 Nm 115.4 kW; 1500 Nm 163.7 kW.
    maps = spark.createDataFrame([
        (TCO, 1000, 1000, 200.0), (TCO, 1000, 1050, 190.0), (TCO, 1000, 1500, 195.0),
        (HP, 1000, 1000, 180.0), (HP, 1000, 1050, 185.0), (HP, 1000, 2000, 170.0),
    ], "engine_map string, rpm_bin int, torque_bin int, sfc double")
    cells = write_table(matching.common_cells(maps), new_run_dir(spark, "t"))
    assert sorted(r.x2_quantized for r in cells.collect()) == [1000, 1050]
    hours = spectra(spark, [
        ("a", 1, 1, 1000, 1000, 2.0), ("a", 1, 1, 1000, 1000, 2.0),  # a row sent twice
        ("a", 1, 1, 1000, 1050, 1.0), ("a", 1, 1, 1000, 1500, 50.0), ("a", 1, 2, 1000, 1000, 70.0),
        ("b", 3, 1, 1000, 1050, 4.0), ("b", 3, 1, 1000, 1000, None), ("c", 1, 1, 1000, 1500, 9.0), ("d", 1, 1, 1000, 1000, None),
    ])
    found = {(r.vin, r.engine_map): r for r in matching.match_engines(hours, cells).collect()}
    assert set(found) == {(v, m) for v in "ab" for m in (TCO, HP)}
    low, high = (1025 * t * 2 * 3.141592653589793 / 60000 for t in (1025, 1075))
    a = found["a", TCO]
    assert a.work_kwh == found["a", HP].work_kwh == pytest.approx(2 * low + high)
    assert a.fuel_kg == pytest.approx((2 * low * 200 + high * 190) / 1000)
    assert a.sweet_fuel_kg == pytest.approx((2 * low + high) * 190 / 1000)
    assert (a.own_map, a.rank, found["a", HP].own_map, found["a", HP].rank) == (True, 2, False, 1)
    assert found["b", HP].own_map and found["b", HP].fuel_kg == pytest.approx(4 * high * 0.185)


def test_without_maps_or_hours(spark):
    maps = spark.createDataFrame([], "engine_map string, rpm_bin int, torque_bin int, sfc double")
    assert matching.match_engines(spectra(spark, [("a", 1, 1, 1000, 1000, 2.0)]), matching.common_cells(maps)).count() == 0


def test_job_on_the_fleet(spark, sf001):
    rows = matching.engine_matching_job(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["vin", "engine_map"]).any()
    assert (rows["sweet_fuel_kg"] <= rows["fuel_kg"]).all()
    assert (rows.groupby("vin")["work_kwh"].nunique() == 1).all()
