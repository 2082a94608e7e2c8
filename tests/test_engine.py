import pytest
from pyspark.sql import functions as F

from haulspec.operators import fuelmap as fm
from haulspec.operators import lemp as lp
from haulspec.plans.engine import mean_shares
from haulspec.plans.metadata import audit, cardinality, clean_engine_spectra, enrich

POINTS = "engine_map_name string, engine_speed double, torque double, spec_fuel_cons double"
ENGINE = ("vin string, sales_group int, ls_config_id int, x1_signal_id string, x2_signal_id string, "
          "x1_quantized int, x2_quantized int, x1_interval string, x2_interval string, "
          "x1_value_to_text string, x2_value_to_text string, count double")


def test_grid_top_edge_rule(spark):
    pts = spark.createDataFrame(
        [("A", 2000.0, 10.0, 200.0), ("A", 1990.0, 10.0, 210.0), ("A", 10.0, 120.0, 220.0),
         ("B", 1990.0, 0.0, 230.0), ("B", 1990.0, 0.0, 230.0), ("B", 1990.0, 0.0, 236.0),
         ("B", 20.0, 20.0, None)], POINTS)
    cells = {(r["engine_map"], r["rpm_bin"], r["torque_bin"]): r["sfc"]
             for r in fm.grid_means(pts).collect()}
    assert len([k for k in cells if k[0] == "A"]) == 40 * 3
    assert cells[("A", 1950, 0)] == 210.0  # the point at 2000 falls outside
    assert ("A", 2000, 0) not in cells
    assert cells[("B", 1950, 0)] == 233.0  # copies once, then the cell mean
    assert cells[("B", 0, 0)] is None


def test_fill_line_gaps(spark):
    df = spark.createDataFrame([("m", 0, None), ("m", 1, 1.0), ("m", 2, None), ("m", 3, 3.0),
                                ("m", 4, None), ("n", 0, None)],
                               "line string, pos int, v double")
    got = {(r["line"], r["pos"]): r["v"] for r in fm.fill_line(df, ["line"], "pos", "v").collect()}
    assert [got[("m", p)] for p in range(5)] == [None, 1.0, 2.0, 3.0, 3.0]
    assert got[("n", 0)] is None


def test_gridded_map_fills_rpm_then_torque(spark):
    pts = spark.createDataFrame(
        [("A", 10.0, 10.0, 100.0), ("A", 110.0, 10.0, 120.0), ("A", 10.0, 110.0, 300.0),
         ("A", 10.0, 149.0, 300.0)], POINTS)
    got = {(r["rpm_bin"], r["torque_bin"]): r["sfc"] for r in fm.gridded_map(pts).collect()}
    assert got[(50, 0)] == 110.0      # interior gap along rpm
    assert got[(0, 50)] == 200.0      # interior gap along torque
    assert got[(50, 100)] == 300.0    # trailing gap along rpm repeats the last value


def test_power_levels_sweet_spots_penalty(spark):
    cells = spark.createDataFrame(
        [("A", 900, 250, 210.0), ("A", 850, 300, 200.0), ("A", 1000, 250, 200.0),
         ("A", 1900, 2000, 240.0)], "engine_map string, rpm_bin int, torque_bin int, sfc double")
    lv = fm.power_levels(cells)
    p = {(r["rpm_bin"], r["torque_bin"]): r for r in lv.collect()}
    assert p[(900, 250)]["power_kw"] == pytest.approx(925 * 275 * 2 * 3.141592653589793 / 60000)
    assert p[(900, 250)]["power_level"] == 20
    spots = {r["power_level"]: r for r in fm.sweet_spots(lv).collect()}
    assert spots[20]["rpm_bin"] == 850 and spots[20]["torque_bin"] == 300  # tie to smaller rpm
    assert spots[20]["cells"] == 3
    pen = {(r["rpm_bin"], r["torque_bin"]): r for r in fm.penalty_map(lv).collect()}
    assert pen[(900, 250)]["penalty"] == pytest.approx(0.05)
    assert pen[(850, 300)]["penalty"] == 0.0
    assert pen[(900, 250)]["norm_penalty"] == 1.0 and pen[(1900, 2000)]["norm_penalty"] == 0.0


def _spectra_row(vin, sg, ls, x1, x2, count, sig="T"):
    return (vin, sg, ls, "N", sig, x1, x2, "", "", "", "", count)


def test_kpi_ready_densify_and_fractions(spark):
    rows = [
        _spectra_row("a", 1, 2, 900, 250, 10.0),
        _spectra_row("a", 1, 2, 900, 250, 10.0),          # copy: once
        _spectra_row("a", 1, 2, 900, 250, 5.0, sig="T2"),  # second signal id: summed
        _spectra_row("a", 1, 2, 900, 350, 25.0),
        _spectra_row("a", 1, 2, 1000, 300, None),         # null count: 0
        _spectra_row("a", 1, 2, 800, 300, 99.0),          # outside the window
        _spectra_row("a", 1, 1, 900, 300, 7.0),           # hours, not mileage
        _spectra_row("b", 3, 2, 900, 300, 0.0),           # zero mileage truck
    ]
    grid = spark.createDataFrame(
        [("DX13_TCO_R2", 900, 250, 200.0), ("DX13_HP_R2", 900, 300, 190.0),
         ("DX13_TCO_R2", 800, 300, 1.0)],
        "engine_map string, rpm_bin int, torque_bin int, sfc double")
    ready = lp.kpi_ready(spark.createDataFrame(rows, ENGINE), grid)
    got = {(r["vin"], r["x1_quantized"], r["x2_quantized"]): r for r in ready.collect()}
    assert len(got) == 3 * 2 + 3
    assert got[("a", 900, 250)]["count"] == 15.0
    assert got[("a", 900, 250)]["fraction_mileage"] == 15.0 / 40.0
    assert got[("a", 900, 300)]["count"] == 0.0
    assert got[("a", 1000, 350)]["count"] == 0.0
    assert got[("a", 900, 250)]["sfc"] == 200.0 and got[("a", 900, 350)]["sfc"] is None
    assert got[("b", 900, 300)]["engine_map"] == "DX13_HP_R2"
    assert got[("b", 900, 300)]["sfc"] == 190.0
    assert got[("b", 900, 300)]["fraction_mileage"] == 0.0
    check = {r["vin"]: r["ok"] for r in lp.fraction_check(ready).collect()}
    assert check == {"a": True, "b": False}
    pen = spark.createDataFrame(
        [("DX13_TCO_R2", 900, 250, 0.5), ("DX13_TCO_R2", 900, 350, 1.0)],
        "engine_map string, rpm_bin int, torque_bin int, norm_penalty double")
    scores = {r["vin"]: r for r in lp.lemp(lp.lemp_raw(ready, pen)).collect()}
    assert set(scores) == {"a"}
    assert scores["a"]["lemp_raw"] == pytest.approx(0.375 * 0.5 + 0.625 * 1.0)
    assert scores["a"]["uncovered"] == pytest.approx(0.0)
    assert scores["a"]["lemp"] == 0.0
    top = [(r["rank"], r["x2_quantized"]) for r in lp.top_cells(ready, pen).orderBy("rank").collect()]
    assert top == [(1, 350), (2, 250)]


def test_cleaning_keeps_multiset_and_audits(spark):
    rows = [_spectra_row("a", 1, 2, 900, 250, 1.0), _spectra_row("a", 1, 2, 900, 250, 1.0),
            _spectra_row("a", 2, 2, 900, 250, 1.0), _spectra_row("z", 1, 2, 900, 250, None)]
    info = spark.createDataFrame([("a", 1, 30.0), ("c", 4, None)],
                                 "vin string, sales_group int, fuel_cons_l_per_100km double")
    raw = spark.createDataFrame(rows, ENGINE)
    cleaned = clean_engine_spectra(raw, info)
    assert cleaned.count() == 2
    rep = {r["sales_group"]: r for r in audit(raw, cleaned, info).collect()}
    assert rep[1]["trucks_before"] == 2 and rep[1]["trucks_after"] == 1 and rep[1]["matches"]
    assert rep[2]["trucks_after"] == 0 and rep[2]["trucks_info"] == 0
    assert rep[4]["trucks_before"] == 0 and not rep[4]["matches"]


def test_enrichment_and_cardinality(spark):
    info = spark.createDataFrame([("a", 1, 30.0), ("b", 2, None)],
                                 "vin string, sales_group int, fuel_cons_l_per_100km double")
    config = spark.createDataFrame(
        [("a", "M", "E", "T", "R", "W", "F1"), ("a", "M", "e ", "T", "R", None, "F2")],
        "vin string, vehicle_model string, engine_description string, transmission_description string,"
        " rear_axle_ratio_description string, tire_size_description string, fin string")
    e = enrich(info, config)
    assert e.count() == 3
    card = {r["column_name"]: (r["distinct_values"], r["has_null"])
            for r in cardinality(e, ["engine_description", "tire_size_description", "fin"]).collect()}
    assert card == {"engine_description": (3, True), "tire_size_description": (2, True),
                    "fin": (3, True)}
    assert e.where(F.col("vin") == "b").first()["fin"] is None


def test_mean_shares_count_trucks_without_gathering_them(spark):
    dense = spark.createDataFrame([
        ("a", 1, 10.0, 900, 250, 10.0), ("a", 1, 10.0, 900, 300, 0.0), ("b", 1, 4.0, 900, 250, 2.0),
        ("b", 1, 4.0, 950, 250, 2.0), ("b", 2, 5.0, 900, 250, 5.0), ("c", 1, 0.0, 900, 250, 0.0),
    ], "vin string, sales_group int, total_km double, x1_quantized int, x2_quantized int, count double")
    shares = mean_shares(dense)
    assert {tuple(r) for r in shares.collect()} == {
        (1, 900, 250, 2, 0.75), (1, 900, 300, 1, 0.0), (1, 950, 250, 1, 0.25), (2, 900, 250, 1, 1.0)}
    # Only the trucks of a group are told apart, not those of each cell.
    assert shares._jdf.queryExecution().analyzed().toString().count("count(distinct") == 1
