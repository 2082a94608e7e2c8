import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from haulspec.operators import sketches as sk
from haulspec.plans.engine import fuel_map_gridding_job, wide_fuel_map_job
from haulspec.sources.sinks import new_run_dir
from haulspec.sources.tables import SCHEMAS
from haulspec.sources.wide_maps import long_map, read_wide_maps, write_wide_maps


def test_spans_from_daily_summaries(spark):
    random = np.random.default_rng(3)
    rows = []
    for _ in range(20_000):
        truck, day = int(random.integers(900)), int(random.choice([0, 1, 5, 6, 7, 40]))
        at = datetime(2026, 1, 1, 12, tzinfo=timezone.utc) + timedelta(days=day)
        weight = None if truck % 10 == 0 else float(random.integers(0, 5000) * 10)
        rows.append((f"t{truck}", at, at, weight, 0.0, 1.0, 1.0, 1.0))
    groups = {f"t{i}": 1 + i % 2 for i in range(600)}
    table = spark.createDataFrame(rows, SCHEMAS["telemetry"])
    daily = sk.daily_summaries(table, spark.createDataFrame(list(groups.items()), "vin string, sales_group int"))
    assert daily.count() == 6 * 3
    found = sk.span_report(daily, [7, 30]).collect()
    assert len(found) == 6 * 2 * 3
    for r in found:
        inside = [x for x in rows if 0 <= (r.last_day - x[1].date()).days < r.span_days and groups.get(x[0]) == r.sales_group]
        weights = sorted(x[3] for x in inside if x[3])
        assert r.samples == len(weights)
        assert r.trucks_est == pytest.approx(len({x[0] for x in inside}), rel=0.05)
        for share, value in ((0.5, r.weight_p50), (0.95, r.weight_p95)):
            rank, room = math.ceil(share * len(weights)), 0.01 * len(weights) + 1
            low, high = max(1, math.floor(rank - room)), min(len(weights), math.ceil(rank + room))
            assert weights[low - 1] <= value <= weights[high - 1]


def test_a_span_without_masses(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    table = spark.createDataFrame([("a", at, at, None, 0.0, 1.0, 1.0, 1.0)], SCHEMAS["telemetry"])
    daily = sk.daily_summaries(table, spark.createDataFrame([], "vin string, sales_group int"))
    assert [tuple(r) for r in sk.span_report(daily, [7]).collect()] == [(date(2026, 1, 1), 7, None, 0, 1.0, None, None)]


def test_wide_maps_read_back_equal(spark, sf001):
    wide, grid = wide_fuel_map_job(spark, sf001), fuel_map_gridding_job(spark, sf001)
    assert wide.columns == grid.columns
    assert wide.exceptAll(grid).count() == grid.exceptAll(wide).count() == 0 < grid.count()


def test_any_map_names_and_columns(spark):
    rows = [("A/b c", 500, 0, 1.0), ("A/b c", 500, 50, None), ("a/B c", 550, -50, 2.0), ("a/B c ", 550, 100, 3.0)]
    folder = new_run_dir(spark, "t")
    write_wide_maps(spark.createDataFrame(rows, "engine_map string, rpm_bin int, torque_bin int, sfc double"), folder)
    assert sorted(map(tuple, read_wide_maps(spark, folder).collect()), key=str) == sorted(rows, key=str)
    foreign = spark.createDataFrame([(7, "x", 2.5, 1.5)], "rpm_bin int, `note_1` string, `300_350` double, `0_50` double")
    assert sorted(map(tuple, long_map(foreign).collect())) == [(7, 0, 1.5), (7, 300, 2.5)]
