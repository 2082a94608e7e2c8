import pytest
from pyspark.sql import functions as F

from haulspec.plans import warehouse as wh
from haulspec.plans.engine import fuel_map_gridding_job, lemp_job
from haulspec.plans.metadata import powertrain_enrichment_job, sales_group_mapping
from haulspec.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    report = wh.kpi_warehouse_job(spark, sf001, folder).collect()
    return folder, {r.stage: (r.table_rows, r.trucks) for r in report}


def test_every_stage_is_a_named_table(spark, sf001, stored):
    folder, report = stored
    tables = wh.open_warehouse(spark, sf001, folder)  # as a later session would
    assert list(report) == list(wh.STAGES)
    for name, (count, trucks) in report.items():
        table = spark.table(f"{tables.database}.{name}")
        assert table.count() == count
        assert trucks == (table.select("vin").distinct().count() if "vin" in table.columns else None)
    info = tables.read("vehicle_info")
    kpis = tables.read("fleet_kpis")
    assert rows(kpis.select(*info.columns)) == rows(info)
    assert kpis.where("cf IS NOT NULL").count() == report["challenge_factor_job"][0]
    for name, job in {"fuel_map_gridding_job": fuel_map_gridding_job, "lemp_job": lemp_job,
                      "sales_group_mapping": sales_group_mapping,
                      "powertrain_enrichment_job": powertrain_enrichment_job}.items():
        assert tables.read(name).count() == job(spark, sf001).count() > 0


def test_a_new_run_replaces_and_one_stage_reruns_alone(spark, sf001, stored):
    folder, report = stored
    tables = wh.open_warehouse(spark, sf001, folder)
    before = {name: rows(tables.read(name)) for name in ("lemp_job", "fleet_kpis", "sales_group_mapping")}
    # Only the stored table can tell the stage that a truck's penalty has changed.
    changed = tables.replace("lemp_job", tables.read("lemp_job").withColumn("lemp", F.lit(0.5)))
    wh.rerun(tables, ["fleet_kpis"])
    assert changed.count() == report["lemp_job"][0]
    assert {r.lemp for r in tables.read("fleet_kpis").select("lemp").distinct().collect()} <= {0.5, None}
    wh.rerun(tables, ["fleet_kpis", "lemp_job", "sales_group_mapping"])
    assert {name: rows(tables.read(name)) for name in before} == before
    assert {r.stage: (r.table_rows, r.trucks) for r in wh.summary(tables).collect()} == report
    with pytest.raises(ValueError):
        wh.rerun(tables, ["unknown"])


def test_failed_write_keeps_the_old_table(spark, sf001, tmp_path):
    tables = Warehouse(spark, str(tmp_path), sf001, ["vehicle_info"], "haulspec_test")
    tables.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace("numbers", spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")))
    again = Warehouse(spark, str(tmp_path), sf001, ["vehicle_info"], "haulspec_test")
    assert again.read("numbers").count() == 3
    assert spark.sql("SELECT count(*) FROM haulspec_test.vehicle_info").first()[0] > 0
