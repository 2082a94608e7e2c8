"""The whole chain: raw telemetry and master data to both KPIs per truck.

1. spectra from telemetry (copies once, faulty samples quarantined);
2. powertrain enrichment of the fleet table;
3. weight and gradient spectra in the fleet layout, outliers removed,
   3-D embeddings of their W1 distances;
4. challenge factor from both embeddings regressed on fuel use;
5. engine spectra cleaned against the fleet table, gridded fuel maps,
   KPI-ready mileage fractions, penalty maps and LEMP.

Every stage stores its table under one run folder, so a failed run can be
inspected stage by stage and the stored tables cut the lineage between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import fuelmap as fm
from haulspec.operators import lemp as lp
from haulspec.operators import spectra as sp
from haulspec.operators import telemetry as tm
from haulspec.plans.embedding import cf_from_coordinates, embed_spectra
from haulspec.plans.metadata import clean_engine_spectra, powertrain_enrichment_job
from haulspec.plans.telemetry import spectra_from_telemetry_job
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table


def fleet_kpi_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Challenge factor and LEMP per truck, side by side, from raw inputs."""
    run = out_dir or new_run_dir(spark, "fleet_kpi")
    info = read_table(spark, data_dir, "vehicle_info")
    outliers = read_table(spark, data_dir, "spectra_outliers")
    spectra = spectra_from_telemetry_job(spark, data_dir, out_dir=f"{run}/telemetry")
    powertrain_enrichment_job(spark, data_dir, out_dir=f"{run}/powertrain")
    labels = tm.label_tables(spectra)
    groups = info.select("vin", "sales_group")

    embeddings = {}
    for s in ("weight", "gradient"):
        table = labels[f"{s}_spectra"].join(groups, "vin").select(
            "vin", "sales_group", "x1_interval", "count"
        )
        kept = sp.exclude_outliers(table, outliers)
        embeddings[s] = embed_spectra(kept, sp.vin_groups(table), s, f"{run}/{s}").embedding.coords
    cf = cf_from_coordinates(embeddings["weight"], embeddings["gradient"], info, f"{run}/cf")

    engine = clean_engine_spectra(labels["engine_spectra"].join(groups, "vin"), info)
    grid = write_table(fm.gridded_map(read_table(spark, data_dir, "fuel_map_points")),
                       f"{run}/fuel_map_grid")
    ready = write_table(lp.kpi_ready(engine, grid), f"{run}/kpi_ready_spectra")
    penalty = write_table(fm.penalty_map(fm.power_levels(fm.trimmed_map(grid))),
                          f"{run}/penalty_map")
    raw = write_table(lp.lemp_raw(ready, penalty), f"{run}/lemp_raw")
    scores = write_table(lp.lemp(raw), f"{run}/lemp")

    both = cf.select("vin", "cf", "fit_r2").join(
        scores.select("vin", "engine_map", "lemp_raw", "uncovered", "lemp"), "vin", "full"
    )
    return write_table(
        both.join(groups, "vin", "left").select(
            "vin", "sales_group", "cf", "fit_r2", "engine_map", "lemp_raw", "uncovered", "lemp"
        ),
        f"{run}/fleet_kpis",
    )
