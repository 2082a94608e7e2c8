"""The batch workflow as a graph of named tables.

Each stage names the tables it reads, inputs or results of other stages, and
builds one table.  A full run builds them in the order of that graph and each
reads what is stored, so nothing is computed twice.  ``rerun`` builds some
stages again from the stored tables, for instance after a failure or a change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import fuelmap as fm
from haulspec.operators import lemp as lp
from haulspec.operators import spectra as sp
from haulspec.plans.embedding import COORDS, cf_from_coordinates, embed_spectra
from haulspec.plans.metadata import clean_engine_spectra, enrich, group_mapping
from haulspec.sources.sinks import new_run_dir, shared_dir, write_table
from haulspec.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stage:
    reads: tuple[str, ...]
    #: Called with a folder for intermediate tables and the tables in ``reads``.
    build: Callable[..., DataFrame]


def _embedding(spectrum: str) -> Callable[..., DataFrame]:
    def build(run: str, spectra: DataFrame, outliers: DataFrame) -> DataFrame:
        kept = sp.exclude_outliers(spectra, outliers)
        return embed_spectra(kept, sp.vin_groups(spectra), spectrum, run).table

    return build


def _challenge_factor(run: str, weight: DataFrame, gradient: DataFrame, info: DataFrame) -> DataFrame:
    # A truck filed under two sales groups has two rows with the same coordinates.
    weight, gradient = (table.select("vin", *COORDS).distinct() for table in (weight, gradient))
    return cf_from_coordinates(weight, gradient, info, run)


def _lemp(run: str, ready: DataFrame, penalty: DataFrame) -> DataFrame:
    return lp.lemp(write_table(lp.lemp_raw(ready, penalty), f"{run}/lemp_raw"))


def _fleet_kpis(run: str, info: DataFrame, cf: DataFrame, lemp: DataFrame) -> DataFrame:
    return info.join(cf.select("vin", "cf"), "vin", "left").join(lemp.select("vin", "lemp"), "vin", "left")


STAGES = {
    "weight_embedding_job": Stage(("weight_spectra", "spectra_outliers"), _embedding("weight")),
    "gradient_embedding_job": Stage(("gradient_spectra", "spectra_outliers"), _embedding("gradient")),
    "challenge_factor_job": Stage(("weight_embedding_job", "gradient_embedding_job", "vehicle_info"), _challenge_factor),
    "powertrain_enrichment_job": Stage(("vehicle_info", "vehicle_config"), lambda run, info, config: enrich(info, config)),
    "sales_group_mapping": Stage(("powertrain_enrichment_job",), lambda run, enriched: group_mapping(enriched)),
    "engine_spectra_cleaning_job": Stage(
        ("engine_spectra", "vehicle_info"), lambda run, spectra, info: clean_engine_spectra(spectra, info)),
    "fuel_map_gridding_job": Stage(("fuel_map_points",), lambda run, points: fm.gridded_map(points)),
    "engine_penalty_map": Stage(
        ("fuel_map_gridding_job",), lambda run, grid: fm.penalty_map(fm.power_levels(fm.trimmed_map(grid)))),
    "kpi_ready_spectra_job": Stage(
        ("engine_spectra_cleaning_job", "fuel_map_gridding_job"), lambda run, cleaned, grid: lp.kpi_ready(cleaned, grid)),
    "lemp_job": Stage(("kpi_ready_spectra_job", "engine_penalty_map"), _lemp),
    "fleet_kpis": Stage(("vehicle_info", "challenge_factor_job", "lemp_job"), _fleet_kpis),
}
INPUTS = sorted({table for stage in STAGES.values() for table in stage.reads} - set(STAGES))


def open_warehouse(spark: SparkSession, data_dir: str, folder: str | None = None) -> Warehouse:
    """The stored tables made from ``data_dir``; by default they lie in the shared folder."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, folder or f"{shared_dir(spark)}/haulspec/warehouse/{key}", data_dir, INPUTS, f"haulspec_{key}")


def rerun(tables: Warehouse, stages: Iterable[str]) -> None:
    """Build the given stages again, in the order of the graph, from the tables as they are stored."""
    wanted = set(stages)
    if unknown := wanted - set(STAGES):
        raise ValueError(f"no such stages: {sorted(unknown)}")
    for name in TopologicalSorter({name: stage.reads for name, stage in STAGES.items()}).static_order():
        if name in wanted:
            stage = STAGES[name]
            run = new_run_dir(tables.spark, f"warehouse-{name}")
            tables.replace(name, stage.build(run, *map(tables.read, stage.reads)))


def summary(tables: Warehouse) -> DataFrame:
    """Rows and distinct trucks of every stored stage."""
    frames = []
    for name in STAGES:
        table = tables.read(name)
        trucks = F.count_distinct("vin") if "vin" in table.columns else F.lit(None)
        frames.append(table.agg(F.count(F.lit(1)).alias("table_rows"), trucks.cast("bigint").alias("trucks")).select(
            F.lit(name).alias("stage"), "table_rows", "trucks"
        ))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def kpi_warehouse_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the whole workflow into named tables and report their sizes."""
    tables = open_warehouse(spark, data_dir, folder)
    rerun(tables, STAGES)
    return summary(tables)
