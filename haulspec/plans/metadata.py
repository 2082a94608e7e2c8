"""Fleet master data: powertrain enrichment, configuration counts, spectra cleaning.

Descriptions are compared exactly (case and spaces matter) and nulls count
as a value of their own, as registered.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import SCHEMAS, read_table

log = logging.getLogger("haulspec")

DESCRIPTIONS = [
    "vehicle_model", "engine_description", "transmission_description",
    "rear_axle_ratio_description", "tire_size_description",
]
CONFIG_COLUMNS = DESCRIPTIONS + ["fin"]


def enrich(info: DataFrame, config: DataFrame) -> DataFrame:
    """Fleet rows left-joined to registrations; a vin registered twice gives two rows."""
    return info.join(config, "vin", "left").select(
        "vin", "sales_group", "fuel_cons_l_per_100km", *CONFIG_COLUMNS
    )


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_table(spark, data_dir, "vehicle_info"),
                  read_table(spark, data_dir, "vehicle_config"))


def cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column (null counted once when present) in one aggregate."""
    aggs = []
    for c in columns:
        aggs.append(F.count_distinct(c).alias(f"d_{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"n_{c}"))
    stats = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', CAST(d_{c} + coalesce(n_{c}, 0) AS BIGINT), coalesce(n_{c}, 0) = 1"
        for c in columns
    )
    return stats.selectExpr(
        f"stack({len(columns)}, {rows}) AS (column_name, distinct_values, has_null)"
    )


def group_mapping(df: DataFrame) -> DataFrame:
    """Distinct (sales_group, engine_description) with the trucks carrying it."""
    return df.groupBy("sales_group", "engine_description").agg(
        F.count_distinct("vin").alias("trucks")
    )


def powertrain_enrichment_job(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Enriched fleet table and sales-group mapping, stored; distinct counts logged."""
    run = out_dir or new_run_dir(spark, "powertrain_enrichment")
    table = write_table(enriched(spark, data_dir), f"{run}/vehicle_info_enriched")
    write_table(group_mapping(table), f"{run}/sales_group_mapping")
    counts = {r["column_name"]: r["distinct_values"]
              for r in cardinality(table, CONFIG_COLUMNS).collect()}
    log.info("distinct values per description column: %s", counts)
    return table


def config_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each description column of the enriched fleet table."""
    return cardinality(enriched(spark, data_dir), CONFIG_COLUMNS)


def config_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks per five-column powertrain configuration, most common first."""
    return (
        enriched(spark, data_dir).groupBy(*DESCRIPTIONS)
        .agg(F.count_distinct("vin").alias("trucks"))
        .orderBy(F.col("trucks").desc(), *[F.col(c).asc_nulls_first() for c in DESCRIPTIONS])
    )


def sales_group_mapping(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Engine descriptions per sales group with their trucks, stored as ``mapping``."""
    run = out_dir or new_run_dir(spark, "sales_group_mapping")
    return write_table(group_mapping(enriched(spark, data_dir)), f"{run}/mapping")


def clean_engine_spectra(spectra: DataFrame, info: DataFrame) -> DataFrame:
    """Rows whose (vin, sales_group) occurs in the fleet table, as a multiset."""
    keys = info.select("vin", "sales_group")
    return spectra.join(keys, ["vin", "sales_group"], "left_semi")


def cleaned_engine_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_engine_spectra(read_table(spark, data_dir, "engine_spectra"),
                                read_table(spark, data_dir, "vehicle_info"))


def audit(before: DataFrame, after: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct trucks per sales group before and after cleaning and in the fleet table."""
    def trucks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sales_group").agg(F.count_distinct("vin").alias(name))

    return (
        trucks(before, "trucks_before")
        .join(trucks(after, "trucks_after"), "sales_group", "full")
        .join(trucks(info, "trucks_info"), "sales_group", "full")
        .select(
            "sales_group",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("trucks_before", "trucks_after", "trucks_info")],
        )
        .withColumn("matches", F.col("trucks_after") == F.col("trucks_info"))
    )


def engine_spectra_cleaning_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Cleaned engine spectra stored partitioned by sales group, with the audit."""
    run = out_dir or new_run_dir(spark, "engine_spectra_cleaning")
    raw = read_table(spark, data_dir, "engine_spectra")
    info = read_table(spark, data_dir, "vehicle_info")
    write_table(clean_engine_spectra(raw, info), f"{run}/engine_spectra_cleaned",
                partition_by=["sales_group"])
    columns = [f.name for f in SCHEMAS["engine_spectra"].fields]
    cleaned = spark.read.parquet(f"{run}/engine_spectra_cleaned").select(*columns)
    report = write_table(audit(raw, cleaned, info), f"{run}/audit")
    log.info("cleaning audit: %s", [r.asDict() for r in report.orderBy("sales_group").collect()])
    return cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks per sales group before and after cleaning against the fleet table."""
    raw = read_table(spark, data_dir, "engine_spectra")
    info = read_table(spark, data_dir, "vehicle_info")
    return audit(raw, clean_engine_spectra(raw, info), info)
