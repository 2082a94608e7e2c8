"""Telemetry queries: validation, de-duplication, spectra, incremental merge, arrival delays."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.operators import sketches as sk
from haulspec.operators import telemetry as tm
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import read_table

# Arrival time (UTC) that splits the telemetry into an earlier and a later batch.
BATCH_SPLIT = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def store_samples(telemetry: DataFrame, path: str) -> DataFrame:
    """Store each distinct sample once, valid and quarantined ones (with their reason) in folders of their own."""
    return write_table(tm.validated_samples(telemetry), path, ["valid"])


def telemetry_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per truck: all rows, re-sent copies, quarantined and valid samples, which are stored."""
    run = out_dir or new_run_dir(spark, "telemetry_validation")
    return tm.validation_counts(store_samples(_telemetry(spark, data_dir), f"{run}/samples"))


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each telemetry sample once (rows equal in all columns, nulls included, are copies)."""
    return _telemetry(spark, data_dir).distinct()


def spectra_from_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, gradient and engine spectra per truck from raw samples."""
    return tm.build_spectra(_telemetry(spark, data_dir))


def spectra_from_telemetry_job(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Spectra from telemetry, stored with the quarantined and valid samples and label tables."""
    run = out_dir or new_run_dir(spark, "spectra_from_telemetry")
    samples = store_samples(_telemetry(spark, data_dir), f"{run}/samples")
    spectra = write_table(tm.spectra_from_samples(samples), f"{run}/spectra")
    for name, table in tm.label_tables(spectra).items():
        table.write.parquet(f"{run}/{name}")
    return spectra


@dataclass(frozen=True)
class StoredSpectra:
    """Spectra and the folders of the samples that they already count."""

    spectra: DataFrame
    seen: tuple[str, ...]


def fold_batch(batch: DataFrame, stored: StoredSpectra | None, run: str) -> StoredSpectra:
    """Add a batch of telemetry to stored spectra, or start with it; stores the result below ``run``.

    Samples that an earlier batch holds too count once.
    """
    if stored is None:
        fresh = write_table(batch.select(*tm.TELEMETRY_COLUMNS).distinct(), f"{run}/seen")
        return StoredSpectra(write_table(tm.spectra_from_samples(fresh), f"{run}/spectra"), (f"{run}/seen",))
    seen = batch.sparkSession.read.parquet(*stored.seen)
    fresh = write_table(tm.unseen(batch, seen), f"{run}/seen")
    merged = tm.merge_spectra(stored.spectra, tm.spectra_from_samples(fresh))
    return StoredSpectra(write_table(merged, f"{run}/spectra"), (*stored.seen, f"{run}/seen"))


def spectra_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectra built from samples received before the split, then updated with the rest."""
    t = _telemetry(spark, data_dir)
    utc_split = F.timestamp_seconds(F.lit(int(BATCH_SPLIT.timestamp())))
    run = new_run_dir(spark, "spectra_incremental")
    earlier = fold_batch(t.where(F.col("received_at") < utc_split), None, f"{run}/1")
    return fold_batch(t.where(F.col("received_at") >= utc_split), earlier, f"{run}/2").spectra


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: distinct samples, samples over a day late and the largest delay."""
    rows = _telemetry(spark, data_dir).distinct()
    delay = tm.delay_seconds(F.col("ts"), F.col("received_at"))
    return rows.groupBy(tm.utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 86400, 1)).alias("rows_late_1d"),
        F.max(delay).alias("max_delay_s"),
    )


def telemetry_active_trucks_approx(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.02) -> DataFrame:
    """Approximate distinct trucks per day and sales group (HyperLogLog++)."""
    info = read_table(spark, data_dir, "vehicle_info").select("vin", "sales_group")
    # One row per truck and day before the join, so that a truck with many samples is no hot key.
    days = _telemetry(spark, data_dir).select("vin", tm.utc_day(F.col("ts")).alias("day")).distinct()
    return days.join(info, "vin", "left").groupBy("day", "sales_group").agg(
        F.approx_count_distinct("vin", rsd).cast("double").alias("trucks_est")
    )


def telemetry_span_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active trucks and payload levels of the last 7 and 30 days of every day.

    One summary per day and sales group is stored; the report reads nothing else.
    """
    run = out_dir or new_run_dir(spark, "telemetry_spans")
    groups = read_table(spark, data_dir, "vehicle_info").select("vin", "sales_group")
    daily = write_table(sk.daily_summaries(_telemetry(spark, data_dir).distinct(), groups), f"{run}/daily")
    return write_table(sk.span_report(daily, [7, 30]), f"{run}/report")
