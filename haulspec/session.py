"""Session settings the jobs are tuned for.

The jobs work with any SparkSession; this helper only bundles the settings
they assume: adaptive execution (runtime broadcast choice from measured sizes,
partition coalescing, skew-join splitting), UTC session time and Arrow for
pandas batches.  ``checkpoint_dir`` is applied only when the session has no
``spark.checkpoint.dir`` yet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from haulspec.sources.sinks import CHECKPOINT_CONF

TUNED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "haulspec",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**TUNED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    return spark
