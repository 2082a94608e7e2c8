"""Named tables that a new run replaces safely.

Each write goes to a folder of its own.  Only when it is complete does a row in
the ``versions`` log name that folder as the table's current version, so a
reader sees the old table or the new one, never a mixture, and a failed run
changes nothing.  Earlier versions stay on disk.

Current tables can be read by name, also in SQL: opening a warehouse enters
them, and the input tables, in the session's own catalog as
``<database>.<table>``.  A later session that opens the same folder finds the
tables of the last run.  Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulspec.sources.tables import SCHEMAS, check_schema, table_path

VERSIONS = "table_name string, version bigint, path string"


class Warehouse:
    """Tables below ``folder``; ``data_dir`` holds the input tables as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str, inputs: list[str], database: str = "haulspec"):
        self.spark, self.folder, self.database = spark, folder.rstrip("/"), database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # Tables that an earlier warehouse of the session left under this name.
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                spark.sql(f"DROP TABLE {self._name(table.name)}")
        for name in inputs:
            self._enter(name, table_path(data_dir, name))
        for row in self._current():
            self._enter(row["table_name"], row["path"])

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def _current(self) -> list:
        """The last version of every table, a row for each."""
        latest = self._log().groupBy("table_name").agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version"))
        return latest.collect()

    def _enter(self, table: str, path: str) -> None:
        """Point a name of the catalog to a folder; the files of an earlier one stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")
        self.spark.catalog.createTable(self._name(table), path=path, source="parquet")

    def read(self, table: str) -> DataFrame:
        """A table by its name; inputs are checked against their declared schema."""
        found = self.spark.table(self._name(table))
        return check_schema(found, table) if table in SCHEMAS else found

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the new content of ``table``, which they may themselves be made from."""
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        last = max((row["version"] for row in self._current()), default=0)
        self.spark.createDataFrame([(table, last + 1, path)], VERSIONS).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/versions"
        )
        self._enter(table, path)
        return self.read(table)
