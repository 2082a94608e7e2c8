"""Declared schemas of the fleet input tables and a strict reader.

Every job reads its inputs through :func:`read_table`, which compares the
file schema with the declared one (names and types; nullability is not
enforced) and raises :class:`SchemaMismatch` on any difference.  The result
is projected to the declared column order, so downstream code can rely on
it and Catalyst prunes unused columns at the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()
_L = T.LongType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "telemetry": _schema(
        ("vin", _S), ("ts", _TS), ("received_at", _TS), ("weight_kg", _D),
        ("grade_pct", _D), ("engine_speed_rpm", _D), ("torque_nm", _D),
        ("distance_km", _D),
    ),
    "weight_spectra": _schema(
        ("vin", _S), ("sales_group", _I), ("x1_interval", _S), ("count", _D),
    ),
    "gradient_spectra": _schema(
        ("vin", _S), ("sales_group", _I), ("x1_interval", _S), ("count", _D),
    ),
    "spectra_outliers": _schema(("vin", _S)),
    "vehicle_info": _schema(
        ("vin", _S), ("sales_group", _I), ("fuel_cons_l_per_100km", _D),
    ),
    "vehicle_config": _schema(
        ("vin", _S), ("vehicle_model", _S), ("engine_description", _S),
        ("transmission_description", _S), ("rear_axle_ratio_description", _S),
        ("tire_size_description", _S), ("fin", _S),
    ),
    "engine_spectra": _schema(
        ("vin", _S), ("sales_group", _I), ("ls_config_id", _I),
        ("x1_signal_id", _S), ("x2_signal_id", _S), ("x1_quantized", _I),
        ("x2_quantized", _I), ("x1_interval", _S), ("x2_interval", _S),
        ("x1_value_to_text", _S), ("x2_value_to_text", _S), ("count", _D),
    ),
    "truck_costs": _schema(
        ("vin", _S), ("customer_id", _L), ("month", _DATE), ("distance_km", _D), ("fuel_eur", _D),
        ("toll_eur", _D), ("maintenance_eur", _D), ("driver_eur", _D), ("capital_eur", _D),
    ),
    "fuel_map_points": _schema(
        ("engine_map_name", _S), ("engine_speed", _D), ("torque", _D),
        ("spec_fuel_cons", _D),
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` projected to the declared schema of ``name`` or raise."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(data_dir, name)), name)
