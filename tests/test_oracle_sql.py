"""Each stored DuckDB statement against the Spark query of the same name."""

import importlib
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from haulspec.plans.sql import oracle_queries

TABLES = ["telemetry", "weight_spectra", "gradient_spectra", "spectra_outliers", "vehicle_info",
          "vehicle_config", "engine_spectra", "fuel_map_points"]
MODULES = ["spectra", "cf", "embedding", "metadata", "engine", "telemetry", "fleet", "matching"]


def query_function(name):
    for m in MODULES:
        mod = importlib.import_module(f"haulspec.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duck_result(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def normalise(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            col = df[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            midnight = (col.dropna() == col.dropna().dt.normalize()).all()
            fmt = "%Y-%m-%d" if midnight else "%Y-%m-%d %H:%M:%S.%f"
            df[c] = col.dt.strftime(fmt)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: str(v) if v is not None and not (isinstance(v, float) and np.isnan(v)) else None)
    keys = [c for c in df.columns]
    sort_frame = df.copy()
    for c in keys:
        if pd.api.types.is_float_dtype(sort_frame[c]):
            sort_frame[c] = sort_frame[c].round(6)
    order = sort_frame.sort_values(keys, na_position="first").index
    return df.loc[order].reset_index(drop=True)


def assert_frames_equal(got, expected):
    assert sorted(got.columns) == sorted(expected.columns)
    got = normalise(got[list(expected.columns)])
    expected = normalise(expected)
    assert len(got) == len(expected)
    for c in expected.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_numeric_dtype(b) or pd.api.types.is_numeric_dtype(a):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=1e-7, atol=1e-9), c
        else:
            assert a.tolist() == b.tolist(), c


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, sf01, name):
    expected = duck_result(sf01, oracle_queries()[name])
    got = query_function(name)(spark, sf01).toPandas()
    assert_frames_equal(got, expected)
