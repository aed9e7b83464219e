"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ["rides", "station_overrides", "vaults", "vault_items", "vault_users", "webhook_responses"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("spokes-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()


def normalize(value, digits: int = 9):
    """Plain Python values for comparing Spark and DuckDB results.

    Rows and structs become dicts, intervals become seconds, and floats keep
    ``digits`` significant digits.
    """
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return {k: normalize(v, digits) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v, digits) for v in value]
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    return value


def spark_rows(df, digits: int = 9) -> list:
    return [normalize(r, digits) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> list:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [normalize(dict(zip(names, r)), digits) for r in cur.fetchall()]


def same_rows(left: list, right: list) -> bool:
    return sorted(map(repr, left)) == sorted(map(repr, right))


def assert_same_rows(left: list, right: list) -> None:
    a, b = sorted(map(repr, left)), sorted(map(repr, right))
    if a != b:
        only_left = [x for x in a if x not in set(b)][:5]
        only_right = [x for x in b if x not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows\nonly in first: {only_left}\nonly in second: {only_right}")
