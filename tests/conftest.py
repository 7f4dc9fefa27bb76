"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from tollbook.sources.tables import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="tollbook-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tollbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work + "/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("float", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", format(decimal.Decimal(v), "f"))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", "")
    return ("str", str(v))


def _sort_key(row):
    return tuple((t, str(x)) for t, x in row)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str, float_tol: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        for (tg, vg), (te, ve) in zip(g, e):
            if tg == "float" or te == "float":
                assert math.isclose(float(vg), float(ve), rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert (tg, vg) == (te, ve), (g, e)
