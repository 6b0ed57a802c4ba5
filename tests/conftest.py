import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tickets", "ticket_intake", "token_states", "search_requests", "departments", "phrasebooks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vectorlens-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("vectorlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="vectorlens-run-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)) and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, tol: float = 1e-6):
    """The Spark result equals DuckDB's answer to ``sql`` as a multiset of rows."""
    cols = df.columns
    got = df.collect()
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(cols) == set(names), (cols, names)
    g = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=repr)
    e = sorted((tuple(_norm(r[c]) for c in cols) for r in exp), key=repr)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol, (a, b)
            else:
                assert x == y, (a, b)
