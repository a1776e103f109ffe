"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB
comparison helper.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tablelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


TABLES = ["air_readings", "score_files", "staff", "depts", "product_sales", "text_lines"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("t", v.isoformat())
    return ("v", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "nan" or b[0] == "nan":
        return a == b
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], (int, float)):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=1e-9)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], (int, float)):
        return math.isclose(b[1], float(a[1]), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple(
        (t[0], round(t[1], 6)) if t[0] == "f" else (t[0], str(t[1:])) for t in row
    )


def assert_same_rows(actual: list, expected: list, ordered: bool = False, rel: float = 1e-9) -> None:
    """Compare result rows as multisets (or sequences), floats within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            assert _close(x, y, rel), f"row {i}: {ra} != {re_}"


@pytest.fixture(scope="session")
def oracle():
    """``oracle(df, data_dir, sql, ordered=False)`` checks a Spark result against DuckDB."""

    def check(df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
        actual = [tuple(r) for r in df.collect()]
        expected = duckdb_rows(data_dir, sql)
        assert_same_rows(actual, expected, ordered=ordered, rel=rel)
        return actual

    return check
