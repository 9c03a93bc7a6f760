"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one copy of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)


# the small scale plus the copy full of NULLs, repeated rows and repeated keys
ORACLE_DIRS = ["sf0.001", "odd"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="quarry-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-ckpt-"))
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            return v.to_pydatetime()
    except ImportError:
        pass
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if isinstance(v, (int, decimal.Decimal)) and f.is_integer():
            return int(v)
        return int(f) if f.is_integer() and abs(f) < 2**53 else f
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key_part(x):
    # numbers sort by value: whole numbers exactly, others to six significant digits so that
    # values equal up to rounding stay next to each other on both sides
    if isinstance(x, int) and not isinstance(x, bool):
        return (False, "num", float(x))
    if isinstance(x, float):
        return (False, "num", float(f"{x:.6g}"))
    return (x is None, str(type(x)), str(x))


def _sort_key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_bag(sdf, sql: str, base_dir: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a bag (or a list), column names included."""
    con = duck(base_dir)
    expected = con.execute(sql).df()
    cols = list(sdf.columns)
    assert cols == list(expected.columns), f"columns differ: {cols} vs {list(expected.columns)}"
    got_rows = rows_of([r.asDict() for r in sdf.collect()], cols)
    exp_rows = rows_of(expected.to_dict("records"), cols)
    if not ordered:
        got_rows.sort(key=_sort_key)
        exp_rows.sort(key=_sort_key)
    assert len(got_rows) == len(exp_rows), f"row counts differ: {len(got_rows)} vs {len(exp_rows)}"
    for i, (g, e) in enumerate(zip(got_rows, exp_rows)):
        assert _close(g, e), f"row {i} differs:\n got {g}\n exp {e}"
