"""Shared fixtures: one local session, the input folders, and result comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pytest

from lakeops.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 8, app="lakeops-tests", checkpoint_dir=tempfile.mkdtemp(prefix="lakeops-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) \
        else os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the scale folders")
    return odd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        try:
            v = v.to_pydatetime()
        except Exception:
            return None
    if isinstance(v, (datetime, date)):
        return v.isoformat(sep=" ") if isinstance(v, datetime) else v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], df.columns


def duck_rows(sql: str, data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], cols


def assert_same_rows(got, want):
    g_rows, g_cols = got
    w_rows, w_cols = want
    assert [c.lower() for c in g_cols] == [c.lower() for c in w_cols], (g_cols, w_cols)
    g, w = Counter(g_rows), Counter(w_rows)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
