"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from amity.session import build_session

TABLES = ("friend_list_lines", "profile_lines", "pair_lookups", "friend_list_exports")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="amity-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)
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


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _plain(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_plain(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Order-insensitive equality of two result tables, with a relative float tolerance."""
    assert list(actual.columns) == list(expected.columns)
    a = sorted(rows_of(actual), key=lambda r: repr([(x if not isinstance(x, float) else round(x, 6)) for x in r]))
    e = sorted(rows_of(expected), key=lambda r: repr([(x if not isinstance(x, float) else round(x, 6)) for x in r]))
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert abs(x - y) <= rel * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)
