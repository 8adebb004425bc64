"""Shared fixtures: one local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

TABLES = [
    "access_log", "text_files", "customer_dim", "dob_updates", "order_messages",
    "reviews_raw", "screenings", "image_files", "model_scores", "model_classes",
    "image_tensors",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from sparkworks.session import build_session

    scratch = tempfile.mkdtemp(prefix="sparkworks-tests-")
    s = build_session("sparkworks-tests", master="local[*]", shuffle_partitions=8,
                      checkpoint_dir=scratch)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    rel = con.sql(sql)
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the DuckDB statement hold the same rows, as a multiset."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs: {g} != {w}"
