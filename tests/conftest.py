"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from feedlane.session import local_session

TABLES = [
    "click_messages", "offset_marks", "click_seed", "wide_cells", "shop_docs", "crawl_coupons",
    "bill_feed", "biz_districts", "brand_feed", "merchant_params", "survey_answers", "svm_points",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A test-data folder: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, "feedlane-tests", tempfile.mkdtemp(prefix="feedlane-tests-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize("UTC") if value.tzinfo is None else value.tz_convert("UTC")
        return value.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows_of(records) -> list[tuple]:
    rows = [tuple(_normal(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, columns=None):
    """The Spark result equals the DuckDB answer as a multiset of rows (doubles to 6 places)."""
    columns = columns or spark_df.columns
    got = rows_of(spark_df.select(*columns).collect())
    want_rel = con.sql(sql)
    names = want_rel.columns
    want = rows_of(tuple(r[names.index(c)] for c in columns) for r in want_rel.fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
