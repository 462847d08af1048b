import datetime as dt
import math
import os
import tempfile

import pytest

from bookflow.config import local_session

RAW_TABLES = ("books_raw", "users_raw", "ratings_raw", "rating_updates", "author_aliases", "countries",
              "country_aliases")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="bookflow-test-")
    session = local_session(
        "bookflow-tests", cores="*", shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(store, "warehouse"),
            "spark.checkpoint.dir": os.path.join(store, "checkpoints"),
            "spark.bookflow.store.dir": os.path.join(store, "store"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    conns = {}

    def get(sf: str):
        if sf not in conns:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in RAW_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir(sf)}/{t}.parquet')")
            conns[sf] = con
        return conns[sf]

    return get


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, expected, ordered=False, tol=1e-9):
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e), f"row {i}: widths differ {g} vs {e}"
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"row {i}: {g} != {e}"
            else:
                assert a == b, f"row {i}: {g} != {e}"
