import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from sparkwright.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="sparkwright-tests", conf={"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def duck_connection(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows(records, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def assert_matches_sql(df, sql, sf_dir, digits=6):
    got = rows(df.collect(), digits)
    want = rows(duck_connection(sf_dir).execute(sql).fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
