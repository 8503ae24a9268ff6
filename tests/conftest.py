import datetime as dt
import math
import os
import tempfile

import pytest

from cloudspend.session import build_session
from cloudspend.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="cloudspend-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck_for(spark, folder):
    """The source tables of a folder in DuckDB, and the three flat billing tables built from them."""
    import duckdb
    from cloudspend.plans import attribution, base, billing, params
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.register("billing_fact", base.fact(spark, folder, params.DEFAULT_AS_OF).toArrow())
    con.register("billing_summary_all_accounts", billing.billing_summary_all_accounts(spark, folder).toArrow())
    con.register("ai_billing", attribution.ai_billing(spark, folder).toArrow())
    return con


@pytest.fixture(scope="session")
def duck(spark, sf):
    return duck_for(spark, sf)


@pytest.fixture(scope="session")
def duck_odd(spark, odd):
    return duck_for(spark, odd)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _sort_key(row):
    text = [(v is None, str(v)) for v in row if not isinstance(v, float)]
    nums = [(v is None, round(v, 6) if isinstance(v, float) else 0) for v in row if isinstance(v, float)]
    return text + nums


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual, expected, ordered=False):
    """Compare two row lists as multisets (or in order), floats within 1e-6."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x} != {y}"


def assert_matches_sql(df, con, sql, ordered=False):
    """A Spark result equals a DuckDB query, column names included."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_rows_equal(df.collect(), rel.fetchall(), ordered=ordered)


def copied_rows(df, column):
    """Whether a broadcast of the query's plan holds the column."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("BroadcastHashJoin" in line and column in line for line in plan.splitlines())
