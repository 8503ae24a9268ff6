"""The billing fact and its loads on made-up lines with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloudspend.operators import billing as ob
from cloudspend.plans.billing import billing_fact_refresh
from cloudspend.schemas import ACCOUNT_NAMES, BILLING_EXPORT, PROJECT_TEAMS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 31, 9, 30, tzinfo=UTC)
EDGE = AS_OF - dt.timedelta(days=90)


def line(account="A-1", start=dt.datetime(2026, 12, 1, 23, 59, tzinfo=UTC), project=None, service=None, cost=1.0, credits=None, late=1):
    return (account, start, start + dt.timedelta(hours=late), project, (service,), ("sku",), ("eu",), cost, credits, (2.0, "h"))


LABELS = [("workspacenamespace", "ns"), ("workspacename", "ws"), ("WorkspaceName", "other"), ("team", "ignored")]
LINES = [
    line(project=("terra-1", "One", LABELS), service="Compute Engine", cost=10.0, credits=[(-2.0,), (None,), (-0.5,)]),
    line(project=("p", "Two", None), service="Cloud Storage"), line(project=("p", "Two", None), service="Cloud Storage"),
    line(project=("Terra-2", "Three", []), service="Claude by a partner", credits=[]),
    line(service="Support", cost=-3.0), line(service="networking"), line(service=None),
    line("B-2", service="Networking", late=30), line(start=EDGE), line(start=EDGE - dt.timedelta(microseconds=1)),
]
DAY = dt.date(2026, 12, 1)


def row(project=(None, None, "Account-level", None, None, None), service=(None, "Other"), cost=(1.0, 1.0), account=("A-1", "Account"), day=DAY):
    return (*account, day, *project, *service, "sku", "eu", *cost, 2.0, "h")


EXPECTED = [
    row(("terra-1", "One", "Terra", "ns", "ws", None), ("Compute Engine", "Compute"), (10.0, 7.5)),
    *[row(("p", "Two", "Non-Terra", None, None, "blue"), ("Cloud Storage", "Storage"))] * 2,
    row(("Terra-2", "Three", "Non-Terra", None, None, None), ("Claude by a partner", "Vertex AI")),
    row(service=("Support", "Support"), cost=(-3.0, -3.0)), row(service=("networking", "Other")), row(), row(day=EDGE.date()),
]
ELSEWHERE = [row(service=("Networking", "Networking"), account=("B-2", None)), row(day=EDGE.date())]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(LINES, BILLING_EXPORT), spark.createDataFrame([("A-1", "Account", AS_OF), ("C-3", "Idle", AS_OF)], ACCOUNT_NAMES),
            spark.createDataFrame([("p", "blue", AS_OF), ("q", "red", AS_OF)], PROJECT_TEAMS))


def test_fact_rows(tables):
    assert sorted(map(tuple, ob.billing_fact(*tables, AS_OF).collect()), key=str) == sorted(EXPECTED, key=str)
    assert sorted(map(tuple, ob.billing_summary_all_accounts(*tables).collect()), key=str) == sorted(EXPECTED + ELSEWHERE, key=str)


def test_repeated_workspace_labels_fail(spark, tables):
    twice = spark.createDataFrame([line(project=("terra-1", "One", [("workspacename", "a"), ("workspacename", "b")]))], BILLING_EXPORT)
    with pytest.raises(Exception, match="workspacename"):
        ob.billing_fact(twice, *tables[1:], AS_OF).collect()


def test_lines_are_not_shuffled_before_the_joins(tables):
    for df in (ob.billing_fact(*tables, AS_OF), ob.billing_summary_all_accounts(*tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Source tables with the made-up lines."""
    root = tmp_path_factory.mktemp("source")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    write(LINES, BILLING_EXPORT, "billing_export")
    write([("billingAccounts/A-1", "Account", True, None), ("billingAccounts/C-3", "Idle", True, None)],
          "name string, displayName string, open boolean, masterBillingAccount string", "billing_accounts")
    write([("p", "Two", {"team": "blue"}, "ACTIVE", AS_OF)], "projectId string, name string, labels map<string,string>, lifecycleState string, createTime timestamp",
          "project_listing")
    return str(root)
