"""Statements and model cost without a user, on made-up lines with results worked out by hand."""

import datetime as dt

import pytest
from conftest import copied_rows

from cloudspend.operators import attribution as oa
from cloudspend.operators import chargeback as oc
from cloudspend.plans import attribution
from cloudspend.schemas import ACCOUNT_NAMES, BILLING_EXPORT, DAILY_USAGE

OWNERS = "project_id string, project_type string, user_email string"
DAYS = [dt.date(2026, 11, 30), dt.date(2026, 12, 1), dt.date(2026, 12, 2)]


@pytest.fixture(scope="module")
def tables(spark):
    def line(day, project, service, sku, cost, credit=None, account="A"):
        start = dt.datetime.combine(DAYS[day], dt.time(12))
        return (account, start, start, (project, project, []), (service,), (sku,), (None,), cost, credit and [(credit,), (None,)], (1.0, "count"))
    export = spark.createDataFrame([
        line(1, "shared", "Vertex AI", "Gemini 2.5 Pro", 100.0, -20.0),
        line(1, "shared", "Vertex AI", "Gemini 2.5 Pro Training", 5.0),
        line(2, "shared", "Vertex AI", "Gemini 2.5 Pro", 3.0),
        line(1, "shared", "Compute Engine", "Core", 7.0),
        line(0, "own", "Vertex AI", "Gemini 2.5 Pro", 11.0),
        line(1, "new", "Vertex AI", "Gemini 2.5 Pro", 13.0),
        line(1, "new", "Vertex AI", "Gemini 2.5 Pro", 13.0),
        line(2, None, "Vertex AI", "Gemini 2.5 Pro", 17.0, account="B"),
        line(1, None, "Support", None, 19.0, account="B"),
    ], BILLING_EXPORT)
    names = spark.createDataFrame([("A", "Lab - 4711", None), ("A", "Lab, renamed", None)], ACCOUNT_NAMES)
    owners = spark.createDataFrame([("shared", "shared", None), ("own", "single_user", "o@x"), ("new", "archived", "z@x")], OWNERS)
    calls = [(DAYS[1], "shared", "a@x", 3), (DAYS[1], "shared", None, 1), (DAYS[1], "new", "n@x", 1), (DAYS[2], "new", "n@x", 1), (DAYS[1], None, "q@x", 1)]
    usage = spark.createDataFrame([(day, project, user, "gemini-2.5-pro", n) for day, project, user, n in calls], DAILY_USAGE)
    return export, names, owners, usage


def test_every_line_is_charged_once(tables):
    export, names, owners, usage = tables
    charges = oc.monthly_chargeback(export, names, owners, usage)
    december = dt.date(2026, 12, 1)
    assert {tuple(r) for r in charges.collect()} == {
        (december, "4711", "shared", "a@x", 60.0), (december, "4711", "shared", "unattributed", 23.0), (december, "4711", "shared", None, 12.0),
        (dt.date(2026, 11, 1), "4711", "own", "o@x", 11.0), (december, "4711", "new", None, 26.0), (december, None, None, None, 36.0)}
    oc.require_whole_bill(charges, export)
    with pytest.raises(ValueError, match="add up"):
        oc.require_whole_bill(charges.where("user_email is null"), export)


def test_statements_leave_callers_on_the_executors(spark, sf, tables):
    export, names, owners, _ = tables
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    try:
        assert not copied_rows(oc.monthly_chargeback(export, names, owners, attribution.daily_usage(spark, sf)), "call_project_id")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_causes_of_unattributed_cost(spark, tables):
    export, names, owners, usage = tables
    other = spark.createDataFrame([(DAYS[1], "shared", None, "opus-4", 1)], DAILY_USAGE)
    costs = oa.user_costs(oa.ai_billing(export, names.limit(1)), owners, other)
    assert {tuple(r) for r in oc.unattributed_cost(costs, other).collect()} == {
        ("shared", "gemini-2.5-pro", "other models", 80.0, 1, DAYS[1], DAYS[1]), ("shared", "gemini-2.5-pro", "no calls", 3.0, 1, DAYS[2], DAYS[2])}


def test_projects_without_an_owner(tables):
    export, names, owners, usage = tables
    spend = oc.unowned_spend(oa.ai_billing(export, names.limit(1)), owners, usage)
    assert {tuple(r) for r in spend.collect()} == {("new", 26.0, DAYS[1], 1, "n@x"), (None, 17.0, DAYS[2], 0, None)}


def test_statements_of_odd_tables_add_up(spark, odd):
    assert attribution.monthly_chargeback(spark, odd).count() > 0
