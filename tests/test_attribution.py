"""Attribution of model cost on hand-worked cases. All users and projects are made up."""

import datetime as dt

import pytest
from conftest import copied_rows
from pyspark.sql import functions as F

from cloudspend.functions import models
from cloudspend.operators import attribution as oa
from cloudspend.plans import attribution
from cloudspend.schemas import AI_BILLING, DAILY_USAGE

DAY = dt.date(2026, 12, 1)
OWNERS = "project_id string, project_type string, user_email string"


def billed(spark, *lines):
    rows = [("A", "Account", DAY, project, "Vertex AI", sku, None, net, net, usage, "count", None) for project, sku, net, usage in lines]
    return spark.createDataFrame(rows, AI_BILLING)


def attributed(spark, lines, calls, summed):
    usage = spark.createDataFrame([(DAY, *c) for c in calls], DAILY_USAGE)
    owners = spark.createDataFrame([("shared", "shared", None), ("own", "single_user", "o@x"), ("other", "archived", "z@x")], OWNERS)
    ai = billed(spark, *lines)
    costs = oa.user_costs(oa.summed_billing(ai) if summed else ai, owners, usage)
    return costs, ai, owners


@pytest.mark.parametrize("summed", [False, True])
def test_shared_cost_follows_requests(spark, summed):
    lines = [("shared", "Gemini 2.5 Pro", 100.0, 40.0), ("shared", "Gemini 2.5 Flash", 100.0, 1.0), ("own", "Gemini 2.5 Pro", 7.0, 2.0),
             ("other", "Gemini 2.5 Pro", 5.0, 1.0), ("unlisted", "Gemini 2.5 Pro", 5.0, 1.0)]
    calls = [("shared", "a@x", "gemini-2.5-pro", 3), ("shared", "b@x", "gemini-2.5-pro", 1), ("own", "a@x", "gemini-2.5-pro", 9)]
    costs, _, _ = attributed(spark, lines, calls, summed)
    got = {(r.user_email, r.cost, r.usage_amount, r.attribution_method) for r in costs.collect()}
    assert got == {("a@x", 75.0, 30.0, "proportional"), ("b@x", 25.0, 10.0, "proportional"),
                   ("unattributed", 100.0, 1.0, "unattributed"), ("o@x", 7.0, 2.0, "direct")}


def test_lines_are_summed_whatever_they_cost(spark):
    lines = [("shared", "Gemini 2.5 Pro", 100.0, 40.0), ("shared", "Gemini 2.5 Pro", 7.0, 2.0), ("shared", "Gemini 2.5 Flash", 1.0, 1.0)]
    got = {(r.sku_description, r.net_cost, r.usage_amount) for r in oa.summed_billing(billed(spark, *lines)).collect()}
    assert got == {("Gemini 2.5 Pro", 107.0, 42.0), ("Gemini 2.5 Flash", 1.0, 1.0)}


def test_unknown_callers_and_other_skus(spark):
    lines = [("shared", "Gemini 2.5 Pro", 100.0, 2.0), ("shared", "Gemini 2.5 Pro Training", 20.0, 1.0)]
    calls = [("shared", "a@x", "gemini-2.5-pro", 1), ("shared", None, "gemini-2.5-pro", 1)]
    costs, ai, owners = attributed(spark, lines, calls, False)
    assert {(r.user_email, r.cost, r.attribution_method) for r in costs.collect()} == {
        ("a@x", 50.0, "proportional"), ("unattributed", 50.0, "proportional")}
    row = oa.reconcile_attribution(costs, ai, owners).first()
    assert (row.attributed_cost, row.billed_cost, row.gap) == (100.0, 120.0, 20.0)


def test_sku_and_model_names(spark):
    skus = {"Gemini 2.5 Pro Thinking Text Output - Predictions": "Gemini 2.5 Pro", "Claude Opus 4 Cached Input Token — us": "Claude Opus 4",
            "Gemini 2.5 Flash\tAUDIO  input": "Gemini 2.5 Flash", "Model TextInput": "Model TextInput", "Model InputToken": "Model InputToken"}
    df = spark.createDataFrame([(s,) for s in skus], "s string").select("s", models.clean_sku("s").alias("c"))
    assert {r.s: r.c for r in df.collect()} == skus
    names = {"p/models/gemini-2.5-pro@001": "gemini-2.5-pro", "p/models/other-1": "other-1", "p/endpoints/1": "unknown"}
    df = spark.createDataFrame([(n,) for n in names], "n string").withColumn("m", models.model_name("n"))
    assert {r.n: r.f for r in df.select("n", models.audit_model_family(F.col("m")).alias("f")).collect()} == names


QUERIES = ["user_costs", "ai_cost_by_user", "ai_daily_trend", "ai_user_details", "model_user_costs", "shared_project_costs", "user_cost_summary"]


@pytest.mark.parametrize("query", QUERIES)
def test_callers_are_not_gathered_on_the_driver(spark, sf, query):
    """A log's files may be small enough for a broadcast, and its callers far larger."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    try:
        assert not copied_rows(getattr(attribution, query)(spark, sf), "call_project_id")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
