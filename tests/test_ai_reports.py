"""Reports of model use and its cost on made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from cloudspend.functions import text
from cloudspend.operators import ai_reports as air
from cloudspend.operators import attribution as oa
from cloudspend.operators import cur as oc
from cloudspend.schemas import ACCOUNT_NAMES, AUDIT_LOG, BILLING_EXPORT, DAILY_USAGE, PROJECT_TEAMS, USER_COSTS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 31, 9, 30, tzinfo=UTC)
D = [dt.date(2026, 12, 30), dt.date(2026, 12, 29), dt.date(2026, 11, 1)]
COLUMNS = USER_COSTS.fieldNames()


@pytest.fixture(scope="module")
def costs(spark):
    rows = [  # date, project, account, sku, user, family, cost, usage, method
        (D[0], "p", "Lab - 4711 (x)", "Opus A", "ann@x.org", "opus-4", 1.005, 3.0, "direct"),
        (D[1], "p", "Lab - 4711 (x)", "Opus A", "ann@x.org", "opus-4", 2.0, 1.0, "direct"),
        (D[1], "q", "Plain", "opus b", "ann@y.org", "opus-4", 4.0, 1.0, "proportional"),
        (D[1], "q", "Plain", "Flash", "unattributed", "flash", 8.0, 1.0, "unattributed"),
        (D[2], "r", None, "Opus A", "bob@x.org", "opus-4", 16.0, 1.0, "direct"),
    ]
    names = ["usage_date", "project_id", "billing_account_name", "sku_description", "user_email", "model_family", "cost", "usage_amount", "attribution_method"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in COLUMNS) for r in rows], USER_COSTS)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expect(df, *rows):
    assert found(df) == sorted(rows, key=str)


def test_totals(costs):
    expect(air.ai_total_cost(costs), (31.005,))
    expect(air.ai_cost_by_user(costs), ("ann", 7.005), ("unattributed", 8.0), ("bob", 16.0))
    expect(air.ai_cost_by_model(costs), ("opus-4", 23.005), ("flash", 8.0))
    expect(air.ai_cost_by_cost_object(costs), ("4711", 3.005), ("Plain", 12.0), (None, 16.0))
    expect(air.ai_daily_trend(costs), (D[0], "ann", 1.005), (D[1], "ann", 6.0), (D[1], "unattributed", 8.0), (D[2], "bob", 16.0))


def test_details(costs):
    expect(air.ai_user_details(costs), ("ann", "opus-4", "p", "Opus A", 3.005, 4.0), ("ann", "opus-4", "q", "opus b", 4.0, 1.0),
           ("unattributed", "flash", "q", "Flash", 8.0, 1.0), ("bob", "opus-4", "r", "Opus A", 16.0, 1.0))


def test_recent_costs_are_rounded_half_up(costs):
    expect(air.user_cost_summary(costs, AS_OF), ("ann@x.org", "opus-4", "Lab - 4711 (x)", "direct", 3.01, 2),
           ("ann@y.org", "opus-4", "Plain", "proportional", 4.0, 1), ("unattributed", "flash", "Plain", "unattributed", 8.0, 1))
    expect(air.model_user_costs(costs, "opus-4", AS_OF), ("ann@x.org", "p", 3.01, 2), ("ann@y.org", "q", 4.0, 1))
    expect(air.sku_mapping_check(costs, "Opus", AS_OF), ("Opus A", "opus-4", 3.01, 1))


def test_cost_by_team(spark, costs):
    teams = spark.createDataFrame([("p", "blue", AS_OF), ("q", "Blue", AS_OF)], PROJECT_TEAMS)
    expect(air.cost_by_team(costs, teams), ("blue", 3.005, 1), ("Blue", 12.0, 1), (None, 16.0, 1))


def test_shared_project_costs(spark, costs):
    owners = spark.createDataFrame([("q", "shared", None), ("q", "shared", None), ("p", "single_user", "ann@x.org")], "project_id string, project_type string, user_email string")
    assert {(r.project_id, r.user_email, r.cost) for r in oa.only_shared_projects(costs, owners).collect()} == {("q", "ann@y.org", 4.0), ("q", "unattributed", 8.0)}


def entry(method="PredictionService.Predict", model="gemini-2.5-pro@001", user="a@x", service="aiplatform.googleapis.com", day=30):
    at = dt.datetime(2026, 12, day, 23, 59, tzinfo=UTC)
    return (at, ("audited_resource", ("p",)), (service, method, f"projects/p/locations/l/publishers/google/models/{model}", (user,)))


def test_calls_are_parsed_and_counted(spark):
    audit = spark.createDataFrame([entry(), entry(), entry(user="b@x"), entry(user=None), entry("Datasets.List"), entry(service="AIplatform.googleapis.com"),
                                   entry("x.serverStreamingPREDICT", "gemini-2.5-flash"), entry(day=1)], AUDIT_LOG)
    calls = oa.audit_predictions(audit)
    assert tuple(calls.orderBy("timestamp").first()) == ("a@x", "p", "gemini-2.5-pro", "gemini-2.5-pro", dt.date(2026, 12, 1), dt.datetime(2026, 12, 1, 23, 59))
    usage = oa.daily_usage(calls)
    expect(usage.select(*DAILY_USAGE.fieldNames()), (D[0], "p", "a@x", "gemini-2.5-pro", 2), (D[0], "p", "b@x", "gemini-2.5-pro", 1),
           (D[0], "p", None, "gemini-2.5-pro", 1), (D[0], "p", "a@x", "gemini-2.5-flash", 1), (dt.date(2026, 12, 1), "p", "a@x", "gemini-2.5-pro", 1))
    expect(air.model_family_distribution(usage), ("gemini-2.5-pro", 4, 5, 2), ("gemini-2.5-flash", 1, 1, 1))
    expect(air.model_adoption(calls, "gemini-2.5-p", AS_OF), ("gemini-2.5-pro", "gemini-2.5-pro", 4, 2))


def test_model_billing_lines(spark):
    at = dt.datetime(2026, 12, 30, 23, 0, tzinfo=UTC)
    raw = spark.createDataFrame([(account, at, at, ("p", "P", None), (service,), ("Gemini 2.5 Pro Text Output - Predictions",), ("eu",), 5.0, [(-1.0,)], (2.0, "count"))
                                 for account, service in (("A", "Vertex AI"), ("B", "Claude Opus 4"), ("A", "Compute Engine"), ("A", None))], BILLING_EXPORT)
    names = spark.createDataFrame([("A", "Account", AS_OF)], ACCOUNT_NAMES)
    got = {r.billing_account_id: r.asDict() for r in oa.ai_billing(raw, names).collect()}
    same = {"usage_date": D[0], "project_id": "p", "sku_description": "Gemini 2.5 Pro", "region": "eu", "cost": 5.0, "net_cost": 4.0, "usage_amount": 2.0,
            "usage_unit": "count", "export_time": dt.datetime(2026, 12, 30, 23, 0)}
    assert got == {"A": {"billing_account_id": "A", "billing_account_name": "Account", "service_name": "Vertex AI", **same},
                   "B": {"billing_account_id": "B", "billing_account_name": None, "service_name": "Claude Opus 4", **same}}


def test_names_and_cost_objects(spark):
    names = {"Lab - 12 b": "12", "Lab -12": "Lab -12", "A - x - 3": "A - x - 3", "Lab - 007": "007", None: None}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.c for r in df.select("n", text.cost_object("n").alias("c")).collect()} == names
    users = {"a@b@c": "a", "plain": "plain", "@x": "", None: None}
    df = spark.createDataFrame([(n,) for n in users], "n string")
    assert {r.n: r.u for r in df.select("n", text.user_name("n").alias("u")).collect()} == users


def test_aws_credits_and_refunds(spark):
    rows = [("Credit", -2.0, 1), ("Credit", -1.0, 31), ("Refund", -0.5, 5), ("Usage", 9.0, 5), ("credit", 9.0, 5)]
    cur = spark.createDataFrame([(t, c, dt.datetime(2026, 12, d, tzinfo=UTC), "1", "S3") for t, c, d in rows],
                                "line_item_line_item_type string, line_item_unblended_cost double, line_item_usage_start_date timestamp, "
                                "line_item_usage_account_id string, line_item_product_code string")
    expect(oc.credit_lines(cur), (dt.date(2026, 12, 1), "1", "S3", -3.0, -0.5, 3))
