"""Alert evaluation, log maintenance and rule maintenance against DuckDB SQL, plus the
retry, restart and rejection behaviour the jobs promise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloudspend.plans import alerts
from cloudspend.plans.sql import sql_text
from cloudspend.schemas import BILLING_FACT

from conftest import assert_matches_sql

UTC = dt.timezone.utc
UNORDERED = ["alert_dry_run", "last_fired", "validate_alert_rules", "alert_log_retention",
             "mark_alerts_sent", "requeue_alerts", "disable_rules"]


@pytest.mark.parametrize("name", UNORDERED)
def test_matches_sql(spark, sf, duck, name):
    assert_matches_sql(getattr(alerts, name)(spark, sf), duck, sql_text(name))


@pytest.mark.parametrize("name", ["pending_alerts", "alert_history"])
def test_newest_first(spark, sf, duck, name):
    df = getattr(alerts, name)(spark, sf)
    assert_matches_sql(df, duck, sql_text(name))
    times = [r.fired_at for r in df.collect()]
    assert times == sorted(times, reverse=True)


def test_spend_outside_all_rules(spark):
    """Made-up costs: a rule covers a group in part, a disabled one and one without scopes cover nothing."""
    from cloudspend.operators import alerts as oal
    rule = lambda enabled=True, **scopes: tuple({"enabled": enabled, **scopes}.get(c) for c in ["enabled", *[s for s, _, _ in oal.SCOPES]])
    rules = [rule(scope_project_id="p"), rule(scope_project_id="p"), rule(), rule(False, scope_billing_account_id="A"), rule(scope_team="t", scope_service_category="Compute")]
    rules = spark.createDataFrame(rules, "enabled boolean, " + ", ".join(f"{s} string" for s, _, _ in oal.SCOPES))
    day = lambda d, project, team, service, cost: (dt.date(2026, 12, d), "A", project, "Non-Terra", team, service, cost)
    rows = [day(1, "p", None, "Compute", 1), day(1, "q", None, "Compute", 2), day(2, "q", None, "Compute", 4), day(1, "q", "t", "Compute", 8),
            day(1, "q", "t", "Storage", 16), day(1, None, None, "Compute", 32)]
    daily = spark.createDataFrame(rows, "usage_date date, billing_account_id string, project_id string, project_category string, team string, service_category string, cost int")
    found = {tuple(r) for r in oal.uncovered_spend(daily.withColumn("cost", F.col("cost").cast("decimal(38,18)")), rules).collect()}
    assert found == {("A", "Non-Terra", "Compute", 38.0), ("A", "Non-Terra", "Storage", 16.0)}
    assert oal.uncovered_spend(daily, rules.where("false")).groupBy().sum("net_cost").first()[0] == 63


def test_drivers_compare_two_windows(spark):
    """Made-up costs around the borders of two three-day windows that end on 31 December."""
    from cloudspend.operators import alerts as oal
    from cloudspend.schemas import ALERT_RULES
    rule = {"alert_id": "r", "enabled": True, "scope_team": "t", "rolling_window_days": 3, "alert_type": "fixed"}
    rules = spark.createDataFrame([tuple(rule.get(c) for c in ALERT_RULES.fieldNames())], ALERT_RULES)
    row = lambda day, project, cost, team="t": {"usage_date": dt.date(2026, 12, day), "project_id": project, "service_category": "Compute", "team": team, "net_cost": cost}
    rows = [row(31, "p", 1.0), row(29, "p", 2.0), row(28, "p", 4.0), row(26, "p", 8.0), row(25, "p", 16.0), row(26, None, 32.0), row(30, "q", 64.0, "u")]
    costs = spark.createDataFrame([tuple(r.get(c) for c in BILLING_FACT.fieldNames()) for r in rows], BILLING_FACT)
    found = oal.alert_drivers(costs, oal.active_rules(rules), dt.datetime(2027, 1, 1, 9, 30, tzinfo=UTC)).collect()
    assert {tuple(r) for r in found} == {("r", "p", "Compute", 3.0, 12.0, -9.0), ("r", None, "Compute", 0.0, 32.0, -32.0)}
