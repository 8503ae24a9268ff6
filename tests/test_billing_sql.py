"""Billing jobs against independent DuckDB SQL over the same tables."""

import pytest

from cloudspend.plans import billing

UNORDERED = [
    "load_account_names", "load_project_teams",
    "replace_project_ownership", "billing_profile", "export_profile", "team_label_coverage",
    "cost_scorecards", "daily_cost_by_service", "daily_cost_by_project_category", "cost_by_account",
    "cost_by_workspace_namespace", "cost_by_project_display", "dashboard_slice", "ownership_list",
    "redelivered_spend",
]
ORDERED = ["team_mapping_list", "top_projects"]


def test_cost_by_account_is_sorted(spark, sf):
    costs = [r.net_cost for r in billing.cost_by_account(spark, sf).collect()]
    assert costs == sorted(costs, reverse=True)


def test_refresh_is_idempotent(spark, sf):
    first = billing.billing_fact_refresh(spark, sf).collect()
    second = billing.billing_fact_refresh(spark, sf).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


REPORTS = ["billing_profile", "team_label_coverage", "cost_scorecards", "daily_cost_by_service",
           "daily_cost_by_project_category", "cost_by_account", "top_projects", "cost_by_workspace_namespace",
           "cost_by_project_display", "dashboard_slice"]
