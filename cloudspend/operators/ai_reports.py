"""Dashboards and rollout checks over model usage and attributed cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as ft
from ..functions.money import money_sum, money_sum_rounded
from .attribution import recent_dates
from .billing import with_teams


def export_freshness(ai: DataFrame) -> DataFrame:
    """Latest usage date and export time, and rows, per account name."""
    return ai.groupBy("billing_account_name").agg(
        F.max("usage_date").alias("latest_usage_date"),
        F.max("export_time").alias("latest_export"),
        F.count(F.lit(1)).alias("row_count"),
    )


def model_family_distribution(usage: DataFrame) -> DataFrame:
    """Daily-usage rows, summed requests and distinct users per family."""
    return (usage.groupBy("model_family").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("request_count").alias("total_requests"),
        F.countDistinct("user_email").alias("users"),
    ).orderBy(F.col("requests").desc(), F.col("model_family").asc_nulls_first()))


def user_cost_summary(costs: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rounded cost and active days per user, family, account and method, recent days."""
    return (recent_dates(costs, as_of, days)
            .groupBy("user_email", "model_family", "billing_account_name", "attribution_method")
            .agg(money_sum_rounded("cost", 2).alias("total_cost"),
                 F.countDistinct("usage_date").alias("active_days"))
            .orderBy(F.col("total_cost").desc()))


def ai_total_cost(costs: DataFrame) -> DataFrame:
    return costs.agg(money_sum("cost").alias("total_cost"))


def ai_cost_by_user(costs: DataFrame) -> DataFrame:
    return costs.groupBy(ft.user_name("user_email").alias("user_name")).agg(money_sum("cost").alias("cost"))


def cost_by_team(costs: DataFrame, teams: DataFrame) -> DataFrame:
    """Attributed cost and projects per team; projects without one share a NULL team."""
    return with_teams(costs, teams).groupBy("team").agg(money_sum("cost").alias("cost"), F.countDistinct("project_id").alias("project_count"))


def ai_daily_trend(costs: DataFrame) -> DataFrame:
    return (costs.groupBy("usage_date", ft.user_name("user_email").alias("user_name"))
            .agg(money_sum("cost").alias("cost")))


def ai_cost_by_model(costs: DataFrame) -> DataFrame:
    return costs.groupBy("model_family").agg(money_sum("cost").alias("cost"))


def ai_cost_by_cost_object(costs: DataFrame) -> DataFrame:
    return (costs.groupBy(ft.cost_object("billing_account_name").alias("cost_object"))
            .agg(money_sum("cost").alias("cost")))


def ai_user_details(costs: DataFrame) -> DataFrame:
    return (costs.groupBy(ft.user_name("user_email").alias("user_name"), "model_family", "project_id",
                          "sku_description")
            .agg(money_sum("cost").alias("cost"), F.sum("usage_amount").alias("usage_amount")))


def model_adoption(predictions: DataFrame, prefix: str, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Requests and users per raw model name and family for names with a prefix."""
    recent = recent_dates(predictions, as_of, days).where(F.col("model_name").startswith(prefix))
    return (recent.groupBy("model_name", "model_family")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_email").alias("users"))
            .orderBy(F.col("requests").desc()))


def model_user_costs(costs: DataFrame, family: str, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """One family's rounded cost and active days per user and project, recent days."""
    recent = recent_dates(costs, as_of, days).where(F.col("model_family") == F.lit(family))
    return (recent.groupBy("user_email", "project_id")
            .agg(money_sum_rounded("cost", 2).alias("total_cost"),
                 F.countDistinct("usage_date").alias("active_days"))
            .orderBy(F.col("total_cost").desc()))


def sku_mapping_check(costs: DataFrame, pattern: str, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Cost and projects per SKU and family for SKUs containing `pattern` (case-sensitive)."""
    recent = recent_dates(costs, as_of, days).where(F.col("sku_description").contains(pattern))
    return (recent.groupBy("sku_description", "model_family")
            .agg(money_sum_rounded("cost", 2).alias("total_cost"),
                 F.countDistinct("project_id").alias("projects"))
            .orderBy(F.col("total_cost").desc()))


def audit_arrivals(audit: DataFrame, project: str, publisher: str) -> DataFrame:
    """Entries of a project whose resource name contains the publisher, with time range."""
    hits = audit.where((F.col("resource.labels.project_id") == F.lit(project))
                       & F.col("protopayload_auditlog.resourceName").contains(publisher))
    return hits.agg(F.count(F.lit(1)).alias("entries"), F.min("timestamp").alias("first_seen"),
                    F.max("timestamp").alias("last_seen"))
