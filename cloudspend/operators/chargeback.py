"""Charging what was billed: monthly statements, and model cost that reached nobody.

Statements charge every line of the export once. Model use goes to the users that attribution
finds for it, any other line to its project, so the charges add up to the bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import models as fm
from ..functions import text as ft
from ..functions.billing import net_cost
from ..functions.money import exact_sum, money_sum
from . import attribution as oa
from .billing import with_account_names


def _owned_projects(ownership: DataFrame) -> DataFrame:
    """Ids of the projects whose model cost attribution gives to users."""
    return ownership.where(F.col("project_type").isin(oa.SINGLE_USER, oa.SHARED)).select("project_id").distinct()


def project_lines(raw: DataFrame, ownership: DataFrame) -> DataFrame:
    """Export lines that attribution doesn't give to users, with the columns that statements need."""
    sku = fm.clean_sku(F.col("sku.description"))
    inference = fm.is_model_service(F.col("service.description")) & fm.is_inference_sku(sku)
    lines = raw.select("billing_account_id", F.to_date("usage_start_time").alias("usage_date"), F.col("project.id").alias("project_id"),
                       F.coalesce(inference, F.lit(False)).alias("inference"), net_cost("cost", "credits").alias("cost"))
    owned = _owned_projects(ownership).withColumn("owned", F.lit(True))
    return lines.join(owned, "project_id", "left").where(~F.col("inference") | F.col("owned").isNull())


def monthly_chargeback(raw: DataFrame, names: DataFrame, ownership: DataFrame, usage: DataFrame) -> DataFrame:
    """Net cost per month, cost object, project and user; NULL is a value of its own.

    `ownership` must hold each project once (see `dimensions.clean_ownership`). Lines charged
    to a project have no user. An account listed under several names keeps the first of them,
    so that no line is charged twice.
    """
    names = names.groupBy("billing_account_id").agg(F.min("display_name").alias("display_name"))
    users = oa.user_costs(oa.summed_billing(oa.ai_billing(raw, names)), ownership, usage, tasks=1)
    # Summed per account and month first: the names then join a few rows instead of every line.
    month = F.trunc("usage_date", "month").alias("month")
    projects = project_lines(raw, ownership).groupBy("billing_account_id", "project_id", month).agg(exact_sum("cost").alias("cost"))
    columns = ["billing_account_name", "project_id", "user_email", "month", "cost"]
    charges = users.select("*", month).select(*columns).unionByName(
        with_account_names(projects, names).withColumn("user_email", F.lit(None).cast("string")).select(*columns))
    return (charges.groupBy("month", ft.cost_object("billing_account_name").alias("cost_object"), "project_id", "user_email")
            .agg(money_sum("cost").alias("net_cost")))


def require_whole_bill(charges: DataFrame, raw: DataFrame) -> None:
    """Fail if the charges don't add up to the export's net cost. Shares of split lines are
    doubles, so a billionth of all money moved may be missing or too much."""
    billed = raw.select(net_cost("cost", "credits").alias("cost")).agg(exact_sum("cost"), exact_sum(F.abs("cost"))).first()
    charged = charges.agg(exact_sum("net_cost")).first()[0] or 0
    gap = abs(charged - (billed[0] or 0))
    if gap > max(billed[1] or 0, 1) / 10**9:
        raise ValueError(f"charges of {charged} don't add up to the billed {billed[0]}")


def unattributed_cost(costs: DataFrame, usage: DataFrame) -> DataFrame:
    """Shared projects' cost that reached no user, per project, model family and cause.

    Without any call logged on the day, the route of the log is broken ('no calls'); with calls
    to 'other models' only, billing and log map a model to different families.
    """
    logged = usage.select("project_id", "usage_date").distinct().withColumn("logged", F.lit(True))
    lost = costs.where(F.col("attribution_method") == F.lit(oa.UNATTRIBUTED)).join(logged, ["project_id", "usage_date"], "left")
    cause = F.when(F.col("logged"), F.lit("other models")).otherwise(F.lit("no calls"))
    return (lost.groupBy("project_id", "model_family", cause.alias("cause"))
            .agg(money_sum("cost").alias("cost"), F.countDistinct("usage_date").alias("day_count"),
                 F.min("usage_date").alias("first_date"), F.max("usage_date").alias("last_date")))


def unowned_spend(ai: DataFrame, ownership: DataFrame, usage: DataFrame) -> DataFrame:
    """Model cost of projects that have no owner entry, with the number of their callers and
    the caller's e-mail if there is only one, so that the projects can be registered."""
    spend = (oa.inference_billing(ai).join(_owned_projects(ownership), "project_id", "left_anti").groupBy("project_id")
             .agg(money_sum("net_cost").alias("net_cost"), F.max("usage_date").alias("latest_usage_date")))
    callers = usage.groupBy("project_id").agg(F.countDistinct("user_email").alias("user_count"), F.min("user_email").alias("first_user"))
    return spend.join(callers, "project_id", "left").select(
        "project_id", "net_cost", "latest_usage_date", F.coalesce("user_count", F.lit(0)).alias("user_count"),
        F.when(F.col("user_count") == 1, F.col("first_user")).alias("sole_user"))
