"""Attribute model-service cost to users.

Single-user projects pass their whole inference cost to the owner. Shared projects
split each line item across the users who called that model family in that project on
that day, in proportion to their request counts from the audit log.

Plan shape: the audit log is aggregated to daily request counts first (it is far
larger than its aggregate). The callers of a project, date and family become one row,
which billing joins once. A busy project's lines are spread over several tasks, each with
a copy of its callers. The callers grow with the log, so they are shuffled and never gathered
on the driver for a broadcast, however small the log's compressed files are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import models as fm
from ..functions.billing import net_cost
from ..functions.money import exact_sum, money_sum, to_money
from ..schemas import AI_BILLING, USER_COSTS
from .billing import with_account_names

# Audit entries of model predictions: this service, and a method containing 'predict'.
PREDICTION_SERVICE = "aiplatform.googleapis.com"
PREDICTION_METHOD_WORD = "predict"
# Resource type of entries routed to the central audit table.
AUDITED_RESOURCE = "audited_resource"

SINGLE_USER, SHARED = "single_user", "shared"
DIRECT, PROPORTIONAL, UNATTRIBUTED = "direct", "proportional", "unattributed"


def ai_billing(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Model-service line items in twelve flat columns with cleaned SKUs; all dates."""
    flat = raw.where(fm.is_model_service(F.col("service.description"))).select(
        "billing_account_id",
        F.to_date("usage_start_time").alias("usage_date"),
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_name"),
        fm.clean_sku(F.col("sku.description")).alias("sku_description"),
        F.col("location.region").alias("region"),
        "cost",
        net_cost("cost", "credits").alias("net_cost"),
        F.col("usage.amount").alias("usage_amount"),
        F.col("usage.unit").alias("usage_unit"),
        "export_time",
    )
    return with_account_names(flat, names).select(*AI_BILLING.fieldNames())


def prediction_calls(audit: DataFrame) -> DataFrame:
    """Audit entries that are model prediction calls (any resource type)."""
    p = F.col("protopayload_auditlog")
    return audit.where((p["serviceName"] == F.lit(PREDICTION_SERVICE))
                       & F.lower(p["methodName"]).contains(PREDICTION_METHOD_WORD))


def audit_predictions(audit: DataFrame) -> DataFrame:
    """Prediction calls with user, project, model name, family, date and time."""
    p = F.col("protopayload_auditlog")
    # The model name is projected first and the family rules test that column: inlined,
    # the regular expression would run again inside every conditional branch.
    calls = prediction_calls(audit).select(
        p["authenticationInfo"]["principalEmail"].alias("user_email"),
        F.col("resource.labels.project_id").alias("project_id"),
        fm.model_name(p["resourceName"]).alias("model_name"),
        F.to_date("timestamp").alias("usage_date"),
        "timestamp",
    )
    return calls.select("user_email", "project_id", "model_name",
                        fm.audit_model_family("model_name").alias("model_family"),
                        "usage_date", "timestamp")


def daily_usage(predictions: DataFrame) -> DataFrame:
    """Requests per (date, project, user, family); NULL is a value of its own."""
    return (predictions.groupBy("usage_date", "project_id", "user_email", "model_family")
            .agg(F.count(F.lit(1)).alias("request_count")))


def sku_families(ai: DataFrame) -> DataFrame:
    """Each distinct non-NULL cleaned SKU with its model family."""
    skus = ai.where(F.col("sku_description").isNotNull()).select("sku_description").distinct()
    return _with_sku_family(skus)


def _with_sku_family(df: DataFrame) -> DataFrame:
    """Add model_family from sku_description, lower-casing the SKU once per row."""
    low = df.withColumn("sku_lower", F.lower("sku_description"))
    return (low.withColumn("model_family", fm.sku_model_family("sku_lower", lowered=True))
            .drop("sku_lower"))


def inference_billing(ai: DataFrame) -> DataFrame:
    """AI billing rows of inference SKUs, with their model family."""
    return _with_sku_family(ai.where(fm.is_inference_sku("sku_description")))


#: Tasks that share one project's single lines of a day and model family.
SALTS = 16


def _owners(ownership: DataFrame) -> DataFrame:
    return ownership.select(
        "project_id", "project_type", F.col("user_email").alias("owner_email"))


def summed_billing(ai: DataFrame) -> DataFrame:
    """AI billing summed per day, project, account and SKU: all that reports of attributed
    cost tell apart. They split these few rows among callers instead of every line."""
    kept = [c for c in USER_COSTS.fieldNames() if c in ai.columns and c not in ("cost", "usage_amount")]
    return ai.groupBy(*kept).agg(*[exact_sum(c).cast("double").alias(c) for c in ("net_cost", "usage_amount")])


def user_costs(ai: DataFrame, ownership: DataFrame, usage: DataFrame, tasks: int = SALTS) -> DataFrame:
    """Attributed cost: one row per line item and owner or per line item and caller.

    `tasks` share the lines of one project, day and model family; summed billing has so few
    that one is enough.

    One pass over the billing: every line item joins its owner rows, and only rows of
    shared projects find partners in the daily calls (a left join whose condition
    includes the project type), so single-user and shared attribution share one scan.
    """
    billed = inference_billing(ai).join(_owners(ownership), "project_id", "inner")
    single = F.col("project_type") == F.lit(SINGLE_USER)
    shared = F.col("project_type") == F.lit(SHARED)
    billed = billed.where(single | shared)

    # The callers of a key are one row with an array, so the join itself adds no rows. A busy
    # project's lines are spread over several tasks, each with a copy of its callers.
    keys = ["project_id", "usage_date", "model_family"]
    calls = (only_shared_projects(usage, ownership).where(F.col("model_family").isNotNull()).groupBy(*keys)
             .agg(F.collect_list(F.struct(F.col("user_email").alias("caller"), "request_count")).alias("callers"),
                  F.sum("request_count").alias("total_requests"))
             .select(*[F.col(k).alias(f"call_{k}") for k in keys], "callers", "total_requests",
                     F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("call_salt")))
    billed = billed.withColumn("salt", F.pmod(F.xxhash64("billing_account_id", "sku_description", "net_cost", "usage_amount"), F.lit(tasks)).cast("int"))
    on = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"call_{k}") for k in [*keys, "salt"]]) & shared
    rows = billed.join(calls.hint("merge"), on, "left").select("*", F.explode_outer("callers").alias("call")).select("*", "call.*")

    split = shared & F.col("total_requests").isNotNull() & (F.col("total_requests") > 0)
    share = F.try_divide(F.col("request_count"), F.col("total_requests"))
    rows = (rows
            .withColumn("user_email", F.when(single, F.col("owner_email"))
                        .when(split, F.coalesce("caller", F.lit(UNATTRIBUTED)))
                        .otherwise(F.lit(UNATTRIBUTED)))
            .withColumn("cost", F.when(split, F.col("net_cost") * share).otherwise(F.col("net_cost")))
            .withColumn("usage_amount", F.when(split, F.col("usage_amount") * share)
                        .otherwise(F.col("usage_amount")))
            .withColumn("attribution_method", F.when(single, F.lit(DIRECT))
                        .when(split, F.lit(PROPORTIONAL)).otherwise(F.lit(UNATTRIBUTED))))
    return rows.select(*USER_COSTS.fieldNames())


def shared_projects(ownership: DataFrame) -> DataFrame:
    """Distinct project ids registered as shared."""
    return ownership.where(F.col("project_type") == F.lit(SHARED)).select("project_id").distinct()


def only_shared_projects(df: DataFrame, ownership: DataFrame) -> DataFrame:
    """Rows whose project is registered as shared (semi join: repeats do not multiply)."""
    return df.join(shared_projects(ownership), "project_id", "left_semi")


def reconcile_attribution(costs: DataFrame, ai: DataFrame, ownership: DataFrame) -> DataFrame:
    """Attributed against billed cost per shared project and day, with the gap.

    The billed side is taken before the inference-SKU exclusion, so excluded SKUs
    show up as a gap; both sides are exact decimal sums.
    """
    keys = ["project_id", "usage_date"]
    attributed = (only_shared_projects(costs, ownership).groupBy(*keys)
                  .agg(exact_sum("cost").alias("attributed")))
    billed = (only_shared_projects(ai, ownership).groupBy(*keys)
              .agg(exact_sum("net_cost").alias("billed")))
    both = attributed.join(billed, keys, "full")
    return both.select(
        *keys,
        to_money("attributed", 2).alias("attributed_cost"),
        to_money("billed", 2).alias("billed_cost"),
        to_money(F.abs(F.col("attributed") - F.col("billed")), 4).alias("gap"),
    )


def shared_project_costs(costs: DataFrame, ownership: DataFrame) -> DataFrame:
    """Attributed cost per (project, user) for shared projects."""
    return (only_shared_projects(costs, ownership).groupBy("project_id", "user_email")
            .agg(money_sum("cost").alias("cost")))


def recent_dates(df: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows with usage_date on or after the as_of date minus `days` (days + 1 dates)."""
    return df.where(F.col("usage_date") >= F.lit(as_of.date() - dt.timedelta(days=days)))
