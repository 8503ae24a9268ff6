"""From the raw nested billing export to the flat 17-column cost fact.

Plan shape: one scan of the export (the time filter and nested-column pruning reach
Parquet), then projections and two joins to dimensions. These are broadcast after a check
of their size, so the line items need no shuffle until they are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import billing as bf
from ..schemas import BILLING_FACT
from .common import copied_if_small, ts_lit

FACT_COLUMNS = BILLING_FACT.fieldNames()

# Days of usage kept in the fact, counted back from the run instant on the timestamp.
FACT_DAYS = 90


def recent_usage(raw: DataFrame, as_of: dt.datetime, days: int = FACT_DAYS) -> DataFrame:
    """Line items with usage_start_time >= as_of - days; no upper bound."""
    return raw.where(F.col("usage_start_time") >= ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def flatten_billing(raw: DataFrame) -> DataFrame:
    """Nested export -> flat columns (everything but the account name and team).

    The workspace labels are filtered out of the label array in a first projection
    and read from there, so each array is scanned once per key and row.
    """
    pid = F.col("project.id")
    ns, name = bf.WORKSPACE_NAMESPACE_KEY, bf.WORKSPACE_NAME_KEY
    labelled = raw.select(
        "*",
        bf.label_matches("project.labels", ns).alias("namespace_labels"),
        bf.label_matches("project.labels", name).alias("workspace_name_labels"),
    )
    return labelled.select(
        "billing_account_id",
        F.to_date("usage_start_time").alias("usage_date"),
        pid.alias("project_id"),
        F.col("project.name").alias("project_name"),
        bf.project_category(pid).alias("project_category"),
        bf.single_label_value("namespace_labels", ns).alias("terra_billing_project"),
        bf.single_label_value("workspace_name_labels", name).alias("terra_workspace_name"),
        F.col("service.description").alias("service_name"),
        bf.service_category("service.description").alias("service_category"),
        F.col("sku.description").alias("sku_description"),
        F.col("location.region").alias("region"),
        "cost",
        bf.net_cost("cost", "credits").alias("net_cost"),
        F.col("usage.amount").alias("usage_amount"),
        F.col("usage.unit").alias("usage_unit"),
    )


def _names(names: DataFrame) -> DataFrame:
    return copied_if_small(names.select("billing_account_id", F.col("display_name").alias("billing_account_name")))


def tracked_accounts(flat: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join to the account-name dimension: untracked accounts are dropped."""
    return flat.join(_names(names), "billing_account_id", "inner")


def with_account_names(flat: DataFrame, names: DataFrame) -> DataFrame:
    """Left join to the account-name dimension: unknown accounts keep a NULL name."""
    return flat.join(_names(names), "billing_account_id", "left")


def with_teams(flat: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join on project id; today's team applies to all history."""
    return flat.join(copied_if_small(teams.select("project_id", "team")), "project_id", "left")


def billing_fact(raw: DataFrame, names: DataFrame, teams: DataFrame,
                 as_of: dt.datetime, days: int = FACT_DAYS) -> DataFrame:
    """The 17-column fact of tracked accounts over the last `days` days of usage."""
    flat = flatten_billing(recent_usage(raw, as_of, days))
    return with_teams(tracked_accounts(flat, names), teams).select(*FACT_COLUMNS)


def billing_summary_all_accounts(raw: DataFrame, names: DataFrame, teams: DataFrame) -> DataFrame:
    """The same 17 columns over every date and account, unknown accounts unnamed."""
    flat = flatten_billing(raw)
    return with_teams(with_account_names(flat, names), teams).select(*FACT_COLUMNS)


def dashboard_filter(fact: DataFrame, start: dt.date | str | None = None,
                     end: dt.date | str | None = None, **selections) -> DataFrame:
    """Rows with usage_date in [start, end] and each given column in its selected values.

    A selection is a value or a list of values compared exactly; NULL never matches.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("usage_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col("usage_date") <= F.lit(str(end)).cast("date"))
    for column, values in selections.items():
        if values is None:
            continue
        values = [values] if isinstance(values, str) else list(values)
        cond = cond & F.col(column).isin(values)
    return fact.where(cond)
