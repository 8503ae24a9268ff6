"""Billing reporting jobs: the daily fact refresh, dimension loads and dashboard reports.

Each job reads the source tables under `root` and returns a DataFrame; jobs that
publish a table write it to a warehouse (see `sources.warehouse`) and return what was
published, read back. The dashboard reports take `published=`, the warehouse a refresh
wrote to: they then read only the fact's usage_date partitions they need instead of
rebuilding the fact from the export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import billing as ob
from ..operators import dimensions as od
from ..operators import reports as rep
from ..operators.common import as_utc, require_unique
from ..sources.warehouse import OwnedTable, Warehouse
from . import params as P
from .base import dimensions, fact, job_warehouse, source

# Projects listed with two or more different ownership rows, kept for review.
OWNERSHIP_CONFLICTS = T.StructType([T.StructField("project_id", T.StringType(), True)])

# Days of usage dates the published fact keeps (a margin over the 90 days it is built from).
FACT_RETENTION_DAYS = 95


def fact_table(warehouse: Warehouse) -> OwnedTable:
    return warehouse.table("billing_fact", schemas.BILLING_FACT, "usage_date", rebalance=True)


def publish_billing_fact(fact_df: DataFrame, warehouse: Warehouse, as_of: dt.datetime,
                         retention_days: int = FACT_RETENTION_DAYS) -> DataFrame:
    """Replace the date-partitioned fact table with a new snapshot and return it.

    The snapshot is written to new folders and committed in one step, so readers see
    the previous fact until the new one is complete; partitions older than the
    retention are not carried over.
    """
    cutoff = as_utc(as_of).date() - dt.timedelta(days=retention_days)
    table = fact_table(warehouse)
    table.replace(fact_df.where(F.col("usage_date") >= F.lit(cutoff)))
    return table.read()


def billing_fact_refresh(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Build the 90-day fact of tracked accounts and publish it partitioned by usage_date."""
    wh = job_warehouse(spark, root, "billing_fact_refresh", warehouse)
    return publish_billing_fact(fact(spark, root, as_of), wh, as_of)


def published_fact(warehouse: Warehouse, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The fact `billing_fact_refresh` published, reading only usage dates in [start, end].

    Only the folders of those usage_date partitions are listed and opened, so a 14-day
    report reads 14 partitions whatever the retention.
    """
    table = fact_table(warehouse)
    if start is None and end is None:
        return table.read()
    lo, hi = (start.isoformat() if start else None), (end.isoformat() if end else None)
    wanted = [p for p in table.partitions() if (lo is None or p >= lo) and (hi is None or p <= hi)]
    return table.read(partitions=wanted)


def _report_fact(spark: SparkSession, root: str, as_of: dt.datetime, published: Warehouse | None,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The fact a report runs on: the published table when given, else built from the export."""
    if published is not None:
        return published_fact(published, start, end)
    return fact(spark, root, as_of, start, end)


def billing_summary_all_accounts(spark: SparkSession, root: str,
                                 as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    """The fact's 17 columns over the whole export, unknown accounts with a NULL name."""
    names, teams = dimensions(spark, root, as_of)
    return ob.billing_summary_all_accounts(source(spark, root, "billing_export"), names, teams)


def _replace_dimension(df: DataFrame, warehouse: Warehouse, name: str, schema, key: str) -> DataFrame:
    require_unique(df, [key], name)
    table = warehouse.ensure_table(name, schema)
    table.replace(df)
    return table.read()


def load_account_names(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the account-name dimension from the raw account listing."""
    wh = job_warehouse(spark, root, "load_account_names", warehouse)
    names = od.account_names(source(spark, root, "billing_accounts"), as_utc(as_of))
    return _replace_dimension(names, wh, "account_names", schemas.ACCOUNT_NAMES, "billing_account_id")


def load_project_teams(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the project-team dimension from the raw project listing."""
    wh = job_warehouse(spark, root, "load_project_teams", warehouse)
    teams = od.project_teams(source(spark, root, "project_listing"), as_utc(as_of))
    return _replace_dimension(teams, wh, "project_teams", schemas.PROJECT_TEAMS, "project_id")


def team_mapping_list(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    """The project-team dimension ordered by team, then project."""
    teams = od.project_teams(source(spark, root, "project_listing"), as_utc(as_of))
    return od.list_dimension(teams.select("team", "project_id"), ["team", "project_id"])


def ownership_list(spark: SparkSession, root: str) -> DataFrame:
    """The project ownership dimension ordered by type, then project."""
    own = source(spark, root, "project_ownership").select("project_type", "project_id", "user_email")
    return od.list_dimension(own, ["project_type", "project_id"])


def replace_project_ownership(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validate and replace the ownership dimension; conflicting projects are left out.

    The conflicting project ids are written to the table `ownership_conflicts` for
    review, replaced on every run, rather than passed through the driver.
    """
    wh = job_warehouse(spark, root, "replace_project_ownership", warehouse)
    own = source(spark, root, "project_ownership")
    wh.ensure_table("ownership_conflicts", OWNERSHIP_CONFLICTS).replace(od.ownership_conflicts(own))
    table = wh.ensure_table("project_ownership", schemas.PROJECT_OWNERSHIP)
    table.replace(od.clean_ownership(own))
    return table.read()


def billing_profile(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                    published: Warehouse | None = None) -> DataFrame:
    return rep.billing_profile(_report_fact(spark, root, as_of, published))


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    return rep.export_profile(source(spark, root, "billing_export"))


def late_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines exported more than a day after their usage, so reports can flag moving totals."""
    return rep.late_lines(source(spark, root, "billing_export"))


def team_label_coverage(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                        published: Warehouse | None = None) -> DataFrame:
    return rep.team_label_coverage(_report_fact(spark, root, as_of, published))


def cost_scorecards(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                    published: Warehouse | None = None) -> DataFrame:
    return rep.cost_scorecards(_report_fact(spark, root, as_of, published))


def daily_cost_by_service(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                          days: int = 14, published: Warehouse | None = None) -> DataFrame:
    """Net cost per date and service category over the `days` dates before as_of."""
    as_of = as_utc(as_of)
    end = as_of.date() - dt.timedelta(days=1)
    start = as_of.date() - dt.timedelta(days=days)
    rows = _report_fact(spark, root, as_of, published, start, end)
    return rep.daily_cost_by_service(rep.last_n_dates(rows, as_of, days))


def daily_cost_by_project_category(spark: SparkSession, root: str,
                                   as_of: dt.datetime = P.DEFAULT_AS_OF,
                                   published: Warehouse | None = None) -> DataFrame:
    return rep.daily_cost_by_project_category(_report_fact(spark, root, as_of, published))


def cost_by_account(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                    published: Warehouse | None = None) -> DataFrame:
    return rep.cost_by_account(_report_fact(spark, root, as_of, published))


def top_projects(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF, k: int = 20,
                 published: Warehouse | None = None) -> DataFrame:
    return rep.top_projects(_report_fact(spark, root, as_of, published), k)


def cost_by_workspace_namespace(spark: SparkSession, root: str,
                                as_of: dt.datetime = P.DEFAULT_AS_OF,
                                published: Warehouse | None = None) -> DataFrame:
    return rep.cost_by_workspace_namespace(_report_fact(spark, root, as_of, published))


def cost_by_project_display(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                            published: Warehouse | None = None) -> DataFrame:
    return rep.cost_by_project_display(_report_fact(spark, root, as_of, published))


def dashboard_slice(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                    start: dt.date = P.DASHBOARD_START, end: dt.date = P.DASHBOARD_END,
                    project_category=P.DASHBOARD_CATEGORIES, team=P.DASHBOARD_TEAM,
                    published: Warehouse | None = None, **selections) -> DataFrame:
    """Fact rows in a date range meeting the dashboard's dimension selections."""
    rows = _report_fact(spark, root, as_of, published, start, end)
    return ob.dashboard_filter(rows, start, end, project_category=project_category, team=team, **selections)


def redelivered_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend that reports count more than once because the export delivered lines again."""
    return rep.redelivered_spend(source(spark, root, "billing_export"))


def refresh_dimensions(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Replace all three dimensions; rows of each source, and of the stored table read back."""
    wh = job_warehouse(spark, root, "refresh_dimensions", warehouse)
    loaded = [("account_names", "billing_accounts", load_account_names(spark, root, as_of, wh)),
              ("project_teams", "project_listing", load_project_teams(spark, root, as_of, wh)),
              ("project_ownership", "project_ownership", replace_project_ownership(spark, root, wh))]
    counts = [(name, source(spark, root, listing).count(), stored.count()) for name, listing, stored in loaded]
    return spark.createDataFrame(counts, "dimension string, source_rows bigint, loaded_rows bigint")
