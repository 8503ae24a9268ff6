"""AWS cost report jobs: the partitioned report store, monthly reports and the cross-cloud summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import billing as ob
from ..operators import cur as oc
from ..operators import dimensions as od
from ..operators.common import as_utc
from ..sources.readers import months_between
from ..sources.warehouse import OwnedTable, Warehouse
from . import params as P
from .base import job_warehouse, source


def report_store(warehouse: Warehouse) -> OwnedTable:
    return warehouse.table("cur_report", schemas.CUR_REPORT, "billing_period")


def refresh_report_store(spark: SparkSession, root: str, warehouse: Warehouse, periods: list[str]) -> list[str]:
    """Rewrite those of the given billing periods whose stored rows are no longer the source's;
    returns them. To be run when a new report has arrived, not before each scan."""
    table = report_store(warehouse)
    fresh = source(spark, root, "cur_report").where(F.col("billing_period").isin(periods)).select(*schemas.CUR_REPORT.fieldNames())
    line = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")

    def contents(df: DataFrame) -> dict[str, tuple]:
        sums = df.withColumn("_line", line).groupBy("billing_period").agg(F.count("*"), F.sum("_line"))
        return {r[0]: tuple(r[1:]) for r in sums.collect()}

    stored, given = contents(table.read(partitions=periods)), contents(fresh)
    changed = sorted(p for p in {*stored, *given} if stored.get(p) != given.get(p))
    if changed:
        table.rewrite_partitions(fresh.where(F.col("billing_period").isin(changed)), changed)
    return changed


def scan_report_store(warehouse: Warehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored report rows with usage start in [start, end), reading only the billing periods it touches.

    The periods come from the range (one `yyyy-MM` per month it overlaps); only their
    folders are listed, and the timestamp filter trims the first and last month.
    """
    return oc.in_range(report_store(warehouse).read(partitions=months_between(start, end)), start, end)


def cur_range_scan(spark: SparkSession, root: str, start: dt.datetime = P.CUR_RANGE_START,
                   end: dt.datetime = P.CUR_RANGE_END, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the stored report up to date for a range, then scan it."""
    wh = job_warehouse(spark, root, "cur_range_scan", warehouse)
    refresh_report_store(spark, root, wh, months_between(start, end))
    return scan_report_store(wh, start, end)


def _month(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return oc.in_range(source(spark, root, "cur_report"), start, end)


def cur_daily_by_service(spark: SparkSession, root: str, start: dt.datetime = P.CUR_MONTH_START,
                         end: dt.datetime = P.CUR_MONTH_END) -> DataFrame:
    return oc.daily_by_service(_month(spark, root, start, end))


def cur_by_account(spark: SparkSession, root: str, start: dt.datetime = P.CUR_MONTH_START,
                   end: dt.datetime = P.CUR_MONTH_END) -> DataFrame:
    return oc.by_account(_month(spark, root, start, end))


def cur_by_tag(spark: SparkSession, root: str, start: dt.datetime = P.CUR_MONTH_START,
               end: dt.datetime = P.CUR_MONTH_END, tag: str = P.CUR_TEAM_TAG) -> DataFrame:
    return oc.by_tag(_month(spark, root, start, end), tag)


def cur_month_over_month(spark: SparkSession, root: str, month: dt.date | None = None,
                         prior: dt.date = P.CUR_PRIOR_MONTH) -> DataFrame:
    month = month or P.CUR_MONTH_START.date()
    return oc.month_over_month(source(spark, root, "cur_report"), month, prior)


def cross_cloud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost per cloud and account over the whole GCP export and AWS report."""
    gcp = ob.flatten_billing(source(spark, root, "billing_export"))
    return oc.cross_cloud_summary(gcp, source(spark, root, "cur_report"))


def cur_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Credits and refunds per month, account and product, kept apart from usage cost."""
    return oc.credit_lines(source(spark, root, "cur_report"))


def aws_tag_gaps(spark: SparkSession, root: str, tag: str = P.CUR_TEAM_TAG) -> DataFrame:
    """Spend whose team tag is missing or names no known team, to be mended before chargeback."""
    teams = od.project_teams(source(spark, root, "project_listing"), P.DEFAULT_AS_OF)
    return oc.tag_gaps(source(spark, root, "cur_report"), teams, tag)


def aws_spend_anomalies(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 61) -> DataFrame:
    """Each account's last full week of spend against the weeks before, over `days` days in all."""
    end = as_utc(as_of).date() - dt.timedelta(days=1)
    return oc.spend_anomalies(source(spark, root, "cur_report"), end - dt.timedelta(days=days - 1), end)
