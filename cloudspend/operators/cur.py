"""AWS cost and usage report aggregates, and the cross-cloud monthly summary.

Money totals use the exact sums of `functions.money`; amounts round half up to cents
once, after the sum, so totals do not depend on the order rows reach the aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import exact_sum, money_sum, money_sum_rounded, to_money
from .common import copied_if_small, ts_lit

UNBLENDED = "line_item_unblended_cost"
START = "line_item_usage_start_date"


def in_range(cur: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows whose usage start lies in the half-open range [start, end)."""
    ts = F.col(START)
    return cur.where((ts >= ts_lit(start)) & (ts < ts_lit(end)))


def usage_date() -> F.Column:
    """UTC calendar date of the usage start (the session time zone is UTC)."""
    return F.to_date(F.col(START))


def daily_by_service(cur: DataFrame) -> DataFrame:
    """Unblended cost per usage date and product code, all line item types included.

    Ordered by date, then cost descending, then product code, so equal costs list stably.
    """
    return (cur.groupBy(usage_date().alias("usage_date"), F.col("line_item_product_code").alias("service"))
            .agg(money_sum_rounded(UNBLENDED, 2).alias("daily_cost"))
            .orderBy("usage_date", F.col("daily_cost").desc(), F.col("service").asc_nulls_last()))


def by_account(cur: DataFrame) -> DataFrame:
    """Unblended cost per usage account name (NULL names form one group), largest first, ties by name."""
    return (cur.groupBy("line_item_usage_account_name")
            .agg(money_sum_rounded(UNBLENDED, 2).alias("total_cost"))
            .orderBy(F.col("total_cost").desc(), F.col("line_item_usage_account_name").asc_nulls_last()))


def credit_lines(cur: DataFrame) -> DataFrame:
    """Unrounded cost of credits and of refunds, and their lines, per month, account and product."""
    kind = F.col("line_item_line_item_type")
    total = lambda name: F.coalesce(money_sum(F.when(kind == name, F.col(UNBLENDED))), F.lit(0.0))
    return (cur.where(kind.isin("Credit", "Refund"))
            .groupBy(F.trunc(usage_date(), "month").alias("month"), F.col("line_item_usage_account_id").alias("account"),
                     F.col("line_item_product_code").alias("service"))
            .agg(total("Credit").alias("credit_cost"), total("Refund").alias("refund_cost"), F.count(F.lit(1)).alias("line_count")))


def by_tag(cur: DataFrame, tag: str = "user_team") -> DataFrame:
    """Unblended cost per value of one resource tag and product code.

    Only rows whose tag map holds the key exactly (case-sensitive) count; the value is
    kept as is, so padding and case tell teams apart and an empty value is a team.
    """
    tagged = cur.where(F.map_contains_key("resource_tags", F.lit(tag)))
    return (tagged.groupBy(F.col("resource_tags")[tag].alias("team"),
                           F.col("line_item_product_code").alias("service"))
            .agg(money_sum_rounded(UNBLENDED, 2).alias("total_cost"))
            .orderBy(F.col("total_cost").desc()))


def tag_gaps(cur: DataFrame, teams: DataFrame, tag: str = "user_team") -> DataFrame:
    """Cost and number of resources per account and tag value, of rows whose tag is missing or
    is not exactly one of the known `teams`."""
    known = copied_if_small(teams.where(F.col("team").isNotNull()).select(F.col("team").alias("tag_value")).distinct())
    tagged = cur.select(F.col("line_item_usage_account_id").alias("account"), F.col("resource_tags")[tag].alias("tag_value"),
                        UNBLENDED, "line_item_resource_id")
    return (tagged.join(known, "tag_value", "left_anti").groupBy("account", "tag_value")
            .agg(money_sum(UNBLENDED).alias("cost"), F.countDistinct("line_item_resource_id").alias("resource_count")))


def spend_anomalies(cur: DataFrame, start: dt.date, end: dt.date, deviations: float = 2.0, min_weeks: int = 4) -> DataFrame:
    """Each account's cost of the seven days up to `end` against its earlier weeks since `start`.

    A week is anomalous if it costs more than the mean and so many standard deviations of the
    others, and at least `min_weeks` of these have rows.
    """
    bounds = [dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (start, end + dt.timedelta(days=1))]
    week = F.floor(F.datediff(F.lit(end), usage_date()) / 7).alias("week")
    weekly = in_range(cur, *bounds).groupBy("line_item_usage_account_id", week).agg(money_sum(UNBLENDED).alias("cost"))
    earlier = F.when(F.col("week") > 0, F.col("cost"))
    accounts = weekly.groupBy("line_item_usage_account_id").agg(
        F.max(F.when(F.col("week") == 0, F.col("cost"))).alias("current_cost"), F.avg(earlier).alias("weekly_mean"),
        F.stddev_pop(earlier).alias("weekly_stddev"), F.count(earlier).alias("num_weekly_datapoints"), F.min("week").alias("latest"))
    limit = F.col("weekly_mean") + F.lit(deviations) * F.col("weekly_stddev")
    unusual = (F.col("num_weekly_datapoints") >= min_weeks) & (F.col("current_cost") > F.col("threshold_value"))
    return (accounts.where("latest = 0").drop("latest").withColumn("threshold_value", limit)
            .withColumn("anomalous", F.coalesce(unusual, F.lit(False))))


def month_over_month(cur: DataFrame, month: dt.date, prior: dt.date) -> DataFrame:
    """Rounded cost per product code in two months side by side, with the change.

    The month bounds are timestamp ranges, so Parquet statistics skip other months.
    One grouped pass over both months: a per-(product, month) exact sum, then a
    conditional pick of each month's total per product. A month without rows gives
    NULL, and so does the change.
    """
    ts = F.col(START)
    in_month = None
    for m in (month, prior):
        lo = dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc)
        hi = dt.datetime(m.year + m.month // 12, m.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        cond = (ts >= ts_lit(lo)) & (ts < ts_lit(hi))
        in_month = cond if in_month is None else (in_month | cond)
    first = F.trunc(usage_date(), "month")
    monthly = (cur.where(in_month)
               .groupBy(F.col("line_item_product_code").alias("service"), first.alias("month"))
               .agg(money_sum_rounded(UNBLENDED, 2).alias("cost")))

    def pick(m: dt.date) -> F.Column:
        return F.max(F.when(F.col("month") == F.lit(m), F.col("cost")))

    out = monthly.groupBy("service").agg(pick(month).alias("current_cost"), pick(prior).alias("prior_cost"))
    return (out.withColumn("delta", F.col("current_cost") - F.col("prior_cost"))
            .orderBy(F.col("delta").desc_nulls_last(), F.col("service").asc_nulls_last()))


def cross_cloud_summary(gcp: DataFrame, cur: DataFrame) -> DataFrame:
    """Monthly cost and net cost per cloud and account, GCP summary and AWS report aligned.

    Each side is aggregated before the union, so only one row per (account, month)
    of each cloud crosses the union. A NULL AWS net cost adds nothing to the sum.
    """
    g = (gcp.groupBy(F.col("billing_account_id").alias("account"),
                     F.trunc("usage_date", "month").alias("month"))
         .agg(money_sum("cost").alias("cost"), money_sum("net_cost").alias("net_cost"))
         .select(F.lit("gcp").alias("cloud"), "account", "month", "cost", "net_cost"))
    a = (cur.groupBy(F.col("line_item_usage_account_id").alias("account"),
                     F.trunc(usage_date(), "month").alias("month"))
         .agg(money_sum(UNBLENDED).alias("cost"),
              to_money(F.coalesce(exact_sum("line_item_net_unblended_cost"),
                                  F.lit(0).cast("decimal(38,18)"))).alias("net_cost"))
         .select(F.lit("aws").alias("cloud"), "account", "month", "cost", "net_cost"))
    return g.unionByName(a)
