"""AWS cost report jobs against independent DuckDB SQL over the same tables."""

import datetime as dt

import pytest

from cloudspend.plans import cur
from cloudspend.plans.sql import sql_text

from conftest import assert_matches_sql

UNORDERED = ["cur_range_scan", "cur_by_tag", "cross_cloud_summary", "aws_tag_gaps", "aws_spend_anomalies"]
ORDERED = ["cur_daily_by_service", "cur_by_account", "cur_month_over_month"]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
def test_matches_sql(spark, sf, duck, name):
    df = getattr(cur, name)(spark, sf)
    assert_matches_sql(df, duck, sql_text(name), ordered=name in ORDERED)


def test_range_scan_reads_only_touched_periods(spark, sf):
    files = cur.cur_range_scan(spark, sf).inputFiles()
    periods = {f.split("billing_period=")[1].split("/")[0] for f in files}
    assert periods == {"2026-09", "2026-10"}


def test_range_scan_half_open(spark, sf):
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 9, 1, 1, tzinfo=dt.timezone.utc)
    rows = cur.cur_range_scan(spark, sf, start, end).collect()
    assert all(start <= r.line_item_usage_start_date.replace(tzinfo=dt.timezone.utc) < end for r in rows)


def test_month_over_month_missing_month_is_null(spark, odd):
    rows = cur.cur_month_over_month(spark, odd).collect()
    for r in rows:
        if r.current_cost is None or r.prior_cost is None:
            assert r.delta is None
