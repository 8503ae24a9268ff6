"""Shared pieces of the runnable jobs: source loading and the owned-table folder."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import billing as ob
from ..operators import dimensions as od
from ..operators.common import as_utc, ts_lit
from ..session import prepare_session
from ..sources.readers import read_table
from ..sources.warehouse import Warehouse


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def job_warehouse(spark: SparkSession, root: str, job: str, warehouse: Warehouse | None = None) -> Warehouse:
    """The caller's warehouse, or a folder for this job and source under the checkpoint dir."""
    if warehouse is not None:
        return warehouse
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse.in_checkpoint_dir(spark, f"cloudspend/{tag}/{job}")


def dimensions(spark: SparkSession, root: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Account names and project teams derived from the raw listings."""
    names = od.account_names(source(spark, root, "billing_accounts"), as_of)
    teams = od.project_teams(source(spark, root, "project_listing"), as_of)
    return names, teams


def usage_window(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Pre-filter raw rows on the usage timestamp so Parquet statistics prune row groups.

    Equivalent to start <= usage_date <= end on the UTC date of usage_start_time.
    """
    ts = F.col("usage_start_time")
    if start is not None:
        raw = raw.where(ts >= ts_lit(dt.datetime.combine(start, dt.time(), dt.timezone.utc)))
    if end is not None:
        raw = raw.where(ts < ts_lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    return raw


def fact(spark: SparkSession, root: str, as_of: dt.datetime, start: dt.date | None = None,
         end: dt.date | None = None) -> DataFrame:
    """The 90-day billing fact at `as_of`, optionally narrowed to usage dates [start, end]."""
    as_of = as_utc(as_of)
    names, teams = dimensions(spark, root, as_of)
    raw = usage_window(source(spark, root, "billing_export"), start, end)
    return ob.billing_fact(raw, names, teams, as_of)
