"""Typed readers for the raw sources.

Every reader passes an explicit schema, so only declared columns are read, column
pruning and filter pushdown reach the Parquet scan, and a drifted source fails fast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import join_path

# Table-name prefix of a per-account billing export; the account id follows with '-' as '_'.
EXPORT_TABLE_PREFIX = "gcp_billing_export_resource_v1_"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read `<root>/<name>.parquet` with the table's declared schema."""
    schema = schema if schema is not None else schemas.TABLES[name]
    return spark.read.schema(schema).parquet(join_path(root, f"{name}.parquet"))


def export_table(account_id: str) -> Column:
    """Name of the table that an account's billing export goes to."""
    return F.concat(F.lit(EXPORT_TABLE_PREFIX), F.replace(F.col(account_id), F.lit("-"), F.lit("_")))


def store_account_exports(export: DataFrame, folder: str) -> None:
    """Write a combined export as one table for each account, `<folder>/export_table=<name>`."""
    named = export.withColumn("export_table", export_table("billing_account_id"))
    named.hint("rebalance", "export_table").write.partitionBy("export_table").parquet(folder)


def union_exports(spark: SparkSession, folder: str, accounts: list[str] | None = None) -> DataFrame:
    """All rows of the accounts' export tables, repeats kept. Tables of other accounts are not
    opened, and a listed account without a table adds nothing."""
    schema = T.StructType([*schemas.BILLING_EXPORT.fields, T.StructField("export_table", T.StringType())])
    exports = spark.read.schema(schema).parquet(folder)
    if accounts is not None:
        exports = exports.where(F.col("export_table").isin([EXPORT_TABLE_PREFIX + a.replace("-", "_") for a in accounts]))
    return exports.drop("export_table")


def audit_shards(spark: SparkSession, prefix: str, start: dt.date, end: dt.date) -> list[str]:
    """Paths `<prefix>yyyyMMdd` that exist for the days from start to end, found by one listing."""
    days = ",".join(f"{start + dt.timedelta(days=i):%Y%m%d}" for i in range((end - start).days + 1))
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}{{{days}}}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().toString() for status in found or [])


def read_audit_shards(spark: SparkSession, prefix: str, start: dt.date, end: dt.date) -> DataFrame:
    """Audit entries of the days from start to end, from an audit log kept as one table a day,
    e.g. with the prefix '.../data_access_'. Tables of other days are not opened, and a day
    without a table adds nothing."""
    shards = audit_shards(spark, prefix, start, end)
    return spark.read.schema(schemas.AUDIT_LOG).parquet(*shards) if shards else spark.createDataFrame([], schemas.AUDIT_LOG)


def read_all_audit_shards(spark: SparkSession, prefix: str) -> DataFrame:
    """Audit entries of every day from an audit log kept as one table a day."""
    return spark.read.schema(schemas.AUDIT_LOG).parquet(f"{prefix}*")


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """'yyyy-MM' labels of the months a half-open [start, end) range touches."""
    if end <= start:
        return []
    last = end - dt.timedelta(microseconds=1)
    months, y, m = [], start.year, start.month
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months
