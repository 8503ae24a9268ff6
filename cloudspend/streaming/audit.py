"""Audit entries as they arrive: routed prediction calls and live daily usage.

Both streams read audit entries landing as Parquet files in a folder.

* The router writes every prediction call on an audited resource to a central folder with
  one subfolder for each day, repeats kept. Spark's file sink lists the files of finished
  batches there, so a restart neither loses nor repeats a call, and no batch rewrites a file.
* The usage stream adds a batch's request counts to those of the days it touches. It keeps
  no state between batches, and an entry counts however late it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import attribution as oa
from ..session import join_path, prepare_session, require_checkpoint_dir
from ..sources.warehouse import NO_VALUE, OwnedTable, Warehouse

AUDITED_RESOURCE = "audited_resource"
USAGE_KEYS = ["usage_date", "project_id", "user_email", "model_family"]
CALLS_BY_DAY = T.StructType([*schemas.ROUTED_CALLS.fields, T.StructField("call_date", T.DateType())])
#: Daily usage, and the batch that last changed the row's day.
USAGE_BY_BATCH = T.StructType([*schemas.DAILY_USAGE.fields, T.StructField("last_batch", T.StringType())])


def routed_calls(audit: DataFrame) -> DataFrame:
    """Prediction calls on audited resources in the central table's five columns."""
    p = F.col("protopayload_auditlog")
    calls = oa.prediction_calls(audit).where(F.col("resource.type") == F.lit(AUDITED_RESOURCE))
    return calls.select(
        "timestamp",
        F.col("resource.labels.project_id").alias("project_id"),
        p["methodName"].alias("method_name"),
        p["resourceName"].alias("resource_name"),
        p["authenticationInfo"]["principalEmail"].alias("principal_email"),
    )


def _audit_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (prepare_session(spark).readStream.schema(schemas.AUDIT_LOG)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def calls_folder(warehouse: Warehouse) -> str:
    return join_path(warehouse.base, "prediction_calls")


def read_calls(warehouse: Warehouse, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The routed calls, of the days from start to end if given; other days are not opened."""
    calls = warehouse.spark.read.schema(CALLS_BY_DAY).parquet(calls_folder(warehouse))
    if start is not None:
        calls = calls.where(F.col("call_date") >= F.lit(start))
    if end is not None:
        calls = calls.where(F.col("call_date") <= F.lit(end))
    return calls.drop("call_date")


def start_audit_router(spark: SparkSession, landing: str, warehouse: Warehouse,
                       checkpoint: str | None = None, files_per_batch: int = 100,
                       available_now: bool = False) -> StreamingQuery:
    checkpoint = checkpoint or join_path(require_checkpoint_dir(spark), "streams", "audit_router")
    calls = routed_calls(_audit_stream(spark, landing, files_per_batch)).withColumn("call_date", F.to_date("timestamp"))
    writer = (calls.writeStream.format("parquet").partitionBy("call_date").option("path", calls_folder(warehouse))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).queryName("audit_router").start()


def usage_table(warehouse: Warehouse) -> OwnedTable:
    return warehouse.ensure_table("daily_usage", USAGE_BY_BATCH, "usage_date")


def read_usage(warehouse: Warehouse) -> DataFrame:
    """Requests per date, project, user and model family, as far as the stream has read."""
    return usage_table(warehouse).read().drop("last_batch")


def add_usage(table: OwnedTable, counts: DataFrame, batch: str) -> None:
    """Add counts to those of the same keys, rewriting only the days they touch.

    All days of a batch change at once and keep its name, so a batch that comes again
    after a restart changes nothing.
    """
    counts = counts.checkpoint()
    day = F.coalesce(F.col("usage_date").cast("string"), F.lit(NO_VALUE))
    days = sorted(r[0] for r in counts.select(day).distinct().collect())
    stored = table.read(partitions=days)
    if not days or not stored.where(F.col("last_batch") == F.lit(batch)).isEmpty():
        return
    sums = stored.drop("last_batch").unionByName(counts).groupBy(*USAGE_KEYS).agg(F.sum("request_count").alias("request_count"))
    table.rewrite_partitions(sums.withColumn("last_batch", F.lit(batch)), days)


def start_daily_usage_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                             checkpoint: str | None = None, files_per_batch: int = 100, available_now: bool = False) -> StreamingQuery:
    """Start the usage stream. A new checkpoint reads all files again, so it needs a new warehouse."""
    table = usage_table(warehouse)
    checkpoint = checkpoint or join_path(require_checkpoint_dir(spark), "streams", "daily_usage")

    def write(batch: DataFrame, batch_id: int) -> None:
        add_usage(table, oa.daily_usage(oa.audit_predictions(batch)), f"{checkpoint.rstrip('/')}#{batch_id}")

    writer = (_audit_stream(spark, landing, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).queryName("daily_usage").start()
