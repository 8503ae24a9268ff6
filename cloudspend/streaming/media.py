"""Storage notifications to transcription jobs as they arrive.

Notifications land as Parquet files in a folder. The stream remembers the id of every
event in its state and takes the first delivery of each. Sessions made by `build_session`
keep that state on the executors' disks; others where they are set to, by default in memory.
What became of an event goes to one table, jobs and rejected events in a partition each.
A batch is added to it once, even if it runs again after a stop, so a restart neither loses
nor repeats an event, and a batch reads nothing but its own notifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import media as om
from ..session import join_path, prepare_session, require_checkpoint_dir
from ..sources.warehouse import StreamTable, Warehouse

OUTCOMES = T.StructType([*schemas.MEDIA_JOBS.fields, schemas.REJECTED_EVENTS["reason"], T.StructField("outcome", T.StringType())])


def outcomes_table(warehouse: Warehouse) -> StreamTable:
    return StreamTable(warehouse.table("media_events", OUTCOMES, "outcome"))


def _read(warehouse: Warehouse, outcome: str) -> DataFrame:
    return outcomes_table(warehouse).read().where(F.col("outcome") == F.lit(outcome))


def read_jobs(warehouse: Warehouse) -> DataFrame:
    """The transcription jobs found so far."""
    return _read(warehouse, "job").select(*schemas.MEDIA_JOBS.fieldNames())


def read_rejected(warehouse: Warehouse) -> DataFrame:
    """The events so far that gave no job, with their reason."""
    return _read(warehouse, "rejected").select(*schemas.REJECTED_EVENTS.fieldNames())


def mark_new_events(events: DataFrame) -> DataFrame:
    """The deliveries of a stream, and a row with `is_new` for each event that no batch before had."""
    ids = events.select("event_id").dropDuplicates().withColumn("is_new", F.lit(True))
    return events.withColumn("is_new", F.lit(False)).unionByName(ids, allowMissingColumns=True)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest delivery of each new event in a batch of `mark_new_events`."""
    # Deliveries sort before the row that marks their event, and those without a time after the others.
    earliest = F.min(F.struct("is_new", F.col("event_time").isNull(), "event_time", "body"))
    events = batch.groupBy("event_id").agg(earliest.alias("first"), F.max("is_new").alias("is_new"))
    return events.where("is_new").select("event_id", "first.body")


def start_media_jobs_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                            checkpoint: str | None = None, model: str = om.DEFAULT_MODEL,
                            files_per_batch: int = 100, available_now: bool = False) -> StreamingQuery:
    """Start the notification stream over `landing`; jobs and rejected events go to the warehouse.

    A new checkpoint reads all files again, so it needs a new warehouse.
    """
    table = outcomes_table(warehouse)
    checkpoint = checkpoint or join_path(require_checkpoint_dir(spark), "streams", "media_jobs")
    events = (prepare_session(spark).readStream.schema(schemas.OBJECT_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = om.decode_objects(first_deliveries(batch)).withColumn("reason", om.reject_reason())
        outcome = F.when(F.col("reason").isNull(), F.lit("job")).otherwise(F.lit("rejected"))
        table.add(om.with_outputs(classified, model).withColumn("outcome", outcome), batch_id)

    writer = mark_new_events(events).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("media_jobs").start()
