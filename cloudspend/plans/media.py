"""Recording jobs: notifications to jobs, transcripts, instructions, summaries and artifacts.

Model calls are made by caller-supplied functions (see `operators.inference`). Their
results are kept in the warehouse as each task ends, so neither a later step nor a later
run pays for a call twice. Artifacts are written once per source object to an owned table,
which also tells which recordings are safe to delete; nothing is deleted here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import inference as oi
from ..operators import media as om
from ..operators import transcripts as ot
from ..session import join_path
from ..sources.warehouse import Warehouse
from . import params as P
from .base import job_warehouse, source

ARTIFACT_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("path", T.StringType(), True),
    T.StructField("content_type", T.StringType(), False),
    T.StructField("content", T.StringType(), True),
    T.StructField("delete_source", T.BooleanType(), False),
])


def media_jobs(spark: SparkSession, root: str, model: str = om.DEFAULT_MODEL) -> DataFrame:
    return om.media_jobs(source(spark, root, "object_events"), model)


def rejected_object_events(spark: SparkSession, root: str) -> DataFrame:
    return om.rejected_events(source(spark, root, "object_events"))


def transcript_lines(spark: SparkSession, root: str) -> DataFrame:
    return ot.transcript_lines(source(spark, root, "recognition_results"))


def assemble_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return ot.assemble_transcripts(source(spark, root, "recognition_results"))


def skipped_media_objects(spark: SparkSession, root: str) -> DataFrame:
    """Number of notifications that gave no job, by reason."""
    return om.skipped_counts(rejected_object_events(spark, root))


def delete_manifest(warehouse: Warehouse) -> DataFrame:
    """Uris of the recordings whose transcript is stored, so that they may be deleted."""
    stored = warehouse.table("transcript_artifacts", ARTIFACT_SCHEMA).read()
    return stored.where(F.col("delete_source")).select("uri").distinct()


def transcript_artifacts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Transcript or error file per recognised recording; a later run adds those of new recordings."""
    table = job_warehouse(spark, root, "transcript_artifacts", warehouse).table("transcript_artifacts", ARTIFACT_SCHEMA)
    table.append_new(ot.transcript_artifacts(source(spark, root, "recognition_results")), "uri")
    return table.read()


def resolve_instructions(spark: SparkSession, root: str) -> DataFrame:
    jobs = om.media_jobs(source(spark, root, "object_events"))
    return ot.resolve_instructions(jobs, source(spark, root, "bucket_objects"))


def expired_media(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    return ot.expired_media(source(spark, root, "bucket_objects"), as_of)


def transcription_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Recordings in the buckets that still have no transcript."""
    return ot.transcription_backlog(source(spark, root, "bucket_objects"), media_jobs(spark, root))


def remembered_calls(rows: DataFrame, inputs: list[str], call: Callable[[DataFrame], DataFrame], error: str,
                     folder: str) -> DataFrame:
    """Add to `rows` what a model makes of their `inputs`, and keep it in `folder`.

    `call` gets each distinct combination of inputs, with an `event_id` naming it, unless an
    earlier run stored a result for it without an `error`. A task's results are stored when it
    ends: after a stop only calls of unfinished tasks are made again.
    """
    spark, key = rows.sparkSession, F.sha2(F.to_json(F.struct(*inputs), {"ignoreNullFields": "false"}), 256)
    asked = rows.select(key.alias("event_id"), *inputs).dropDuplicates(["event_id"])
    outputs = [f for f in call(asked).schema.fields if f.name not in (*inputs, "event_id")]
    schema = T.StructType([T.StructField("event_id", T.StringType()), *outputs, T.StructField("called_at", T.TimestampType())])

    def store(results: DataFrame) -> None:
        # This version of the committer moves a task's files to the folder as the task ends.
        results.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder)

    store(spark.createDataFrame([], schema))  # so that the folder exists
    done = spark.read.schema(schema).parquet(folder).where(F.col(error).isNull()).select("event_id")
    names = [f.name for f in outputs]
    store(call(asked.join(done, "event_id", "left_anti")).select("event_id", *names, F.current_timestamp().alias("called_at")))

    latest = F.max_by(F.struct(*names), F.struct(F.col(error).isNull(), "called_at"))
    results = spark.read.schema(schema).parquet(folder).groupBy(F.col("event_id").alias("call")).agg(latest.alias("result"))
    return rows.withColumn("call", key).join(results, "call").select(*rows.columns, "result.*")


def _transcribed(spark: SparkSession, root: str, speech: oi.SpeechModel, model: str, warehouse: Warehouse | None) -> DataFrame:
    """Media jobs with `uri`, `transcript` and `error`; one call for each recording."""
    wh = job_warehouse(spark, root, "model_calls", warehouse)
    jobs = om.media_jobs(source(spark, root, "object_events"), model).checkpoint()
    inputs = ["bucket", "name", "mime_type", "backend", "speaker_labels"]
    return remembered_calls(jobs, inputs, lambda df: oi.transcribe_batch(df, speech), "error", join_path(wh.base, "transcriptions"))


def _summarized(spark: SparkSession, root: str, rows: DataFrame, summarize: oi.SummarizeFunction, warehouse: Warehouse | None) -> DataFrame:
    wh = job_warehouse(spark, root, "model_calls", warehouse)
    return remembered_calls(rows, ["transcript", "instructions", "will_summarize"], lambda df: oi.summarize_batch(df, summarize),
                            "summary_error", join_path(wh.base, "summaries"))


def transcribe_recordings(spark: SparkSession, root: str, speech: oi.SpeechModel,
                          model: str = om.DEFAULT_MODEL, warehouse: Warehouse | None = None) -> DataFrame:
    """Transcript or error per media job."""
    return _transcribed(spark, root, speech, model, warehouse).select(*oi.TRANSCRIPTION_SCHEMA.fieldNames())


def _transcribed_with_instructions(spark: SparkSession, root: str, speech: oi.SpeechModel,
                                   model: str, warehouse: Warehouse | None) -> DataFrame:
    jobs = _transcribed(spark, root, speech, model, warehouse)
    return jobs.drop("uri").join(ot.resolve_instructions(jobs, source(spark, root, "bucket_objects")), "event_id")


def summarize_transcripts(spark: SparkSession, root: str, speech: oi.SpeechModel, summarize: oi.SummarizeFunction,
                          model: str = om.DEFAULT_MODEL, warehouse: Warehouse | None = None) -> DataFrame:
    """Transcripts with their summary; only jobs with non-empty instructions are summarised."""
    rows = _transcribed_with_instructions(spark, root, speech, model, warehouse).where(F.col("error").isNull())
    cols = rows.select("event_id", "transcript", "instructions", "will_summarize", "summary_path")
    return _summarized(spark, root, cols, summarize, warehouse)


def recording_artifacts(rows: DataFrame) -> DataFrame:
    """Files per recording from transcribed and summarised rows.

    A transcript (.txt) and, when made, a summary (.summary.md) for a transcribed
    recording; an error file (.error.txt) otherwise. delete_source is true exactly
    when transcription succeeded, whatever became of the summary.
    """
    ok = F.col("error").isNull()
    uri = F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/"), F.col("name"))
    files = F.array(
        F.struct(F.when(ok, F.lit("transcript")).otherwise(F.lit("error")).alias("kind"),
                 F.when(ok, F.col("transcript_path")).otherwise(F.col("error_path")).alias("path"),
                 F.lit("text/plain").alias("content_type"),
                 F.when(ok, F.col("transcript"))
                  .otherwise(F.concat(F.lit("Error transcribing "), F.col("name"), F.lit(":\n"), F.col("error")))
                  .alias("content")),
        F.when(ok & F.col("summary").isNotNull(),
               F.struct(F.lit("summary").alias("kind"), F.col("summary_path").alias("path"),
                        F.lit("text/markdown").alias("content_type"), F.col("summary").alias("content"))),
    )
    return rows.select("event_id", uri.alias("uri"), F.inline(F.filter(files, lambda f: f.isNotNull())),
                       ok.alias("delete_source"))


def process_recordings(spark: SparkSession, root: str, speech: oi.SpeechModel, summarize: oi.SummarizeFunction,
                       model: str = om.DEFAULT_MODEL, warehouse: Warehouse | None = None) -> DataFrame:
    """Jobs, transcription, instructions, summary and artifact files with a delete flag."""
    rows = _transcribed_with_instructions(spark, root, speech, model, warehouse).select(
        "event_id", "bucket", "name", "transcript_path", "summary_path", "error_path", "transcript", "error", "instructions", "will_summarize")
    return recording_artifacts(_summarized(spark, root, rows, summarize, warehouse))
