"""Recognition results to transcript lines, transcripts, artifacts and instructions.

Every step on one recording works inside its row with Spark's array functions (no
explode and regroup), so a recording never leaves the task that read it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from .common import ts_lit
from .media import PREFIX, output_paths

# File in a recording folder (or at the prefix root) holding summary instructions.
INSTRUCTIONS_FILE = "SUMMARY_INSTRUCTIONS.md"

# Recording name endings covered by the bucket's deletion rule, and its age in days.
MEDIA_SUFFIXES = (".mp3", ".wav", ".flac", ".mp4", ".ogg", ".webm", ".m4a")
EXPIRY_DAYS = 7

EMPTY_TRANSCRIPT = "empty transcript"


def _clock(t: Column) -> Column:
    """'[HH:MM:SS] ' of a second count: hours unwrapped, at least two digits each."""
    h = F.floor(t / 3600)
    m = F.floor(F.pmod(t, F.lit(3600.0)) / 60)
    s = F.floor(F.pmod(t, F.lit(60.0)))
    return F.format_string("[%02d:%02d:%02d] ", h, m, s)


def segment_lines(results: Column) -> Column:
    """array<struct<position, line>> of a results array, empty segments left out.

    A segment counts when its first alternative exists and its text, stripped of
    white space at both ends, is not empty. The time is the segment end (0 when
    missing), the speaker is the first word's label when not empty.
    """
    def one(seg: Column, i: Column) -> Column:
        alt = F.get(seg["alternatives"], 0)
        text = strip(alt["transcript"])
        speaker = F.get(alt["words"], 0)["speaker_label"]
        label = F.when(F.coalesce(F.length(speaker), F.lit(0)) > 0, F.concat(speaker, F.lit(": "))).otherwise(F.lit(""))
        line = F.concat(_clock(F.coalesce(seg["result_end_offset"], F.lit(0.0))), label, text)
        keep = F.coalesce(F.length(text) > 0, F.lit(False))
        return F.when(keep, F.struct(i.cast("int").alias("position"), line.alias("line")))

    return F.filter(F.transform(F.coalesce(results, F.array()), one), lambda x: x.isNotNull())


def transcript_lines(results: DataFrame) -> DataFrame:
    """One row per kept segment of error-free results: uri, position, line."""
    ok = results.where(F.col("error").isNull())
    return ok.select("uri", F.inline(segment_lines(F.col("results")))).select("uri", "position", "line")


def with_transcript(results: DataFrame) -> DataFrame:
    """Adds `transcript` (lines joined by newlines) and `line_count`."""
    lines = segment_lines(F.col("results"))
    return results.withColumn("_lines", lines).select(
        "*",
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("transcript"),
        F.size("_lines").cast("int").alias("line_count"),
    ).drop("_lines")


def assemble_transcripts(results: DataFrame) -> DataFrame:
    """One row per error-free recording: its transcript text and number of lines."""
    return with_transcript(results.where(F.col("error").isNull())).select("uri", "transcript", "line_count")


def split_uri(uri: Column) -> dict[str, Column]:
    """Bucket and object name of a 'gs://bucket/name' URI."""
    rest = F.regexp_replace(uri, r"^gs://", "")
    return {"bucket": F.substring_index(rest, "/", 1),
            "name": F.substring(rest, F.instr(rest, "/") + 1, 1 << 30)}


def transcript_artifacts(results: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """The transcript or error file of every recording, with a delete flag.

    A recording with no error and a non-empty transcript gets its .txt file and may
    be deleted; any other gets its .error.txt file (the error message, or
    'empty transcript') and is kept.
    """
    parts = split_uri(F.col("uri"))
    paths = output_paths(parts["name"], prefix)
    t = with_transcript(results)
    good = F.col("error").isNull() & (F.length("transcript") > 0)
    return t.select(
        "uri",
        F.when(good, F.lit("transcript")).otherwise(F.lit("error")).alias("kind"),
        F.when(good, paths["transcript_path"]).otherwise(paths["error_path"]).alias("path"),
        F.lit("text/plain").alias("content_type"),
        F.when(good, F.col("transcript"))
         .when(F.col("error").isNotNull(), F.col("error.message"))
         .otherwise(F.lit(EMPTY_TRANSCRIPT)).alias("content"),
        good.alias("delete_source"),
    )


def instruction_files(objects: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """(bucket, name, text) of every instruction file under the prefix, copies collapsed."""
    files = objects.where(F.col("name").startswith(prefix) & F.col("name").endswith("/" + INSTRUCTIONS_FILE))
    return files.groupBy("bucket", "name").agg(F.max("text").alias("text"))


def resolve_instructions(jobs: DataFrame, objects: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Instructions per job: its folder's file, else the prefix root's file, else none.

    Folders in between are not searched. An existing empty file still wins (and
    suppresses the summary). The instruction files, one per folder, are joined to
    the jobs on (bucket, path); they are broadcast when their count is small.
    """
    files = instruction_files(objects, prefix).withColumn("_found", F.lit(True))
    folder_path = F.when(F.col("subfolder").isNotNull(),
                         F.concat(F.lit(prefix), F.col("subfolder"), F.lit("/" + INSTRUCTIONS_FILE)))
    root_path = F.lit(prefix + INSTRUCTIONS_FILE)
    j = jobs.select("event_id", "bucket", folder_path.alias("_folder"), root_path.alias("_root"))
    own = files.select(F.col("bucket").alias("_b1"), F.col("name").alias("_n1"),
                       F.col("text").alias("_t1"), F.col("_found").alias("_f1"))
    root = files.select(F.col("bucket").alias("_b2"), F.col("name").alias("_n2"),
                        F.col("text").alias("_t2"), F.col("_found").alias("_f2"))
    joined = (j.join(own, (j["bucket"] == own["_b1"]) & (j["_folder"] == own["_n1"]), "left")
              .join(root, (j["bucket"] == root["_b2"]) & (j["_root"] == root["_n2"]), "left"))
    in_folder, in_root = F.coalesce(F.col("_f1"), F.lit(False)), F.coalesce(F.col("_f2"), F.lit(False))
    text = F.when(in_folder, F.col("_t1")).when(in_root, F.col("_t2"))
    return joined.select(
        "event_id",
        text.alias("instructions"),
        F.when(in_folder, F.lit("folder")).when(in_root, F.lit("root")).otherwise(F.lit("none")).alias("source"),
        F.coalesce(F.length(strip(text)) > 0, F.lit(False)).alias("will_summarize"),
    )


def _expires(prefix: str = PREFIX) -> Column:
    """Whether the bucket's deletion rule covers an object."""
    name = F.col("name")
    return name.startswith(prefix) & reduce(or_, [name.endswith(s) for s in MEDIA_SUFFIXES])


def transcription_backlog(objects: DataFrame, jobs: DataFrame, days: int = EXPIRY_DAYS, prefix: str = PREFIX) -> DataFrame:
    """Recordings in the buckets that have no transcript, why, and when they may be deleted.

    Recordings are what the deletion rule covers and what was announced as a job.
    """
    keys = ["bucket", "name"]
    stored = objects.groupBy(*keys).agg(F.min("created_at").alias("created_at"))
    announced = jobs.select(*keys).distinct().withColumn("announced", F.lit(True))
    paths = output_paths(F.col("name"), prefix)
    recordings = stored.join(announced, keys, "left").where(_expires(prefix) | F.col("announced")).select(
        "*", paths["transcript_path"].alias("transcript_path"), paths["error_path"].alias("error_path"))
    transcripts = stored.select("bucket", F.col("name").alias("transcript_path"))
    errors = stored.select("bucket", F.col("name").alias("error_path"), F.lit(True).alias("failed"))
    waiting = recordings.join(transcripts, ["bucket", "transcript_path"], "left_anti").join(errors, ["bucket", "error_path"], "left")
    status = F.when(F.col("failed"), F.lit("failed")).when(F.col("announced"), F.lit("announced")).otherwise(F.lit("never announced"))
    deletable = F.when(_expires(prefix), F.col("created_at") + F.expr(f"INTERVAL {int(days) * 24} HOURS"))
    return waiting.select(*keys, status.alias("status"), "created_at", deletable.alias("deletable_from"))


def expired_media(objects: DataFrame, as_of: dt.datetime, days: int = EXPIRY_DAYS,
                  prefix: str = PREFIX) -> DataFrame:
    """Recordings under the prefix created at least `days` x 24 h before as_of."""
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    rows = (objects.where(_expires(prefix) & (F.col("created_at") <= cutoff))
            .groupBy("bucket", "name").agg(F.min("created_at").alias("created_at")))
    elapsed = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("created_at"))
    return rows.select("bucket", "name", "created_at",
                       F.floor(elapsed / F.lit(86_400_000_000)).cast("int").alias("age_days"))
