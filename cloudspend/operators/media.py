"""Storage notifications to transcription jobs.

A notification body is JSON in one of three envelopes: the object itself (it has a
`bucket` key), the object under `data`, or base64 JSON of the object under
`message.data`; a body with none of these is read as the object. Decoding is done
with Spark's JSON and base64 functions, so a bad body becomes a NULL (and a
quarantine row), never a failed task.

A job is a new media upload under the recording prefix; everything else is
rejected with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder of the recording buckets that holds uploads, transcripts and instruction files.
PREFIX = "speech-to-text/"

# Speech model of the deployment; models named gemini-* use the multimodal backend.
DEFAULT_MODEL = "chirp_2"

# Content types mapped to a type the multimodal backend accepts; others pass unchanged.
MIME_MAP = {
    "audio/mpeg": "audio/mp3",
    "audio/mp4": "audio/mp3",
    "audio/mp4a-latm": "audio/mp3",
    "audio/x-wav": "audio/wav",
    "audio/x-flac": "audio/flac",
    "audio/m4a": "audio/mp3",
    "audio/x-m4a": "audio/mp3",
    "audio/webm": "audio/ogg",
    "video/mp4": "audio/mp3",
    "video/webm": "audio/ogg",
}

# Name endings that are never recordings: folder markers and placeholders, then text files.
FOLDER_SUFFIXES = ("/", ".keep")
TEXT_SUFFIXES = (".txt", ".md")

OBJECT_FIELDS = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("contentType", T.StringType()),
])

JOB_COLUMNS = ["event_id", "bucket", "name", "content_type", "subfolder", "transcript_path",
               "summary_path", "error_path", "backend", "mime_type", "speaker_labels"]


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per event_id: the body of its earliest delivery (redeliveries repeat it)."""
    return (events.groupBy("event_id")
            .agg(F.min_by(F.struct("body", "event_time"), "event_time").alias("_first"))
            .select("event_id", F.col("_first.body").alias("body"), F.col("_first.event_time").alias("event_time")))


def _has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def decode_objects(events: DataFrame) -> DataFrame:
    """Adds the decoded object: `payload_ok`, `bucket`, `name`, `content_type`.

    payload_ok is false for an empty body, a body that is not a non-empty JSON
    object, or an object that is not a JSON object after unwrapping.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    wrapped = F.get_json_object(body, "$.message.data")
    decoded = F.try_validate_utf8(F.try_to_binary(wrapped, F.lit("base64")).cast("string"))
    obj = (F.when(_has_key(keys, "bucket"), body)
           .when(_has_key(keys, "data"), F.get_json_object(body, "$.data"))
           .when(_has_key(keys, "message") & wrapped.isNotNull(), decoded)
           .otherwise(body))
    out = events.withColumn("_obj", obj)
    obj_keys = F.json_object_keys(F.col("_obj"))
    ok = F.coalesce(F.size(keys) > 0, F.lit(False)) & obj_keys.isNotNull()
    fields = F.from_json(F.col("_obj"), OBJECT_FIELDS)
    return (out.withColumn("payload_ok", ok)
            .withColumn("_f", F.when(ok, fields))
            .select(*events.columns, "payload_ok",
                    F.col("_f.bucket").alias("bucket"), F.col("_f.name").alias("name"),
                    F.col("_f.contentType").alias("content_type")))


def _ends_with_any(col: Column, suffixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | col.endswith(s)
    return cond


def reject_reason(prefix: str = PREFIX) -> Column:
    """The first reason an event is not a job, NULL for a job."""
    bucket, name, ctype = F.col("bucket"), F.col("name"), F.coalesce(F.col("content_type"), F.lit(""))
    missing = F.coalesce(F.length(bucket) == 0, F.lit(True)) | F.coalesce(F.length(name) == 0, F.lit(True))
    media = ctype.startswith("audio/") | ctype.startswith("video/")
    return (F.when(~F.col("payload_ok"), F.lit("bad_payload"))
            .when(missing, F.lit("missing_bucket_or_name"))
            .when(~name.startswith(prefix), F.lit("outside_prefix"))
            .when(_ends_with_any(name, FOLDER_SUFFIXES), F.lit("folder_or_keep"))
            .when(_ends_with_any(name, TEXT_SUFFIXES), F.lit("text_file"))
            .when(~media, F.lit("unsupported_type")))


def output_paths(name: Column, prefix: str = PREFIX) -> dict[str, Column]:
    """Subfolder, and transcript, summary and error paths of an object name.

    The relative path (name without the prefix) splits at its last '/' into the
    subfolder (NULL without one) and the file name; only the last extension of the
    file name is removed, as os.path.splitext does (leading dots are not one).
    An empty subfolder adds nothing to the paths.
    """
    rel = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    cut = F.length(rel) - F.locate("/", F.reverse(rel)) + 1
    has_folder = F.locate("/", F.reverse(rel)) > 0
    subfolder = F.when(has_folder, F.substring(rel, 1, cut - 1))
    filename = F.when(has_folder, F.substring(rel, cut + 1, 1 << 30)).otherwise(rel)
    stem = F.regexp_replace(filename, r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")
    base = F.concat(F.lit(prefix),
                    F.when(F.coalesce(F.length(subfolder), F.lit(0)) > 0, F.concat(subfolder, F.lit("/")))
                    .otherwise(F.lit("")),
                    stem)
    return {
        "subfolder": subfolder,
        "transcript_path": F.concat(base, F.lit(".txt")),
        "summary_path": F.concat(base, F.lit(".summary.md")),
        "error_path": F.concat(base, F.lit(".error.txt")),
    }


def mime_for_backend(content_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in MIME_MAP.items() for x in kv])
    return F.coalesce(F.element_at(mapping, content_type), content_type)


def route(model: str = DEFAULT_MODEL) -> dict[str, Column]:
    """Backend, backend MIME type and speaker labelling for one model."""
    return {
        "backend": F.lit("multimodal" if model.startswith("gemini-") else "speech"),
        "mime_type": mime_for_backend(F.col("content_type")),
        "speaker_labels": F.lit(model == "chirp_3"),
    }


def classify_events(events: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """First deliveries, decoded, each with its reject reason (NULL for a job)."""
    return decode_objects(first_delivery(events)).withColumn("reason", reject_reason(prefix))


def with_outputs(classified: DataFrame, model: str = DEFAULT_MODEL, prefix: str = PREFIX) -> DataFrame:
    """Adds the output paths and the backend that an object has as a job."""
    return classified.withColumns({**output_paths(F.col("name"), prefix), **route(model)})


def jobs_from(classified: DataFrame, model: str = DEFAULT_MODEL, prefix: str = PREFIX) -> DataFrame:
    return with_outputs(classified.where(F.col("reason").isNull()), model, prefix).select(*JOB_COLUMNS)


def rejected_from(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("event_id", "reason", "bucket", "name"))


def media_jobs(events: DataFrame, model: str = DEFAULT_MODEL, prefix: str = PREFIX) -> DataFrame:
    """Transcription jobs: one per distinct event whose object is a new media upload."""
    return jobs_from(classify_events(events, prefix), model, prefix)


def rejected_events(events: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Events that give no job, with the first reason that applies."""
    return rejected_from(classify_events(events, prefix))


def skipped_counts(rejected: DataFrame) -> DataFrame:
    """Rejected events per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("events"))
