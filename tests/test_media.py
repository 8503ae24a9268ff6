"""Recording jobs on small made-up inputs with known results."""

import base64
import datetime as dt
import json

import pytest

from cloudspend.operators import media as om
from cloudspend.operators import transcripts as ot
from cloudspend.plans import media
from cloudspend.plans.sql import sql_text
from cloudspend.schemas import BUCKET_OBJECTS, OBJECT_EVENTS, RECOGNITION_RESULTS

from conftest import assert_matches_sql


RESULTS = [  # invented recordings
    ("gs://b/speech-to-text/a/b/x.v2.mp3", None, [
        (3661.9, [(" hi ", [("1",)])]), (90000.0, [("bye", None)]), (None, [("", None)]), (5.0, None)]),
    ("gs://b/speech-to-text/bad.mp3", (3, "no audio"), None),
    ("gs://b/speech-to-text/blank.mp3", None, [(1.0, [("  ", None)])]),
]


def test_lines_and_transcripts(spark):
    results = spark.createDataFrame(RESULTS, RECOGNITION_RESULTS)
    lines = [r.line for r in ot.transcript_lines(results).collect()]
    assert lines == ["[01:01:01] 1: hi", "[25:00:00] bye"]
    texts = {r.uri: r for r in ot.assemble_transcripts(results).collect()}
    assert texts["gs://b/speech-to-text/a/b/x.v2.mp3"].transcript == "[01:01:01] 1: hi\n[25:00:00] bye"


def test_instructions_come_from_the_own_folder_or_the_root(spark):
    file = "SUMMARY_INSTRUCTIONS.md"
    objects = spark.createDataFrame([("b", f"speech-to-text/{file}", None, "root"), ("b", f"speech-to-text/a/{file}", None, "own"),
                                     ("b", f"speech-to-text/empty/{file}", None, "")], BUCKET_OBJECTS)
    jobs = spark.createDataFrame([("1", "b", "a/b"), ("2", "b", "a"), ("3", "b", None), ("4", "b", "empty"), ("5", "c", "a")],
                                 "event_id string, bucket string, subfolder string")
    got = {r.event_id: (r.instructions, r.source, r.will_summarize) for r in ot.resolve_instructions(jobs, objects).collect()}
    assert got == {"1": ("root", "root", True), "2": ("own", "folder", True), "3": ("root", "root", True),
                   "4": ("", "folder", False), "5": (None, "none", False)}


def test_expired_media(spark, sf, duck):
    assert_matches_sql(media.expired_media(spark, sf), duck, sql_text("expired_media"))


def made_up_events(spark):
    """Notifications invented for the test: each envelope, redeliveries and broken bodies."""
    obj = {"bucket": "b", "name": "speech-to-text/team/a.b.mp3", "contentType": "audio/mpeg"}
    wrapped = base64.b64encode(json.dumps(obj | {"name": "speech-to-text/.hidden"}).encode()).decode()
    t = dt.datetime(2026, 12, 1)
    rows = [
        ("1", t, json.dumps(obj)),
        ("1", t + dt.timedelta(hours=1), json.dumps(obj)),
        ("2", t, json.dumps({"data": obj | {"name": "speech-to-text/x.wav", "contentType": "audio/x-wav"}})),
        ("3", t, json.dumps({"message": {"data": wrapped}})),
        ("4", t, json.dumps({"message": {"data": "%%%not base64"}})),
        ("5", t, ""),
        ("6", t, "{not json"),
        ("7", t, json.dumps({"name": "speech-to-text/y.mp3", "contentType": "audio/mpeg"})),
        ("8", t, json.dumps(obj | {"name": "other/y.mp3"})),
        ("9", t, json.dumps(obj | {"name": "speech-to-text/notes/"})),
        ("10", t, json.dumps(obj | {"name": "speech-to-text/notes.md"})),
        ("11", t, json.dumps(obj | {"contentType": "application/pdf"})),
        ("12", t, "{}"),
        ("13", t, json.dumps({"data": "plain string"})),
    ]
    return spark.createDataFrame(rows, OBJECT_EVENTS)


def test_made_up_envelopes(spark):
    classified = {r.event_id: r for r in om.classify_events(made_up_events(spark)).collect()}
    reasons = {k: r.reason for k, r in classified.items()}
    assert reasons == {"1": None, "2": None, "3": None, "4": "bad_payload", "5": "bad_payload",
                       "6": "bad_payload", "7": "missing_bucket_or_name", "8": "outside_prefix",
                       "9": "folder_or_keep", "10": "text_file", "11": "unsupported_type",
                       "12": "bad_payload", "13": "bad_payload"}
    skipped = {r.reason: r.events for r in om.skipped_counts(om.rejected_events(made_up_events(spark))).collect()}
    assert skipped == {"bad_payload": 5, "missing_bucket_or_name": 1, "outside_prefix": 1, "folder_or_keep": 1, "text_file": 1, "unsupported_type": 1}
    jobs = {r.event_id: r for r in om.media_jobs(made_up_events(spark)).collect()}
    assert jobs["1"].transcript_path == "speech-to-text/team/a.b.txt"
    assert jobs["1"].subfolder == "team" and jobs["2"].subfolder is None
    assert jobs["2"].mime_type == "audio/wav"


@pytest.mark.parametrize("name,expected", [
    ("speech-to-text/a/b/c.d.mp3", ("a/b", "speech-to-text/a/b/c.d.txt")),
    ("speech-to-text/.hidden", (None, "speech-to-text/.hidden.txt")),
    ("speech-to-text/x/..two.ogg", ("x", "speech-to-text/x/..two.txt")),
    ("speech-to-text/noext", (None, "speech-to-text/noext.txt")),
    ("speech-to-text//lead.wav", ("", "speech-to-text/lead.txt")),
])
def test_output_paths(spark, name, expected):
    from pyspark.sql import functions as F
    p = om.output_paths(F.col("name"))
    got = spark.createDataFrame([(name,)], "name string").select(p["subfolder"], p["transcript_path"]).first()
    assert tuple(got) == expected


def test_clock_does_not_wrap(spark):
    from pyspark.sql import functions as F
    got = spark.createDataFrame([(90061.9,), (0.0,)], "t double").select(ot._clock(F.col("t")).alias("c")).collect()
    assert [r.c for r in got] == ["[25:01:01] ", "[00:00:00] "]


def test_backlog_of_recordings(spark):
    t = dt.datetime(2026, 12, 1)
    names = ["a/x.mp3", "a/x.wav", "a/x.txt", "b.mp3", "b.error.txt", "c.mov", "d.mov", "e.mp3", "e.mp3", "notes.md"]
    objects = [("b", f"speech-to-text/{n}", t, None) for n in names] + [("b2", "speech-to-text/a/x.mp3", t, None), ("b", "other/z.mp3", t, None)]
    jobs = spark.createDataFrame([("b", f"speech-to-text/{n}") for n in ("c.mov", "c.mov", "b.mp3", "gone.mp3")], "bucket string, name string")
    later = t + dt.timedelta(days=7)
    got = ot.transcription_backlog(spark.createDataFrame(objects, BUCKET_OBJECTS), jobs).collect()
    assert sorted((r.bucket, r.name[15:], r.status, r.deletable_from) for r in got) == [
        ("b", "b.mp3", "failed", later), ("b", "c.mov", "announced", None), ("b", "e.mp3", "never announced", later), ("b2", "a/x.mp3", "never announced", later)]
