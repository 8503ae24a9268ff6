"""Recordings through made-up models that note each of their calls in a folder."""

import datetime as dt
import json
import os
import time
import uuid

import pytest

from cloudspend.operators import inference as oi

AT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    """Four uploads, one of them announced twice, with instructions for folder a only."""
    names = {"1": "a/fine.mp3", "2": "a/broken.mp3", "3": "a/blank.mp3", "4": "b/other.mp3", "5": "a/fine.mp3"}
    body = lambda name: json.dumps({"bucket": "rec", "name": f"speech-to-text/{name}", "contentType": "audio/mpeg"})
    spark.createDataFrame([(i, AT, body(n)) for i, n in names.items()], "event_id string, event_time timestamp, body string").write.parquet(str(tmp_path / "object_events.parquet"))
    spark.createDataFrame([("rec", "speech-to-text/a/SUMMARY_INSTRUCTIONS.md", AT, "Be brief")], "bucket string, name string, created_at timestamp, text string").write.parquet(
        str(tmp_path / "bucket_objects.parquet"))
    return str(tmp_path)


def models(calls, broken=True):
    """A transcriber and a summariser; plain functions inside this one reach the workers by value."""
    def noted(kind, name):
        with open(os.path.join(calls, f"{kind}-{name}-{uuid.uuid4().hex}"), "w"):
            pass

    def transcribe(uri, mime_type, backend, speaker_labels):
        name = uri.rsplit("/", 1)[-1]
        noted("speech", name)
        if broken and name == "broken.mp3":
            raise RuntimeError("no sound")
        return "  " if name == "blank.mp3" else f"text of {name}"

    def summarize(transcript, instructions):
        noted("summary", transcript.rsplit(" ", 1)[-1])
        return f"{instructions}: {transcript}"

    return oi.answers_at_once(transcribe), summarize


def test_slow_jobs_overlap_and_end_at_their_limit(spark):
    """A made-up model whose jobs take a second, but for one that never ends and two that fail."""
    def submit(uri, mime_type, backend, speaker_labels):
        if uri.endswith("/refused"):
            raise ValueError("no such file")
        return uri, time.monotonic() + (1e9 if uri.endswith("/endless") else 1)

    def poll(job):
        if job[0].endswith("/lost"):
            raise ConnectionError("gone")
        return f"text of {job[0]}" if time.monotonic() >= job[1] else None

    names = [f"r{i}" for i in range(20)] + ["refused", "lost", "endless"]
    recordings = spark.createDataFrame([(n, "b", n, "audio/mp3", "speech", False) for n in names],
                                       "event_id string, bucket string, name string, mime_type string, backend string, speaker_labels boolean")
    start = time.monotonic()
    got = {r.event_id: (r.transcript, r.error) for r in oi.transcribe_batch(recordings, (submit, poll), tasks=1, limit=3, every=0.1, open_jobs=12).collect()}
    assert time.monotonic() - start < 15
    assert got == {f"r{i}": (f"text of gs://b/r{i}", None) for i in range(20)} | {
        "refused": (None, "ValueError: no such file"), "lost": (None, "ConnectionError: gone"), "endless": (None, "not finished within 3 seconds")}


def test_summaries_fail_alone(spark):
    """A made-up summariser that fails for one text."""
    def summarize(transcript, instructions):
        if transcript == "bad":
            raise RuntimeError("no summary")
        return f"{instructions}: {transcript}"

    rows = spark.createDataFrame([("1", "good", "Brief", True), ("2", "bad", "Brief", True), ("3", "good", None, False), ("4", None, "Brief", True)],
                                 "event_id string, transcript string, instructions string, will_summarize boolean")
    got = {r.event_id: (r.summary, r.summary_error) for r in oi.summarize_batch(rows, summarize, tasks=2).collect()}
    assert got == {"1": ("Brief: good", None), "2": (None, "RuntimeError: no summary"), "3": (None, None), "4": (None, None)}
