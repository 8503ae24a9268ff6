"""Partition-parallel calls of caller-supplied speech and language models.

Spark owns the fan-out, retries of lost tasks and the result table; the caller owns
the model. Each call is isolated: an exception or a blank answer becomes an error
value in that row, never a failed task. Results are lazy and must be checkpointed
or written once by the caller, since recomputing them calls the models again.
The per-partition functions use only pandas and their arguments, so executors
need no copy of this package.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Starts to recognise (gs:// uri, MIME type for the backend, backend name, label speakers?); returns what names the job.
SubmitFunction = Callable[[str, str, str, bool], Any]
# The text of a finished job, None while it runs, or an exception if it failed.
PollFunction = Callable[[Any], str | None]
SpeechModel = tuple[SubmitFunction, PollFunction]
# (transcript, instructions) -> summary text.
SummarizeFunction = Callable[[str, str], str]

TRANSCRIPTION_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("uri", T.StringType(), False),
    T.StructField("transcript", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])


#: Tasks that share the calls of a batch, unless the caller says otherwise.
CALL_TASKS = 64
#: Seconds that a recognition job may take, and seconds between two looks at the open ones.
JOB_LIMIT, POLL_EVERY = 55 * 60, 10
#: Recognition jobs that one task keeps open.
OPEN_JOBS = 50


def answers_at_once(transcribe: Callable[[str, str, str, bool], str | None]) -> SpeechModel:
    """A model whose call returns the text itself, as one that is submitted and polled."""
    return lambda *recording: transcribe(*recording) or "", lambda text: text


def _transcribe_partition(model: SpeechModel, limit: float, every: float, most: int):
    submit, poll = model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recordings = (row for b in batches for row in b.itertuples(index=False, name=None))
        jobs, left = [], True
        while left or jobs:
            ended, running = [], []
            while left and len(jobs) + len(ended) < most:
                recording = next(recordings, None)
                if recording is None:
                    left = False
                    break
                event, uri, mime, backend, labels = recording
                try:
                    jobs.append((event, uri, submit(uri, mime, backend, bool(labels)), time.monotonic()))
                except Exception as exc:
                    ended.append((event, uri, None, f"{type(exc).__name__}: {exc}"))
            for event, uri, job, since in jobs:
                try:
                    text = poll(job)
                except Exception as exc:
                    ended.append((event, uri, None, f"{type(exc).__name__}: {exc}"))
                    continue
                if text is not None:
                    ended.append((event, uri, str(text), None) if str(text).strip() else (event, uri, None, "the model gave no text"))
                elif time.monotonic() - since > limit:
                    ended.append((event, uri, None, f"not finished within {limit} seconds"))
                else:
                    running.append((event, uri, job, since))
            jobs = running
            if ended:
                yield pd.DataFrame(ended, columns=["event_id", "uri", "transcript", "error"])
            elif jobs:
                time.sleep(every)
    return run


def transcribe_batch(recordings: DataFrame, model: SpeechModel, tasks: int = CALL_TASKS, limit: float = JOB_LIMIT,
                     every: float = POLL_EVERY, open_jobs: int = OPEN_JOBS) -> DataFrame:
    """One row per recording: its transcript, or the error that replaced it.

    The recordings are spread over `tasks` tasks, however small their table is. A task keeps
    up to `open_jobs` jobs running at the model and looks at them `every` so many seconds; one
    that runs for more than `limit` seconds becomes an error.
    """
    calls = recordings.select("event_id", F.concat(F.lit("gs://"), "bucket", F.lit("/"), "name").alias("uri"),
                              "mime_type", "backend", "speaker_labels")
    return calls.repartition(tasks, "event_id").mapInPandas(_transcribe_partition(model, limit, every, open_jobs), TRANSCRIPTION_SCHEMA)


SUMMARY_FIELDS = [T.StructField("summary", T.StringType(), True),
                  T.StructField("summary_error", T.StringType(), True)]


def _summarize_partition(fn: SummarizeFunction, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            summaries, errors = [], []
            for text, instructions, wanted in zip(b["transcript"], b["instructions"], b["will_summarize"]):
                summary = error = None
                if bool(wanted) and text is not None:
                    try:
                        summary = fn(text, instructions)
                        summary = None if summary is None else str(summary)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                summaries.append(summary)
                errors.append(error)
            out = b[columns].copy()
            out["summary"], out["summary_error"] = summaries, errors
            yield out
    return run


def summarize_batch(rows: DataFrame, fn: SummarizeFunction, tasks: int = CALL_TASKS) -> DataFrame:
    """Adds `summary` and `summary_error`; the model runs only where will_summarize, in
    `tasks` tasks.

    A failed summary leaves the row (and its transcript) as it was, with the error.
    """
    schema = T.StructType(rows.schema.fields + SUMMARY_FIELDS)
    return rows.repartition(tasks, "event_id").mapInPandas(_summarize_partition(fn, rows.columns), schema)
