"""Streams over a landing folder fed in slices, restarted from their checkpoints,
against the batch jobs over the same rows; and batches that come again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cloudspend.plans.base import source
from cloudspend.schemas import DAILY_USAGE, OBJECT_EVENTS
from cloudspend.streaming import media


def feed(spark, rows, time_col, landing, start, slices=3, redeliver=False):
    """Append `rows` to `landing` in time slices, running the stream after each one."""
    lo, hi = rows.agg(F.min(time_col), F.max(time_col)).first()
    step = (hi - lo) / slices
    for i in range(slices):
        ts = F.col(time_col)
        upper = (ts < F.lit(lo + step * (i + 1))) if i < slices - 1 else F.lit(True)
        part = rows.where((ts >= F.lit(lo + step * i)) & upper)
        part.write.mode("append").parquet(landing)
        if redeliver and i > 0:
            rows.where(ts < F.lit(lo + step * i)).limit(20).write.mode("append").parquet(landing)
        query = start(landing)
        query.awaitTermination()
        assert query.exception() is None


def test_events_never_pass_through_python(spark, sf):
    events = spark.readStream.schema(OBJECT_EVENTS).parquet(f"{sf}/object_events.parquet*")
    batch = source(spark, sf, "object_events").withColumn("is_new", F.lit(True))
    for df in (media.mark_new_events(events), media.first_deliveries(batch)):
        plan = df._jdf.queryExecution().toString()
        assert "Pandas" not in plan and "Python" not in plan and "Arrow" not in plan
