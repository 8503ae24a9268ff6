"""Reports that read only the recent tables of an audit log kept as one table a day."""

import datetime as dt
import os

from cloudspend.operators import attribution as oa
from cloudspend.plans import attribution
from cloudspend.plans.base import source
from cloudspend.sources.readers import audit_shards, read_audit_shards
from pyspark.sql import functions as F

from conftest import assert_rows_equal

AS_OF = dt.datetime(2027, 1, 1, 9, 30, tzinfo=dt.timezone.utc)


def test_a_week_opens_its_own_tables_only(spark, sf, tmp_path):
    entries = source(spark, sf, "audit_log")
    for day in [*range(20, 28), 30, 31]:  # none for the 28th and 29th
        entries.where(F.to_date("timestamp") == F.lit(dt.date(2026, 12, day))).write.parquet(str(tmp_path / f"access_202612{day}"))
    prefix = str(tmp_path / "access_")
    days = [os.path.basename(p)[-2:] for p in audit_shards(spark, prefix, dt.date(2026, 12, 25), dt.date(2026, 12, 31))]
    assert days == ["25", "26", "27", "30", "31"]
    wanted = entries.where(F.dayofmonth("timestamp").isin([int(d) for d in days]) & (F.date_format("timestamp", "yyyy-MM") == "2026-12"))
    expected = oa.daily_usage(oa.audit_predictions(wanted)).collect()
    assert expected
    assert_rows_equal(attribution.recent_daily_usage(spark, prefix, AS_OF).collect(), expected)
    assert read_audit_shards(spark, prefix, dt.date(2025, 1, 1), dt.date(2025, 1, 7)).isEmpty()
