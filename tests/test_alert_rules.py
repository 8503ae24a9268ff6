"""The alert evaluator on hand-worked cases. All rules are made up."""

import datetime as dt

from pyspark.sql import functions as F

from cloudspend.operators import alerts as oal
from cloudspend.schemas import ALERT_LOG, ALERT_RULES

AS_OF = dt.datetime(2026, 12, 31, 9, 30, tzinfo=dt.timezone.utc)


def rule(alert_id, kind="fixed", amount=None, deviations=None, percent=None, days=7, enabled=True, mails="a@x", least=1, cooldown=7):
    values = dict(alert_id=alert_id, alert_name=alert_id, enabled=enabled, rolling_window_days=days, alert_type=kind, threshold_amount=amount,
                  stddev_multiplier=deviations, pct_of_average=percent, min_weekly_datapoints=least, cooldown_days=cooldown, notify_emails=mails)
    return tuple(values.get(c) for c in ALERT_RULES.fieldNames())


def ten_a_day(spark):
    """10 on each of the 61 days that an evaluation looks at."""
    days = spark.range(61).select(F.date_sub(F.lit(oal.eval_date(AS_OF)), F.col("id").cast("int")).alias("usage_date"), F.lit(10.0).alias("net_cost"))
    return days.select("*", *[F.lit("v").alias(c) for _, c, _ in oal.SCOPES])


def run(spark, rules, log=()):
    rules = spark.createDataFrame(rules, ALERT_RULES)
    log = spark.createDataFrame([*log], ALERT_LOG)
    return oal.new_firings(ten_a_day(spark), rules, log, AS_OF)


def test_thresholds_and_repeated_rules(spark):
    rules = [rule("quiet", amount=70.0), rule("fires", amount=69.99), rule("fires", amount=69.99), rule("off", amount=1.0, enabled=False),
             rule("hundred", "percent", percent=100.0), rule("few", "percent", percent=100.0, least=9),
             rule("two", "stddev", deviations=2.0), rule("two", "percent", percent=100.0, days=30)]
    rows = {(r.alert_id, r.alert_type): r for r in oal.dry_run(ten_a_day(spark), spark.createDataFrame(rules, ALERT_RULES),
                                                               spark.createDataFrame([], ALERT_LOG), AS_OF).collect()}
    assert {k for k, r in rows.items() if r.fires} == {("fires", "fixed"), ("hundred", "percent"), ("two", "percent")}
    assert rows["fires", "fixed"].current_cost == 70.0 and ("off", "fixed") not in rows
    mean, deviation = rows["two", "stddev"].weekly_mean, rows["two", "stddev"].weekly_stddev
    assert (mean, round(deviation, 4), round(rows["two", "stddev"].threshold_value, 4)) == (67.5, 6.6144, 80.7288)
    assert rows["two", "percent"].weekly_mean == 155.0  # its own history: 300 and 10


def test_a_retry_after_an_edit_writes_the_same_ids(spark):
    first = run(spark, [rule("r", amount=1.0)]).collect()
    again = run(spark, [rule("r", amount=2.0, mails="b@x")], first).collect()
    assert [r.alert_log_id for r in again] == [r.alert_log_id for r in first] and len(first) == 1


def test_cooldown_counts_other_firings_at_the_same_instant(spark):
    fired = run(spark, [rule("r", amount=1.0)]).first().asDict()
    log = lambda at: [tuple((fired | {"alert_log_id": "other", "fired_at": at})[c] for c in ALERT_LOG.fieldNames())]
    assert run(spark, [rule("r", amount=1.0)], log(AS_OF)).count() == 0
    assert run(spark, [rule("r", amount=1.0)], log(AS_OF - dt.timedelta(days=7))).count() == 1
    assert run(spark, [rule("r", amount=1.0)], log(AS_OF - dt.timedelta(days=7) + dt.timedelta(seconds=1))).count() == 0
