"""Recipient grouping, digests, delivery receipts and the run summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloudspend.operators import notify as on
from cloudspend.plans import notify
from cloudspend.plans.sql import sql_text
from cloudspend.schemas import ALERT_LOG

from conftest import assert_matches_sql, assert_rows_equal

T0 = dt.datetime(2026, 12, 30, 9, 30)


def log_rows(spark):
    """A small made-up log: blanks, repeats, case and padding in the recipient lists."""
    def row(i, emails, sent=False, kind="fixed", hours=0, points=None):
        t = T0 + dt.timedelta(hours=hours)
        return (f"id-{i}", f"rule-{i}", f"Rule <{i}> & co", kind, t, "" if i % 2 else f"project=p{i}",
                100.0 + i, 50.0, 40.0 if kind != "fixed" else None, 5.0 if kind == "stddev" else None,
                points, emails, sent, t.date())
    rows = [
        row(1, "a@x.org, b@x.org", hours=1),
        row(2, " a@x.org ,,A@x.org", kind="stddev", points=4, hours=2),
        row(3, "", hours=3),
        row(4, None, hours=4),
        row(5, "a@x.org,a@x.org", kind="percent", points=0, hours=5),
        row(6, "b@x.org", sent=True, hours=6),
    ]
    return spark.createDataFrame(rows, ALERT_LOG)


def test_by_recipient_groups_exact_addresses(spark):
    got = {r.recipient: r for r in on.alerts_by_recipient(log_rows(spark)).collect()}
    assert set(got) == {"a@x.org", "b@x.org", "A@x.org"}
    assert got["a@x.org"].alert_log_ids == ["id-5", "id-5", "id-2", "id-1"]
    assert got["a@x.org"].alert_count == 4
    assert got["b@x.org"].alert_log_ids == ["id-1"]


def test_by_recipient_matches_sql(spark, sf, duck):
    df = notify.alerts_by_recipient(spark, sf).select(
        "recipient", F.array_sort("alert_log_ids").alias("alert_log_ids"), "alert_count")
    assert_matches_sql(df, duck, sql_text("alerts_by_recipient"))


def test_digests_escape_and_count(spark):
    got = {r.recipient: r for r in on.render_digests(log_rows(spark)).collect()}
    a = got["a@x.org"]
    assert a.subject == "GCP Billing Alert: 4 alerts fired"
    assert got["b@x.org"].subject == "GCP Billing Alert: 1 alert fired"
    assert "Rule &lt;5&gt; &amp; co" in a.html_body and "<5>" not in a.html_body
    assert "2026-12-30 14:30" in a.html_body
    assert "N/A" in a.html_body
    assert "Weekly deviation" in got["A@x.org"].html_body
    assert a.html_body.index("Rule &lt;5&gt;") < a.html_body.index("Rule &lt;1&gt;")


def test_delivery_records_every_attempt(spark):
    def send(recipient, subject, body):
        if recipient.startswith("A"):
            raise ConnectionError("refused")
        return 550 if recipient.startswith("b") else 200
    receipts = {r.recipient: r for r in on.deliver_digests(on.render_digests(log_rows(spark)), send).collect()}
    assert receipts["a@x.org"].status_code == 200 and receipts["a@x.org"].error is None
    assert receipts["A@x.org"].status_code is None and "refused" in receipts["A@x.org"].error
    assert receipts["b@x.org"].status_code == 550 and receipts["b@x.org"].error == "status 550"


def test_summary_matches_sql(spark, sf, duck):
    assert_matches_sql(notify.delivery_summary(spark, sf), duck, sql_text("delivery_summary"))


def test_summary_counts(spark):
    receipts = spark.createDataFrame(
        [("a", ["x", "y"], 200, None), ("b", ["x"], None, "timeout"), ("c", ["y", "z"], 404, "no")],
        on.RECEIPT_SCHEMA)
    row = on.delivery_summary(log_rows(spark), receipts).collect()[0]
    assert_rows_equal([row], [("partial", 5, 1, 2, 2)])


def test_missed_recipients(spark, sf, duck):
    log = log_rows(spark).withColumn("notification_sent", F.col("alert_log_id") != "id-1")
    receipts = spark.createDataFrame([("a@x.org", ["id-2", "id-2"], 500, None), ("a@x.org", ["id-2", "id-1"], None, "timeout"),
                                      ("A@x.org", ["id-2"], 202, None), ("b@x.org", [], 200, None), ("a@x.org", ["id-5"], 200, None)], on.RECEIPT_SCHEMA)
    got = {(r.alert_log_id, r.recipient, r.attempts) for r in on.missed_recipients(log, receipts).collect()}
    assert got == {("id-2", "a@x.org", 2), ("id-6", "b@x.org", 0)}
    assert_matches_sql(notify.missed_recipients(spark, sf), duck, sql_text("missed_recipients"))
