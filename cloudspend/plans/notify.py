"""Alert notification jobs: the outbox grouped per recipient, digests, delivery and summary.

`notify_alerts` drains the outbox end to end. Receipts are checkpointed right after
sending, so later steps never recompute (and resend) the deliveries, and are appended
to the owned receipt table before the sent flags change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alert_log as ol
from ..operators import notify as on
from ..sources.warehouse import Warehouse
from .alerts import evaluate_alerts, log_table, rules_table, set_sent
from .base import job_warehouse, source


def alerts_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Pending alert ids per recipient, newest first."""
    return on.alerts_by_recipient(source(spark, root, "alert_log"))


def alert_digests(spark: SparkSession, root: str) -> DataFrame:
    """Subject and HTML body per recipient of pending alerts."""
    return on.render_digests(source(spark, root, "alert_log"))


def deliver_digests(spark: SparkSession, root: str, send: on.MailFunction) -> DataFrame:
    """Send every recipient's digest with `send`; one receipt per attempt (checkpointed)."""
    return on.deliver_digests(on.render_digests(source(spark, root, "alert_log")), send).checkpoint()


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the run recorded in the receipt table against the current log."""
    return on.delivery_summary(source(spark, root, "alert_log"), source(spark, root, "delivery_receipts"))


def notify(log: DataFrame, send: on.MailFunction) -> tuple[DataFrame, DataFrame]:
    """Digests rendered from `log`, sent with `send`; returns (receipts, summary).

    With nothing pending no mail function is called and the receipts are empty.
    """
    receipts = on.deliver_digests(on.render_digests(log), send).checkpoint()
    return receipts, on.delivery_summary(log, receipts)


def notify_alerts(spark: SparkSession, root: str, send: on.MailFunction,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Drain the outbox: send digests, record receipts, mark delivered alerts sent, summarise."""
    wh = job_warehouse(spark, root, "notify_alerts", warehouse)
    table = log_table(spark, root, wh)
    unsent = table.read().where(~F.col("notification_sent")).checkpoint()
    if unsent.isEmpty():
        return on.delivery_summary(unsent, spark.createDataFrame([], on.RECEIPT_SCHEMA))
    receipts, summary = notify(unsent, send)
    wh.table("delivery_receipts", on.RECEIPT_SCHEMA).append(receipts)
    summary = summary.checkpoint()
    set_sent(table, ol.delivered(receipts), True)
    return summary


def missed_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Recipients who never got an alert that is marked as sent."""
    return on.missed_recipients(source(spark, root, "alert_log"), source(spark, root, "delivery_receipts"))


def alert_cycle(spark: SparkSession, root: str, as_of: dt.datetime, rules: DataFrame, send: on.MailFunction,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Store changed `rules`, evaluate them, log the firings and mail all that is unsent.

    Returns this run's firings as they then stand in the log. A second run at the same instant
    logs and mails nothing again.
    """
    wh = job_warehouse(spark, root, "alert_cycle", warehouse)
    rules_table(spark, root, wh).replace(rules.checkpoint())
    fired = evaluate_alerts(spark, root, as_of, wh).select("alert_log_id")
    notify_alerts(spark, root, send, wh)
    rows = log_table(spark, root, wh).read().join(fired, "alert_log_id", "left_semi")
    recipients = F.array_distinct(on.recipients())
    return rows.select("alert_id", "alert_type", "rolling_7d_cost", "threshold_value",
                       F.size(recipients).cast("long").alias("recipient_count"), "notification_sent")
