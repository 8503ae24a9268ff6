"""Alert notification: recipient digests, delivery through a mail function, receipts.

The outbox is the set of unsent alert log rows. Each recipient gets one digest that
lists their pending alerts newest first; sending is a partition-parallel call of a
caller-supplied function, one call per recipient, and every attempt leaves a receipt
(recipient, alert ids, HTTP-like status code, error). Receipts drive the sent flag:
an alert that reached any recipient is marked sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import html_escape, money_text, strip
from .alert_log import SUCCESS_MAX, SUCCESS_MIN, pending_alerts

# A mail function takes (recipient, subject, html body) and returns a status code
# (2xx = delivered); raising an exception counts as a failed attempt.
MailFunction = Callable[[str, str, str], int]

SUBJECT_PREFIX = "GCP Billing Alert"

RECEIPT_SCHEMA = T.StructType([
    T.StructField("recipient", T.StringType(), False),
    T.StructField("alert_log_ids", T.ArrayType(T.StringType()), False),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
])


def recipients() -> Column:
    """The addresses in notify_emails: its parts between commas, stripped, empty ones left out."""
    parts = F.transform(F.split(F.coalesce(F.col("notify_emails"), F.lit("")), ","), strip)
    return F.filter(parts, lambda part: F.length(part) > 0)


def recipient_rows(pending: DataFrame) -> DataFrame:
    """One row per (alert, recipient) listed in its notify_emails.

    The address is kept exactly (case matters), and one listed twice gives two rows.
    """
    return pending.select("*", F.explode(recipients()).alias("recipient"))


def missed_recipients(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Recipients whom an alert marked as sent never reached, with the number of attempts.

    One delivery is enough to mark an alert, so nobody else on its list is mailed again.
    """
    keys = ["alert_log_id", "recipient"]
    wanted = recipient_rows(log.where("notification_sent")).select(*keys, "alert_id", "fired_at").dropDuplicates(keys)
    success = F.coalesce(F.col("status_code").between(SUCCESS_MIN, SUCCESS_MAX), F.lit(False))
    tried = (receipts.select("recipient", success.alias("success"), F.explode(F.array_distinct("alert_log_ids")).alias("alert_log_id"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.max("success").alias("reached")))
    return (wanted.join(tried, keys, "left").where(~F.coalesce("reached", F.lit(False)))
            .select(*keys, "alert_id", "fired_at", F.coalesce("attempts", F.lit(0)).alias("attempts")))


def _newest_first(items: Column) -> Column:
    return F.sort_array(items, asc=False)


def alerts_by_recipient(log: DataFrame) -> DataFrame:
    """Pending alert ids per recipient, newest first by fired_at, with their count.

    Each recipient's list is bounded by their pending alerts (rules x days since the
    last delivery), the content of one e-mail.
    """
    rows = recipient_rows(pending_alerts(log))
    grouped = rows.groupBy("recipient").agg(
        _newest_first(F.collect_list(F.struct("fired_at", "alert_log_id"))).alias("_items"))
    return grouped.select(
        "recipient",
        F.transform("_items", lambda x: x["alert_log_id"]).alias("alert_log_ids"),
        F.size("_items").cast("bigint").alias("alert_count"),
    )


def _na(text: Column) -> Column:
    return F.coalesce(text, F.lit("N/A"))


def alert_card() -> Column:
    """HTML of one alert: name, type, scope, cost, threshold and, for statistical
    rules, the baseline (mean and point count; the deviation for stddev rules).

    Missing numbers and a zero point count print N/A.
    """
    col = F.col
    kind = col("alert_type")
    statistical = kind.isin("stddev", "percent")
    points = F.when(col("num_weekly_datapoints") > 0, col("num_weekly_datapoints").cast("string"))
    scope = F.when(F.length(F.coalesce(col("scope_description"), F.lit(""))) > 0,
                   col("scope_description")).otherwise(F.lit("All"))

    def row(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"<tr><th>{label}</th><td>"), value, F.lit("</td></tr>"))

    baseline = F.concat(
        row("Weekly mean", money_text("weekly_mean")),
        F.when(kind == "stddev", row("Weekly deviation", money_text("weekly_stddev"))).otherwise(F.lit("")),
        row("Data points", _na(points)),
    )
    return F.concat(
        F.lit('<div class="alert"><h3>'), html_escape(_na(col("alert_name"))), F.lit("</h3><table>"),
        row("Type", html_escape(_na(kind))),
        row("Scope", html_escape(scope)),
        row("Current cost", money_text("rolling_7d_cost")),
        row("Threshold", money_text("threshold_value")),
        F.when(statistical, baseline).otherwise(F.lit("")),
        F.lit("</table></div>"),
    )


def render_digests(log: DataFrame) -> DataFrame:
    """One subject and HTML body per recipient of pending alerts.

    Cards are rendered per (alert, recipient) row before grouping, so each group only
    gathers finished strings; the header shows the newest firing time to the minute.
    """
    rows = recipient_rows(pending_alerts(log)).withColumn("_card", alert_card())
    grouped = rows.groupBy("recipient").agg(
        _newest_first(F.collect_list(F.struct("fired_at", "alert_log_id", "_card"))).alias("_items"),
        F.max("fired_at").alias("newest_fired_at"),
    )
    n = F.size("_items")
    subject = F.concat(F.lit(f"{SUBJECT_PREFIX}: "), n.cast("string"),
                       F.when(n > 1, F.lit(" alerts fired")).otherwise(F.lit(" alert fired")))
    header = F.concat(F.lit("<h2>"), F.date_format("newest_fired_at", "yyyy-MM-dd HH:mm"),
                      F.lit(" UTC</h2>"))
    body = F.concat(F.lit("<html><body>"), header,
                    F.array_join(F.transform("_items", lambda x: x["_card"]), ""),
                    F.lit("</body></html>"))
    return grouped.select(
        "recipient",
        F.transform("_items", lambda x: x["alert_log_id"]).alias("alert_log_ids"),
        n.cast("bigint").alias("alert_count"),
        subject.alias("subject"),
        body.alias("html_body"),
    )


def _send_partition(send: MailFunction) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for recipient, ids, subject, body in zip(batch["recipient"], batch["alert_log_ids"],
                                                     batch["subject"], batch["html_body"]):
                try:
                    status, error = int(send(recipient, subject, body)), None
                except Exception as exc:
                    status, error = None, f"{type(exc).__name__}: {exc}"
                if status is not None and not SUCCESS_MIN <= status <= SUCCESS_MAX and error is None:
                    error = f"status {status}"
                out.append((recipient, list(ids), status, error))
            yield pd.DataFrame(out, columns=RECEIPT_SCHEMA.fieldNames()).astype({"status_code": "Int32"})
    return run


def smtp_mailer(host: str, port: int, sender: str, use_tls: bool = True,
                user: str | None = None, password: str | None = None) -> MailFunction:
    """A mail function sending HTML through an SMTP relay; 200 once the relay accepts it.

    Each call opens its own connection, so the function can run on any executor.
    """
    def send(recipient: str, subject: str, html_body: str) -> int:
        import smtplib
        from email.message import EmailMessage

        msg = EmailMessage()
        msg["From"], msg["To"], msg["Subject"] = sender, recipient, subject
        msg.set_content("This message needs an HTML-capable mail reader.")
        msg.add_alternative(html_body, subtype="html")
        with smtplib.SMTP(host, port, timeout=30) as smtp:
            if use_tls:
                smtp.starttls()
            if user:
                smtp.login(user, password or "")
            smtp.send_message(msg)
        return 200
    return send


def deliver_digests(digests: DataFrame, send: MailFunction, tasks: int = 16) -> DataFrame:
    """Call `send` once per recipient digest, spread over `tasks` tasks; one receipt each.

    The result is lazy: callers checkpoint or write it once, since recomputing it
    would send the e-mails again.
    """
    cols = digests.select("recipient", "alert_log_ids", "subject", "html_body")
    return cols.repartition(tasks, "recipient").mapInPandas(_send_partition(send), RECEIPT_SCHEMA)


def delivery_summary(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row: status, alerts processed, e-mails sent, alerts marked sent and errors.

    Log rows, receipts and delivered ids are unioned into one narrow stream and summed
    in a single global aggregate (partial sums per partition, one small final merge).
    """
    ok = F.coalesce(F.col("status_code").between(SUCCESS_MIN, SUCCESS_MAX), F.lit(False))
    none = F.lit(None).cast("string")
    zero = F.lit(0)
    from_log = log.select(F.when(~F.col("notification_sent"), 1).otherwise(0).alias("pending"),
                          zero.alias("ok"), zero.alias("failed"), none.alias("id"))
    from_receipts = receipts.select(zero.alias("pending"), ok.cast("int").alias("ok"),
                                    (~ok).cast("int").alias("failed"), none.alias("id"))
    delivered_ids = receipts.where(ok).select(zero.alias("pending"), zero.alias("ok"), zero.alias("failed"),
                                              F.explode("alert_log_ids").alias("id"))
    counts = from_log.unionByName(from_receipts).unionByName(delivered_ids).agg(
        F.coalesce(F.sum("pending"), zero).cast("bigint").alias("alerts_processed"),
        F.coalesce(F.sum("ok"), zero).cast("bigint").alias("emails_sent"),
        F.countDistinct("id").cast("bigint").alias("alerts_marked_sent"),
        F.coalesce(F.sum("failed"), zero).cast("bigint").alias("error_count"),
    )
    return counts.select(
        F.when(F.col("error_count") == 0, F.lit("ok")).otherwise(F.lit("partial")).alias("status"),
        "alerts_processed", "emails_sent", "alerts_marked_sent", "error_count",
    )
