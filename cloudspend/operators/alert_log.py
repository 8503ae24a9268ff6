"""The alert log: outbox views and acknowledgement updates.

The log holds one row per firing, partitioned by fired_date; it is both the cooldown
state of the evaluator and the notifier's outbox.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ALERT_LOG

LOG_COLUMNS = ALERT_LOG.fieldNames()

# Days of fired_date partitions the log keeps.
LOG_RETENTION_DAYS = 365

# HTTP status codes that count as a delivered e-mail.
SUCCESS_MIN, SUCCESS_MAX = 200, 299


def pending_alerts(log: DataFrame) -> DataFrame:
    """Unsent alerts, newest first."""
    return log.where(~F.col("notification_sent")).orderBy(F.col("fired_at").desc())


def alert_history(log: DataFrame, alert_id: str) -> DataFrame:
    """One rule's firings, newest first."""
    return (log.where(F.col("alert_id") == F.lit(alert_id))
            .select("alert_log_id", "fired_at", "rolling_7d_cost", "threshold_value", "notification_sent")
            .orderBy(F.col("fired_at").desc()))


def delivered(receipts: DataFrame) -> DataFrame:
    """Distinct alert_log_ids that reached at least one recipient (2xx receipt)."""
    ok = F.col("status_code").between(SUCCESS_MIN, SUCCESS_MAX)
    return (receipts.where(ok).select(F.explode("alert_log_ids").alias("alert_log_id"))
            .where(F.col("alert_log_id").isNotNull()).distinct())


def set_sent_flag(log: DataFrame, ids: DataFrame, sent: bool) -> DataFrame:
    """The log with notification_sent set to `sent` on the listed ids; other rows as they are."""
    marks = ids.select("alert_log_id").distinct().withColumn("_hit", F.lit(True))
    joined = log.join(marks, "alert_log_id", "left")
    flag = F.when(F.col("_hit"), F.lit(sent)).otherwise(F.col("notification_sent"))
    return joined.withColumn("notification_sent", flag).select(*LOG_COLUMNS)


def expired_dates(as_of: dt.datetime, days: int = LOG_RETENTION_DAYS) -> dt.date:
    """First fired_date kept by the retention rule."""
    return as_of.date() - dt.timedelta(days=days)
