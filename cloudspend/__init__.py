"""cloudspend: cloud cost analytics as Spark DataFrame and Structured Streaming jobs.

Areas:

* billing reporting: nested billing export -> 17-column, date-partitioned cost fact and
  the dashboard aggregates over it (``operators.billing``, ``operators.reports``);
* spend alerts: fixed and statistical rules with cooldowns, the alert log and the
  per-recipient e-mail digests (``operators.alerts``, ``operators.alert_log``,
  ``operators.notifications``);
* model cost attribution: audit logs -> per-user shares of shared AI projects
  (``operators.attribution``, ``operators.ai_reports``);
* AWS cost and usage report analysis (``operators.cur``);
* recording uploads -> transcripts and summaries with caller-supplied models
  (``operators.media``, ``operators.transcripts``).

``plans`` holds the runnable jobs that read a folder of tables and return a DataFrame.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
