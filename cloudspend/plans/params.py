"""Default parameters of the standard daily runs.

Every job takes these as keyword arguments; scheduled runs pass their own evaluation
instant and selections. The defaults describe the run the dashboards are built for:
the 09:30 UTC run of 2027-01-01.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Evaluation instant replacing the wall clock.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 9, 30, tzinfo=UTC)

# Dashboard selection of the billing slice report.
DASHBOARD_START, DASHBOARD_END = dt.date(2026, 12, 1), dt.date(2026, 12, 31)
DASHBOARD_CATEGORIES = ("Terra", "Non-Terra")
DASHBOARD_TEAM = "platform"

# Alert history lookup and the requeue selection.
HISTORY_ALERT_ID = "rule-002"
REQUEUE_FROM = dt.date(2026, 12, 25)

# Alert replay range (inclusive).
BACKFILL_START, BACKFILL_END = dt.date(2026, 10, 1), dt.date(2026, 12, 31)

# Model rollout checks.
ROLLOUT_MODEL_PREFIX = "claude-opus-4"
ROLLOUT_FAMILY = "opus-4.6"
ROLLOUT_SKU_PATTERN = "Opus"
AUDIT_PROJECT, AUDIT_PUBLISHER = "inference-shared-01", "anthropic"

# AWS cost report month and comparison month, and the range scan.
CUR_MONTH_START, CUR_MONTH_END = dt.datetime(2026, 12, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC)
CUR_PRIOR_MONTH = dt.date(2026, 11, 1)
CUR_RANGE_START, CUR_RANGE_END = dt.datetime(2026, 9, 1, tzinfo=UTC), dt.datetime(2026, 11, 1, tzinfo=UTC)
CUR_TEAM_TAG = "user_team"
