"""Explicit schemas for every table the jobs read or write.

Readers always pass a schema, so a changed or partial source fails fast instead of
being re-inferred, and only the declared columns are read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, I = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.IntegerType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LABEL = _struct(("key", S), ("value", S))

BILLING_EXPORT = _struct(
    ("billing_account_id", S),
    ("usage_start_time", TS),
    ("export_time", TS),
    ("project", _struct(("id", S), ("name", S), ("labels", T.ArrayType(LABEL)))),
    ("service", _struct(("description", S))),
    ("sku", _struct(("description", S))),
    ("location", _struct(("region", S))),
    ("cost", D),
    ("credits", T.ArrayType(_struct(("amount", D)))),
    ("usage", _struct(("amount", D), ("unit", S))),
)

BILLING_FACT = _struct(
    ("billing_account_id", S), ("billing_account_name", S), ("usage_date", DATE),
    ("project_id", S), ("project_name", S), ("project_category", S),
    ("terra_billing_project", S), ("terra_workspace_name", S), ("team", S),
    ("service_name", S), ("service_category", S), ("sku_description", S), ("region", S),
    ("cost", D), ("net_cost", D), ("usage_amount", D), ("usage_unit", S),
)

# The fact summed per date and the columns that alert rules select by; amounts are exact, so
# they can be summed further. `made_from` names the version of the fact's date.
SCOPE_COSTS = _struct(
    ("usage_date", DATE), ("billing_account_id", S), ("project_id", S), ("project_category", S), ("team", S),
    ("service_category", S), ("net_cost", T.DecimalType(38, 18)), ("made_from", S),
)

BILLING_ACCOUNTS = _struct(("name", S), ("displayName", S), ("open", B), ("masterBillingAccount", S))
ACCOUNT_NAMES = _struct(("billing_account_id", S), ("display_name", S), ("refreshed_at", TS))

PROJECT_LISTING = _struct(
    ("projectId", S), ("name", S), ("labels", T.MapType(S, S)),
    ("lifecycleState", S), ("createTime", TS),
)
PROJECT_TEAMS = _struct(("project_id", S), ("team", S), ("refreshed_at", TS))

PROJECT_OWNERSHIP = _struct(("project_id", S), ("project_type", S), ("user_email", S))

ALERT_RULES = _struct(
    ("alert_id", S), ("alert_name", S), ("enabled", B),
    ("scope_billing_account_id", S), ("scope_project_id", S), ("scope_project_category", S),
    ("scope_team", S), ("scope_service_category", S), ("rolling_window_days", L),
    ("alert_type", S), ("threshold_amount", D), ("stddev_multiplier", D), ("pct_of_average", D),
    ("min_weekly_datapoints", L), ("cooldown_days", L), ("notify_emails", S),
)
# Columns a rule must carry; the rest are optional parameters or NULL-as-wildcard scopes.
ALERT_RULES_REQUIRED = (
    "alert_id", "alert_name", "enabled", "rolling_window_days", "alert_type",
    "min_weekly_datapoints", "cooldown_days", "notify_emails",
)

ALERT_LOG = _struct(
    ("alert_log_id", S), ("alert_id", S), ("alert_name", S), ("alert_type", S),
    ("fired_at", TS), ("scope_description", S), ("rolling_7d_cost", D), ("threshold_value", D),
    ("weekly_mean", D), ("weekly_stddev", D), ("num_weekly_datapoints", L), ("notify_emails", S),
    ("notification_sent", B), ("fired_date", DATE),
)

DELIVERY_RECEIPTS = _struct(
    ("recipient", S), ("alert_log_ids", T.ArrayType(S)), ("status_code", I), ("error", S),
)

AUDIT_LOG = _struct(
    ("timestamp", TS),
    ("resource", _struct(("type", S), ("labels", _struct(("project_id", S))))),
    ("protopayload_auditlog", _struct(
        ("serviceName", S), ("methodName", S), ("resourceName", S),
        ("authenticationInfo", _struct(("principalEmail", S))),
    )),
)

AUDIT_PREDICTIONS = _struct(
    ("user_email", S), ("project_id", S), ("model_name", S), ("model_family", S),
    ("usage_date", DATE), ("timestamp", TS),
)

DAILY_USAGE = _struct(
    ("usage_date", DATE), ("project_id", S), ("user_email", S), ("model_family", S),
    ("request_count", L),
)

AI_BILLING = _struct(
    ("billing_account_id", S), ("billing_account_name", S), ("usage_date", DATE),
    ("project_id", S), ("service_name", S), ("sku_description", S), ("region", S),
    ("cost", D), ("net_cost", D), ("usage_amount", D), ("usage_unit", S), ("export_time", TS),
)

USER_COSTS = _struct(
    ("usage_date", DATE), ("user_email", S), ("project_id", S), ("billing_account_id", S),
    ("billing_account_name", S), ("sku_description", S), ("model_family", S), ("cost", D),
    ("usage_amount", D), ("usage_unit", S), ("attribution_method", S),
)

MAP_SS = T.MapType(S, S)
CUR_REPORT = _struct(
    ("bill_payer_account_id", S), ("bill_payer_account_name", S),
    ("line_item_usage_account_id", S), ("line_item_usage_account_name", S),
    ("line_item_product_code", S), ("line_item_resource_id", S), ("line_item_operation", S),
    ("line_item_usage_start_date", TS), ("line_item_usage_end_date", TS),
    ("line_item_usage_amount", D), ("line_item_unblended_cost", D), ("line_item_blended_cost", D),
    ("line_item_net_unblended_cost", D), ("line_item_line_item_type", S),
    ("line_item_line_item_description", S), ("line_item_currency_code", S),
    ("resource_tags", MAP_SS), ("cost_category", MAP_SS), ("product", MAP_SS),
    ("billing_period", S),
)

OBJECT_EVENTS = _struct(("event_id", S), ("event_time", TS), ("body", S))

WORD = _struct(("speaker_label", S))
ALTERNATIVE = _struct(("transcript", S), ("words", T.ArrayType(WORD)))
SEGMENT = _struct(("result_end_offset", D), ("alternatives", T.ArrayType(ALTERNATIVE)))
RECOGNITION_RESULTS = _struct(
    ("uri", S), ("error", _struct(("code", I), ("message", S))), ("results", T.ArrayType(SEGMENT)),
)

BUCKET_OBJECTS = _struct(("bucket", S), ("name", S), ("created_at", TS), ("text", S))

# Tables written by the streaming jobs.
MEDIA_JOBS = _struct(
    ("event_id", S), ("bucket", S), ("name", S), ("content_type", S), ("subfolder", S),
    ("transcript_path", S), ("summary_path", S), ("error_path", S), ("backend", S), ("mime_type", S),
    ("speaker_labels", T.BooleanType()),
)
REJECTED_EVENTS = _struct(("event_id", S), ("reason", S), ("bucket", S), ("name", S))
ROUTED_CALLS = _struct(("timestamp", TS), ("project_id", S), ("method_name", S), ("resource_name", S),
                       ("principal_email", S))
DAILY_USAGE = _struct(("usage_date", T.DateType()), ("project_id", S), ("user_email", S), ("model_family", S),
                      ("request_count", T.LongType()))

# Source tables by name, as stored in a folder of Parquet files.
TABLES = {
    "billing_export": BILLING_EXPORT,
    "billing_accounts": BILLING_ACCOUNTS,
    "project_listing": PROJECT_LISTING,
    "project_ownership": PROJECT_OWNERSHIP,
    "alert_rules": ALERT_RULES,
    "alert_log": ALERT_LOG,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "audit_log": AUDIT_LOG,
    "cur_report": CUR_REPORT,
    "object_events": OBJECT_EVENTS,
    "recognition_results": RECOGNITION_RESULTS,
    "bucket_objects": BUCKET_OBJECTS,
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL text for a schema, for CREATE TABLE and from_json."""
    return schema.simpleString()[len("struct<"):-1]
