"""Column expressions over billing line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Project id prefix that marks research-workspace projects, and the category names.
TERRA_PREFIX = "terra-"
CATEGORY_TERRA, CATEGORY_NON_TERRA, CATEGORY_ACCOUNT = "Terra", "Non-Terra", "Account-level"

# Label keys carrying the workspace billing project and workspace display name.
WORKSPACE_NAMESPACE_KEY = "workspacenamespace"
WORKSPACE_NAME_KEY = "workspacename"

# Service category rules, first match wins: exact service names, then substrings of
# the lower-cased name that mark model services, then names kept as they are.
SERVICE_EXACT = (("Compute Engine", "Compute"), ("Cloud Storage", "Storage"))
MODEL_SERVICE_NAME = "Vertex AI"
MODEL_SERVICE_WORDS = ("claude", "opus", "sonnet", "haiku", "fable")
SERVICES_KEPT = ("Networking", "Support")
SERVICE_OTHER = "Other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_category(project_id) -> Column:
    """'Terra' for terra- projects (case-sensitive), 'Account-level' for NULL, else 'Non-Terra'."""
    p = _col(project_id)
    return (F.when(p.startswith(TERRA_PREFIX), F.lit(CATEGORY_TERRA))
            .when(p.isNull(), F.lit(CATEGORY_ACCOUNT))
            .otherwise(F.lit(CATEGORY_NON_TERRA)))


def label_matches(labels, key: str) -> Column:
    """The labels whose key equals `key` exactly (an array, usually of 0 or 1 items)."""
    return F.filter(_col(labels), lambda lab: lab["key"] == F.lit(key))


def single_label_value(matches, key: str, fail_on_repeat: bool = True) -> Column:
    """The value of the only label in `matches`; NULL when there is none.

    A key present twice has no single value: the row fails the job, as a scalar
    subquery over the label array would. Pass a projected column of matches so the
    array is filtered once per row, not once per use.
    """
    m = _col(matches)
    value = F.get(m, 0)["value"]
    if not fail_on_repeat:
        return value
    return F.when(
        F.coalesce(F.size(m), F.lit(0)) > 1,
        F.raise_error(F.lit(f"label key '{key}' repeated on one line item")).cast("string"),
    ).otherwise(value)


def label_value(labels, key: str, fail_on_repeat: bool = True) -> Column:
    """Value of the label whose key equals `key` exactly; NULL when absent."""
    return single_label_value(label_matches(labels, key), key, fail_on_repeat)


def service_category(service_name) -> Column:
    """Six-way service classification; NULL and unlisted services are 'Other'."""
    s = _col(service_name)
    low = F.lower(s)
    model = s == F.lit(MODEL_SERVICE_NAME)
    for word in MODEL_SERVICE_WORDS:
        model = model | low.contains(word)
    expr = None
    for name, category in SERVICE_EXACT:
        expr = (F.when(s == name, F.lit(category)) if expr is None
                else expr.when(s == name, F.lit(category)))
    expr = expr.when(model, F.lit(MODEL_SERVICE_NAME))
    for name in SERVICES_KEPT:
        expr = expr.when(s == name, F.lit(name))
    return expr.otherwise(F.lit(SERVICE_OTHER))


def credit_total(credits) -> Column:
    """Sum of the non-NULL credit amounts; 0 for an empty or NULL list."""
    total = F.aggregate(
        _col(credits), F.lit(0.0).cast("double"),
        lambda acc, c: acc + F.coalesce(c["amount"], F.lit(0.0)),
    )
    return F.coalesce(total, F.lit(0.0))


def net_cost(cost, credits) -> Column:
    """Cost plus the signed credit total (credits are negative)."""
    return _col(cost) + credit_total(credits)


def project_display(project_category_col, workspace_name, project_id) -> Column:
    """Workspace name for Terra rows (even when NULL), else the project id."""
    return F.when(_col(project_category_col) == F.lit(CATEGORY_TERRA), _col(workspace_name)) \
        .otherwise(_col(project_id))


def account_id_from_resource(name) -> Column:
    """'billingAccounts/X' -> 'X'."""
    return F.regexp_replace(_col(name), r"^billingAccounts/", "")
