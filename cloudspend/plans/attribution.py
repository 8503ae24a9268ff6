"""Model cost attribution jobs: audit parsing, model billing, per-user costs and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import ai_reports as air
from ..operators import attribution as oa
from ..operators import chargeback as oc
from ..operators import dimensions as od
from ..operators.common import as_utc
from ..session import prepare_session
from ..sources.readers import read_all_audit_shards, read_audit_shards
from . import params as P
from .base import source


def _names(spark: SparkSession, root: str) -> DataFrame:
    return od.account_names(source(spark, root, "billing_accounts"), P.DEFAULT_AS_OF)


def audit_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Model prediction calls parsed from the raw audit log."""
    return oa.audit_predictions(source(spark, root, "audit_log"))


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Prediction requests per date, project, user and model family."""
    return oa.daily_usage(audit_predictions(spark, root))


def recent_daily_usage(spark: SparkSession, shards: str, as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Prediction requests of the last `days` full days, from an audit log kept as one table a
    day. `shards` is the path that their names `<shards>yyyyMMdd` start with."""
    end = as_utc(as_of).date() - dt.timedelta(days=1)
    entries = read_audit_shards(prepare_session(spark), shards, end - dt.timedelta(days=days - 1), end)
    return oa.daily_usage(oa.audit_predictions(entries))


def ai_billing(spark: SparkSession, root: str) -> DataFrame:
    """Model-service billing with cleaned SKUs over all dates and accounts."""
    return oa.ai_billing(source(spark, root, "billing_export"), _names(spark, root))


def sku_model_family(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned model SKU with its model family."""
    return oa.sku_families(ai_billing(spark, root))


def user_costs(spark: SparkSession, root: str) -> DataFrame:
    """Model inference cost attributed to users."""
    return oa.user_costs(ai_billing(spark, root), source(spark, root, "project_ownership"),
                         daily_usage(spark, root))


def _summed_costs(spark: SparkSession, root: str) -> DataFrame:
    """Attributed cost for reports that add it up anyway: summed before it is split."""
    return oa.user_costs(oa.summed_billing(ai_billing(spark, root)), source(spark, root, "project_ownership"),
                         daily_usage(spark, root), tasks=1)


def reconcile_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attributed against billed model cost per shared project and day."""
    own = source(spark, root, "project_ownership")
    return oa.reconcile_attribution(_summed_costs(spark, root), ai_billing(spark, root), own)


def shared_project_costs(spark: SparkSession, root: str) -> DataFrame:
    return oa.shared_project_costs(_summed_costs(spark, root), source(spark, root, "project_ownership"))


def export_freshness(spark: SparkSession, root: str) -> DataFrame:
    return air.export_freshness(ai_billing(spark, root))


def model_family_distribution(spark: SparkSession, root: str) -> DataFrame:
    return air.model_family_distribution(daily_usage(spark, root))


def user_cost_summary(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    return air.user_cost_summary(_summed_costs(spark, root), as_utc(as_of), days)


def ai_total_cost(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_total_cost(_summed_costs(spark, root))


def ai_cost_by_user(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_cost_by_user(_summed_costs(spark, root))


def attribution_by_team(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    """Attributed model cost per team, for chargeback."""
    return air.cost_by_team(_summed_costs(spark, root), od.project_teams(source(spark, root, "project_listing"), as_utc(as_of)))


def ai_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_daily_trend(_summed_costs(spark, root))


def ai_cost_by_model(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_cost_by_model(_summed_costs(spark, root))


def ai_cost_by_cost_object(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_cost_by_cost_object(_summed_costs(spark, root))


def ai_user_details(spark: SparkSession, root: str) -> DataFrame:
    return air.ai_user_details(_summed_costs(spark, root))


def model_adoption(spark: SparkSession, root: str, prefix: str = P.ROLLOUT_MODEL_PREFIX,
                   as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return air.model_adoption(audit_predictions(spark, root), prefix, as_utc(as_of), days)


def model_user_costs(spark: SparkSession, root: str, family: str = P.ROLLOUT_FAMILY,
                     as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return air.model_user_costs(_summed_costs(spark, root), family, as_utc(as_of), days)


def sku_mapping_check(spark: SparkSession, root: str, pattern: str = P.ROLLOUT_SKU_PATTERN,
                      as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return air.sku_mapping_check(_summed_costs(spark, root), pattern, as_utc(as_of), days)


def audit_arrivals(spark: SparkSession, root: str, project: str = P.AUDIT_PROJECT,
                   publisher: str = P.AUDIT_PUBLISHER) -> DataFrame:
    return air.audit_arrivals(source(spark, root, "audit_log"), project, publisher)


def monthly_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per cost object, checked to add up to the billed total."""
    export, ownership = source(spark, root, "billing_export"), od.clean_ownership(source(spark, root, "project_ownership"))
    charges = oc.monthly_chargeback(export, _names(spark, root), ownership, daily_usage(spark, root)).checkpoint()
    oc.require_whole_bill(charges, export)
    return charges


def unattributed_model_cost(spark: SparkSession, root: str, shards: str) -> DataFrame:
    """Shared projects' model cost that reached no user, by cause. `shards` is the path that the
    names of the audit log's daily tables start with."""
    usage = oa.daily_usage(oa.audit_predictions(read_all_audit_shards(prepare_session(spark), shards)))
    costs = oa.user_costs(oa.summed_billing(ai_billing(spark, root)), source(spark, root, "project_ownership"), usage, tasks=1)
    return oc.unattributed_cost(costs, usage)


def unowned_model_spend(spark: SparkSession, root: str) -> DataFrame:
    """Model cost of projects missing from the ownership table, with their callers."""
    return oc.unowned_spend(ai_billing(spark, root), source(spark, root, "project_ownership"), daily_usage(spark, root))
