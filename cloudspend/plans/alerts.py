"""Spend alert jobs: evaluation, dry run, replay, log maintenance and rule maintenance.

The alert log and the rule table are owned tables in a warehouse (see
`sources.warehouse`); on first use they are created from the given source tables.

Jobs that take `published`, a warehouse with a published billing fact, evaluate the rules on
its stored daily costs and read no billing export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.money import to_money
from ..operators import alert_log as ol
from ..operators import alerts as oal
from ..operators import rules as orl
from ..operators.common import as_utc
from ..sources.warehouse import NO_VALUE, OwnedTable, Warehouse
from . import params as P
from .base import fact, job_warehouse, source
from .billing import billing_fact_refresh, fact_table

# Time of day of the daily evaluation run (UTC).
RUN_TIME = dt.time(9, 30, tzinfo=dt.timezone.utc)


def log_table(spark: SparkSession, root: str, warehouse: Warehouse) -> OwnedTable:
    """The owned alert log, created from the source log the first time."""
    table = warehouse.table("alert_log", schemas.ALERT_LOG, "fired_date")
    if not table.exists():
        table.replace(source(spark, root, "alert_log"))
    return table


def rules_table(spark: SparkSession, root: str, warehouse: Warehouse) -> OwnedTable:
    """The owned rule table, created from the source rules the first time."""
    table = warehouse.table("alert_rules", schemas.ALERT_RULES)
    if not table.exists():
        table.replace(source(spark, root, "alert_rules"))
    return table


def scope_costs_table(warehouse: Warehouse) -> OwnedTable:
    return warehouse.table("scope_costs", schemas.SCOPE_COSTS, "usage_date", rebalance=True)


def refresh_scope_costs(warehouse: Warehouse) -> list[str]:
    """Sum the published fact again for the usage dates whose rows have changed since the stored
    sums were made; returns these dates."""
    published, table = fact_table(warehouse), scope_costs_table(warehouse)
    current = {day: version for day, version in published.versions().items() if day != NO_VALUE}
    stored = {str(r.usage_date): r.made_from for r in table.read().select("usage_date", "made_from").distinct().collect()}
    changed = sorted(day for day in {*current, *stored} if current.get(day) != stored.get(day))
    if changed:
        versions = F.create_map(*[F.lit(x) for day in changed for x in (day, current.get(day, ""))])
        days = [dt.date.fromisoformat(day) for day in changed]
        sums = oal.daily_scope_costs(published.read(partitions=changed), days[0], days[-1]).withColumnRenamed("cost", "net_cost")
        table.rewrite_partitions(sums.withColumn("made_from", versions[F.col("usage_date").cast("string")]), changed)
    return changed


def daily_scope_costs(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the fact and store its net cost per day and combination of rule scopes."""
    wh = job_warehouse(spark, root, "daily_scope_costs", warehouse)
    billing_fact_refresh(spark, root, as_of, wh)
    refresh_scope_costs(wh)
    return scope_costs_table(wh).read().drop("made_from").withColumn("net_cost", to_money("net_cost"))


def _costs(spark: SparkSession, root: str, as_of: dt.datetime, start: dt.date, end: dt.date, published: Warehouse | None = None) -> DataFrame:
    """Net cost of the usage dates from start to end by rule scope: stored sums, or the fact itself."""
    if published is None:
        return fact(spark, root, as_of, start, end)
    refresh_scope_costs(published)
    table = scope_costs_table(published)
    return table.read(partitions=[p for p in table.partitions() if start.isoformat() <= p <= end.isoformat()])


def _lookback_costs(spark: SparkSession, root: str, as_of: dt.datetime, first_eval: dt.date,
                    last_eval: dt.date, published: Warehouse | None = None) -> DataFrame:
    return _costs(spark, root, as_of, first_eval - dt.timedelta(days=oal.LOOKBACK_DAYS), last_eval, published)


def uncovered_spend(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF, days: int = 7,
                    published: Warehouse | None = None) -> DataFrame:
    """Spend of the last `days` full days that no enabled rule's scope matches."""
    end = as_utc(as_of).date() - dt.timedelta(days=1)
    start = end - dt.timedelta(days=days - 1)
    daily = oal.daily_scope_costs(_costs(spark, root, as_of, start, end, published), start, end)
    return oal.uncovered_spend(daily, source(spark, root, "alert_rules"))


def run_alert_cycle(fact_df: DataFrame, rules: DataFrame, table: OwnedTable, as_of: dt.datetime) -> DataFrame:
    """Evaluate every enabled rule at `as_of` and append the firings to the log.

    The new rows are checkpointed before the append. Rows already in the log, from a retry
    or an overlapping run, are not appended again.
    """
    rows = oal.new_firings(fact_df, rules, table.read(), as_of).checkpoint()
    table.append_new(rows, "alert_log_id")
    return rows


def evaluate_alerts(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                    warehouse: Warehouse | None = None, published: Warehouse | None = None) -> DataFrame:
    """Daily alert run: new firings, appended to the alert log partitioned by fired_date."""
    as_of = as_utc(as_of)
    wh = job_warehouse(spark, root, "evaluate_alerts", warehouse)
    e = oal.eval_date(as_of)
    return run_alert_cycle(_lookback_costs(spark, root, as_of, e, e, published), rules_table(spark, root, wh).read(),
                           log_table(spark, root, wh), as_of)


def alert_drivers(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    """What drives the alerts of a run: cost per project and service category, and the window before."""
    as_of = as_utc(as_of)
    costs = fact(spark, root, as_of)
    fired = oal.fired_rules(costs, source(spark, root, "alert_rules"), source(spark, root, "alert_log"), as_of).checkpoint()
    return oal.alert_drivers(costs, fired, as_of)


def alert_dry_run(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF, published: Warehouse | None = None) -> DataFrame:
    """Every evaluated rule with cost, baseline, threshold and decision; writes nothing."""
    as_of = as_utc(as_of)
    e = oal.eval_date(as_of)
    return oal.dry_run(_lookback_costs(spark, root, as_of, e, e, published), source(spark, root, "alert_rules"),
                       source(spark, root, "alert_log"), as_of)


def replay_alerts(fact_df: DataFrame, rules: DataFrame, table: OwnedTable,
                  start: dt.date, end: dt.date, run_time: dt.time = RUN_TIME) -> None:
    """Append what daily runs from start to end would have, each feeding later cooldowns.

    All days' decisions are computed in one pass, with the cooldown carried from day to day
    as successive runs would (`replay_firings`), and appended at once. Firings have the
    same ids in every replay, so a restarted one adds only what the log lacks.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    if not days:
        return
    evaluated = oal.evaluate_range(fact_df, rules, start - dt.timedelta(days=oal.LAG_DAYS), end - dt.timedelta(days=oal.LAG_DAYS))
    if evaluated is None:
        return
    instants = [dt.datetime.combine(day, run_time) for day in days]
    runs = table.spark.createDataFrame([(oal.eval_date(t), t, t.isoformat()) for t in instants], "eval_date date, as_of timestamp, as_of_text string")
    table.append_new(oal.replay_firings(evaluated, table.read(), runs), "alert_log_id")


def alert_backfill(spark: SparkSession, root: str, start: dt.date = P.BACKFILL_START,
                   end: dt.date = P.BACKFILL_END, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the daily run over [start, end]; return every firing the replay appended."""
    wh = job_warehouse(spark, root, "alert_backfill", warehouse)
    table = log_table(spark, root, wh)
    first_as_of = dt.datetime.combine(start, RUN_TIME)
    fact_df = _lookback_costs(spark, root, first_as_of, start - dt.timedelta(days=oal.LAG_DAYS),
                              end - dt.timedelta(days=oal.LAG_DAYS))
    replay_alerts(fact_df, rules_table(spark, root, wh).read(), table, start, end)
    imported = source(spark, root, "alert_log").select("alert_log_id")
    return (table.read().join(imported, "alert_log_id", "left_anti")
            .where(F.col("fired_date").between(F.lit(start), F.lit(end))))


def alert_log_retention(spark: SparkSession, root: str, as_of: dt.datetime = P.DEFAULT_AS_OF,
                        days: int = ol.LOG_RETENTION_DAYS, warehouse: Warehouse | None = None) -> DataFrame:
    """Drop fired_date partitions older than the retention; return the rows kept."""
    wh = job_warehouse(spark, root, "alert_log_retention", warehouse)
    table = log_table(spark, root, wh)
    cutoff = ol.expired_dates(as_utc(as_of), days).isoformat()
    expired = [p for p in table.partitions() if p < cutoff]
    if expired:
        table.drop_partitions(expired)
    return table.read()


def set_sent(table: OwnedTable, ids: DataFrame, sent: bool) -> DataFrame:
    """Set the sent flag on `ids`, reading whole and rewriting only the fired_date partitions that change."""
    changed = table.read().where(F.col("notification_sent") != F.lit(sent)).join(ids, "alert_log_id", "left_semi")
    touched = sorted(str(r.fired_date) for r in changed.select("fired_date").distinct().collect())
    if touched:
        table.rewrite_partitions(ol.set_sent_flag(table.read(partitions=touched), ids, sent), touched)
    return table.read()


def mark_alerts_sent(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Set notification_sent on every alert delivered to at least one recipient."""
    wh = job_warehouse(spark, root, "mark_alerts_sent", warehouse)
    ids = ol.delivered(source(spark, root, "delivery_receipts"))
    return set_sent(log_table(spark, root, wh), ids, True)


def requeue_alerts(spark: SparkSession, root: str, since: dt.date = P.REQUEUE_FROM,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Clear the sent flag of every firing with fired_date on or after `since`."""
    wh = job_warehouse(spark, root, "requeue_alerts", warehouse)
    table = log_table(spark, root, wh)
    ids = table.read().where(F.col("fired_date") >= F.lit(since)).select("alert_log_id")
    return set_sent(table, ids, False)


def pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ol.pending_alerts(source(spark, root, "alert_log"))


def alert_history(spark: SparkSession, root: str, alert_id: str = P.HISTORY_ALERT_ID) -> DataFrame:
    return ol.alert_history(source(spark, root, "alert_log"), alert_id)


def last_fired(spark: SparkSession, root: str) -> DataFrame:
    return oal.last_fired(source(spark, root, "alert_log"))


def validate_alert_rules(spark: SparkSession, root: str) -> DataFrame:
    return orl.validate_rules(source(spark, root, "alert_rules"))


def apply_rule_seed(spark: SparkSession, root: str, seed: DataFrame,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert a validated seed into the owned rule table and return the table."""
    orl.check_seed(seed)
    wh = job_warehouse(spark, root, "upsert_alert_rules", warehouse)
    table = rules_table(spark, root, wh)
    table.replace(orl.upsert_rules(table.read(), seed).checkpoint())
    return table.read()


def disable_rules(spark: SparkSession, root: str, ids: DataFrame | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Switch rules off (by default those of a type the evaluator does not know)."""
    wh = job_warehouse(spark, root, "disable_rules", warehouse)
    table = rules_table(spark, root, wh)
    current = table.read()
    ids = orl.unknown_type_rules(current) if ids is None else ids
    table.replace(orl.set_rule_enabled(current, ids, False).checkpoint())
    return table.read()
