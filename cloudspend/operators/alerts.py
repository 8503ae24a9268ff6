"""Spend alert evaluation: fixed and statistical thresholds with cooldowns.

A rule scopes spend by five optional columns (NULL = any value) and compares the cost
of its current window (the last N days up to the evaluation date E) with a threshold:
a fixed amount, mean + k * population deviation of earlier N-day buckets, or a
percentage of their mean. A rule that fired fewer than cooldown_days whole days ago
stays quiet.

Plan shape, built for a fact of billions of line items and thousands of rules:

1. The fact is summed per (usage_date, five scope columns) over the 61-day lookback
   before any rule is looked at, so the rest of the plan runs on days x scopes.
2. Scope matching is an equi-join, not a nested loop: each rule has a wildcard
   pattern (which scope columns it sets, at most 32 patterns) and a key (their
   values); each daily row is expanded once per pattern in use into the key it would
   present, and the join is on (pattern, key). A NULL value yields no key and so only
   matches rules that leave that column open.
3. Current and historical bucket sums come from one grouping per rule and bucket;
   all money is summed exactly (see `functions.money`).
4. Several evaluation dates are handled at once for replays: each matched day is
   fanned out to the (at most 61) evaluation dates whose lookback contains it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import exact_sum, to_money
from ..schemas import ALERT_LOG, ALERT_RULES
from .common import ts_lit

# (rule scope column, fact column, description prefix), in description order.
SCOPES = (
    ("scope_billing_account_id", "billing_account_id", "billing_account="),
    ("scope_project_id", "project_id", "project="),
    ("scope_project_category", "project_category", "category="),
    ("scope_team", "team", "team="),
    ("scope_service_category", "service_category", "service="),
)
FIXED, STDDEV, PERCENT = "fixed", "stddev", "percent"
RULE_TYPES = (FIXED, STDDEV, PERCENT)

# Dates of history before the evaluation date (the lookback spans LOOKBACK_DAYS + 1 dates).
LOOKBACK_DAYS = 60
# Days between the evaluation date and the run date: the run ignores today's partial data.
LAG_DAYS = 1

RULE_COLUMNS = ALERT_RULES.fieldNames()
LOG_COLUMNS = ALERT_LOG.fieldNames()


def eval_date(as_of: dt.datetime, lag_days: int = LAG_DAYS) -> dt.date:
    return as_of.date() - dt.timedelta(days=lag_days)


def active_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules, each with a key identifying its row; a row listed twice counts once."""
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in RULE_COLUMNS])), 256)
    return rules.where(F.col("enabled")).withColumn("rule_key", key).dropDuplicates(["rule_key"])


def scope_description(rules: DataFrame | None = None) -> Column:
    """'billing_account=A, team=T' from the non-NULL scopes; '' without any."""
    parts = [F.when(F.col(scope).isNotNull(), F.concat(F.lit(prefix), F.col(scope)))
             for scope, _, prefix in SCOPES]
    return F.concat_ws(", ", *parts)


def daily_scope_costs(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Exact net cost per (usage_date, scope columns) for usage dates in [start, end]."""
    return (fact.where((F.col("usage_date") >= F.lit(start)) & (F.col("usage_date") <= F.lit(end)))
            .groupBy("usage_date", *[c for _, c, _ in SCOPES])
            .agg(exact_sum("net_cost").alias("cost")))


def _pattern(cols_set: list[Column]) -> Column:
    return reduce(lambda a, b: a + b,
                  [F.when(c.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols_set)])


def _fact_key(pattern: int) -> Column:
    """The scope key a fact row presents to rules of `pattern` (NULL if a value is NULL)."""
    cols = [F.col(c) for i, (_, c, _) in enumerate(SCOPES) if pattern & (1 << i)]
    if not cols:
        return F.array().cast(T.ArrayType(T.StringType()))
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    return F.when(~any_null, F.array(*cols))


def match_alert_scopes(daily: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair daily scope costs with every active rule whose scopes they satisfy; `keep` names
    scope columns to keep."""
    scope_cols = [F.col(s) for s, _, _ in SCOPES]
    keyed_rules = rules.select(
        "*",
        _pattern(scope_cols).alias("pattern"),
        F.filter(F.array(*scope_cols), lambda x: x.isNotNull()).alias("scope_key"),
    )
    patterns = sorted(r.pattern for r in keyed_rules.select("pattern").distinct().collect())
    if not patterns:
        return None
    candidates = F.array(*[F.struct(F.lit(p).alias("pattern"), _fact_key(p).alias("scope_key"))
                           for p in patterns])
    presented = (daily.select("usage_date", "cost", *keep, F.explode(candidates).alias("m"))
                 .select("usage_date", "cost", *keep, "m.pattern", "m.scope_key")
                 .where(F.col("scope_key").isNotNull()))
    rule_side = keyed_rules.select(
        "pattern", "scope_key", "rule_key", "alert_id", "alert_type",
        F.col("rolling_window_days").cast("int").alias("n_days"))
    return presented.join(rule_side, ["pattern", "scope_key"], "inner").drop("pattern", "scope_key")


def alert_drivers(fact: DataFrame, fired: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cost per project and service category behind each fired rule: in its current window, in
    the window before, and the change.

    `fired` holds active rules (see `active_rules`). The fact must reach back over both windows.
    """
    end = eval_date(as_of)
    longest = fired.agg(F.max("rolling_window_days")).first()[0]
    groups = ("project_id", "service_category")
    if longest is None:
        return fact.sparkSession.createDataFrame([], "alert_id string, project_id string, service_category string, "
                                                 "current_cost double, previous_cost double, cost_change double")
    daily = daily_scope_costs(fact, end - dt.timedelta(days=2 * longest - 1), end)
    age = F.datediff(F.lit(end), "usage_date")
    rows = match_alert_scopes(daily, fired, groups).where(age < 2 * F.col("n_days"))
    total = lambda inside: F.coalesce(to_money(F.sum(F.when(inside, F.col("cost")))), F.lit(0.0))
    sums = rows.groupBy("rule_key", "alert_id", *groups).agg(
        total(age < F.col("n_days")).alias("current_cost"), total(age >= F.col("n_days")).alias("previous_cost"))
    return sums.drop("rule_key").withColumn("cost_change", F.col("current_cost") - F.col("previous_cost"))


def uncovered_spend(daily: DataFrame, rules: DataFrame) -> DataFrame:
    """Net cost that no enabled rule's scopes match, per account, project and service category.

    Rules without any scope would match everything and are left out.
    """
    columns, scopes = [c for _, c, _ in SCOPES], [F.col(s) for s, _, _ in SCOPES]
    keyed = rules.where(F.col("enabled")).select(_pattern(scopes).alias("pattern"), F.filter(F.array(*scopes), lambda x: x.isNotNull()).alias("scope_key"))
    keyed = keyed.where("pattern > 0").distinct().withColumn("covered", F.lit(True))
    patterns = [r.pattern for r in keyed.select("pattern").distinct().collect()]
    candidates = F.array(*[F.struct(F.lit(p).alias("pattern"), _fact_key(p).alias("scope_key")) for p in [0, *patterns]])
    groups = daily.groupBy(*columns).agg(F.sum("cost").alias("cost"))
    shown = groups.select("*", F.explode(candidates).alias("m")).select(*columns, "cost", "m.*").join(keyed, ["pattern", "scope_key"], "left")
    left = shown.groupBy(*columns, "cost").agg(F.max("covered").alias("covered")).where("covered is null")
    return left.groupBy("billing_account_id", "project_category", "service_category").agg(to_money(F.sum("cost")).alias("net_cost"))


def window_stats(matched: DataFrame, start_eval: dt.date, end_eval: dt.date) -> DataFrame:
    """Per evaluation date E and rule: current cost and history bucket statistics.

    A matched day contributes to every E in [start_eval, end_eval] whose lookback
    [E - 60, E] contains it. Bucket b = floor((E - usage_date) / N): bucket 0 is the
    current window; buckets >= 1 form the history of stddev and percent rules.
    Rules with no current rows are left out, and buckets without rows do not count.
    """
    per_day = (matched.groupBy("rule_key", "alert_id", "alert_type", "n_days", "usage_date")
               .agg(F.sum("cost").alias("cost")))
    evals = per_day.withColumn("eval_date", F.explode(F.sequence(
        F.col("usage_date"), F.date_add(F.col("usage_date"), LOOKBACK_DAYS))))
    evals = evals.where((F.col("eval_date") >= F.lit(start_eval)) & (F.col("eval_date") <= F.lit(end_eval)))
    evals = evals.withColumn(
        "bucket", F.floor(F.try_divide(F.datediff("eval_date", "usage_date"), F.col("n_days"))))

    current = (evals.where(F.col("bucket") == 0)
               .groupBy("eval_date", "rule_key", "alert_id")
               .agg(F.sum("cost").alias("current_cost")))

    history = (evals.where(F.col("alert_type").isin(STDDEV, PERCENT) & (F.col("bucket") >= 1))
               .groupBy("eval_date", "rule_key", "bucket")
               .agg(F.sum("cost").cast("double").alias("bucket_cost"))
               .groupBy("eval_date", "rule_key")
               .agg(F.avg("bucket_cost").alias("weekly_mean"),
                    F.stddev_pop("bucket_cost").alias("weekly_stddev"),
                    F.count(F.lit(1)).alias("num_weekly_datapoints")))
    return current.join(history, ["eval_date", "rule_key"], "left")


def decide(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach rule parameters, the threshold and the breach decision (before cooldown)."""
    rule_side = rules.dropDuplicates(["rule_key"]).drop("alert_id")
    df = stats.join(rule_side, "rule_key", "inner")
    t = F.col("alert_type")
    mean, sd = F.col("weekly_mean"), F.col("weekly_stddev")
    threshold = (F.when(t == FIXED, F.col("threshold_amount"))
                 .when(t == STDDEV, mean + F.col("stddev_multiplier") * sd)
                 .when(t == PERCENT, mean * (F.col("pct_of_average") / F.lit(100.0))))
    enough = F.col("num_weekly_datapoints") >= F.col("min_weekly_datapoints")
    current = F.col("current_cost").cast("double")
    breach = (F.when(t == FIXED, current > threshold)
              .when(t.isin(STDDEV, PERCENT), enough & (current > threshold)))
    return (df.withColumn("current_cost", current)
            .withColumn("threshold_value", threshold)
            .withColumn("breach", F.coalesce(breach, F.lit(False))))


def last_fired(log: DataFrame) -> DataFrame:
    """Latest firing time and number of firings per rule, sent or not."""
    return log.groupBy("alert_id").agg(F.max("fired_at").alias("last_fired_at"),
                                       F.count(F.lit(1)).alias("firings"))


def without_own(log: DataFrame, decided: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The log without firings that this run would write, or did before a retry."""
    own = decided.where(F.col("breach")).select(alert_log_id(as_of).alias("alert_log_id"))
    return log.join(own, "alert_log_id", "left_anti")


def in_cooldown(decided: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flag rules with a firing fewer than cooldown_days whole 24-hour periods before as_of.

    Firings after as_of (possible when replaying history) do not count.
    """
    prior = log.where(F.col("fired_at") <= ts_lit(as_of))
    lf = last_fired(prior).select("alert_id", "last_fired_at")
    days = F.timestamp_diff("DAY", F.col("last_fired_at"), ts_lit(as_of))
    return (decided.join(lf, "alert_id", "left")
            .withColumn("in_cooldown", F.coalesce(F.col("last_fired_at").isNotNull()
                                                  & (days < F.col("cooldown_days")), F.lit(False))))


def alert_log_id(as_of: dt.datetime | None = None) -> Column:
    """Deterministic id of a firing: a retry at the same instant reproduces it, even if the
    rule's thresholds or recipients were edited in between.

    Without `as_of` the instant's ISO text is taken from the column `as_of_text`.
    """
    text = F.lit(as_of.isoformat()) if as_of is not None else F.col("as_of_text")
    return F.sha2(F.to_json(F.struct("alert_id", *[s for s, _, _ in SCOPES], "alert_type", text.alias("at"))), 256)


def firings(evaluated: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Alert log rows for rules that breach and are not in cooldown.

    Without `as_of`, each row carries its own run instant in columns `as_of` and
    `as_of_text` (a replay over several days).
    """
    fire = evaluated.where(F.col("breach") & ~F.col("in_cooldown"))
    at = ts_lit(as_of) if as_of is not None else F.col("as_of")
    baseline = F.col("alert_type").isin(STDDEV, PERCENT)
    return fire.select(
        alert_log_id(as_of).alias("alert_log_id"),
        "alert_id", "alert_name", "alert_type",
        at.alias("fired_at"),
        scope_description().alias("scope_description"),
        F.col("current_cost").alias("rolling_7d_cost"),
        "threshold_value",
        F.when(baseline, F.col("weekly_mean")).alias("weekly_mean"),
        F.when(baseline, F.col("weekly_stddev")).alias("weekly_stddev"),
        F.when(baseline, F.col("num_weekly_datapoints")).cast("long").alias("num_weekly_datapoints"),
        "notify_emails",
        F.lit(False).alias("notification_sent"),
        F.to_date(at).alias("fired_date"),
    )


COOLDOWN_STATE_SCHEMA = T.StructType([
    T.StructField("rule_key", T.StringType(), False),
    T.StructField("eval_date", T.DateType(), False),
    T.StructField("in_cooldown", T.BooleanType(), False),
])


def _carry_cooldown() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The per-alert scan of a replay (built here so executors need only pandas).

    For one alert_id's rows over the replay days, in day order: a row is in cooldown
    when the log already held a recent firing (`logged_cooldown`) or when the replay
    fired the alert fewer than cooldown_days days earlier; every rule row of the alert
    that fires on a day moves the alert's last firing to that day.
    """
    columns = ["rule_key", "eval_date", "in_cooldown"]

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        last_fired_day = None
        out = []
        for day, group in rows.groupby("day", sort=True):
            if last_fired_day is None:
                replayed = pd.Series(False, index=group.index)
            else:
                replayed = (day - last_fired_day).days < group["cooldown_days"]
            cooling = group["logged_cooldown"].astype(bool) | replayed.astype(bool)
            if (group["breach"].astype(bool) & ~cooling).any():
                last_fired_day = day
            out.append(pd.DataFrame({"rule_key": group["rule_key"], "eval_date": group["eval_date"],
                                     "in_cooldown": cooling}))
        if not out:
            return pd.DataFrame({c: [] for c in columns})
        return pd.concat(out, ignore_index=True)

    return scan


def replay_firings(evaluated: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """The firings of a day-by-day replay, each day's firings feeding later cooldowns.

    `evaluated` holds breach decisions for several evaluation dates (`evaluate_range`);
    `runs` holds one row per replayed day: eval_date, the run instant `as_of` and its
    ISO text `as_of_text`. The result equals running the daily evaluation for each day
    in order and appending its firings to `log` before the next day.

    Plan shape: the log's latest firing before each run instant comes from one running
    window per alert_id over log instants and run instants (an as-of lookup, no pairs);
    the day-to-day carry of replayed firings is a sequential scan per alert_id whose
    group holds at most (replayed days x rule rows of that alert), independent of the
    size of the fact or the log.
    """
    ev = evaluated.join(F.broadcast(runs), "eval_date", "inner")
    log = without_own(log, ev)
    asked = ev.select("alert_id", F.col("as_of").alias("t"), F.lit(0).alias("kind"),
                      F.lit(None).cast("timestamp").alias("fired")).distinct()
    logged = log.select("alert_id", F.col("fired_at").alias("t"), F.lit(-1).alias("kind"),
                        F.col("fired_at").alias("fired"))
    # Other firings at the run instant itself sort before it and count.
    before = (Window.partitionBy("alert_id").orderBy("t", "kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = (asked.unionByName(logged)
            .withColumn("prev_fired", F.max("fired").over(before))
            .where(F.col("kind") == 0)
            .select("alert_id", F.col("t").alias("as_of"), "prev_fired"))
    days = F.timestamp_diff("DAY", F.col("prev_fired"), F.col("as_of"))
    ev = (ev.join(prev, ["alert_id", "as_of"], "left")
          .withColumn("logged_cooldown",
                      F.coalesce(F.col("prev_fired").isNotNull() & (days < F.col("cooldown_days")), F.lit(False))))
    state = (ev.select("alert_id", "rule_key", "eval_date", F.col("eval_date").alias("day"), "breach",
                       F.col("cooldown_days").cast("long").alias("cooldown_days"), "logged_cooldown")
             .groupBy("alert_id")
             .applyInPandas(_carry_cooldown(), COOLDOWN_STATE_SCHEMA))
    return firings(ev.join(state, ["rule_key", "eval_date"], "inner"))


def evaluate(fact: DataFrame, rules: DataFrame, as_of: dt.datetime,
             lag_days: int = LAG_DAYS) -> DataFrame | None:
    """Breach decisions (no cooldown yet) for every enabled rule with current rows."""
    e = eval_date(as_of, lag_days)
    return evaluate_range(fact, rules, e, e)


def evaluate_range(fact: DataFrame, rules: DataFrame, first_eval: dt.date, last_eval: dt.date) -> DataFrame:
    """Breach decisions for evaluation dates first_eval..last_eval (one row per date and rule)."""
    act = active_rules(rules)
    daily = daily_scope_costs(fact, first_eval - dt.timedelta(days=LOOKBACK_DAYS), last_eval)
    matched = match_alert_scopes(daily, act)
    if matched is None:
        return None
    return decide(window_stats(matched, first_eval, last_eval), act)


def dry_run(fact: DataFrame, rules: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every evaluated rule with its cost, baseline, threshold, cooldown and decision."""
    ev = evaluate(fact, rules, as_of)
    if ev is None:
        schema = "alert_id string, alert_type string, current_cost double, threshold_value double, " \
                 "weekly_mean double, weekly_stddev double, num_weekly_datapoints bigint, " \
                 "in_cooldown boolean, fires boolean"
        return fact.sparkSession.createDataFrame([], schema)
    ev = in_cooldown(ev, log, as_of)
    baseline = F.col("alert_type").isin(STDDEV, PERCENT)
    return ev.select(
        "alert_id", "alert_type", "current_cost", "threshold_value",
        F.when(baseline, F.col("weekly_mean")).alias("weekly_mean"),
        F.when(baseline, F.col("weekly_stddev")).alias("weekly_stddev"),
        F.when(baseline, F.col("num_weekly_datapoints")).cast("long").alias("num_weekly_datapoints"),
        "in_cooldown",
        (F.col("breach") & ~F.col("in_cooldown")).alias("fires"),
    )


def fired_rules(fact: DataFrame, rules: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The active rules that a run at `as_of` fires, whether it has already run or not."""
    act, ev = active_rules(rules), evaluate(fact, rules, as_of)
    if ev is None:
        return act.limit(0)
    judged = in_cooldown(ev, without_own(log, ev, as_of), as_of)
    return act.join(judged.where(F.col("breach") & ~F.col("in_cooldown")).select("rule_key"), "rule_key", "left_semi")


def new_firings(fact: DataFrame, rules: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The alert log rows one run at `as_of` appends.

    Rows the same run already wrote (a retry) are ignored when testing cooldowns, so a
    retry reproduces the same rows instead of suppressing them.
    """
    ev = evaluate(fact, rules, as_of)
    if ev is None:
        return fact.sparkSession.createDataFrame([], ALERT_LOG)
    prior = without_own(log, ev, as_of)
    return firings(in_cooldown(ev, prior, as_of), as_of)
