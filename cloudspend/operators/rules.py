"""The alert rule table: validation, seeding and switching rules on and off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ALERT_RULES, ALERT_RULES_REQUIRED
from .alerts import FIXED, PERCENT, RULE_TYPES, STDDEV
from .common import require_not_null, require_unique

RULE_COLUMNS = ALERT_RULES.fieldNames()

# Problems reported by validation.
DUPLICATE_ID, UNKNOWN_TYPE, MISSING_PARAMETER = "duplicate_id", "unknown_type", "missing_parameter"

# The parameter each rule type needs.
TYPE_PARAMETER = ((FIXED, "threshold_amount"), (STDDEV, "stddev_multiplier"), (PERCENT, "pct_of_average"))


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct (alert_id, problem); rules without problems give none."""
    dup = (rules.groupBy("alert_id").count().where(F.col("count") > 1)
           .select("alert_id", F.lit(DUPLICATE_ID).alias("problem")))
    t = F.col("alert_type")
    unknown = (rules.where(t.isNull() | ~t.isin(*RULE_TYPES))
               .select("alert_id", F.lit(UNKNOWN_TYPE).alias("problem")))
    missing_cond = reduce(lambda a, b: a | b,
                          [(t == F.lit(kind)) & F.col(param).isNull() for kind, param in TYPE_PARAMETER])
    missing = rules.where(missing_cond).select("alert_id", F.lit(MISSING_PARAMETER).alias("problem"))
    return dup.unionByName(unknown).unionByName(missing).distinct()


def check_seed(seed: DataFrame) -> None:
    """Reject a seed that repeats an alert_id or leaves a required column NULL."""
    require_unique(seed, ["alert_id"], "rule seed")
    require_not_null(seed, list(ALERT_RULES_REQUIRED), "rule seed")


def upsert_rules(rules: DataFrame, seed: DataFrame) -> DataFrame:
    """Rules whose alert_id is in the seed are replaced by the seed rows; others survive."""
    seed = seed.select(*RULE_COLUMNS)
    kept = rules.join(seed.select("alert_id").distinct(), "alert_id", "left_anti")
    return kept.select(*RULE_COLUMNS).unionByName(seed)


def set_rule_enabled(rules: DataFrame, ids: DataFrame, enabled: bool) -> DataFrame:
    """The rule table with `enabled` set on the listed alert_ids; nothing else changes."""
    marks = ids.select("alert_id").distinct().withColumn("_hit", F.lit(True))
    joined = rules.join(marks, "alert_id", "left")
    flag = F.when(F.col("_hit"), F.lit(enabled)).otherwise(F.col("enabled"))
    return joined.select(*[flag.alias(c) if c == "enabled" else F.col(c) for c in RULE_COLUMNS])


def unknown_type_rules(rules: DataFrame) -> DataFrame:
    """alert_ids of rules whose type the evaluator does not know."""
    return validate_rules(rules).where(F.col("problem") == UNKNOWN_TYPE).select("alert_id")
