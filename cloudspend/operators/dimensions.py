"""Small dimension tables: account names, project teams and project ownership."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.billing import account_id_from_resource
from .common import ts_lit

# Label key carrying a project's team (exact, lower case).
TEAM_LABEL_KEY = "team"


def account_names(listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Account listing -> (billing_account_id, display_name, refreshed_at); open or closed."""
    return listing.select(
        account_id_from_resource("name").alias("billing_account_id"),
        F.col("displayName").alias("display_name"),
        ts_lit(as_of).alias("refreshed_at"),
    )


def project_teams(listing: DataFrame, as_of: dt.datetime, key: str = TEAM_LABEL_KEY) -> DataFrame:
    """Projects whose labels hold `key` -> (project_id, team, refreshed_at)."""
    team = F.try_element_at("labels", F.lit(key))
    return (listing
            .where(F.coalesce(F.array_contains(F.map_keys("labels"), F.lit(key)), F.lit(False)))
            .select(F.col("projectId").alias("project_id"), team.alias("team"),
                    ts_lit(as_of).alias("refreshed_at")))


def ownership_conflicts(ownership: DataFrame) -> DataFrame:
    """project_ids listed with two or more different rows."""
    distinct = ownership.select("project_id", "project_type", "user_email").distinct()
    return (distinct.groupBy("project_id").count().where(F.col("count") > 1)
            .select("project_id"))


def clean_ownership(ownership: DataFrame) -> DataFrame:
    """Distinct ownership rows, leaving out every project with conflicting rows."""
    distinct = ownership.select("project_id", "project_type", "user_email").distinct()
    return distinct.join(ownership_conflicts(ownership), "project_id", "left_anti")


def list_dimension(df: DataFrame, keys: list[str]) -> DataFrame:
    """A dimension ordered by the given keys (ascending, by code point)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])
