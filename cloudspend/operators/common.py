"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO string."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def ts_lit(ts: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(as_utc(ts)).cast("timestamp")


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


#: A dimension of up to this many bytes is copied to all executors before a join.
COPIED_BYTES = 32 << 20


def copied_if_small(dimension: DataFrame, limit: int = COPIED_BYTES) -> DataFrame:
    """A dimension, marked for a broadcast if all its values take at most ``limit`` bytes.

    The size is measured, so this runs a small job. A join to a marked dimension leaves the
    other side where it is instead of shuffling it.
    """
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in dimension.columns]
    size = dimension.agg(F.sum(reduce(add, sizes))).first()[0] or 0
    return F.broadcast(dimension) if size <= limit else dimension


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail before a write when a key repeats (a dimension must not multiply facts)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise ValueError(f"{what}: repeated {'/'.join(keys)}: {shown}")


def require_not_null(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail before a write when a required column is NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    bad = df.where(cond).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: NULL in a required column ({', '.join(columns)}): {bad[0]}")
