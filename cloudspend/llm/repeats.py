"""Shared steps of the operators that remove repeated passages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that one group of a shuffle should hold.
GROUP_BYTES = 8 << 20
#: Text that numpy works on at once; its arrays take many times as much.
BLOCK_BYTES = 4 << 20


def groups_for(docs: DataFrame, text_col: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` all texts make; never under the session's
    number of shuffle partitions, so that small inputs still use every core."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // group_bytes))


def blocks(sizes: list[int], limit: int = BLOCK_BYTES) -> list[tuple[int, int]]:
    """Cut a list of texts, given by their sizes, into ranges of at most ``limit`` bytes; a
    longer text has its own range, and no texts make one empty range."""
    out, begin, total = [], 0, 0
    for i, size in enumerate(sizes):
        if total + size > limit and i > begin:
            out.append((begin, i))
            begin, total = i, 0
        total += size
    return [*out, (begin, len(sizes))]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def covered_runs(owner: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows of ``width`` positions into maximal covered runs: owner, start, end."""
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    new = np.ones(len(start), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + width)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return owner[first], start[first], start[last] + width


def merged_runs(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of an owner that overlap or touch."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    # Each owner has its own stretch of one line, so a running maximum never crosses owners.
    stretch = np.append(0, np.cumsum(owner[1:] != owner[:-1])) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + stretch)
    first = np.flatnonzero(np.append(True, (start + stretch)[1:] > reach[:-1]))
    last = np.append(first[1:], len(start)) - 1
    return owner[first], start[first], (reach - stretch)[last]


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id, text, runs``: each document with its (start, end) runs, null where it has none.

    Both sides are shuffled by doc_id unless the runs turn out small enough to broadcast.
    """
    own = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return docs.join(own, "doc_id", "left").select("doc_id", "text", "runs")


def union_of(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted disjoint runs that cover what the given ones cover; touching runs become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs or []):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out
