"""Choosing documents so that domains, languages and sources reach target weights.

The documents' groups form a tree, by default domain, then language, then source. The token
budget flows from the root down: siblings share their parent's budget by weight. A node
whose documents, repeated for at most ``max_epochs`` epochs, can't fill its share takes what
it can, and its siblings share the rest. Only what a whole family can't use goes to the
parent's siblings. A leaf takes whole epochs first; of the last one it takes the documents
at the front of an order seeded by ``seed`` and the epoch's number, up to the document end
that is nearest to its budget.

No step needs a group's documents in one task: the place where a leaf's last epoch ends is
found from sums over slices of the order, then within one slice.

Everything is a DataFrame expression. Null groups are groups of their own. Rows that repeat
an id are taken or left together. Texts without tokens cost nothing and are always in an
epoch that reaches their place in the order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.stored import stored

#: Slices of the 64-bit order: its upper 14 bits.
SLICE_BITS = 14
#: Leaves that are sent to every task; more are joined by shuffling.
BROADCAST_LEAVES = 50_000


def token_estimate(text: Column) -> Column:
    """Tokens of a text at four bytes each, rounded up."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long")


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``leaves`` (the levels and ``capacity``) with each leaf's ``budget`` of ``total``.

    Among siblings there is one budget per unit of weight that uses up the parent's: with
    the siblings ordered by capacity per weight, it is the largest of what would be left
    for each and those after it once all before it were full.
    """
    def weight(level: str) -> Column:
        return reduce(lambda rest, item: F.when(F.col(level) == item[0], float(item[1])).otherwise(rest),
                      weights.get(level, {}).items(), F.lit(1.0))

    # Groups left out have no room that their families could count on.
    shares = leaves.where(F.least(F.lit(1.0), *map(weight, levels)) > 0).withColumn("budget", F.lit(float(total)))
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        nodes = shares.groupBy(*path).agg(F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("parents")).withColumn("weight", weight(level))
        siblings = Window.partitionBy(*path[:-1]) if depth else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("unit", (F.col("parents") - full) / after)
                 .withColumn("unit", F.max("unit").over(siblings))
                 .select(*path, F.least("room", F.col("weight") * F.col("unit")).alias("given")))
        shares = shares.join(nodes, path).withColumn("budget", F.col("given")).drop("given")
    return shares


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]] | None = None, share: float = 1.0,
        max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The chosen documents with all their columns and ``_epoch``, from 0, once per epoch.

    ``levels`` are the tree's levels from the top; ``weights`` maps a level to the weights of
    its values (1 where none is given; 0 leaves the group out). The budget is ``share`` of
    all tokens there are.
    """
    names = [f"_{i}" for i in range(len(levels))]
    weights = {n: (weights or {}).get(level, {}) for n, level in zip(names, levels)}
    keys = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for n, c in zip(names, levels.values())]
    cost = tokens if tokens is not None else token_estimate(F.col("text"))
    small = docs.select("doc_id", *keys, cost.alias("_tokens"))

    leaves = stored(small.groupBy(*names).agg(F.sum("_tokens").alias("size")))
    count, total = leaves.agg(F.count("*"), F.sum("size")).first()
    near = F.broadcast if count <= BROADCAST_LEAVES else lambda df: df
    shares = share_budget(leaves.withColumn("capacity", F.col("size") * max_epochs), names, weights, share * (total or 0))
    whole = F.when(F.col("size") > 0, F.least(F.floor(F.col("budget") / F.col("size") + 1e-9), F.lit(max_epochs))).otherwise(1).cast("int")
    plan = stored(shares.withColumn("whole", whole).select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("size")).alias("left")))

    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    last = small.join(near(plan.where("left > 0")), names).withColumn("_place", place).withColumn("_slice", F.shiftright("_place", 64 - SLICE_BITS))
    by_slice = Window.partitionBy(*names).orderBy("_slice")
    slices = last.groupBy(*names, "_slice", "left").agg(F.sum("_tokens").alias("sum")).withColumn("until", F.sum("sum").over(by_slice))
    ends = stored(slices.where("until > left").groupBy(*names).agg(F.min(F.struct("_slice", (F.col("left") - F.col("until") + F.col("sum")).alias("rest"))).alias("end"))
                  .select(*names, F.col("end._slice").alias("_slice"), F.col("end.rest").alias("rest")))
    within = Window.partitionBy(*names).orderBy("_place")
    cuts = (last.join(near(ends), [*names, "_slice"]).withColumn("until", F.sum("_tokens").over(within))
            .groupBy(*names, "rest").agg(F.min(F.when(F.col("until") > F.col("rest"), F.struct("_place", "until"))).alias("over"),
                                         F.coalesce(F.max(F.when(F.col("until") <= F.col("rest"), F.col("until"))), F.lit(0)).alias("under"))
            .select(*names, F.col("over._place").alias("cut"), (F.col("over.until") - F.col("rest") < F.col("rest") - F.col("under")).alias("with_cut")))
    plan = stored(plan.join(cuts, names, "left"))

    # A leaf without a cut but with tokens left has too few documents for another epoch's end.
    joined = docs.select(F.struct("*").alias("doc"), *keys, "doc_id").join(near(plan), names)
    takes_last = (F.col("left") > 0) & F.col("cut").isNotNull() & ((place < F.col("cut")) | F.col("with_cut") & (place == F.col("cut")))
    epochs = F.col("whole") + takes_last.cast("int")
    chosen = joined.where(epochs > 0).select("doc", F.explode(F.sequence(F.lit(0), epochs - 1)).alias("_epoch"))
    return chosen.select("doc.*", "_epoch")


def mix_table(docs: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Mix a table with ``lang``, ``source`` and ``text``; long articles and short notes are
    its domains, and articles get twice the tokens of notes."""
    domain = F.when(F.char_length("text") >= 2000, "articles").otherwise("notes")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, {"domain": {"articles": 2.0}}, share, max_epochs)
