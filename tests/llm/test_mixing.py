"""Budgets and choices against a step-by-step version in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cloudspend.llm import mixing


def poured(room, weight, budget):
    """Share a budget in rounds: nodes that fill up drop out, the others share what is left."""
    given, open_ = dict.fromkeys(room, 0.0), {k for k in room if weight(k) > 0}
    while open_ and budget > 1e-9:
        unit = budget / sum(map(weight, open_))
        full = {k for k in open_ if room[k] <= weight(k) * unit + 1e-9}
        for k in full or open_:
            given[k] = room[k] if full else weight(k) * unit
            budget -= given[k]
        open_ = open_ - full if full else set()
    return given


def expected_budgets(leaves, weights, budget):
    def down(paths, depth, budget):
        if depth == 3:
            return {next(iter(paths)): budget}
        room = defaultdict(float)
        for p in paths:
            room[p[depth]] += leaves[p]
        out = {}
        for k, b in poured(room, lambda k: weights[depth].get(k, 1), budget).items():
            out |= down([p for p in paths if p[depth] == k], depth + 1, b)
        return out
    return down([*leaves], 0, budget)


@pytest.mark.parametrize("share", [0.3, 0.9, 1.5, 9])
def test_shortages_go_to_siblings_first(spark, share):
    rng = random.Random(int(share * 10))
    leaves = {(d, l, s): rng.choice([5, 50, 500]) for d in "ab" for l in "xyz" for s in "123" if rng.random() < 0.8}
    weights = [{"a": 3}, {"x": 0.5}, {"1": 2, "2": 0}]
    total = share * sum(leaves.values())
    table = spark.createDataFrame([(*p, c) for p, c in leaves.items()], "_0 string, _1 string, _2 string, capacity long")
    got = mixing.share_budget(table, ["_0", "_1", "_2"], dict(zip(["_0", "_1", "_2"], weights)), total)
    got = {(r._0, r._1, r._2): r.budget for r in got.collect()}
    want = expected_budgets({p: c for p, c in leaves.items() if p[2] != "2"}, weights, total)
    assert got == pytest.approx(want)


def test_leaves_take_whole_epochs_and_a_prefix(spark):
    rows = [(i, "x" * 40, "en" if i % 3 else None, "hot" if i < 300 else f"s{i % 4}", "other") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, left string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    chosen = mixing.mix(docs, levels, share=0.8, max_epochs=3)
    assert chosen.columns == [*docs.columns, "_epoch"]
    rows = chosen.collect()
    again = mixing.mix(docs.repartition(7), levels, share=0.8, max_epochs=3).collect()
    assert sorted((r.doc_id, r._epoch) for r in rows) == sorted((r.doc_id, r._epoch) for r in again)
    assert 0.75 * 400 <= len(rows) <= 0.8 * 400
    times = Counter(r.doc_id for r in rows)
    by_leaf = defaultdict(set)
    for r in docs.collect():
        by_leaf[r.lang, r.source].add(times[r.doc_id])
    assert all(max(n) - min(n) <= 1 and max(n) <= 3 for n in by_leaf.values())
    assert max(times.values()) == 3  # the small sources are repeated, the hot one isn't
    assert max(by_leaf["en", "hot"]) == 1


def test_last_epoch_ends_nearest_to_the_budget(spark):
    sizes = [100, 1, 1, 1, 1, 1]
    levels = {"source": F.col("source")}
    for seed in range(8):  # the long document comes at different places
        docs = spark.createDataFrame([(i, n, "a") for i, n in enumerate(sizes)], "doc_id long, n long, source string")
        chosen = mixing.mix(docs, levels, share=0.9, max_epochs=1, seed=seed, tokens=F.col("n")).collect()
        assert abs(sum(r.n for r in chosen) - 0.9 * sum(sizes)) <= 15


def test_everything_fits_or_nothing_is_there(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", "a"), (3, "abcdefgh", "en", "a")], "doc_id long, text string, lang string, source string")
    assert {(r.doc_id, r._epoch) for r in mixing.mix_table(docs, 1.0, 1).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert mixing.mix_table(docs.limit(0), 1.0, 1).count() == 0
