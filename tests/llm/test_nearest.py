"""Nearest neighbours against brute force."""

import numpy as np

from cloudspend.llm import nearest, queries

SCHEMA = "vec_id long, embedding array<double>, part string, rank int"


def brute_force(x, ids, asked, k=20):
    out = {}
    for i in asked:
        score = (x * x[ids.index(i)]).sum(axis=1)
        out[i] = sorted((-s, j) for s, j in zip(score, ids) if j != i)[:k]
    return out


def found_by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-2, 3, (60, 4)).astype(float)  # many ties
    x[:5] = 1
    ids = list(range(60))
    x[(x == 0).all(axis=1)] = 2
    rows = [(i, v.tolist(), "other", 1) for i, v in zip(ids, x)]
    rows += [(100, None, "a", 1), (120, [0.0] * 4, "a", 1), (140, [1.0, None, 1.0, 1.0], "a", 1), (160, [float("nan")] * 4, "a", 1),
             (180, [float("inf")] * 4, "a", 1), (200, [1.0] * 3, "a", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found_by_query(nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")))
    assert got == brute_force(x, ids, [0, 20, 40])


def test_recall_over_learned_parts(spark, sf, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 300)
    monkeypatch.setattr(nearest, "SLICE", 300)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    x = centres[rng.integers(0, 12, 4000)] + rng.standard_normal((4000, 24))
    x[:900] = x[0]  # one vector makes up a large share
    vectors = spark.createDataFrame([(i, v.tolist(), "other", 1) for i, v in enumerate(x)], SCHEMA)
    got = found_by_query(nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), parts=20))
    want = brute_force(x, list(range(4000)), range(0, 4000, 20))
    assert got[0] == want[0]
    assert np.mean([len({j for _, j in got[i]} & {j for _, j in want[i]}) / 20 for i in want]) >= 0.9


def test_recall_where_lengths_vary(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((12, 24))[rng.integers(0, 12, 4000)] + rng.standard_normal((4000, 24))
    x *= rng.lognormal(0, 1, (4000, 1))
    vectors = spark.createDataFrame([(i, v.tolist(), "other", 1) for i, v in enumerate(x)], SCHEMA)
    got = found_by_query(nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), parts=20))
    want = brute_force(x, list(range(4000)), range(0, 4000, 20))
    assert np.mean([len({j for _, j in got[i]} & {j for _, j in want[i]}) / 20 for i in want]) >= 0.9


def test_small_parts_are_not_the_end_of_a_search(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((100, 8)) * 0.01 + 5 * np.eye(8)[rng.integers(0, 8, 100)]
    vectors = spark.createDataFrame([(i, v.tolist(), "other", 1) for i, v in enumerate(x)], SCHEMA)
    got = found_by_query(nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=70, parts=2, recall=0.1))
    assert [len(v) for v in got.values()] == [70] * 5


def test_no_vectors(spark, odd):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest(none, none).count() == 0
    assert queries.nearest_embeddings(spark, odd).count() > 0
