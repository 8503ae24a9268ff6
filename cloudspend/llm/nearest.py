"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours and cut into parts
of equal size with few edges between them. A small classifier learns which part a vector
belongs to. Every vector is stored in its most probable part; a query looks into several of
its most probable parts, and everything found there is ranked by the exact inner product.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
with another number of components than most. Equal products go to the smaller id. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a part that one task compares with at most BLOCK queries.
SLICE, BLOCK = 1 << 16, 4096


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k`` nearest others by inner product, found block by block."""
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1024):
        near = x[a:a + 1024] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a:a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, x: np.ndarray, parts: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    """A part for each row: those that start nearest to each other, then improved by moving
    rows to the part that holds most of their neighbours while there is room."""
    n, room = len(x), -(-len(x) // parts)
    centres = x[rng.choice(n, parts, replace=False)]
    own = np.full(n, -1)
    for step in range(rounds):
        if step < rounds // 2:  # positions of parts, to begin with
            gain = x @ centres.T
        else:  # edges into each part
            gain = np.zeros((n, parts), np.float32)
            np.add.at(gain, (np.repeat(np.arange(n), graph.shape[1]), own[graph.ravel()]), 1)
            np.add.at(gain, (graph.ravel(), np.repeat(own, graph.shape[1])), 1)
            gain += 1e-3 * (x @ centres.T)
        best = np.partition(gain, -2, axis=1)
        filled, ranked = np.zeros(parts, np.int64), np.argsort(-gain, axis=1)
        for i in np.argsort(best[:, -2] - best[:, -1]).tolist():  # those that lose most by moving go first
            own[i] = next(p for p in ranked[i].tolist() if filled[p] < room)
            filled[own[i]] += 1
        centres = np.stack([x[own == p].mean(axis=0) if (own == p).any() else centres[p] for p in range(parts)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return own


def fit_classifier(x: np.ndarray, own: np.ndarray, parts: int, epochs: int, rng: np.random.Generator) -> np.ndarray:
    """Weights of a softmax classifier, the last row for a constant input."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.stack([x[own == p].mean(axis=0) if (own == p).any() else np.zeros(x.shape[1]) for p in range(parts)], axis=1) * 4
    speed = np.zeros_like(w)
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 256):
            rows = order[a:a + 256]
            z = x[rows] @ w
            z = np.exp(z - z.max(axis=1, keepdims=True))
            z /= z.sum(axis=1, keepdims=True)
            z[np.arange(len(rows)), own[rows]] -= 1
            speed = 0.9 * speed - 0.5 * (1 - epoch / epochs) * (x[rows].T @ z) / len(rows)
            w += speed
    return w


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v")).where(fine)


def _usual_width(vectors: DataFrame) -> int:
    first = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return first.width if first else 0


def learn_partitions(vectors: DataFrame, parts: int, sample: int = 10_000, neighbours: int = 10, seed: int = 0,
                     recall: float = 0.95) -> tuple[np.ndarray, int]:
    """The classifier, and how many parts a query must look into for the given recall.

    Both come from at most ``sample`` rows, chosen by a hash of the id. There is never more than
    one part for 40 sampled rows. The
    number of parts is measured on the sampled rows' own nearest neighbours; these are
    farther apart than neighbours among all rows, which share a part more often. Parts depend
    on directions only, but these neighbours are those of the vectors at their full length.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    if not rows:
        return np.zeros((1, 1)), 1
    full = np.array([r.v for r in rows])
    lengths = np.linalg.norm(full, axis=1, keepdims=True)
    x = full / lengths
    parts = max(1, min(parts, len(x) // 40))
    if parts == 1:
        return np.zeros((x.shape[1] + 1, 1)), 1
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(x, neighbours)
    classifier = fit_classifier(x, balanced_parts(graph, x, parts, 8, rng), parts, 15, rng)
    ranked = np.argsort(-(x @ classifier[:-1] + classifier[-1]), axis=1, kind="stable")
    closest = graph if np.allclose(lengths, lengths[0]) else neighbour_graph(full, neighbours)
    # Place of each neighbour's own part in the order in which a row looks into parts.
    places = (ranked[:, None, :] == ranked[closest, :1]).argmax(axis=2)
    return classifier, int(np.quantile(places, recall, method="higher")) + 1


def routed(vectors: DataFrame, classifier: np.ndarray, probes: int, held: dict[int, int] | None = None, least: int = 0) -> DataFrame:
    """``part, vec_id, v``: each vector once for each of its ``probes`` most probable parts, and
    for as many more as it takes to find ``least`` of the rows that each part has ``held``."""
    sizes = np.array([(held or {}).get(p, 0) for p in range(classifier.shape[1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                z = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ classifier[:-1] + classifier[-1]
                parts = np.argsort(-z, axis=1, kind="stable")
                found = np.cumsum(sizes[parts], axis=1) - sizes[parts]  # in the parts before each
                rows, places = np.nonzero((np.arange(parts.shape[1]) < probes) | (found < least))
                yield pa.record_batch([pa.array(parts[rows, places].astype(np.int32)), batch.column(0).take(rows), batch.column(1).take(rows)],
                                      names=["part", "vec_id", "v"])

    return vectors.mapInArrow(run, "part int, vec_id long, v array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of some indexed rows for each of some queries."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if left.num_rows and right.num_rows:
        ids, q, others, x = left["vec_id"].to_numpy(), _matrix(left["v"]), right["vec_id"].to_numpy(), _matrix(right["v"])
        step = max(1, (1 << 20) // len(x))
        for a in range(0, len(q), step):
            near = q[a:a + step] @ x.T
            near[ids[a:a + step, None] == others] = -np.inf
            floor = np.partition(near, -k, axis=1)[:, -k] if len(x) > k else np.full(len(near), -np.inf)
            for i, (row, least) in enumerate(zip(near, floor), start=a):
                # All that may reach the k-th best; equal vectors then get equal products.
                close = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf))
                score = (x[close] * q[i]).sum(axis=1)
                first = np.lexsort((others[close], -score))[:k]
                found.append((np.full(len(first), ids[i]), others[close[first]], score[first]))
    return pa.table([*map(np.concatenate, zip(*found))], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 32, recall: float = 0.95,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` largest inner products with
    rows of another id in its most probable parts, as many as ``recall`` takes.

    Parts are cut into slices of about SLICE rows, and the queries that look into them into
    blocks. Where most vectors are copies, their part is thus shared by many tasks. A query
    looks further where its parts hold fewer than ``k`` rows besides itself.
    """
    vectors, queries = _valid(vectors, id_col, vector_col), _valid(queries, id_col, vector_col)
    same_width = F.size("v") == _usual_width(vectors)
    vectors, queries = vectors.where(same_width), queries.where(same_width)
    classifier, probes = learn_partitions(vectors, parts, recall=recall)
    index = routed(vectors, classifier, 1)
    held = {r.part: r["count"] for r in index.groupBy("part").count().collect()}  # one row for each part
    asked = routed(queries, classifier, probes, held, k + 1)
    blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    slices = vectors.sparkSession.createDataFrame([(p, -(-n // SLICE)) for p, n in held.items()], "part int, slices int")
    sizes = F.broadcast(blocks.join(F.broadcast(slices), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(sizes, "part").withColumn(own[:-1], F.pmod(F.xxhash64("vec_id"), own).cast("int"))
        return df.withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("part", "slice", "block", "vec_id", "v")

    keys = ["part", "slice", "block"]
    pairs = dealt(asked, "blocks", "slices").groupBy(*keys).cogroup(dealt(index, "slices", "blocks").groupBy(*keys))
    found = pairs.applyInArrow(lambda left, right: _best(left, right, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
