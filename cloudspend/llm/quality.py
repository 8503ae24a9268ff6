"""Quality scores from a small convolutional network over bytes, in numpy.

A text is cut into chunks of ``2 * HALF`` bytes that overlap by half and cover all of it.
Learned filters run over every place of a chunk. Their mean responses feed a hidden layer,
the strongest response of each hidden unit over all chunks is kept, and these are combined
into the probability that the text is good.

Null texts count as empty; an empty text is scored like any other, as one blank chunk.
Labels are used to fit the network only, never for scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.stored import stored

WIDTH, FILTERS, HIDDEN, HALF = 4, 16, 16, 128
#: Bytes of text that the filters see at once.
SEGMENT = 1 << 17


@dataclass
class Network:
    """Parameters in the order of use."""

    bytes_: np.ndarray  # WIDTH x 256 x FILTERS: what each byte adds at each place of a filter
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes_, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]


def new_network(rng: np.random.Generator) -> Network:
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return Network(draw(WIDTH, 256, FILTERS, scale=0.5), np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN, scale=0.35),
                   np.full(HIDDEN, 0.1, np.float32), draw(HIDDEN, scale=0.3), np.zeros(1, np.float32))


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts, each padded with zeros to whole halves (two at least), and where each
    text's halves begin."""
    halves = [max(2, -(-len(t) // HALF)) for t in texts]
    data = b"".join([t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves)]) + b"\0" * (WIDTH - 1)
    return np.frombuffer(data, np.uint8), np.cumsum([0, *halves])


def chunks_of(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First half of every chunk, and where each text's chunks begin."""
    first = np.delete(np.arange(begins[-1]), begins[1:] - 1)
    return first, begins[:-1] - np.arange(len(begins) - 1)


def responses(net: Network, data: np.ndarray) -> np.ndarray:
    """Filter responses at each place."""
    n = len(data) - WIDTH + 1
    x = np.take(net.bytes_[0], data[:n], axis=0)
    for j in range(1, WIDTH):
        x += np.take(net.bytes_[j], data[j:n + j], axis=0)
    x += net.filter_bias
    return np.maximum(x, 0, out=x)


class Scorer:
    """A fitted network with the filters' sums for pairs of bytes looked up in tables."""

    def __init__(self, net: Network):
        self.net = net
        pair = lambda j: (net.bytes_[j + 1][:, None] + net.bytes_[j][None]).reshape(1 << 16, FILTERS)
        self.pairs = [pair(j) for j in range(0, WIDTH, 2)]
        self.pairs[0] = self.pairs[0] + net.filter_bias

    def strongest(self, texts: list[bytes]) -> np.ndarray:
        data, begins = laid_out(texts)
        pairs = data[:-1] + (data[1:].astype(np.uint16) << 8)
        n = len(data) - WIDTH + 1
        x = np.take(self.pairs[0], pairs[:n], axis=0)
        for k in range(1, len(self.pairs)):
            x += np.take(self.pairs[k], pairs[2 * k:n + 2 * k], axis=0)
        sums = np.maximum(x, 0, out=x).reshape(-1, HALF, FILTERS).sum(axis=1)
        first, starts = chunks_of(begins)
        means = (sums[first] + sums[first + 1]) / (2 * HALF)
        return np.maximum.reduceat(np.maximum(means @ self.net.hidden + self.net.hidden_bias, 0), starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities; long texts pass the filters in segments that overlap by half a chunk."""
        pieces = [(i, t[a:a + SEGMENT]) for i, t in enumerate(texts) for a in range(0, max(1, len(t) - HALF), SEGMENT - HALF)]
        best, batch, size = np.zeros((len(texts), HIDDEN), np.float32), [], 0
        for i, piece in [*pieces, (None, b"")]:
            if batch and (i is None or size + len(piece) > SEGMENT):
                owners, parts = zip(*batch)
                np.maximum.at(best, list(owners), self.strongest(list(parts)))
                batch, size = [], 0
            batch.append((i, piece))
            size += len(piece)
        return 1 / (1 + np.exp(-(best @ self.net.out + self.net.out_bias[0]).astype(np.float64)))


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network with Adam; both classes weigh the same in total."""
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    if not 0 < good.sum() < len(good):  # nothing to tell apart
        net.out[:] = 0
        net.out_bias[:] = 4 if len(good) == 0 or good.any() else -4
        return net
    weights = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for a in range(0, len(order), batch):
            rows = order[a:a + batch]
            step += 1
            slope = rate * (1 - step / (steps + 1))
            for p, (m, v), g in zip(net.parameters(), moments, _gradients(net, [texts[i] for i in rows], good[rows], weights[rows])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= slope * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def _gradients(net: Network, texts: list[bytes], good: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    data, begins = laid_out(texts)
    sums = np.concatenate([responses(net, data[a:a + SEGMENT + WIDTH - 1]).reshape(-1, HALF, FILTERS).sum(axis=1)
                           for a in range(0, len(data) - WIDTH + 1, SEGMENT)])
    first, starts = chunks_of(begins)
    means = (sums[first] + sums[first + 1]) / (2 * HALF)
    hidden = np.maximum(means @ net.hidden + net.hidden_bias, 0)
    ends = np.append(starts[1:], len(first))
    winner = np.stack([a + hidden[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
    best = np.take_along_axis(hidden, winner, axis=0)
    score = 1 / (1 + np.exp(-(best @ net.out + net.out_bias[0])))

    error = ((score - good) * weights / len(texts)).astype(np.float32)
    at_hidden = np.zeros_like(hidden)
    np.add.at(at_hidden, (winner, np.arange(HIDDEN)), error[:, None] * net.out * (best > 0))
    at_means = at_hidden @ net.hidden.T / (2 * HALF)
    at_half = np.zeros((begins[-1], FILTERS), np.float32)
    at_half[first] += at_means
    at_half[first + 1] += at_means
    used = np.flatnonzero(at_half.any(axis=1))
    places = (used[:, None] * HALF + np.arange(HALF)).ravel()
    active = sum(net.bytes_[j][data[places + j]] for j in range(WIDTH)) + net.filter_bias > 0
    at_places = np.repeat(at_half[used], HALF, axis=0) * active
    at_bytes = np.stack([[np.bincount(data[places + j], at_places[:, f], 256) for f in range(FILTERS)] for j in range(WIDTH)])
    return [at_bytes.transpose(0, 2, 1).astype(np.float32), at_places.sum(axis=0), means.T @ at_hidden, at_hidden.sum(axis=0),
            best.T @ error, error.sum(keepdims=True)]


def held_out(doc_id: Column) -> Column:
    """One in five documents, by the id's checksum, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = 4000, total_bytes: int = 16 << 20) -> Network:
    """Fit on the whole texts of at most ``rows`` labelled documents that aren't held out, in the
    order of a hash of the id. The first text with which all would exceed ``total_bytes`` ends
    the sample, so that long texts are as likely to be in it as short ones."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(F.col("quality").isNotNull())
    chosen = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    labelled = stored(texts.join(F.broadcast(chosen), "doc_id"))
    taken, room = [], total_bytes
    for r in labelled.select(F.xxhash64("doc_id").alias("place"), "doc_id", F.octet_length("text").alias("size")).sort("place", "doc_id").collect():
        room -= r.size
        if room < 0 and taken:
            break
        taken.append((r.doc_id,))
    ids = docs.sparkSession.createDataFrame(taken, "doc_id long").distinct()
    found = sorted(labelled.join(F.broadcast(ids), "doc_id").collect())
    return fit([r.text.encode() for r in found], np.array([r.quality for r in found]))


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """One row per document: ``doc_id, score``, the probability that its text is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for batch in batches:
            scores = scorer.score([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: Network, least: float) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for batch in batches:
            scores = scorer.score([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
