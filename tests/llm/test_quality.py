"""The quality network: gradients, whole texts, and held-out accuracy on made-up labels."""

import random
import zlib

import numpy as np

from cloudspend.llm import quality


def made_up(n):
    """Plain words are good; shouting with exclamation marks is not. Invented for the test."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        words = [rng.choice(["the", "river", "runs", "over", "stones", "and"]) for _ in range(rng.randint(20, 200))]
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), int(good)))
    return rows


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = quality.new_network(rng)
    for name in ("bytes_", "filter_bias", "hidden", "hidden_bias", "out", "out_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    texts, good, weights = [b"some words " * 30, b"OTHER! " * 50, b""], np.array([1, 0, 1]), np.array([1.0, 2.0, 0.5])

    def loss():
        best = np.stack([_strongest(net, t) for t in texts])
        z = best @ net.out + net.out_bias[0]
        return (weights * (np.log1p(np.exp(z)) - good * z)).mean()

    for p, g in zip(net.parameters(), quality._gradients(net, texts, good, weights)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, h = p[at], 1e-5
        p[at] = before + h
        up = loss()
        p[at] = before - h
        assert np.isclose((up - loss()) / (2 * h), g[at], rtol=1e-2, atol=1e-5)
        p[at] = before


def _strongest(net, text):
    data, begins = quality.laid_out([text])
    sums = quality.responses(net, data).reshape(-1, quality.HALF, quality.FILTERS).sum(axis=1)
    means = (sums[:-1] + sums[1:]) / (2 * quality.HALF)
    return np.maximum(means @ net.hidden + net.hidden_bias, 0).max(axis=0)


def test_segments_cover_the_whole_text(monkeypatch):
    scorer = quality.Scorer(quality.new_network(np.random.default_rng(3)))
    text = random.Random(4).randbytes(40 * quality.HALF + 17)
    whole = scorer.score([text])
    monkeypatch.setattr(quality, "SEGMENT", 8 * quality.HALF)
    assert np.allclose(scorer.score([b"", text, b"x"])[1], whole[0], atol=1e-3)


def test_held_out_accuracy(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(1.0, i, t, None) for i, t, _ in rows] + [(1.0, 900, None, None), (1.0, 901, "", None)],
                                 "score double, doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q if i else None) for i, _, q in rows], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, quality.fit_on_labels(docs, labels)).collect()}
    assert len(scores) == 602 and scores[900] == scores[901]
    held = [(scores[i] >= 0.5) == q for i, _, q in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(held) > 0.95


def test_learns_from_whole_texts(spark):
    """Invented texts that all begin well; the poor ones turn into shouting after 5,000 characters."""
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choices(["the", "river", "runs", "over", "stones", "and"], k=n))
    rows = [(i, words(1250) + " " + (words(200) if i % 2 else words(200).upper().replace(" ", "!! ")), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, quality.fit_on_labels(docs, docs)).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows if zlib.crc32(str(i).encode()) % 5 == 0]) > 0.95


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_texts(docs, quality.fit_on_labels(docs, labels)).first().score > 0.5
    assert quality.score_texts(docs.limit(0), quality.fit_on_labels(docs.limit(0), labels)).count() == 0
