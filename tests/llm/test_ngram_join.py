"""The similarity join against all pairs of small made-up documents."""

import random

import pytest

from cloudspend.llm import ngram_join

SCHEMA = "text string, label string, doc_id long, copies int"


def family(rng, size, words=80):
    """Texts that differ from a common one in a few places."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(size):
        own = list(base)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(words)] = f"w{rng.randrange(5000)}"
        yield " ".join(own)


def brute_force(rows, n=5, threshold=0.8):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: grams(t) for t, _, i, _ in rows}
    links = {i: [j for j, b in sets.items() if i != j and a and len(a & b) >= threshold * len(a | b)] for i, a in sets.items()}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        out[i] = (min(j for j in sets if j == i or sets[i] and sets[j] == sets[i]), min(seen), len(links[i]))
    return out


@pytest.mark.parametrize("block", [512, 7])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(3)
    texts = [t for size in (1, 2, 3, 40, 25) for t in family(rng, size)] + [next(family(rng, 1)) for _ in range(40)]
    texts += [texts[5]] * 4 + [None, "", " ", "", "a b", "a b", "a  b", "a c", "one", "x " * 900, "x " * 50]
    ids = rng.sample(range(10_000), len(texts))
    rows = [(t, "other", i, 9) for t, i in zip(texts, ids)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r.doc_id: (r.copy_of, r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    want = brute_force(rows)
    assert got == want
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, least, _) in want.items() if i == least}


def test_bands_reach_the_recall():
    bands, rows = ngram_join.bands_for(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
